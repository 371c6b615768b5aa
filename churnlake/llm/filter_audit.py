"""How the filters of a cleaning chain overlap, for every order in which they could run.

A document that fails several filters is removed by the one that runs first, so what a filter
seems to remove depends on its place.  Removal steps come from a min-plus product.  One matrix
has a row for each combination of failed filters: 0 where a filter fails and infinity where it
passes.  The other has the position of each filter in each order.  Adding both and taking the
minimum over the filters gives the step at which documents of a combination go, in every
order at once.  Counts of documents are then scattered to these steps.

Documents are read once, to find which filters each one fails.  From then on the audit works
on counts for each part and combination, so its cost doesn't grow with the documents.

Null text counts as empty.  Rows without an id come last among equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents, stored
from churnlake.llm.words import pieces, text_bytes

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
LATER_BYTES = bytes(range(0x80, 0xC0))  # in UTF-8, every byte of a character but its first
SIGNS = b"#$%&*|"

FEATURES = "doc_id long, part string, short boolean, repetitive boolean, shouting boolean, signs boolean, digest binary"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in text_bytes(batch.column("text")):
            text, count, distinct = text or b"", 0, set()
            for piece in pieces(text):
                words = piece.split()
                count += len(words)
                distinct.update(words)
            capitals = len(text) - len(text.translate(None, UPPER_CASE))
            characters = len(text.translate(None, LATER_BYTES))
            rows.append(
                (
                    count < 200,
                    100 * len(distinct) < 50 * count,
                    100 * capitals > 3 * characters,
                    len(text.translate(None, SIGNS)) < len(text),
                    sha256(text).digest(),
                )
            )
        names = ["short", "repetitive", "shouting", "signs", "digest"]
        kinds = [pa.bool_()] * 4 + [pa.binary()]
        found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), *found], names=["doc_id", "part", *names]
        )


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part`` and a flag for each filter that a row of ``docs`` fails: ``A`` under 200
    words, ``B`` under half of the words distinct, ``C`` over 3% capitals, ``D`` any of
    ``#$%&*|``, ``E`` the text of a document with a smaller id.  ``part`` is the language."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    found = stored(rows.mapInArrow(_features, FEATURES), "filter_features")
    # Only the first of equal texts is looked up, by its id: copies never meet in one task.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    matched = found.join(
        first, found["doc_id"].eqNullSafe(first["first_id"]) & (found["digest"] == first["first_digest"]), "left"
    )
    return matched.select(
        "doc_id",
        "part",
        F.col("short").alias("A"),
        F.col("repetitive").alias("B"),
        F.col("shouting").alias("C"),
        F.col("signs").alias("D"),
        F.col("first_digest").isNull().alias("E"),
    )


def removal_steps(filters: int, orders: np.ndarray) -> np.ndarray:
    """The step (from 1) at which documents go, for each combination of failed filters (bit i:
    filter i) and each order (a row of filter numbers); ``filters + 1`` where they stay."""
    combinations = np.arange(1 << filters)[:, None]
    mask = np.where(combinations >> np.arange(filters) & 1, 0, filters + 1)
    positions = np.argsort(orders, axis=1) + 1
    steps = np.full((len(combinations), len(orders)), filters + 1)
    for i in range(filters):
        np.minimum(steps, mask[:, i, None] + positions[None, :, i], out=steps)
    return steps


def audit_orders(flagged: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` and step, with the documents that the filter of
    this step removes, and what it would find if it ran elsewhere.

    ``flagged`` has ``part``, a boolean column for each letter of ``filters``, and the booleans
    ``good`` and ``toxic``.  All orders are listed, so use 7 filters at most.
    """
    count = len(filters)
    orders = np.array(list(permutations(range(count))))
    names = ["".join(filters[i] for i in order) for order in orders]
    steps = removal_steps(count, orders)

    def audit(table: pa.Table) -> pa.Table:
        failed = table.column("failed").to_numpy()
        weights = np.zeros((3, 1 << count), np.int64)
        for row, column in zip(weights, ("documents", "good", "toxic"), strict=True):
            np.add.at(row, failed, table.column(column).to_numpy())
        removed = np.zeros((3, len(orders), count + 2), np.int64)
        for total, weight in zip(removed, weights, strict=True):
            np.add.at(total, (np.arange(len(orders))[None, :], steps), weight[:, None])
        removed = removed[:, :, 1 : count + 1]

        fails = np.array([np.arange(1 << count) >> i & 1 for i in range(count)])
        earlier = steps[:, :, None] < np.arange(1, count + 1)
        redundant = np.einsum("m,pkm,mpk->pk", weights[0], fails[orders], earlier)
        alone = weights[0][1 << np.arange(count)]
        shares = np.zeros(count, np.int64)
        np.add.at(shares, orders, removed[0])
        columns = {
            "part": [table.column("part")[0].as_py()] * orders.size,
            "filter_order": np.repeat(names, count).tolist(),
            "step": np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders)),
            "kept": (weights[0].sum() - removed[0].cumsum(axis=1)).ravel(),
            "removed": removed[0].ravel(),
            "redundant": redundant.ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": removed[1].ravel(),
            "toxic_lost": removed[2].ravel(),
            "shapley": shares[orders].ravel(),
        }
        return pa.table(columns)

    failed = sum(F.col(name).cast("int") * (1 << i) for i, name in enumerate(filters))

    def number(flag: str) -> Column:
        return F.sum(F.coalesce(F.col(flag), F.lit(False)).cast("long")).alias(flag)

    counts = flagged.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("documents"), number("good"), number("toxic")
    )
    return counts.groupBy("part").applyInArrow(audit, AUDIT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five text filters on all documents, by language (null: empty).

    ``good`` and ``toxic`` come from the ``labels`` table.  Documents without labels count as
    neither.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").groupBy("doc_id")
    known = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failed_filters(read_documents(spark, folder)).join(known, "doc_id", "left"), "ABCDE")
