"""Exact deduplication behind counting quotient filters.

A document's fingerprint is the first 64 bits of the SHA-256 of its text with A-Z lower-cased.
Each partition builds a counting quotient filter: the high bits of a fingerprint (quotient)
name a slot, which keeps the low bits (remainders) in order with their counts.  Filters of
several partitions merge slot by slot without loss, since merging sorted remainders adds the
counts of equal ones.  However many copies a text has, a partition sends one remainder.

Fingerprints counted once are unique texts.  The rest go to a comparison of whole texts,
byte for byte.  There too each partition first reduces its copies of a text to one row.

Of equal texts the row with the largest id stays; ids that are null are smaller than all
others, and of rows that repeat the id that stays, one is kept.  Null text counts as empty,
and all empty texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents, stored
from churnlake.operators.heavy_keys import HEAVY_SHARE, join_heavy_apart

# Slots of a filter.  With 10 billion documents a slot holds 2.4 million remainders.
QUOTIENT_BITS = 12
FILTER_ROWS = "quotient int, remainders binary, counts binary"


def normalized(text: Column | str) -> Column:
    """``text`` with A-Z lower-cased; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def text_hash(text: Column | str) -> Column:
    """SHA-256 of the normalized text in lower-case hexadecimal."""
    return F.sha2(normalized(text), 256)


def fingerprint(digest: Column) -> Column:
    """The first 15 hexadecimal digits of a hash as a number, 60 bits."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _slots(fingerprints: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted distinct fingerprints and their counts as rows of a quotient filter."""
    low_bits = np.int64(60 - QUOTIENT_BITS)
    quotients = fingerprints >> low_bits
    remainders = fingerprints & ((np.int64(1) << low_bits) - 1)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    ends = [*starts[1:], len(quotients)]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(quotients[starts].astype(np.int32)),
            pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        ],
        names=["quotient", "remainders", "counts"],
    )


def _merge(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values with the sum of their counts."""
    distinct, place = np.unique(values, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, counts)
    return distinct, sums


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The quotient filter of one partition's fingerprints."""
    values = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy(zero_copy_only=False) for batch in batches)])
    if len(values):
        yield from _slots(*np.unique(values, return_counts=True))


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge filters that arrive sorted by quotient: fingerprints with more than one document."""
    low_bits = np.int64(60 - QUOTIENT_BITS)

    def repeated(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        several = counts > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(values[several]), pa.array(counts[several])], names=["fingerprint", "documents"]
        )

    values, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("quotient", "remainders", "counts")), strict=True)
        for quotient, remainders, slot_counts in rows:
            high = np.int64(quotient) << low_bits
            if len(values) and values[-1] >> low_bits != quotient:
                yield repeated(*_merge(values, counts))
                values, counts = np.empty(0, np.int64), np.empty(0, np.int64)
            values = np.concatenate([values, np.frombuffer(remainders, np.int64) | high])
            counts = np.concatenate([counts, np.frombuffer(slot_counts, np.int64)])
    yield repeated(*_merge(values, counts))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, documents`` for every value of a one-column table that occurs twice or
    more."""
    filters = fingerprints.mapInArrow(_build_filter, FILTER_ROWS)
    slots = filters.repartition("quotient").sortWithinPartitions("quotient")
    return slots.mapInArrow(_merge_filters, "fingerprint long, documents long")


def equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id, text``): ``doc_id, keep_id, group_size, kept,
    text_sha256``."""
    rows = docs.select("doc_id", text_hash("text").alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "text_hashes")
    repeated = stored(repeated_fingerprints(rows.select(fingerprint(F.col("text_sha256")))), "repeated_fingerprints")

    hashed = docs.select("text", text_hash("text").alias("text_sha256"))
    suspects = hashed.withColumn("fingerprint", fingerprint(F.col("text_sha256"))).join(
        repeated.select("fingerprint"), "fingerprint", "left_semi"
    )
    verified = suspects.groupBy("text_sha256", normalized("text").alias("bytes")).agg(F.count("*").alias("group_size"))
    verified = stored(verified.where(F.col("group_size") > 1).select("text_sha256", "group_size"), "equal_texts")

    last = rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"))
    groups = stored(verified.join(last, "text_sha256"), "kept_rows")

    # Texts with more copies than a share of all rows are few; their rows stay where they are.
    heavy = groups.where(F.col("group_size") > HEAVY_SHARE * rows.count()).select("text_sha256")
    alone = F.col("group_size").isNull()
    return join_heavy_apart(rows, groups, "text_sha256", heavy).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; see :func:`equal_texts`."""
    return equal_texts(read_documents(spark, folder))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts, unchanged."""

    def place(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id"), digest)

    kept = equal_texts(docs).where("kept").select(place(F.col("text_sha256")).alias("place"))
    rows = docs.select(F.struct("*").alias("row"), place(text_hash("text")).alias("place"))
    repeats = Window.partitionBy("place").orderBy("place")
    one_each = rows.join(kept, "place", "left_semi").withColumn("copy", F.row_number().over(repeats))
    return one_each.where(F.col("copy") == 1).select("row.*")
