"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in a hash-random order and taken
until the budget is spent: whole passes over the source first, then documents in order, the
last one in part, so that each source meets its budget to the word.

The running word count behind the cut is a distributed prefix sum.  The hash keys of each
source are cut into ranges, and prefix sums over the range totals tell in which range the
budget runs out.  Only that range is sorted and summed key by key.  So no task holds a
source, and the documents themselves are never moved: each compares its key with the cut.

Null texts count no words.  A null source is a source of its own and sorts last.  Sources
without words get a budget of nothing.  Rows that repeat an id share a key; if the budget
runs out at that key, each gives the same part of its words, rounded down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents, stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2
# Ranges of hash keys per source; a source of 10 billion documents has 600,000 in each.
KEY_RANGES = 1 << 14


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    The targets share ``TOTAL_SHARE`` of all words by weight.  A source stops at
    ``MOST_EPOCHS`` times its size and the others share its excess by weight, so in the end
    every source below its limit has the same words per weight.  In order of limit per
    weight, the sources at their limit come first; the first source whose fair share of the
    rest is below its limit, and all after it, get that share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", MOST_EPOCHS * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shared = limited.withColumn("rate", left / F.sum("weight").over(onwards))
    below = F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.col("rate"))
    rate = F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shared.select(
        "source",
        "source_size",
        F.coalesce(F.least(rate * F.col("weight"), F.col("limit")), F.col("limit")).cast("double").alias("target"),
    )


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words, and the hash-random ``mix_key``."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "mix_key": F.xxhash64(F.lit("mix"), "doc_id"),
    })


def find_cuts(rows: DataFrame) -> DataFrame:
    """Where the budget of each source runs out, from ``source, size, mix_key``.

    Per source: ``source_size, target``, ``passes`` over the whole source, and of one more
    pass the last key taken (``cut_key``) with the part of its words taken (``cut_share``).
    """
    budget = F.round("target").cast("long")
    budgets = (
        source_targets(rows)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    )
    key_range = F.shiftright("mix_key", 65 - KEY_RANGES.bit_length())

    def reached(sums: DataFrame, order: str) -> DataFrame:
        """The row of each source in whose words the rest of the budget ends."""
        running = Window.partitionBy("source").orderBy(order)
        return sums.withColumn("upto", F.sum("words").over(running)).where(
            (F.col("rest") > F.col("upto") - F.col("words")) & (F.col("rest") <= F.col("upto"))
        )

    ranges = rows.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words"))
    ranges = _with_source(ranges, budgets.select("source", "rest"))
    ended = reached(ranges, "key_range").select(
        "source", "key_range", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")
    )
    inside = _with_source(rows.withColumn("of_range", key_range), ended).where(F.col("of_range") == F.col("key_range"))
    keys = inside.groupBy("source", "mix_key").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    cuts = reached(keys, "mix_key").select(
        "source",
        F.col("mix_key").alias("cut_key"),
        ((F.col("rest") - F.col("upto") + F.col("words")) / F.col("words")).alias("cut_share"),
    )
    return _with_source(budgets.drop("rest"), cuts, "left")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, left["source"].eqNullSafe(renamed["_source"]), how).drop("_source")


def take_words(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (with ``source, size, mix_key``) with ``source_size, target, taken``: how many
    words the mix takes from each document, repeats counted."""
    key, cut = F.col("mix_key"), F.col("cut_key")
    part = F.when(key < cut, F.col("size")).when(key == cut, F.floor(F.col("size") * F.col("cut_share") + 1e-6)).otherwise(0)
    taken = (F.col("passes") * F.col("size") + part).cast("long")
    return _with_source(rows, cuts).withColumn("taken", taken).drop("passes", "cut_key", "cut_share", "mix_key")


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: ``doc_id, size, source_size, target, taken``."""
    docs = read_documents(spark, folder)
    rows = stored(sized(docs).select("doc_id", "source", "size", "mix_key"), "document_sizes")
    return take_words(rows, stored(find_cuts(rows), "mix_cuts")).drop("source")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``size, source_size, target, taken``.  A reader
    repeats a document until ``taken`` words are read."""
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "mix_key")]
    rows = sized(docs.select(columns))
    cuts = find_cuts(stored(rows.select("source", "size", "mix_key"), "document_sizes"))
    return take_words(rows, stored(cuts, "mix_cuts")).where(F.col("taken") > 0)
