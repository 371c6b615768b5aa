"""Joins in which a few keys hold a large share of the rows.

A shuffle sends all rows of a key to one task, so an account with a tenth of all movements
makes one task as long as a tenth of the job.  Keys above a share of the rows are few by
definition.  Their lookup rows are broadcast, and their own rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds more than this share of the rows.
HEAVY_SHARE = 0.001


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """The values of ``key`` that hold more than about ``share`` of ``rows``: ``1 / share`` at
    most.  They come from a frequency sketch of bounded size, in one pass without a shuffle of
    the rows."""
    most = int(1 / share)
    counted = rows.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {64 * most})").alias("top"), F.count("*").alias("rows")
    )
    found = counted.select("rows", F.explode("top").alias("top"))
    return found.where(F.col("top.count") > share * F.col("rows")).select(F.col("top.item").alias(key))


def join_heavy_apart(rows: DataFrame, lookup: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has at most one row for each ``key``.

    Rows whose key is in ``heavy`` (a bounded list of distinct keys) or null aren't shuffled.
    """
    marked = rows.join(F.broadcast(heavy.select(key, F.lit(True).alias("is_heavy"))), key, "left")
    stays = F.col("is_heavy").isNotNull() | F.col(key).isNull()
    few = lookup.join(F.broadcast(heavy), key, "left_semi")
    apart = marked.where(stays).drop("is_heavy").join(F.broadcast(few), key, "left")
    others = marked.where(~stays).drop("is_heavy").join(lookup, key, "left")
    return apart.unionByName(others)
