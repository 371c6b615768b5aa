"""Reading corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.lake import fresh_run_root
from churnlake.sources.raw import read_source


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_source(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the cluster's shared folder and read back.

    This ends its lineage: a lost executor costs a re-read, not a recomputation, and the
    several uses of the result share one computation.
    """
    path = f"{fresh_run_root(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learning_row(doc_id: Column) -> Column:
    """True for the four fifths of documents whose labels may be learned from; the others
    are held out to measure accuracy.  Documents without an id are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))
