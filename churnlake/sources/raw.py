"""Source tables as delivered: one Parquet table per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.tables import BATCH


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The source table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A catalog table; the table name is trimmed and lower-cased as the jobs receive it."""
    return spark.table(f"{database}.{table.strip().lower()}")


def batches_until(df: DataFrame, run_date: str) -> DataFrame:
    """Rows of batches on or before ``run_date`` (ISO text compares in date order)."""
    return df.where(df[BATCH] <= run_date)
