"""Movement data-quality queries: validation, duplicates, orphans, late rows and
storage statistics of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import BATCH, TRANSACTION_COLUMNS, TRANSACTIONS
from churnlake.operators import quality
from churnlake.operators.conform import conform_transactions
from churnlake.plans.inputs import SourceTables
from churnlake.sources.lake import Lake, register_table, save_batches, write_lake_batches
from churnlake.sources.raw import read_source

RAW_PREFIX = "rdv_"
QUARANTINE = "cuarentena_clientes_transacciones"


def validate_transactions(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Every raw movement with the reasons it is suspect; flagged rows are also written to
    a quarantine table partitioned by batch."""
    lake = lake or Lake.for_session(spark)
    flagged = quality.flag_transactions(read_source(spark, folder, TRANSACTIONS))
    save_batches(spark, lake, QUARANTINE, quality.quarantined(flagged))
    return flagged


def batch_alerts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, dias: int = 28) -> DataFrame:
    """Per calendar day up to ``as_of``, whether its batch of movements is missing (``falta``) or
    has under half (``bajo``) or over twice (``alto``) the usable rows of the median of the
    ``dias`` days before.  Batches whose date is no real day are left out."""
    moves = read_source(spark, folder, TRANSACTIONS).where(F.col(BATCH) <= as_of)
    return quality.volume_alerts(conform_transactions(moves), as_of, dias)


def duplicate_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Raw movements occurring more than once with identical values, and how often."""
    return quality.duplicate_rows(read_source(spark, folder, TRANSACTIONS), TRANSACTION_COLUMNS + (BATCH,))


def orphan_movements(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Movement ids matching no current customer, with their volume and batch range."""
    src = SourceTables(spark, folder, as_of)
    moves = src.raw_movements.where(F.col(BATCH) <= as_of)
    return quality.orphan_ids(moves, src.customers)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: movements a week or more older than their batch, the worst delay, and
    movements dated after their batch."""
    return quality.late_rows(conform_transactions(read_source(spark, folder, TRANSACTIONS)))


def partition_stats(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Rows, data files and bytes per batch of the raw movement table.

    The raw table is written partitioned by batch and registered.  The catalog gets statistics
    of the table and of each batch (``DESCRIBE EXTENDED ... PARTITION``); the figures returned
    come from the files themselves through the ``_metadata`` column.
    """
    lake = lake or Lake.for_session(spark)
    table = f"{RAW_PREFIX}{TRANSACTIONS}"
    raw = read_source(spark, folder, TRANSACTIONS)
    write_lake_batches(lake, table, raw)
    name = register_table(spark, lake, table, raw, (BATCH,))
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {name} PARTITION ({BATCH}) COMPUTE STATISTICS")
    files = (
        spark.table(name)
        .select(BATCH, F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        .groupBy(BATCH, "p", "s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return files.groupBy(BATCH).agg(
        F.sum("n").cast("long").alias("filas"),
        F.count(F.lit(1)).alias("archivos"),
        F.sum("s").cast("long").alias("bytes"),
    )
