"""Running movement totals per batch and channel, updated as raw movements stream in.

A streaming aggregation keeps the totals in the checkpoint's state store; each trigger
emits only the groups it changed (update mode), written under the micro-batch id.  The
current totals are, per group, the row of the latest micro-batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.tables import BATCH, MONEY_TOTAL, TRANSACTIONS
from churnlake.operators.conform import conform_transactions
from churnlake.sources.lake import Lake
from churnlake.streaming.common import EPOCH, read_epochs, run_to_completion, table_stream, write_epoch

TOTALS = "totales_lote_canal"
TOTAL_COLUMNS = ("movimientos", "monto_total", "sin_monto")
TOTALS_SCHEMA = "fecha_rutina string, canal string, movimientos bigint, monto_total decimal(28,2), sin_monto bigint"


def running_totals(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation of typed movements per (batch, channel)."""
    typed = conform_transactions(raw_stream)
    return typed.groupBy(BATCH, "canal").agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto_total"),
        F.count_if(F.col("monto").isNull()).alias("sin_monto"),
    )


def current_totals(changes: DataFrame) -> DataFrame:
    """Latest value of every (batch, channel) group from the per-trigger changes."""
    latest = changes.groupBy(BATCH, "canal").agg(F.max(F.struct(EPOCH, *TOTAL_COLUMNS)).alias("t"))
    return latest.select(BATCH, "canal", *[F.col(f"t.{c}").alias(c) for c in TOTAL_COLUMNS])


def totals_stream(spark: SparkSession, raw_stream: DataFrame, lake: Lake) -> DataFrame:
    """Run the totals stream until caught up and return the current totals."""
    path = lake.path(TOTALS)
    run_to_completion(
        running_totals(raw_stream),
        lambda df, epoch_id: write_epoch(df, path, epoch_id),
        lake.checkpoint("batch_totals"),
        output_mode="update",
    )
    return current_totals(read_epochs(spark, path, TOTALS_SCHEMA))


def streaming_batch_totals(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Running counts and amounts per batch and channel over the raw movement stream."""
    lake = lake or Lake.for_session(spark)
    return totals_stream(spark, table_stream(spark, folder, TRANSACTIONS), lake)
