"""Shared pieces of the streaming jobs: sources, epoch-keyed sinks, running to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.sources.lake import PARQUET_CODEC, read_or_empty

EPOCH = "epoch"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream source table ``name``: ``<name>.parquet`` in ``folder``, one file or a folder of files.

    Files added to the folder are picked up on later triggers.
    """
    base = folder.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{base}/{name}.parquet").schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A plain path has to be a folder; a pattern, which the braces make of it, may also name a file.
    return reader.parquet(f"{base}/{{{name}}}.parquet")


def folder_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file written into ``folder`` or any folder below it."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's output to ``<path>/epoch=<id>``, replacing a replayed one."""
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", PARQUET_CODEC)
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Every epoch written to ``path`` (optionally only those before ``before``).

    ``schema`` is the output's schema without the epoch column; an output not written yet
    reads as empty.
    """
    df = read_or_empty(spark, path, f"{schema}, {EPOCH} bigint", (EPOCH,))
    return df if before is None else df.where(F.col(EPOCH) < before)


def run_to_completion(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
