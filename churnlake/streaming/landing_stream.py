"""Landing files as they arrive: raw and typed movement batches kept current.

Each trigger takes the newly arrived uploads, keeps per arrival day only the latest one,
and lands it only if it is newer than what already landed for that day (a registry of
landed uploads, written per micro-batch, is the memory of earlier triggers).  The landed
batch is typed in the same micro-batch.  Partition writes are dynamic overwrites, so a
replayed micro-batch rewrites the same batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.tables import BATCH, LANDING_FILES, TRANSACTIONS
from churnlake.operators.conform import conform
from churnlake.sources.lake import Lake, clear_batches, register_table, write_batches
from churnlake.sources.landing import emptied_batches, latest_upload_per_batch, parse_landing_bodies, read_landing_files
from churnlake.streaming.common import read_epochs, run_to_completion, table_stream, write_epoch

RAW_PREFIX = "rdv_"
TYPED_PREFIX = "udv_"
REGISTRY = "_cargas_landing"
REGISTRY_SCHEMA = "fecha_rutina string, arrived_at timestamp, file_id bigint, object_key string"


def landing_handler(spark: SparkSession, lake: Lake, dataset: str):
    """``foreachBatch`` function landing and typing one micro-batch of uploads."""
    raw_table, typed_table = f"{RAW_PREFIX}{dataset}", f"{TYPED_PREFIX}{dataset}"
    registry_path = lake.path(f"{REGISTRY}_{dataset}")

    def handle(uploads: DataFrame, epoch_id: int) -> None:
        uploads.persist()
        try:
            land(uploads, epoch_id)
        finally:
            uploads.unpersist()

    def land(uploads: DataFrame, epoch_id: int) -> None:
        latest = latest_upload_per_batch(uploads, dataset)
        landed = read_epochs(spark, registry_path, REGISTRY_SCHEMA, before=epoch_id)
        best = landed.groupBy(BATCH).agg(F.max(F.struct("arrived_at", "file_id")).alias("prev"))
        latest = (
            latest.join(best, BATCH, "left")
            .where(F.col("prev").isNull() | (F.struct("arrived_at", "file_id") > F.col("prev")))
            .drop("prev")
        )
        read_rows = parse_landing_bodies if "body" in latest.columns else read_landing_files
        raw = read_rows(latest, dataset)
        emptied = emptied_batches(latest, raw)
        write_batches(raw, lake.path(raw_table))
        clear_batches(spark, lake.path(raw_table), raw.schema, emptied)
        register_table(spark, lake, raw_table, raw, (BATCH,))
        typed = conform(spark.table(lake.table_name(raw_table)).join(latest.select(BATCH), BATCH, "left_semi"), dataset)
        write_batches(typed, lake.path(typed_table))
        clear_batches(spark, lake.path(typed_table), typed.schema, emptied)
        register_table(spark, lake, typed_table, typed, (BATCH,))
        write_epoch(latest.select(BATCH, "arrived_at", "file_id", "object_key"), registry_path, epoch_id)

    return handle


def landing_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """New ``.csv`` files under ``landing`` (any depth) as a stream of uploads: object_key (the
    file path), arrived_at (its modification time) and file_id.

    The stream carries no contents.  Each trigger reads the files it lands with the CSV source,
    which splits a long file over many tasks.  Each re-upload should land in a new folder (for
    example ``fecha_rutina=<date>/<drop>/name.csv``), since a file stream never re-reads a path.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing).select(
        F.col("path").alias("object_key"), F.col("modificationTime").alias("arrived_at"), F.xxhash64("path").alias("file_id")
    )


def land_stream(spark: SparkSession, uploads: DataFrame, lake: Lake, dataset: str = TRANSACTIONS) -> DataFrame:
    """Run the landing stream over ``uploads`` until it has caught up; return the typed table.

    ``uploads`` is a streaming DataFrame of object_key, arrived_at and file_id.  Its contents
    come from the column ``body`` or, without that column, from the file that object_key names.
    """
    run_to_completion(uploads, landing_handler(spark, lake, dataset), lake.checkpoint(f"landing_{dataset}"))
    return spark.table(lake.table_name(f"{TYPED_PREFIX}{dataset}"))


def stream_landing(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Ingest uploaded movement files as a stream through raw to typed movements."""
    lake = lake or Lake.for_session(spark)
    return land_stream(spark, table_stream(spark, folder, LANDING_FILES), lake)
