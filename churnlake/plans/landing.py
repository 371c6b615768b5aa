"""Landing with an outcome for each uploaded file, a dead-letter table for files that name no
dataset, and a quarantine for lines that don't fit their table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.plans.ingest import land_files, land_path
from churnlake.sources.lake import Lake, clear_batches, read_or_empty, save_batches, staged
from churnlake.sources.landing import dataset_of_key, is_record, malformed_lines, resolve_dataset
from churnlake.sources.raw import read_source
from churnlake.tables import BATCH, DATASETS, LANDING_FILES

LANDING_LOG = "registro_archivos"
DEAD_LETTERS = "archivos_rechazados"
LINE_QUARANTINE = "cuarentena_archivos_landing"

LOADED, REPLACED, REJECTED = "cargado", "reemplazado", "rechazado"
OUTCOME = ["file_id", "object_key", "dataset", BATCH, "filas", "estado"]
LOG_SCHEMA = (
    f"file_id bigint, object_key string, arrived_at timestamp, dataset string, filas bigint, estado string, {BATCH} string"
)


def records_of(body: Column) -> Column:
    """How many records a CSV text has: its lines after the first that aren't blank."""
    lines = F.split(body, r"\r?\n")
    return F.size(F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), is_record)).cast("long")


def _replace_days(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, days: DataFrame) -> None:
    """Let ``table`` hold exactly ``rows`` on the given days; other days stay untouched."""
    if not lake.is_new(table):
        gone = days.join(rows.select(BATCH).distinct(), BATCH, "left_anti")
        clear_batches(spark, lake.path(table), rows.schema, [r[0] for r in gone.collect()])
    save_batches(spark, lake, table, rows)


def land_uploads(spark: SparkSession, files: DataFrame, lake: Lake) -> DataFrame:
    """Land ``files`` (``file_id, object_key, arrived_at, body``) and tell what became of each.

    The log of earlier runs counts too: a file that arrived before the one already loaded for
    its dataset and day is replaced by it, in whatever order the runs came.
    """
    day = F.date_format("arrived_at", "yyyy-MM-dd")
    dataset = dataset_of_key("object_key")
    told = files.select(
        "file_id",
        "object_key",
        "arrived_at",
        dataset.alias("dataset"),
        F.when(dataset.isNotNull(), records_of(F.col("body"))).alias("filas"),
        F.lit(None).cast("string").alias("estado"),
        day.alias(BATCH),
    )
    told = staged(told, "uploads")
    days = told.select(BATCH).distinct()
    log = read_or_empty(spark, lake.path(LANDING_LOG), LOG_SCHEMA, (BATCH,)).join(days, BATCH, "left_semi")
    known = told.unionByName(log.join(told, "file_id", "left_anti"))
    newest = known.where("dataset IS NOT NULL").groupBy("dataset", BATCH)
    newest = newest.agg(F.max(F.struct("arrived_at", "file_id"))["file_id"].alias("newest_id"))
    state = (
        F.when(F.col("dataset").isNull(), REJECTED).when(F.col("file_id") == F.col("newest_id"), LOADED).otherwise(REPLACED)
    )
    outcome = staged(known.join(newest, ["dataset", BATCH], "left").withColumn("estado", state).drop("newest_id"), "outcomes")

    for name in DATASETS:
        # One file for each day at most.
        loaded = outcome.where((F.col("dataset") == name) & (F.col("estado") == LOADED)).select("file_id")
        land_files(spark, files.join(F.broadcast(loaded), "file_id", "left_semi"), name, lake)
    rejected = files.where(dataset.isNull()).select("file_id", "object_key", "arrived_at", "body", day.alias(BATCH))
    if not lake.is_new(DEAD_LETTERS) and spark.catalog.tableExists(lake.table_name(DEAD_LETTERS)):
        waiting = spark.table(lake.table_name(DEAD_LETTERS)).join(days, BATCH, "left_semi")
        rejected = staged(rejected.unionByName(waiting.join(told, "file_id", "left_anti")), "rejected")
    _replace_days(spark, lake, DEAD_LETTERS, rejected, days)
    _replace_days(spark, lake, LANDING_LOG, outcome.select("file_id", "object_key", "arrived_at", "dataset", "filas", "estado", BATCH), days)
    return outcome.join(told, "file_id", "left_semi").select(OUTCOME)


def retry_rejected(spark: SparkSession, lake: Lake, names: DataFrame) -> DataFrame:
    """Land rejected files again under corrected ``names`` (``file_id, object_key``).

    Files that land leave the dead-letter table; the others stay for another retry.
    """
    rejected = spark.table(lake.table_name(DEAD_LETTERS)).drop("object_key", BATCH)
    return land_uploads(spark, staged(rejected.join(names, "file_id"), "retried"), lake)


def landing_to_raw(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    file_name: str | None = None,
    run_date: str = DEFAULT_AS_OF,
    lake: Lake | None = None,
) -> DataFrame:
    """Land every uploaded file into the raw table that its name gives, and report on each:
    ``file_id, object_key, dataset, fecha_rutina, filas, estado``.

    With ``path``, only the CSV at that path is landed, as batch ``run_date``; ``file_name``
    gives its dataset where the path doesn't.
    """
    lake = lake or Lake.for_session(spark)
    if path is None:
        return land_uploads(spark, read_source(spark, folder, LANDING_FILES), lake)
    try:
        dataset, count, state = resolve_dataset(file_name or path), None, LOADED
    except ValueError:
        dataset, count, state = None, None, REJECTED
    if dataset:
        count = land_path(spark, path, dataset, run_date, lake).where(F.col(BATCH) == run_date).count()
    schema = f"object_key string, dataset string, {BATCH} string, filas bigint, estado string"
    row = spark.createDataFrame([(path, dataset, run_date, count, state)], schema)
    return row.select(F.xxhash64("object_key").alias("file_id"), *OUTCOME[1:])


def malformed_rows(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Lines of uploaded CSV files that don't fit their table: ``file_id, linea, dataset,
    motivo, texto``.

    They are also kept in a quarantine table, by arrival day.  Landing still loads every line.
    """
    lake = lake or Lake.for_session(spark)
    files = read_source(spark, folder, LANDING_FILES).withColumn(BATCH, F.date_format("arrived_at", "yyyy-MM-dd"))
    found = save_batches(spark, lake, LINE_QUARANTINE, malformed_lines(files))
    return found.select("file_id", "linea", "dataset", "motivo", "texto")
