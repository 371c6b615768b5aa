"""Landing CSV files to raw rows.

Two entry points produce the same rows:

* :func:`read_landing_csv` reads CSV files from storage with Spark's CSV source.
* :func:`parse_landing_bodies` parses file *contents* held in a column - a table of
  uploads - with ``split`` + ``from_csv``, so each
  file's lines are parsed inside the task that holds the file.

Rules: the first line is the header and is skipped, never matched; every later non-blank
line (LF or CRLF) is one record, even a repeated header; fields bind by position, missing
ones are NULL and extra ones are dropped; an empty field is NULL; a doubled quote inside a
quoted field is one quote; values are kept verbatim.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.tables import BATCH, DATASETS, columns_of, raw_schema
from churnlake.functions._cols import as_col

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def dataset_of_key(object_key: Column | str) -> Column:
    """Dataset named by a file key: trimmed, lower-cased, folders and one final ``.csv``
    removed.  NULL when that is not a known dataset."""
    base = F.regexp_replace(F.lower(F.trim(as_col(object_key))), r"^.*/", "")
    name = F.regexp_replace(base, r"\.csv$", "")
    return F.when(name.isin(*DATASETS), name)


def resolve_dataset(file_name: str) -> str:
    """Dataset of a landing file name (lenient: trimmed, lower-cased, folders and ``.csv``
    dropped); an unknown name is a ``ValueError``."""
    base = file_name.strip().lower().rsplit("/", 1)[-1]
    name = base[: -len(".csv")] if base.endswith(".csv") else base
    if name not in DATASETS:
        raise ValueError(f"file {file_name!r} names no known dataset")
    return name


def read_landing_csv(
    spark: SparkSession, path: str | list[str], dataset: str, strict_header: bool = False
) -> DataFrame:
    """Read landing CSV files under the all-text schema of ``dataset`` (never inferred).

    ``strict_header=True`` checks header names instead of binding by position.
    """
    return spark.read.csv(
        path,
        schema=raw_schema(dataset),
        header=True,
        encoding="UTF-8",
        enforceSchema=not strict_header,
        recursiveFileLookup=True,
        **CSV_OPTIONS,
    )


def latest_upload_per_batch(files: DataFrame, dataset: str) -> DataFrame:
    """Uploads of ``dataset`` keeping, per arrival day, only the latest (ties: larger id).

    ``files`` has ``object_key``, ``arrived_at``, ``file_id`` and ``body``.  The batch date
    is the arrival day.
    """
    mine = files.where(dataset_of_key("object_key") == dataset.strip().lower()).withColumn(
        BATCH, F.date_format("arrived_at", "yyyy-MM-dd")
    )
    # The files themselves aren't shuffled: one id for each day is sent to them.
    newest = mine.groupBy(BATCH).agg(F.max(F.struct("arrived_at", "file_id")).alias("newest"))
    chosen = F.broadcast(newest.select(BATCH, "newest.*"))
    return mine.join(chosen, [BATCH, "arrived_at", "file_id"], "left_semi").select(mine.columns)


def is_record(line: Column) -> Column:
    """True for a line that isn't blank."""
    return ~line.rlike(r"^\s*$")


def has_open_quote(line: Column | str) -> Column:
    """True for a line with an odd number of double quotes, whose content is open."""
    text = as_col(line)
    return (F.length(text) - F.length(F.replace(text, F.lit('"')))) % 2 == 1


def malformed_lines(files: DataFrame) -> DataFrame:
    """The lines of ``files`` that don't fit their dataset's columns, with the reason.

    Each line is judged by itself: an odd number of double quotes is an ``open_quote``; else
    its commas outside quotes tell ``missing_fields`` or ``extra_fields``.  The first line and
    blank ones have no fault.  Returns ``file_id, linea, dataset, motivo, texto, fecha_rutina``.
    """
    lines = files.select(
        "file_id", BATCH, dataset_of_key("object_key").alias("dataset"), F.posexplode(F.split("body", r"\r?\n")).alias("place", "texto")
    ).where(F.col("dataset").isNotNull() & (F.col("place") > 0) & is_record(F.col("texto")))
    unquoted = F.regexp_replace("texto", '"[^"]*"', "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1
    wanted = F.lit(None).cast("int")
    for name in DATASETS:
        wanted = F.when(F.col("dataset") == name, len(columns_of(name))).otherwise(wanted)
    reason = F.when(has_open_quote("texto"), "open_quote").when(fields < wanted, "missing_fields").when(fields > wanted, "extra_fields")
    found = lines.select("file_id", (F.col("place") + 1).cast("long").alias("linea"), "dataset", reason.alias("motivo"), "texto", BATCH)
    return found.where("motivo IS NOT NULL")


def parse_landing_bodies(files: DataFrame, dataset: str, closed_only: bool = False) -> DataFrame:
    """Raw rows of the CSV bodies in ``files`` (one row per record) plus ``fecha_rutina``.
    ``closed_only`` leaves out records with an open quote."""
    names = columns_of(dataset)
    schema = ", ".join(f"`{n}` string" for n in names)
    lines = files.select(BATCH, F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line"))
    records = lines.where((F.col("line_no") > 0) & is_record(F.col("line")))
    if closed_only:
        records = records.where(~has_open_quote("line"))
    parsed = records.select(F.from_csv("line", schema, CSV_OPTIONS).alias("r"), BATCH)
    return parsed.select(*[F.col(f"r.{n}").alias(n) for n in names], BATCH)


def emptied_batches(latest: DataFrame, raw: DataFrame) -> list[str]:
    """Days whose latest upload has no record; at most one per uploaded file."""
    days = latest.select(BATCH).distinct().join(raw.select(BATCH).distinct(), BATCH, "left_anti")
    return [r[0] for r in days.collect()]


def land_uploads(files: DataFrame, dataset: str) -> DataFrame:
    """Raw rows of the latest upload of ``dataset`` per arrival day."""
    return parse_landing_bodies(latest_upload_per_batch(files, dataset), dataset)


def read_landing_files(files: DataFrame, dataset: str) -> DataFrame:
    """Raw rows of the CSV files that ``object_key`` names, plus ``fecha_rutina``, the day of
    their modification time.

    Only the names pass through the driver.  Storage deals the contents out in splits, so that
    a file may be longer than one task can hold.
    """
    spark = files.sparkSession
    # Characters that have a meaning in path patterns stand for themselves here.
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r[0]) for r in files.select("object_key").collect()]
    if not paths:
        return spark.createDataFrame([], raw_schema(dataset)).withColumn(BATCH, F.lit(None).cast("string"))
    day = F.date_format("_metadata.file_modification_time", "yyyy-MM-dd").alias(BATCH)
    return read_landing_csv(spark, paths, dataset).select(*columns_of(dataset), day)
