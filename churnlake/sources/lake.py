"""Lake layout, partition-aware writers and catalog registration.

A :class:`Lake` is a root URI plus a catalog database.  Every table lives in its own
folder ``<root>/<table>``; batch tables are partitioned by ``fecha_rutina`` and written
with *dynamic* partition overwrite, so a rerun replaces exactly the batches it carries
and leaves the others untouched.  After a write the table is registered in the Spark
catalog (and its partitions recovered) so that ``spark.table`` and ``spark.sql`` see it
with partition pruning.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlake.tables import BATCH

PARQUET_CODEC = "snappy"
# Folders of one version of a table.
VERSION_ROWS = "filas"
MERGED_BATCHES = "entregas"


def shared_scratch_base(spark: SparkSession) -> str:
    """Folder for this library's own intermediate and run output.

    It is the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a local
    session, where all tasks share one disk, may do without and uses the SQL warehouse.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return (base or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def fresh_run_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under :func:`shared_scratch_base` for one run's tables."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_scratch_base(spark)}/churnlake/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a run folder, since a table can't be replaced while it is read."""
    path = f"{fresh_run_root(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """Where tables are written (``root``) and registered (``database``).

    ``fresh`` marks a root this process has just named (a new run folder): its tables
    cannot exist before this run writes them.
    """

    root: str
    database: str = "default"
    fresh: bool = False
    written: set[str] = field(default_factory=set, compare=False, hash=False, repr=False)

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, database: str = "default") -> Lake:
        if root:
            return cls(root.rstrip("/"), database)
        return cls(fresh_run_root(spark), database, fresh=True)

    def is_new(self, table: str) -> bool:
        """True when ``table`` certainly has no data yet (fresh root, not written so far)."""
        return self.fresh and table not in self.written

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a streaming query or lineage cut."""
        return f"{self.root}/_checkpoints/{name}"

    def table_name(self, table: str) -> str:
        return f"{self.database}.{table}"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _drop_external(spark: SparkSession, name: str) -> None:
    """Forget a registered external table; one with managed data is refused."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{name} exists as a {kind} table; refusing to replace it")
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder of a registered table, None if there is none."""
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described and described["data_type"]


def _plain(path: str) -> str:
    """One spelling of a path; ``file:/x``, ``file:///x`` and ``/x`` name the same folder."""
    return re.sub("^file:/+", "/", path)


def holds_table(spark: SparkSession, lake: Lake, table: str) -> bool:
    """Whether ``table`` is registered and lies in this lake.  The catalog may know a table of that
    name from another lake with the same database."""
    location = table_location(spark, lake.table_name(table))
    return bool(location) and f"{_plain(location)}/".startswith(f"{_plain(lake.path(table))}/")


def _registered_as(spark: SparkSession, name: str, schema_of: DataFrame, partition_cols: tuple[str, ...], path: str) -> bool:
    location = table_location(spark, name)
    if not location or _plain(location) != _plain(path):
        return False
    known = {c.name: (c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)}
    return known == {f.name: (f.dataType.simpleString(), f.name in partition_cols) for f in schema_of.schema}


def register_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    schema_of: DataFrame,
    partition_cols: tuple[str, ...] = (),
) -> str:
    """Register an external Parquet table over ``lake.path(table)``.

    A table that is registered so already stays, and readers find it at all times.  Another one
    of that name is replaced if it is external, so no managed data is ever dropped.  Partitions
    are brought in line with storage, and cached file listings of the table are refreshed so
    replaced batches are read from their new files.
    """
    name = lake.table_name(table)
    if not _registered_as(spark, name, schema_of, partition_cols, lake.path(table)):
        _drop_external(spark, name)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema_of)}) USING parquet{parts} LOCATION '{lake.path(table)}'")
    if partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    spark.catalog.refreshByPath(lake.path(table))
    return name


def register_source(spark: SparkSession, lake: Lake, folder: str, table: str) -> str:
    """Register the delivered table ``<folder>/<table>.parquet`` as it is, under its own name."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    name = lake.table_name(table)
    _drop_external(spark, name)
    spark.sql(f"CREATE TABLE {name} ({_ddl(spark.read.parquet(path))}) USING parquet LOCATION '{path}'")
    return name


def write_batches(
    df: DataFrame, path: str, partition_col: str = BATCH, new_table: bool = False, gathered: bool = False
) -> str:
    """Write ``df`` partitioned by batch, replacing only the batches present in ``df``.

    ``rebalance`` clusters rows by batch so each batch gets few files, while adaptive
    execution splits a batch that is much larger than the others.  ``gathered`` says that this
    isn't needed, since each task has few batches anyway: those of one run date, or of a batch
    table read row by row.  The rows then aren't shuffled.  ``new_table`` says the
    table does not exist yet; the write then skips the per-partition staging and renames of
    a dynamic overwrite, which gives the same result there.
    """
    (
        (df if gathered else df.hint("rebalance", partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if new_table else "dynamic")
        .option("compression", PARQUET_CODEC)
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def clear_batches(spark: SparkSession, path: str, schema: StructType, batches: list[str], partition_col: str = BATCH) -> None:
    """Leave the given batches of the table at ``path`` without rows.

    A dynamic overwrite touches only batches that have rows, so a batch whose new delivery
    is empty is overwritten by itself.
    """
    columns = StructType([f for f in schema if f.name != partition_col])
    for batch in batches:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{partition_col}={batch}")


def replace_whole(df: DataFrame, path: str, partition_col: str | None = None) -> str:
    """Replace the whole table at ``path`` (an empty ``df`` leaves an empty table)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option(
        "compression", PARQUET_CODEC
    )
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").option("compression", PARQUET_CODEC).parquet(path)
    return path


def write_lake_batches(lake: Lake, table: str, df: DataFrame, gathered: bool = False) -> str:
    """Write batches of ``df`` into the lake's ``table`` (see :func:`write_batches`)."""
    write_batches(df, lake.path(table), new_table=lake.is_new(table), gathered=gathered)
    lake.written.add(table)
    return lake.path(table)


def save_batches(spark: SparkSession, lake: Lake, table: str, df: DataFrame, gathered: bool = False) -> DataFrame:
    """Write batches of ``df`` into ``table`` (see :func:`write_batches`), register it, and return
    the registered table."""
    write_lake_batches(lake, table, df, gathered)
    return spark.table(register_table(spark, lake, table, df, (BATCH,)))


def save_whole(spark: SparkSession, lake: Lake, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` with ``df``, register it, and return the registered table."""
    replace_whole(df, lake.path(table))
    lake.written.add(table)
    return spark.table(register_table(spark, lake, table, df))


def save_version(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Replace ``table`` with ``rows``, which may be derived from the table itself.

    They are written beside the version in use, together with ``merged``, the batch dates they
    hold.  Then the catalog is pointed to them in one step: a reader sees the old or the new
    version, and a run that fails leaves the old one.  Earlier versions stay on storage.
    """
    version = f"{lake.path(table)}/{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{version}/{MERGED_BATCHES}")
    rows.write.option("compression", PARQUET_CODEC).parquet(f"{version}/{VERSION_ROWS}")
    lake.written.add(table)
    name, location = lake.table_name(table), f"{version}/{VERSION_ROWS}"
    if table_location(spark, name) and spark.table(name).columns == rows.columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        _drop_external(spark, name)
        spark.sql(f"CREATE TABLE {name} ({_ddl(rows)}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merged_batches(spark: SparkSession, lake: Lake, table: str) -> list[str]:
    """The batch dates that the current version of ``table`` holds, in order; none for a table
    that :func:`save_version` has not written."""
    version, _, rows = (table_location(spark, lake.table_name(table)) or "").rpartition("/")
    if rows != VERSION_ROWS or not holds_table(spark, lake, table):
        return []
    return sorted(r[0] for r in spark.read.schema(f"{BATCH} string").parquet(f"{version}/{MERGED_BATCHES}").collect())


def read_or_empty(
    spark: SparkSession, path: str, schema, partition_cols: tuple[str, ...] = ()
) -> DataFrame:
    """The table at ``path`` read with ``schema``; the folder is created empty if missing.

    Jobs that grow a table run after run (append-only dimensions, stream state) find
    their earlier output through storage alone, so a restart in a new session with an
    empty catalog still sees it.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(schema).parquet(path)


# Keeps outer spaces, doubles embedded quotes, and tells NULL (\N) from empty text ("").
REPORT_CSV = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Save a (small) query result as CSV with a header, replacing earlier results at ``path``.

    Reports are bounded in size, so by default they are written as one file for people
    outside the lake.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**REPORT_CSV).csv(path)
    return path
