"""Raw batches to the typed layer: the typing job and the queries that report on it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from churnlake.tables import BATCH, CUSTOMERS, LEGACY_TRANSACTIONS, MONEY_TOTAL, TRANSACTIONS
from churnlake.operators.conform import conform, select_batch
from churnlake.sources.lake import Lake, clear_batches, register_source, register_table, write_lake_batches
from churnlake.sources.raw import read_source, read_table

TYPED_PREFIX = "udv_"
# The layout that each raw table is typed to.
TYPED_LAYOUTS = {TRANSACTIONS: TRANSACTIONS, LEGACY_TRANSACTIONS: TRANSACTIONS, CUSTOMERS: CUSTOMERS}


def typed_table_name(dataset: str) -> str:
    return f"{TYPED_PREFIX}{dataset}"


def raw_to_typed(
    spark: SparkSession,
    raw: DataFrame,
    dataset: str,
    lake: Lake,
    run_date: str | None = None,
    table: str | None = None,
    gathered: bool = False,
) -> tuple[DataFrame, dict]:
    """Type one batch (``run_date``) or every batch present (``None``) and write it.

    Only the written batches are replaced.  Row counts before and after batch selection
    and after typing are gathered with ``observe`` during the write itself, so the job
    makes a single pass over the selected rows.  ``gathered`` says that ``raw`` is itself stored
    by batch (see ``write_batches``).  Returns the registered typed table and
    the counts.
    """
    table = table or typed_table_name(dataset)
    total = raw.count()
    selected = select_batch(raw, run_date)
    if total == 0 or selected.isEmpty():
        # Nothing to type: Spark may skip the scan entirely, so no metrics would arrive.
        typed = conform(selected, dataset)
        if run_date is not None and not lake.is_new(table):
            clear_batches(spark, lake.path(table), typed.schema, [run_date])
        write_lake_batches(lake, table, typed)
        name = register_table(spark, lake, table, typed, (BATCH,))
        return spark.table(name), {"filas_tabla": total, "filas_lote": 0, "filas_tipadas": 0}
    obs_in, obs_out = Observation("selected"), Observation("typed")
    typed = conform(selected.observe(obs_in, F.count(F.lit(1)).alias("rows")), dataset)
    typed = typed.observe(obs_out, F.count(F.lit(1)).alias("rows"))
    write_lake_batches(lake, table, typed, gathered)
    name = register_table(spark, lake, table, typed, (BATCH,))
    counts = {
        "filas_tabla": total,
        "filas_lote": obs_in.get.get("rows", 0),
        "filas_tipadas": obs_out.get.get("rows", 0),
    }
    return spark.table(name), counts


def type_run_date(spark: SparkSession, table: str, run_date: str, lake: Lake) -> DataFrame:
    """Type the batch ``run_date`` of a raw table in the lake's catalog, and report on it.

    One row: ``tabla, filas_tabla, filas_lote, filas_tipadas, sin_fecha, monto``.  The batch
    column may be called ``fecha_rutina`` or ``fecha``; a table with neither is one batch.  A
    table without typed layout is a ``ValueError``.
    """
    name = table.strip().lower()
    if name not in TYPED_LAYOUTS:
        raise ValueError(f"table {table!r} has no typed layout; expected one of {sorted(TYPED_LAYOUTS)}")
    raw = read_table(spark, lake.database, name)
    typed, counts = raw_to_typed(spark, raw, TYPED_LAYOUTS[name], lake, run_date, typed_table_name(name))
    dates = [f.name for f in typed.schema if f.dataType == DateType()]
    amount = F.coalesce(F.sum("monto"), F.lit(0)) if "monto" in typed.columns else F.lit(None)
    return typed.where(F.col(BATCH) == run_date).agg(
        F.lit(name).alias("tabla"),
        *(F.lit(count).cast("long").alias(stage) for stage, count in counts.items()),
        F.count_if(reduce(or_, (F.col(c).isNull() for c in dates))).alias("sin_fecha"),
        amount.cast(MONEY_TOTAL).alias("monto"),
    )


def raw_tables_to_typed(
    spark: SparkSession,
    folder: str,
    run_date: str = "2023-07-01",
    tables: tuple[str, ...] = (TRANSACTIONS, LEGACY_TRANSACTIONS, CUSTOMERS),
    lake: Lake | None = None,
) -> DataFrame:
    """Type one run date of each of ``tables``; see :func:`type_run_date`.  The tables in
    ``folder`` are registered in the lake's catalog first."""
    lake = lake or Lake.for_session(spark)
    for table in tables:
        register_source(spark, lake, folder, table.strip().lower())
    return reduce(DataFrame.unionByName, [type_run_date(spark, table, run_date, lake) for table in tables])


def raw_to_typed_transactions(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Type every movement batch into the typed movement table (one partition per batch)."""
    lake = lake or Lake.for_session(spark)
    table, _ = raw_to_typed(spark, read_source(spark, folder, TRANSACTIONS), TRANSACTIONS, lake)
    return table


def raw_to_typed_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Type every master delivery batch into the typed master table."""
    lake = lake or Lake.for_session(spark)
    table, _ = raw_to_typed(spark, read_source(spark, folder, CUSTOMERS), CUSTOMERS, lake)
    return table


def conform_legacy_batches(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Type the legacy movement load, whose batch column is still ``fecha``.

    The batch column is renamed ``fecha_rutina``, columns outside the movement layout
    (such as ``origen``) are dropped, and the result goes to its own typed table so it
    never replaces current batches of the same dates.
    """
    lake = lake or Lake.for_session(spark)
    raw = read_source(spark, folder, LEGACY_TRANSACTIONS)
    table, _ = raw_to_typed(spark, raw, TRANSACTIONS, lake, table=typed_table_name(LEGACY_TRANSACTIONS))
    return table


def batch_stage_counts(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Type every movement batch, and report per batch the rows of the whole raw table, of the
    batch, and of what was written, with those that lack a date or an amount.

    The last three are counted in the written table, so rows lost on the way show as a
    difference to ``filas_lote``.
    """
    raw = read_source(spark, folder, TRANSACTIONS)
    written, counts = raw_to_typed(spark, raw, TRANSACTIONS, lake or Lake.for_session(spark))
    delivered = raw.groupBy(BATCH).agg(F.count(F.lit(1)).alias("filas_lote"))
    typed = written.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("filas_tipadas"),
        F.count_if(F.col("fecha_transaccion").isNull()).alias("sin_fecha"),
        F.count_if(F.col("monto").isNull()).alias("sin_monto"),
    )
    stages = ["filas_lote", "filas_tipadas", "sin_fecha", "sin_monto"]
    both = delivered.unionByName(typed, allowMissingColumns=True).groupBy(BATCH).agg(
        F.lit(counts["filas_tabla"]).cast("long").alias("filas_tabla"),
        *(F.coalesce(F.sum(stage), F.lit(0)).cast("long").alias(stage) for stage in stages),
    )
    # A lake may hold batches that were not delivered this time.
    return both.where("filas_lote > 0")
