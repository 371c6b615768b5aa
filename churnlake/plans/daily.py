"""The lake's daily run: one new batch on top of what earlier runs have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import BATCH, CUSTOMERS, MONEY_TOTAL, TRANSACTIONS
from churnlake.operators.conform import conform
from churnlake.operators.activity import activity_days, activity_intervals, interval_returns, interval_totals, of_customers
from churnlake.operators.customer_view import customer_view, dim_customer, fact_abandonment
from churnlake.operators.master import current_master, merge_master_delta
from churnlake.plans.conforming import typed_table_name
from churnlake.plans.inputs import SourceTables
from churnlake.plans.master_data import CURRENT_MASTER
from churnlake.plans.star import (
    ABANDONMENT_FACT,
    CUSTOMER_DIM,
    CUSTOMER_VIEW,
    MOVEMENT_FACT,
    REACTIVATION_FACT,
    Star,
    build_calendar,
    build_channels,
    build_fact,
    build_types,
)
from churnlake.sources.lake import Lake, clear_batches, fresh_run_root, holds_table, save_batches, save_whole
from churnlake.sources.raw import read_source

INTERVALS = "udv_intervalos_actividad"


def replace_batch(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, run_date: str, gathered: bool = False) -> DataFrame:
    """Replace batch ``run_date`` of ``table`` with ``rows``, also when there are none.  With
    ``gathered`` they are written by the tasks that have them."""
    if not lake.is_new(table) and rows.isEmpty():
        clear_batches(spark, lake.path(table), rows.schema, [run_date])
    return save_batches(spark, lake, table, rows, gathered)


def refresh_master(spark: SparkSession, lake: Lake, deliveries: DataFrame, run_date: str) -> DataFrame:
    """The stored current master with the deliveries of ``run_date`` merged in.

    When the stored master does not end with the delivery before ``run_date``, as in a repeated
    run or one for an earlier date, it is derived from the typed deliveries instead.
    """
    name = lake.table_name(CURRENT_MASTER)
    merged = current_master(deliveries, run_date)
    if not lake.is_new(CURRENT_MASTER) and spark.catalog.tableExists(name):
        stored = spark.table(name)
        before = deliveries.where((F.col(BATCH) < run_date) & F.col("id_cliente").isNotNull())
        last_merged, last_delivered = (df.agg(F.max(BATCH)).first()[0] for df in (stored, before))
        if last_merged == last_delivered:
            merged = merge_master_delta(stored, deliveries.where(F.col(BATCH) == run_date))
    # A table cannot be replaced while it is read.
    staged = fresh_run_root(spark, "master")
    merged.write.parquet(staged)
    return save_whole(spark, lake, CURRENT_MASTER, spark.read.schema(merged.schema).parquet(staged))


def stored_batches(spark: SparkSession, lake: Lake, table: str) -> list[str]:
    """The batch dates of a registered table of the lake in order, from the catalog alone."""
    if not holds_table(spark, lake, table):
        return []
    partitions = spark.sql(f"SHOW PARTITIONS {lake.table_name(table)}").collect()
    return sorted(row[0].split("=", 1)[1] for row in partitions)


def refresh_intervals(spark: SparkSession, lake: Lake, movements: DataFrame, run_date: str) -> DataFrame:
    """Activity intervals of all ids as of ``run_date``: those of the batch before with the
    movements of this one merged in.

    Each batch keeps its own intervals, so a repeated run starts from the same ones.  Where
    they don't continue the movements before ``run_date``, they are built from all of them.
    """
    merged = [batch for batch in stored_batches(spark, lake, INTERVALS) if batch < run_date]
    landed = [batch for batch in stored_batches(spark, lake, typed_table_name(TRANSACTIONS)) if batch < run_date]
    parts = activity_days(movements.where(F.col(BATCH) <= run_date))
    if merged and not any(batch > merged[-1] for batch in landed):
        earlier = spark.table(lake.table_name(INTERVALS)).where(F.col(BATCH) == merged[-1]).drop(BATCH)
        parts = activity_days(movements.where(F.col(BATCH) == run_date)).unionByName(earlier)
    rows = activity_intervals(parts, run_date).withColumn(BATCH, F.lit(run_date))
    # A table cannot be replaced while it is read.
    staged = fresh_run_root(spark, "intervals")
    rows.write.parquet(staged)
    kept = replace_batch(spark, lake, INTERVALS, spark.read.schema(rows.schema).parquet(staged), run_date, gathered=True)
    return kept.where(F.col(BATCH) == run_date)


def store_history(spark: SparkSession, folder: str, before: str, lake: Lake) -> None:
    """Fill a new lake with every batch earlier than ``before``: typed tables, current master,
    activity intervals, small dimensions and movement fact."""
    typed = {}
    for dataset in (TRANSACTIONS, CUSTOMERS):
        raw = read_source(spark, folder, dataset).where(F.col(BATCH) < before)
        typed[dataset] = save_batches(spark, lake, typed_table_name(dataset), conform(raw, dataset))
    save_whole(spark, lake, CURRENT_MASTER, current_master(typed[CUSTOMERS]))
    if batches := stored_batches(spark, lake, typed_table_name(TRANSACTIONS)):
        refresh_intervals(spark, lake, typed[TRANSACTIONS], batches[-1])
    store_movements(spark, SourceTables(spark, folder, before, typed=typed), typed[TRANSACTIONS], lake)


def store_movements(spark: SparkSession, src: SourceTables, moves: DataFrame, lake: Lake) -> tuple[DataFrame, ...]:
    """Add ``moves``, typed movements of the lake, to the calendar, channels, types and movement fact."""
    calendar = build_calendar(spark, lake, moves)
    channels = build_channels(spark, lake, moves, src.channel_categories)
    types = build_types(spark, lake, moves, src.type_categories)
    return calendar, channels, types, build_fact(spark, lake, moves, channels, types, gathered=True)


def refresh_day(spark: SparkSession, folder: str, run_date: str, lake: Lake) -> Star:
    """Carry the batch of ``run_date`` through the lake.

    Only that batch is read, from the deliveries and from the typed movements, and only its
    partitions are written.  The customer view, customer dimension and lifecycle facts come from
    the stored master and the activity intervals, with the batch merged in.
    """
    typed = {}
    for dataset in (TRANSACTIONS, CUSTOMERS):
        raw = read_source(spark, folder, dataset).where(F.col(BATCH) == run_date)
        typed[dataset] = replace_batch(spark, lake, typed_table_name(dataset), conform(raw, dataset), run_date)
    current = refresh_master(spark, lake, typed[CUSTOMERS], run_date)
    src = SourceTables(spark, folder, run_date, typed=typed, current=current)

    intervals = refresh_intervals(spark, lake, typed[TRANSACTIONS], run_date)
    view = customer_view(current, interval_totals(intervals, run_date), run_date)
    view = replace_batch(spark, lake, CUSTOMER_VIEW, view, run_date, gathered=True).where(F.col(BATCH) == run_date)
    customers = save_whole(spark, lake, CUSTOMER_DIM, dim_customer(view))
    abandonment = save_whole(spark, lake, ABANDONMENT_FACT, fact_abandonment(view))
    reactivation = save_whole(spark, lake, REACTIVATION_FACT, interval_returns(of_customers(intervals, current), run_date))

    moves = typed[TRANSACTIONS].where(F.col(BATCH) == run_date)
    calendar, channels, types, fact = store_movements(spark, src, moves, lake)
    if moves.isEmpty():
        clear_batches(spark, lake.path(MOVEMENT_FACT), fact.schema, [run_date])
        spark.catalog.refreshTable(lake.table_name(MOVEMENT_FACT))
    return Star(view, customers, calendar, channels, types, fact, abandonment, reactivation)


def daily_refresh(
    spark: SparkSession, folder: str, run_date: str = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """Refresh the lake with the batch of ``run_date``; per table, its rows and amount.

    Batch tables count the rows of ``run_date`` only.  Without a ``lake``, a new one is first
    filled with the earlier batches.
    """
    if lake is None:
        lake = Lake.for_session(spark)
        store_history(spark, folder, run_date, lake)
    built = refresh_day(spark, folder, run_date, lake)
    of_day = F.col(BATCH) == run_date
    amounts = {
        "clientes_transacciones": (spark.table(lake.table_name(typed_table_name(TRANSACTIONS))).where(of_day), "monto"),
        "maestra_clientes": (spark.table(lake.table_name(typed_table_name(CUSTOMERS))).where(of_day), None),
        "clientes_360": (built.customer_view, "monto_total"),
        "dim_cliente": (built.dim_customer, None),
        "dim_tiempo": (built.calendar, None),
        "dim_canal": (built.channels, None),
        "dim_tipo_transaccion": (built.types, None),
        "fact_transacciones": (built.fact.where(of_day), "monto"),
        "fact_abandono": (built.abandonment, "monto_total_historico"),
        "fact_reactivacion": (built.reactivation, "monto_post_reactivacion"),
    }
    out = None
    for name, (table, amount) in amounts.items():
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        row = table.agg(F.count(F.lit(1)).alias("filas"), total.cast(MONEY_TOTAL).alias("monto"))
        row = row.select(F.lit(name).alias("tabla"), "filas", "monto")
        out = row if out is None else out.unionByName(row)
    return out
