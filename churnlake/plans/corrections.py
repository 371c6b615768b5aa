"""Corrected files for past batches, carried through a lake that is already built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.operators.activity import activity_days, activity_intervals
from churnlake.operators.conform import conform
from churnlake.operators.customer_view import dim_customer, fact_abandonment
from churnlake.operators.master import current_master
from churnlake.plans.conforming import raw_to_typed, typed_table_name
from churnlake.plans.daily import INTERVALS, store_movements, stored_batches
from churnlake.plans.ingest import raw_table_name
from churnlake.plans.inputs import SourceTables
from churnlake.plans.master_data import CURRENT_MASTER
from churnlake.plans.star import ABANDONMENT_FACT, CUSTOMER_DIM, CUSTOMER_VIEW, MOVEMENT_FACT, REACTIVATION_FACT, build_star
from churnlake.sources.lake import Lake, clear_batches, holds_table, save_batches, save_whole, staged
from churnlake.sources.landing import emptied_batches, latest_upload_per_batch, parse_landing_bodies
from churnlake.sources.raw import read_source
from churnlake.tables import BATCH, CUSTOMERS, LANDING_FILES, TRANSACTIONS

ID = "id_cliente"


def store_deliveries(spark: SparkSession, folder: str, as_of: str, lake: Lake) -> None:
    """Fill a new lake with the delivered tables: raw, typed, customer view and star."""
    typed = {}
    for dataset in (TRANSACTIONS, CUSTOMERS):
        raw = save_batches(spark, lake, raw_table_name(dataset), read_source(spark, folder, dataset))
        typed[dataset], _ = raw_to_typed(spark, raw, dataset, lake, gathered=True)
    build_star(spark, SourceTables(spark, folder, as_of, typed=typed), lake)


def replace_days(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, emptied: list[str]) -> DataFrame:
    """Replace the batches in ``rows``, and leave those in ``emptied`` without rows."""
    clear_batches(spark, lake.path(table), rows.schema, emptied)
    return save_batches(spark, lake, table, rows)


def correct_batches(
    spark: SparkSession, lake: Lake, files: DataFrame, dataset: str, as_of: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Let the latest of ``files`` per day replace that day's raw and typed batch.

    Returns the ids of all customers in the old or the new rows, the days, and those of them
    that are empty now.
    """
    latest = latest_upload_per_batch(files, dataset).where(F.col(BATCH) <= as_of)
    days = sorted(r[0] for r in latest.select(BATCH).distinct().collect())
    raw = parse_landing_bodies(latest, dataset, closed_only=True)
    emptied = emptied_batches(latest, raw)
    rows = conform(raw, dataset)
    stored = spark.table(lake.table_name(typed_table_name(dataset))).where(F.col(BATCH).isin(days))
    touched = staged(stored.select(ID).union(rows.select(ID)).where(f"{ID} IS NOT NULL").distinct(), "touched")
    replace_days(spark, lake, raw_table_name(dataset), raw, emptied)
    replace_days(spark, lake, typed_table_name(dataset), rows, emptied)
    return touched, days, emptied


def renewed(stored: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """``stored`` with the rows of the ``touched`` customers taken from ``fresh``."""
    kept = stored.join(touched, ID, "left_anti").select(stored.columns)
    return staged(kept.unionByName(fresh.join(touched, ID, "left_semi")), "renewed")


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose row differs between two customer views, or is in one only."""
    old, new = (view.select(ID, F.struct(*view.columns).alias(side)) for view, side in ((before, "old"), (after, "new")))
    both = old.join(new, ID, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    shown = {"estado": "estado_cliente", "transacciones": "total_transacciones", "monto": "monto_total"}
    sides = {"antes": "old", "despues": "new"}
    return both.select(ID, *(F.col(f"{side}.{column}").alias(f"{name}_{when}") for name, column in shown.items() for when, side in sides.items()))


def apply_corrections(spark: SparkSession, folder: str, files: DataFrame, as_of: str, lake: Lake) -> DataFrame:
    """Carry ``files`` through a filled ``lake``, and return the customers whose figures changed.

    Only the corrected batches are written in the raw tables, the typed tables and the movement
    fact.  Tables with a row per customer are derived anew for the customers that occur in an old
    or new row of those batches; all others keep their rows.
    """
    moved, days, emptied = correct_batches(spark, lake, files, TRANSACTIONS, as_of)
    described, _, _ = correct_batches(spark, lake, files, CUSTOMERS, as_of)
    touched = staged(moved.union(described).distinct(), "touched")
    typed = {name: spark.table(lake.table_name(typed_table_name(name))) for name in (TRANSACTIONS, CUSTOMERS)}
    src = SourceTables(spark, folder, as_of, typed=typed)

    before = spark.table(lake.table_name(CUSTOMER_VIEW)).where(F.col(BATCH) == as_of)
    view = renewed(before, src.c360, touched)
    changes = staged(changed_customers(before, view), "changes")
    reactivation = renewed(spark.table(lake.table_name(REACTIVATION_FACT)), src.fact_reactivation, touched)
    save_batches(spark, lake, CUSTOMER_VIEW, view, gathered=True)
    save_whole(spark, lake, CUSTOMER_DIM, dim_customer(view))
    save_whole(spark, lake, ABANDONMENT_FACT, fact_abandonment(view))
    save_whole(spark, lake, REACTIVATION_FACT, reactivation)

    *_, fact = store_movements(spark, src, typed[TRANSACTIONS].where(F.col(BATCH).isin(days)), lake)
    clear_batches(spark, lake.path(MOVEMENT_FACT), fact.schema, emptied)
    spark.catalog.refreshTable(lake.table_name(MOVEMENT_FACT))

    # What daily runs continue from, where there have been any.
    if holds_table(spark, lake, CURRENT_MASTER):
        stored = spark.table(lake.table_name(CURRENT_MASTER))
        save_whole(spark, lake, CURRENT_MASTER, renewed(stored, current_master(src.typed_customers, as_of), touched))
    if as_of in stored_batches(spark, lake, INTERVALS):
        stored = spark.table(lake.table_name(INTERVALS)).where(F.col(BATCH) == as_of)
        fresh = activity_intervals(activity_days(src.movements), as_of).withColumn(BATCH, F.lit(as_of))
        save_batches(spark, lake, INTERVALS, renewed(stored, fresh, touched), gathered=True)
    return changes


def restate_corrected_batches(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Let uploaded files replace the batches of their days, and list every customer whose
    figures at ``as_of`` changed, with status, movements and amount before and after.

    A given ``lake`` must hold the star of ``as_of``, its last run date.  Without one, a new lake is first filled
    with the delivered tables.  The same files again change nothing.
    """
    if lake is None:
        lake = Lake.for_session(spark)
        store_deliveries(spark, folder, as_of, lake)
    return apply_corrections(spark, folder, read_source(spark, folder, LANDING_FILES), as_of, lake)
