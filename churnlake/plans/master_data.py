"""Customer-master queries: current master, versioned history, conflicts, text cleanup
and validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import BATCH, CUSTOMERS, TRANSACTIONS
from churnlake.operators import master, quality
from churnlake.operators.conform import conform_customers, conform_transactions
from churnlake.sources.lake import Lake, merged_batches, save_batches, save_version
from churnlake.sources.raw import read_source

CURRENT_MASTER = "udv_maestra_clientes_actual"
HISTORY = "udv_historial_clientes"
QUARANTINE = "cuarentena_maestra_clientes"


def _merge_deliveries(
    spark: SparkSession,
    lake: Lake,
    table: str,
    deliveries: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    in_any_order: bool,
) -> DataFrame:
    """Bring ``table`` up to date with typed ``deliveries``, reading only those it lacks.

    It is built from all of them where there is no table yet, where it holds a delivery that is
    not among them, and, unless they may be merged ``in_any_order``, where one came late.
    """
    batches = deliveries.select(BATCH).where(F.col(BATCH).isNotNull()).distinct()
    delivered = {r[0] for r in batches.collect()}
    merged = merged_batches(spark, lake, table)
    new = sorted(delivered.difference(merged))
    if merged and delivered.issuperset(merged) and (in_any_order or not new or new[0] > merged[-1]):
        if not new:
            return spark.table(lake.table_name(table))
        rows = merge(spark.table(lake.table_name(table)), deliveries.where(F.col(BATCH).isin(new)))
    else:
        rows = build(deliveries)
    return save_version(spark, lake, table, rows, batches)


def customer_master_upsert(
    spark: SparkSession, folder: str, run_date: str = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """One current row per customer from the master deliveries up to ``run_date``.

    In a ``lake`` that holds the current master, only deliveries it lacks are read and merged,
    late ones too.  A delivery counts as merged by its date; for one that was corrected in
    place, start from a new lake.
    """
    lake = lake or Lake.for_session(spark)
    typed = conform_customers(read_source(spark, folder, CUSTOMERS)).where(F.col(BATCH) <= run_date)
    return _merge_deliveries(spark, lake, CURRENT_MASTER, typed, master.current_master, master.merge_master_delta, True)


def customer_history(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Versioned customer history over all deliveries (one row per stable period).

    In a ``lake`` that holds the history, new deliveries close the open versions whose values
    they change and open new ones.  A delivery older than the last one rebuilds the history.
    """
    lake = lake or Lake.for_session(spark)
    typed = conform_customers(read_source(spark, folder, CUSTOMERS))
    return _merge_deliveries(spark, lake, HISTORY, typed, master.customer_versions, master.apply_history_delta, False)


def movements_with_past_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Every movement with the segment and city that its customer had on that day, so that
    reports on the past stay the same when customers change."""
    versions = master.customer_versions(conform_customers(read_source(spark, folder, CUSTOMERS)))
    moves = conform_transactions(read_source(spark, folder, TRANSACTIONS))
    found = master.with_values_of_the_day(moves, versions, ("segmento_cliente", "ciudad"))
    kept = ("id_cliente", "fecha_transaccion", "tipo_transaccion", "canal", "monto")
    return found.select(*kept, "segmento_cliente", "ciudad", "valido_desde", BATCH)


def master_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once in the same batch with differing values."""
    return master.master_conflicts(read_source(spark, folder, CUSTOMERS))


def normalize_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with white space collapsed and empty text as NULL in the text columns."""
    return master.normalize_text(read_source(spark, folder, CUSTOMERS))


def validate_customers(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Every raw master row with the reasons it is suspect; flagged rows are also written
    to a quarantine table partitioned by batch."""
    lake = lake or Lake.for_session(spark)
    flagged = quality.flag_customers(read_source(spark, folder, CUSTOMERS))
    save_batches(spark, lake, QUARANTINE, quality.quarantined(flagged))
    return flagged
