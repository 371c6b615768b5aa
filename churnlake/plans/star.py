"""The star schema job and its tables: customer view, dimensions and facts for a run date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import BATCH, TRANSACTIONS
from churnlake.operators import reports, star
from churnlake.operators.customer_view import dim_customer as dim_customer_of
from churnlake.operators.customer_view import fact_abandonment as fact_abandonment_of
from churnlake.plans.inputs import SourceTables
from churnlake.plans.conforming import raw_to_typed
from churnlake.sources.lake import (
    Lake,
    append_rows,
    read_or_empty,
    register_table,
    save_batches,
    save_whole,
)

# Star tables carry the dimensional layer's prefix; the customer view is typed-layer data.
CALENDAR = "ddv_dim_tiempo"
CHANNELS = "ddv_dim_canal"
TYPES = "ddv_dim_tipo_transaccion"
CUSTOMER_DIM = "ddv_dim_cliente"
MOVEMENT_FACT = "ddv_fact_transacciones"
ABANDONMENT_FACT = "ddv_fact_abandono"
REACTIVATION_FACT = "ddv_fact_reactivacion"
CUSTOMER_VIEW = "udv_clientes_360"


CALENDAR_SCHEMA = "fecha_id int, fecha date, anio int, mes int, dia int, nombre_mes string"
CHANNEL_SCHEMA = "canal_id int, canal string, categoria string"
TYPE_SCHEMA = "tipo_id int, tipo_transaccion string, categoria string"


def _grow_dimension(spark: SparkSession, lake: Lake, table: str, schema: str, new_rows) -> DataFrame:
    """Append ``new_rows(existing)`` to an append-only dimension and register it."""
    existing = read_or_empty(spark, lake.path(table), schema)
    rows = new_rows(existing)
    append_rows(rows, lake.path(table))
    register_table(spark, lake, table, rows)
    return spark.table(lake.table_name(table))


def build_calendar(spark: SparkSession, lake: Lake, movements: DataFrame) -> DataFrame:
    """Add the days not yet in ``dim_tiempo`` (the calendar never changes existing rows)."""
    return _grow_dimension(spark, lake, CALENDAR, CALENDAR_SCHEMA, lambda existing: star.dim_time(movements, existing))


def build_channels(spark: SparkSession, lake: Lake, movements: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add unseen channels to ``dim_canal`` with stable keys."""
    return _grow_dimension(
        spark,
        lake,
        CHANNELS,
        CHANNEL_SCHEMA,
        lambda existing: star.code_dimension(movements, "canal", "canal_id", lookup, existing),
    )


def build_types(spark: SparkSession, lake: Lake, movements: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add unseen transaction types to ``dim_tipo_transaccion`` with stable keys."""
    return _grow_dimension(
        spark,
        lake,
        TYPES,
        TYPE_SCHEMA,
        lambda existing: star.code_dimension(movements, "tipo_transaccion", "tipo_id", lookup, existing),
    )


def build_fact(
    spark: SparkSession, lake: Lake, movements: DataFrame, channels: DataFrame, types: DataFrame, gathered: bool = False
) -> DataFrame:
    """Write the movement fact for the batches in ``movements`` (others untouched), which may be
    ``gathered`` by batch already."""
    return save_batches(spark, lake, MOVEMENT_FACT, star.fact_transactions(movements, channels, types), gathered)


@dataclass
class Star:
    """The registered tables of one star build."""

    customer_view: DataFrame
    dim_customer: DataFrame
    calendar: DataFrame
    channels: DataFrame
    types: DataFrame
    fact: DataFrame
    abandonment: DataFrame
    reactivation: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            CUSTOMER_VIEW: self.customer_view,
            CUSTOMER_DIM: self.dim_customer,
            CALENDAR: self.calendar,
            CHANNELS: self.channels,
            TYPES: self.types,
            MOVEMENT_FACT: self.fact,
            ABANDONMENT_FACT: self.abandonment,
            REACTIVATION_FACT: self.reactivation,
        }


def build_star(spark: SparkSession, src: SourceTables, lake: Lake, movements: DataFrame | None = None) -> Star:
    """Customer-360 view and the seven star tables for ``src.as_of``, written and registered.

    The customer view is written once and the customer dimension and abandonment fact are
    read from it; the small dimensions are materialised before the fact so its joins see
    their real size.  Typed movements and master rows feed six outputs.  Where ``src`` has them
    stored, each output reads the columns it needs.  Others are persisted (memory, then local
    disk) for the build instead of being typed again for each; lost blocks are recomputed.
    """
    as_of = src.as_of
    moves = movements if movements is not None else src.movements
    stored = movements is None and TRANSACTIONS in src.typed
    shared = () if stored else (moves, src.typed_customers)
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        c360 = save_batches(spark, lake, CUSTOMER_VIEW, src.c360, gathered=True).where(F.col(BATCH) == as_of)
        dim = save_whole(spark, lake, CUSTOMER_DIM, dim_customer_of(c360))
        abandonment = save_whole(spark, lake, ABANDONMENT_FACT, fact_abandonment_of(c360))
        reactivation = save_whole(spark, lake, REACTIVATION_FACT, src.fact_reactivation)
        calendar = build_calendar(spark, lake, moves)
        channels = build_channels(spark, lake, moves, src.channel_categories)
        types = build_types(spark, lake, moves, src.type_categories)
        fact = build_fact(spark, lake, moves, channels, types, gathered=stored)
    finally:
        for df in shared:
            df.unpersist()
    return Star(c360, dim, calendar, channels, types, fact, abandonment, reactivation)


def stored_star(spark: SparkSession, lake: Lake, as_of: str) -> Star:
    """The star that an earlier run built for ``as_of`` in ``lake``; nothing is computed."""
    names = (CUSTOMER_VIEW, CUSTOMER_DIM, CALENDAR, CHANNELS, TYPES, MOVEMENT_FACT, ABANDONMENT_FACT, REACTIVATION_FACT)
    view, *others = (spark.table(lake.table_name(name)) for name in names)
    return Star(view.where(F.col(BATCH) == as_of), *others)


def typed_to_star(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Build and register the customer view and the seven star tables for ``as_of``.

    Returns one row per table with its registered name and row count.
    """
    lake = lake or Lake.for_session(spark)
    built = build_star(spark, SourceTables(spark, folder, as_of), lake)
    parts = [
        t.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(lake.table_name(name)).alias("tabla"), "filas")
        for name, t in built.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_time(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Calendar dimension covering every movement date (append-only)."""
    lake = lake or Lake.for_session(spark)
    return build_calendar(spark, lake, SourceTables(spark, folder, as_of).movements)


def dim_channel(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Channel dimension with stable keys and lookup categories (append-only)."""
    lake = lake or Lake.for_session(spark)
    src = SourceTables(spark, folder, as_of)
    return build_channels(spark, lake, src.movements, src.channel_categories)


def dim_transaction_type(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """Transaction-type dimension with stable keys and lookup categories (append-only)."""
    lake = lake or Lake.for_session(spark)
    src = SourceTables(spark, folder, as_of)
    return build_types(spark, lake, src.movements, src.type_categories)


def fact_transactions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Movement fact keyed to the calendar, channel and type dimensions, by batch."""
    lake = lake or Lake.for_session(spark)
    src = SourceTables(spark, folder, as_of)
    channels = build_channels(spark, lake, src.movements, src.channel_categories)
    types = build_types(spark, lake, src.movements, src.type_categories)
    return build_fact(spark, lake, src.movements, channels, types)


def star_view(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None, stored: bool = False
) -> DataFrame:
    """Denormalised movement view for BI over the star built for ``as_of``; with ``stored``
    the star that ``lake`` already holds is read."""
    lake = lake or Lake.for_session(spark)
    s = stored_star(spark, lake, as_of) if stored else build_star(spark, SourceTables(spark, folder, as_of), lake)
    return star.star_view(s.fact, s.dim_customer, s.calendar, s.channels, s.types)


def executive_dashboard(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five headline metrics for batch ``as_of``.

    The movement fact holds one row per typed movement with the typed amount, so the
    batch's rows and amount are taken from the typed movements of that batch directly,
    without building dimension keys the metrics do not use.
    """
    src = SourceTables(spark, folder, as_of)
    return reports.executive_dashboard(src.dim_customer, src.movements, src.fact_abandonment, src.fact_reactivation, as_of)


def batch_slice(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    run_date: str = DEFAULT_AS_OF,
    lake: Lake | None = None,
    stored: bool = False,
) -> DataFrame:
    """``id_cliente``, ``fecha_id`` and ``monto`` of one batch of the movement fact.

    The fact is partitioned by batch, so the filter prunes to one partition folder.  With
    ``stored`` the fact that ``lake`` already holds is read and nothing is written.
    """
    lake = lake or Lake.for_session(spark)
    fact = stored_star(spark, lake, as_of).fact if stored else fact_transactions(spark, folder, as_of, lake)
    return reports.batch_slice(fact, run_date)


def batch_reconciliation(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """Per batch up to ``as_of``: raw, typed and fact rows and amounts, and whether they agree.

    The typed and fact layers are written by their jobs and read back, so the check
    compares what is stored, not a recomputation.
    """
    lake = lake or Lake.for_session(spark)
    src = SourceTables(spark, folder, as_of)
    raw = src.raw_movements.where(F.col(BATCH) <= as_of)
    typed, _ = raw_to_typed(spark, raw, TRANSACTIONS, lake)
    typed = typed.where(F.col(BATCH) <= as_of)
    channels = build_channels(spark, lake, typed, src.channel_categories)
    types = build_types(spark, lake, typed, src.type_categories)
    fact = build_fact(spark, lake, typed, channels, types, gathered=True).where(F.col(BATCH) <= as_of)
    raw_n = raw.groupBy(BATCH).agg(F.count(F.lit(1)).alias("filas_raw"))
    typed_n = typed.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("filas_tipadas"),
        F.sum("monto").alias("monto_tipado"),
        F.count_if(F.col("monto").isNull()).alias("sin_monto"),
    )
    fact_n = fact.groupBy(BATCH).agg(F.count(F.lit(1)).alias("filas_fact"), F.sum("monto").alias("monto_fact"))
    joined = raw_n.join(typed_n, BATCH, "full").join(fact_n, BATCH, "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("filas_raw", "filas_tipadas", "filas_fact")]
    out = joined.select(
        BATCH,
        *counts,
        F.col("monto_tipado").cast("decimal(28,2)").alias("monto_tipado"),
        F.col("monto_fact").cast("decimal(28,2)").alias("monto_fact"),
        F.coalesce(F.col("sin_monto"), F.lit(0)).cast("long").alias("sin_monto"),
    )
    agree = (
        (F.col("filas_raw") == F.col("filas_tipadas"))
        & (F.col("filas_tipadas") == F.col("filas_fact"))
        & F.col("monto_tipado").eqNullSafe(F.col("monto_fact"))
    )
    return out.select("*", agree.alias("cuadra"))

