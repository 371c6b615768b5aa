"""Star schema: calendar, channel and transaction-type dimensions, the movement fact and
the denormalised BI view.

The three small dimensions are append-only: a rerun adds new members and never changes
existing keys, so facts written earlier stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.tables import BATCH, OTHER_CATEGORY, SPANISH_MONTHS
from churnlake.functions import yyyymmdd
from churnlake.operators.heavy_keys import heavy_keys, join_heavy_apart


def dim_time(movements: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for every day from the earliest to the latest movement date.

    With ``existing``, only days not yet present are returned (to be appended), and the
    span also covers the existing days so the calendar stays gap-free.
    """
    span = movements.where(F.col("fecha_transaccion").isNotNull()).select(
        F.col("fecha_transaccion").alias("d")
    )
    if existing is not None:
        span = span.unionByName(existing.select(F.col("fecha").alias("d")))
    bounds = span.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("fecha")
    )
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    rows = days.select(
        yyyymmdd("fecha").alias("fecha_id"),
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        F.element_at(months, F.month("fecha")).alias("nombre_mes"),
    )
    if existing is not None:
        rows = rows.join(existing.select("fecha_id"), "fecha_id", "left_anti")
    return rows


def code_dimension(
    values: DataFrame,
    value_col: str,
    key_col: str,
    lookup: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """New members of a code dimension (channel or transaction type).

    Keys are 1, 2, ... in code-point order of the value on a first build; a NULL value
    gets key 0.  With ``existing`` only unseen values are returned, keyed after the
    current maximum.  ``categoria`` comes from ``lookup`` by exact value, else ``otro``.
    The ranking window holds only the distinct new codes of one column.
    """
    distinct = values.select(value_col).distinct()
    start = F.lit(0)
    if existing is not None:
        distinct = distinct.join(
            existing.select(value_col), distinct[value_col].eqNullSafe(existing[value_col]), "left_anti"
        )
        start = F.lit(existing.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0])
    order = Window.orderBy(F.col(value_col).asc())
    ranked = distinct.where(F.col(value_col).isNotNull()).select(
        value_col, (start + F.row_number().over(order)).cast("int").alias(key_col)
    )
    null_member = distinct.where(F.col(value_col).isNull()).select(value_col, F.lit(0).alias(key_col))
    ranked = ranked.unionByName(null_member)
    categories = lookup.select(F.col(lookup.columns[0]).alias(value_col), F.col("categoria"))
    return ranked.join(categories, value_col, "left").select(
        key_col, value_col, F.coalesce("categoria", F.lit(OTHER_CATEGORY)).alias("categoria")
    )


def fact_transactions(typed: DataFrame, channels: DataFrame, types: DataFrame) -> DataFrame:
    """One row per typed movement keyed to the calendar, channel and type dimensions.

    Nothing is dropped: NULL ids, unknown customers, bad dates and repeats all stay.
    ``fecha_id`` is computed from the date (no join); NULL codes take key 0.
    """
    ch = channels.select("canal", "canal_id").where(F.col("canal").isNotNull())
    ty = types.select("tipo_transaccion", "tipo_id").where(F.col("tipo_transaccion").isNotNull())
    joined = typed.join(ch, "canal", "left").join(
        ty, "tipo_transaccion", "left"
    )
    return joined.select(
        "id_cliente",
        yyyymmdd("fecha_transaccion").alias("fecha_id"),
        F.coalesce("canal_id", F.lit(0)).cast("int").alias("canal_id"),
        F.coalesce("tipo_id", F.lit(0)).cast("int").alias("tipo_id"),
        "monto",
        F.col("saldo_cuenta").alias("saldo"),
        BATCH,
    )


def star_view(
    fact: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    channels: DataFrame,
    types: DataFrame,
) -> DataFrame:
    """Each fact row with customer, calendar, channel and type attributes (left joins).

    The movements of heavy accounts, and those without an id, are joined apart, so that no task
    gets all rows of one account.
    """
    cust = customers.select("id_cliente", "nombre_completo", "segmento_cliente")
    cal = calendar.select("fecha_id", "fecha", "anio", "mes", "nombre_mes")
    ch = channels.select("canal_id", "canal", F.col("categoria").alias("categoria_canal"))
    ty = types.select("tipo_id", "tipo_transaccion", F.col("categoria").alias("categoria_tipo"))
    joined = (
        join_heavy_apart(fact, cust, "id_cliente", heavy_keys(fact, "id_cliente"))
        .join(cal, "fecha_id", "left")
        .join(ch, "canal_id", "left")
        .join(ty, "tipo_id", "left")
    )
    return joined.select(
        "id_cliente",
        "nombre_completo",
        "segmento_cliente",
        "fecha",
        "anio",
        "mes",
        "nombre_mes",
        "canal",
        "categoria_canal",
        "tipo_transaccion",
        "categoria_tipo",
        "monto",
        "saldo",
        BATCH,
    )
