"""Customer-360 view and the customer-grain tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.tables import ABANDONED_DAYS, BATCH, INACTIVE_DAYS, MONEY_TOTAL
from churnlake.functions import age_years, customer_status, day, months_inclusive
from churnlake.operators.activity import customer_activity
from churnlake.operators.master import WINNER_ORDER

C360_COLUMNS = (
    "id_cliente",
    "nombre_completo",
    "fecha_nacimiento",
    "genero",
    "ciudad",
    "segmento_cliente",
    "fecha_alta_cliente",
    "edad",
    "antiguedad_dias",
    "total_transacciones",
    "monto_total",
    "primera_transaccion",
    "ultima_transaccion",
    "dias_sin_transaccion",
    "frecuencia_mensual",
    "estado_cliente",
    BATCH,
)


def customer_360(
    customers: DataFrame,
    used: DataFrame,
    as_of: str,
    inactive: int = INACTIVE_DAYS,
    abandoned: int = ABANDONED_DAYS,
) -> DataFrame:
    """One row per current customer with master data and lifecycle metrics as of ``as_of``.

    ``customers`` is the current master (one row per id); ``used`` the movements that
    count (see ``used_movements``).  Movements are aggregated per id first, then joined,
    so every customer appears once whether or not it ever moved money.
    """
    return customer_view(customers, customer_activity(used), as_of, inactive, abandoned)


def customer_view(
    customers: DataFrame,
    activity: DataFrame,
    as_of: str,
    inactive: int = INACTIVE_DAYS,
    abandoned: int = ABANDONED_DAYS,
) -> DataFrame:
    """:func:`customer_360` from activity totals per id."""
    joined = customers.join(activity, "id_cliente", "left")
    return lifecycle_metrics(joined, day(as_of), F.lit(as_of), inactive, abandoned)


def customer_snapshots(
    typed_customers: DataFrame, movements: DataFrame, first: str, last: str
) -> DataFrame:
    """:func:`customer_360` of every month end from ``first`` to ``last``, in one pass.

    A movement or delivery enters at the first month end on or after its date and batch.  Running
    totals per customer then hold until the month of the next one, and only the result has a row
    for every month.
    """

    def month_end(known: Column) -> Column:
        return F.greatest(F.last_day(known), F.last_day(day(first)))

    movement_known = F.greatest(F.to_date(BATCH), F.col("fecha_transaccion"))
    moved = movements.where("id_cliente IS NOT NULL AND fecha_transaccion IS NOT NULL").select(
        "id_cliente", month_end(movement_known).alias("day"), "fecha_transaccion", "monto", F.lit(1).alias("one")
    )
    delivered = typed_customers.where("id_cliente IS NOT NULL").select(
        "id_cliente", month_end(F.to_date(BATCH)).alias("day"), F.struct(BATCH, *WINNER_ORDER).alias("master")
    )
    changes = (
        moved.unionByName(delivered, allowMissingColumns=True)
        .where(F.col("day") <= F.last_day(day(last)))
        .groupBy("id_cliente", "day")
        .agg(
            F.max("master").alias("master"),
            F.count("one").alias("n"),
            F.sum("monto").alias("amount"),
            F.min("fecha_transaccion").alias("oldest"),
            F.max("fecha_transaccion").alias("newest"),
        )
    )
    by_day = Window.partitionBy("id_cliente").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "id_cliente",
        "day",
        F.lead("day").over(by_day).alias("next"),
        F.last("master", ignorenulls=True).over(so_far).alias("master"),
        F.sum("n").over(so_far).alias("total_transacciones"),
        F.sum("amount").over(so_far).alias("monto_total"),
        F.min("oldest").over(so_far).alias("primera_transaccion"),
        F.max("newest").over(so_far).alias("ultima_transaccion"),
    ).where("master IS NOT NULL")
    last_month = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.trunc(day(last), "month"))
    months = F.sequence(F.trunc("day", "month"), last_month, F.expr("INTERVAL 1 MONTH"))
    known = totals.withColumn("day", F.explode(F.transform(months, F.last_day))).where(F.col("day").between(day(first), day(last)))
    flat = known.select("*", *[F.col(f"master.{c}").alias(c) for c in WINNER_ORDER])
    return lifecycle_metrics(flat, F.col("day"), F.date_format("day", "yyyy-MM-dd"))


def lifecycle_metrics(
    joined: DataFrame, ref: Column, batch: Column, inactive: int = INACTIVE_DAYS, abandoned: int = ABANDONED_DAYS
) -> DataFrame:
    """Customer-360 columns from master values and activity totals, as of the date ``ref``."""
    idle = F.datediff(ref, F.col("ultima_transaccion"))
    count = F.coalesce(F.col("total_transacciones"), F.lit(0)).cast("long")
    return joined.select(
        "id_cliente",
        "nombre_completo",
        "fecha_nacimiento",
        "genero",
        "ciudad",
        "segmento_cliente",
        "fecha_alta_cliente",
        age_years("fecha_nacimiento", ref).alias("edad"),
        F.datediff(ref, F.col("fecha_alta_cliente")).cast("int").alias("antiguedad_dias"),
        count.alias("total_transacciones"),
        F.coalesce(F.col("monto_total"), F.lit(0)).cast(MONEY_TOTAL).alias("monto_total"),
        "primera_transaccion",
        "ultima_transaccion",
        idle.cast("int").alias("dias_sin_transaccion"),
        F.coalesce(
            count / months_inclusive(F.col("primera_transaccion"), ref).cast("double"), F.lit(0.0)
        ).alias("frecuencia_mensual"),
        customer_status(idle, inactive, abandoned).alias("estado_cliente"),
        batch.alias(BATCH),
    )


def dim_customer(c360: DataFrame) -> DataFrame:
    """Customer dimension: id, name, age and segment of every current customer."""
    return c360.select("id_cliente", "nombre_completo", "edad", "segmento_cliente")


def fact_abandonment(c360: DataFrame, abandoned: int = ABANDONED_DAYS) -> DataFrame:
    """Customers idle ``abandoned`` or more days, with their lifetime activity."""
    return c360.where(F.col("dias_sin_transaccion") >= abandoned).select(
        "id_cliente",
        "dias_sin_transaccion",
        "ultima_transaccion",
        F.col("total_transacciones").alias("transacciones_historicas"),
        F.col("monto_total").alias("monto_total_historico"),
    )


def at_risk(c360: DataFrame, inactive: int = INACTIVE_DAYS, abandoned: int = ABANDONED_DAYS) -> DataFrame:
    """Customers idle ``inactive`` to ``abandoned - 1`` days, most idle first."""
    return (
        c360.where(F.col("dias_sin_transaccion").between(inactive, abandoned - 1))
        .select(
            "id_cliente",
            "nombre_completo",
            "segmento_cliente",
            "dias_sin_transaccion",
            "total_transacciones",
            "monto_total",
            (F.lit(abandoned) - F.col("dias_sin_transaccion")).cast("int").alias("dias_para_abandono"),
        )
        .orderBy(F.col("dias_sin_transaccion").desc(), F.col("id_cliente").asc())
    )
