"""Customer activity over typed movements: totals, active days, gaps, episodes, returns.

Movements are always aggregated before they meet the customer table: per customer, or
per customer and day.  Partial aggregation therefore absorbs a hot account (one id can
hold a large share of all rows), and windows run over active *days*, which are bounded
by the calendar, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.tables import ABANDONED_DAYS, BATCH, MONEY_TOTAL
from churnlake.functions import day


def used_movements(typed: DataFrame, as_of: str) -> DataFrame:
    """Movements that count for the lifecycle as of ``as_of``.

    Batches up to ``as_of``; id and date present; date not after ``as_of``.  Repeated rows
    all count and a NULL amount still counts as activity.
    """
    return typed.where(
        (F.col(BATCH) <= as_of)
        & F.col("id_cliente").isNotNull()
        & F.col("fecha_transaccion").isNotNull()
        & (F.col("fecha_transaccion") <= day(as_of))
    )


def of_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose ``id_cliente`` is a current customer (exact text)."""
    return rows.join(customers.select("id_cliente"), "id_cliente", "left_semi")


def customer_activity(used: DataFrame) -> DataFrame:
    """Per id: movement count, amount (NULLs skipped), first and last movement day."""
    return used.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto_total"),
        F.min("fecha_transaccion").alias("primera_transaccion"),
        F.max("fecha_transaccion").alias("ultima_transaccion"),
    )


def daily_activity(used: DataFrame) -> DataFrame:
    """Per id and active day: movements (repeats counted) and amount (NULL if all NULL)."""
    return used.groupBy("id_cliente", F.col("fecha_transaccion").alias("fecha")).agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto"),
    )


def _by_customer_day() -> Window:
    return Window.partitionBy("id_cliente").orderBy("fecha")


def active_days(daily: DataFrame) -> DataFrame:
    """Active days with the previous and next active day of the same customer."""
    w = _by_customer_day()
    return daily.select(
        "*",
        F.datediff("fecha", F.lag("fecha").over(w)).alias("dias_desde_anterior"),
        F.lead("fecha").over(w).alias("siguiente"),
    )


def activity_gaps(daily: DataFrame) -> DataFrame:
    """One row per customer and active day with days since the previous active day."""
    w = _by_customer_day()
    return daily.select(
        "id_cliente",
        "fecha",
        "movimientos",
        F.datediff("fecha", F.lag("fecha").over(w)).cast("int").alias("dias_desde_anterior"),
    )


def activity_episodes(gaps: DataFrame, abandoned: int = ABANDONED_DAYS) -> DataFrame:
    """Runs of activity; a gap of ``abandoned`` or more days starts a new run.

    ``gaps`` is daily activity (``fecha``, ``movimientos``, ``monto``) with
    ``dias_desde_anterior`` added, as :func:`episodes_of` builds it.  ``dias_abandono`` is
    the gap that opened the episode (NULL for the first).
    """
    w = _by_customer_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when(
        F.col("dias_desde_anterior").isNull() | (F.col("dias_desde_anterior") >= abandoned), 1
    ).otherwise(0)
    numbered = gaps.select("*", F.sum(starts).over(w).cast("int").alias("episodio"))
    return numbered.groupBy("id_cliente", "episodio").agg(
        F.min("fecha").alias("inicio"),
        F.max("fecha").alias("fin"),
        F.count(F.lit(1)).alias("dias_activos"),
        F.sum("movimientos").cast("long").alias("movimientos"),
        F.coalesce(F.sum("monto"), F.lit(0)).cast(MONEY_TOTAL).alias("monto_total"),
        F.min_by("dias_desde_anterior", "fecha").cast("int").alias("dias_abandono"),
    )


def episodes_of(daily: DataFrame, abandoned: int = ABANDONED_DAYS) -> DataFrame:
    """Episodes straight from daily activity (see :func:`activity_episodes`)."""
    w = _by_customer_day()
    gaps = daily.select(
        "*", F.datediff("fecha", F.lag("fecha").over(w)).cast("int").alias("dias_desde_anterior")
    )
    return activity_episodes(gaps, abandoned)


def reactivations(episodes: DataFrame) -> DataFrame:
    """One row per return: every episode after a customer's first.

    Post-return activity runs from the return day up to, not including, the next return.
    """
    return episodes.where(F.col("episodio") > 1).select(
        "id_cliente",
        F.col("dias_abandono").cast("int").alias("dias_abandono"),
        F.col("inicio").alias("fecha_reactivacion"),
        F.col("movimientos").alias("transacciones_post_reactivacion"),
        F.col("monto_total").alias("monto_post_reactivacion"),
    )


def activity_intervals(parts: DataFrame, as_of: str, abandoned: int = ABANDONED_DAYS) -> DataFrame:
    """Summaries of activity that can be merged: ``id_cliente, inicio, fin, movimientos, monto``.

    ``parts`` has the same columns: intervals of earlier runs and single days of new movements.
    Intervals less than ``abandoned`` days apart become one, so a late movement may join two
    episodes.  Days after ``as_of`` don't count yet; each stays by itself until its day comes.
    """
    counts = F.col("inicio") <= day(as_of)
    order = Window.partitionBy("id_cliente").orderBy("inicio", "fin")
    reach = F.max("fin").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.datediff("inicio", reach) >= F.when(counts, abandoned).otherwise(1)
    starts = parts.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = starts.withColumn("interval", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id_cliente", "interval").agg(
        F.min("inicio").alias("inicio"),
        F.max("fin").alias("fin"),
        F.sum("movimientos").alias("movimientos"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto"),
    ).drop("interval")


def activity_days(typed: DataFrame) -> DataFrame:
    """Movements with an id and a date as single-day intervals (see :func:`activity_intervals`)."""
    days = daily_activity(typed.where("id_cliente IS NOT NULL AND fecha_transaccion IS NOT NULL"))
    amount = F.coalesce("monto", F.lit(0)).cast(MONEY_TOTAL).alias("monto")
    return days.select("id_cliente", F.col("fecha").alias("inicio"), F.col("fecha").alias("fin"), "movimientos", amount)


def interval_totals(intervals: DataFrame, as_of: str) -> DataFrame:
    """:func:`customer_activity` from intervals."""
    return intervals.where(F.col("inicio") <= day(as_of)).groupBy("id_cliente").agg(
        F.sum("movimientos").alias("total_transacciones"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto_total"),
        F.min("inicio").alias("primera_transaccion"),
        F.max("fin").alias("ultima_transaccion"),
    )


def interval_returns(intervals: DataFrame, as_of: str) -> DataFrame:
    """:func:`reactivations` from intervals: every one after a customer's first."""
    before = F.lag("fin").over(Window.partitionBy("id_cliente").orderBy("inicio"))
    counted = intervals.where(F.col("inicio") <= day(as_of))
    return counted.withColumn("dias_abandono", F.datediff("inicio", before)).where("dias_abandono IS NOT NULL").select(
        "id_cliente",
        "dias_abandono",
        F.col("inicio").alias("fecha_reactivacion"),
        F.col("movimientos").alias("transacciones_post_reactivacion"),
        F.col("monto").alias("monto_post_reactivacion"),
    )


def latest_day_balances(used: DataFrame) -> DataFrame:
    """Per id: last active day, movements that day and the day's balance range."""
    per_day = used.groupBy("id_cliente", "fecha_transaccion").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("saldo_cuenta").alias("lo"),
        F.max("saldo_cuenta").alias("hi"),
    )
    last = per_day.groupBy("id_cliente").agg(F.max(F.struct("fecha_transaccion", "n", "lo", "hi")).alias("d"))
    return last.select(
        "id_cliente",
        F.col("d.fecha_transaccion").alias("ultima_transaccion"),
        F.col("d.n").alias("movimientos_ultimo_dia"),
        F.col("d.lo").alias("saldo_min"),
        F.col("d.hi").alias("saldo_max"),
    )
