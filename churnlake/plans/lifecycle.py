"""Customer lifecycle queries: the customer-360 view, churn and return facts and the
analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import ABANDONED_DAYS, BATCH, MONEY_TOTAL, NEW
from churnlake.functions import customer_status, day, month_label, month_number
from churnlake.operators import reports
from churnlake.operators.activity import active_days, latest_day_balances, of_customers
from churnlake.operators.activity import activity_gaps as gaps_of
from churnlake.operators.customer_view import C360_COLUMNS, at_risk
from churnlake.operators.master import segment_changes
from churnlake.plans.inputs import SourceTables
from churnlake.plans.star import ABANDONMENT_FACT, CUSTOMER_DIM, CUSTOMER_VIEW, REACTIVATION_FACT
from churnlake.sources.lake import Lake, save_batches, save_whole


def customer_360(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Build ``clientes_360`` for ``as_of``, write it as batch ``as_of`` and register it."""
    lake = lake or Lake.for_session(spark)
    c360 = SourceTables(spark, folder, as_of).c360
    table = save_batches(spark, lake, CUSTOMER_VIEW, c360)
    return table.where(F.col(BATCH) == as_of).select(*C360_COLUMNS)


def dim_customer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Replace ``dim_cliente`` with every current customer's id, name, age and segment."""
    lake = lake or Lake.for_session(spark)
    return save_whole(spark, lake, CUSTOMER_DIM, SourceTables(spark, folder, as_of).dim_customer)


def fact_abandonment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Replace ``fact_abandono`` with the customers idle 60+ days at ``as_of``."""
    lake = lake or Lake.for_session(spark)
    return save_whole(spark, lake, ABANDONMENT_FACT, SourceTables(spark, folder, as_of).fact_abandonment)


def fact_reactivation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Replace ``fact_reactivacion`` with every return after a 60+ day gap up to ``as_of``."""
    lake = lake or Lake.for_session(spark)
    return save_whole(spark, lake, REACTIVATION_FACT, SourceTables(spark, folder, as_of).fact_reactivation)


def activity_gaps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per current customer and active day, with days since the previous one."""
    return gaps_of(SourceTables(spark, folder, as_of).daily_known)


def activity_episodes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs of activity per current customer, split at gaps of 60+ days."""
    return SourceTables(spark, folder, as_of).episodes.select(
        "id_cliente", "episodio", "inicio", "fin", "dias_activos", "movimientos", "monto_total"
    )


def at_risk_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers idle 30 to 59 days, most idle first: the early-warning list."""
    return at_risk(SourceTables(spark, folder, as_of).c360)


def status_by_segment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per segment and lifecycle status, with the share of the segment."""
    return reports.status_by_segment(SourceTables(spark, folder, as_of).c360)


def abandonment_by_city(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Churn rate per city (exact text)."""
    return reports.abandonment_rate_by(SourceTables(spark, folder, as_of).c360, F.col("ciudad"), "ciudad")


def abandonment_by_age_band(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Churn rate and mean age per ten-year age band."""
    c360 = SourceTables(spark, folder, as_of).c360
    return reports.abandonment_rate_by(c360, reports.age_band(F.col("edad")), "banda_edad", with_mean_age=True)


def reactivation_by_segment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Returns per segment: count, customers, mean gap and mean amount after returning."""
    src = SourceTables(spark, folder, as_of)
    return reports.reactivation_by_segment(src.fact_reactivation, src.dim_customer)


def gap_length_distribution(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Histogram of days away before returning, in 30-day bins."""
    return reports.gap_histogram(SourceTables(spark, folder, as_of).fact_reactivation)


def latest_balance(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Balance range of each current customer on its last active day."""
    src = SourceTables(spark, folder, as_of)
    return of_customers(latest_day_balances(src.used), src.customers)


def status_transition_matrix(
    spark: SparkSession, folder: str, desde: str = "2024-11-15", hasta: str = DEFAULT_AS_OF
) -> DataFrame:
    """Customers per (status at ``desde``, status at ``hasta``); new customers are ``nuevo``.

    Status depends only on the last used movement, so both dates come from one pass:
    one aggregation of movements per id with a conditional ``max`` for each date.
    """
    src = SourceTables(spark, folder, hasta)
    moves = src.used
    last_before = F.max(
        F.when((F.col(BATCH) <= desde) & (F.col("fecha_transaccion") <= day(desde)), F.col("fecha_transaccion"))
    )
    last = moves.groupBy("id_cliente").agg(
        last_before.alias("ultima_desde"), F.max("fecha_transaccion").alias("ultima_hasta")
    )
    customers = src.customers.select("id_cliente", "primera_entrega").join(last, "id_cliente", "left")
    before = F.when(
        F.col("primera_entrega") <= desde, customer_status(F.datediff(day(desde), F.col("ultima_desde")))
    ).otherwise(NEW)
    return customers.groupBy(
        before.alias("estado_antes"),
        customer_status(F.datediff(day(hasta), F.col("ultima_hasta"))).alias("estado_despues"),
    ).agg(F.count(F.lit(1)).alias("clientes"))


def channel_mix_by_status(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Movements, amount and customers per (lifecycle status, channel).

    Movements are summed per (id, channel) before meeting the customer statuses.
    """
    src = SourceTables(spark, folder, as_of)
    per_channel = src.used.groupBy("id_cliente", "canal").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("amt")
    )
    statuses = src.c360.select("id_cliente", "estado_cliente")
    joined = per_channel.join(statuses, "id_cliente")
    return joined.groupBy("estado_cliente", "canal").agg(
        F.sum("n").cast("long").alias("movimientos"),
        F.sum("amt").cast(MONEY_TOTAL).alias("monto_total"),
        F.count(F.lit(1)).alias("clientes"),
    )


def monthly_returns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month from the first used movement to ``as_of``: returns after 60+ idle days and
    customers who reached 60 idle days that month (zero months included)."""
    src = SourceTables(spark, folder, as_of)
    ref = day(as_of)
    days = active_days(src.daily_known)
    crossing = F.date_add(F.col("fecha"), ABANDONED_DAYS)
    new_abandoned = (
        days.where((crossing <= ref) & (F.col("siguiente").isNull() | (F.col("siguiente") > crossing)))
        .groupBy(month_label(crossing).alias("mes"))
        .agg(F.count(F.lit(1)).alias("nuevos_abandonos"))
    )
    returns = src.fact_reactivation.groupBy(month_label("fecha_reactivacion").alias("mes")).agg(
        F.count(F.lit(1)).alias("reactivaciones")
    )
    months = (
        src.daily_known.agg(F.min("fecha").alias("lo"))
        .where(F.col("lo").isNotNull())
        .select(
            F.explode(F.sequence(F.trunc("lo", "month"), F.trunc(ref, "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
        )
        .select(month_label("m").alias("mes"))
    )
    return months.join(returns, "mes", "left").join(new_abandoned, "mes", "left").select(
        "mes",
        F.coalesce("reactivaciones", F.lit(0)).cast("long").alias("reactivaciones"),
        F.coalesce("nuevos_abandonos", F.lit(0)).cast("long").alias("nuevos_abandonos"),
    )


def cohort_retention(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, first_cohort: str = "2023-01-01"
) -> DataFrame:
    """Sign-up cohorts by month and the share active in each later month up to ``as_of``."""
    src = SourceTables(spark, folder, as_of)
    ref = day(as_of)
    members = src.customers.where(
        F.col("fecha_alta_cliente").between(day(first_cohort), ref)
    ).select("id_cliente", month_number("fecha_alta_cliente").alias("cohorte_n"))
    sizes = members.groupBy("cohorte_n").agg(F.count(F.lit(1)).alias("clientes_cohorte"))
    grid = sizes.select(
        "cohorte_n",
        "clientes_cohorte",
        F.explode(F.sequence(F.lit(0), month_number(ref) - F.col("cohorte_n"))).alias("mes_offset"),
    )
    active_months = src.daily_known.select("id_cliente", month_number("fecha").alias("mes_n")).distinct()
    activity = (
        active_months.join(members, "id_cliente")
        .select("cohorte_n", (F.col("mes_n") - F.col("cohorte_n")).alias("mes_offset"))
        .where(F.col("mes_offset") >= 0)
        .groupBy("cohorte_n", "mes_offset")
        .agg(F.count(F.lit(1)).alias("activos"))
    )
    out = grid.join(activity, ["cohorte_n", "mes_offset"], "left")
    cohort_label = F.format_string(
        "%04d-%02d", (F.col("cohorte_n") / 12).cast("int"), (F.col("cohorte_n") % 12 + 1).cast("int")
    )
    return out.select(
        cohort_label.alias("cohorte"),
        F.col("mes_offset").cast("int").alias("mes_offset"),
        "clientes_cohorte",
        F.coalesce("activos", F.lit(0)).cast("long").alias("activos"),
        (F.coalesce("activos", F.lit(0)) / F.col("clientes_cohorte")).alias("tasa"),
    )


__all__ = [
    "abandonment_by_age_band",
    "abandonment_by_tenure_band",
    "abandonment_by_city",
    "activity_episodes",
    "activity_gaps",
    "at_risk_customers",
    "channel_mix_by_status",
    "cohort_retention",
    "customer_360",
    "dim_customer",
    "fact_abandonment",
    "fact_reactivation",
    "gap_length_distribution",
    "latest_balance",
    "monthly_returns",
    "reactivation_by_segment",
    "segment_migration",
    "status_by_segment",
    "status_transition_matrix",
]


def abandonment_by_tenure_band(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Churn rate per whole year of tenure (``antiguedad_dias`` div 365; NULL its own band)."""
    c360 = SourceTables(spark, folder, as_of).c360
    band = F.floor(F.col("antiguedad_dias") / F.lit(365)).cast("int")
    return reports.abandonment_rate_by(c360, band, "antiguedad_anios")


def segment_migration(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose segment changed between consecutive master versions, per
    (previous segment, new segment), with how many of them are abandoned at ``as_of``.

    Versions come from the master deliveries up to ``as_of``; a customer counts once per
    pair however often it made that move.
    """
    src = SourceTables(spark, folder, as_of)
    moves = segment_changes(src.typed_customers.where(F.col(BATCH) <= as_of))
    status = src.c360.select("id_cliente", "estado_cliente")
    return reports.segment_migration(moves, status)


def channel_shift_before_abandonment(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, window_days: int = 90
) -> DataFrame:
    """For customers abandoned at ``as_of``, per channel: movements in their last
    ``window_days`` days of activity, movements before that, the fraction that fell in the
    final window, and how many of those customers used the channel.

    Channels whose fraction is high were used relatively more just before customers left.
    Movements are summed per (customer, channel, day) before meeting the abandoned
    customers, so a busy account adds at most one row per channel and day.
    """
    src = SourceTables(spark, folder, as_of)
    per_day = src.used.groupBy("id_cliente", "canal", "fecha_transaccion").agg(F.count(F.lit(1)).alias("n"))
    last = src.fact_abandonment.select("id_cliente", "ultima_transaccion")
    joined = per_day.join(last, "id_cliente")
    final = F.col("fecha_transaccion") > F.date_sub("ultima_transaccion", window_days)
    per_channel = joined.groupBy("canal").agg(
        F.sum(F.when(final, F.col("n")).otherwise(0)).cast("long").alias("movimientos_finales"),
        F.sum(F.when(~final, F.col("n")).otherwise(0)).cast("long").alias("movimientos_previos"),
        F.count_distinct("id_cliente").alias("clientes"),
    )
    total = F.col("movimientos_finales") + F.col("movimientos_previos")
    return per_channel.select(
        "canal",
        "movimientos_finales",
        "movimientos_previos",
        (F.col("movimientos_finales") / total).alias("fraccion_final"),
        "clientes",
    )
