"""Activity trends over all movements: monthly and daily activity, per-customer months,
the month x channel x type cube and approximate distinct counts for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import MONEY_TOTAL
from churnlake.functions import day, month_label
from churnlake.operators import reports
from churnlake.plans.inputs import SourceTables

# Buckets (log2) of the HyperLogLog distinct-count sketch: 2^14 buckets give about 0.8%
# standard error, so a 5% bound is over six standard errors away, and the sketch counts
# exactly while a group holds few distinct ids.
HLL_LG_K = 14
# Quantiles reported, by output column.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct(column: str) -> F.Column:
    """Estimated distinct non-NULL values of ``column`` from a mergeable HyperLogLog sketch.

    The sketch leaves out empty text, so it gets hashes of the values.

    Sketches merge across tasks (and could be stored per day and unioned into months), so
    no group's values are ever gathered in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_K))


def monthly_activity_trend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month: distinct active ids (known or not), movements and amount."""
    return reports.monthly_activity(SourceTables(spark, folder, as_of).used)


def customer_monthly_activity(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per id and month: movements, amount (NULL if every amount is NULL), active days."""
    used = SourceTables(spark, folder, as_of).used
    per_day = used.groupBy("id_cliente", "fecha_transaccion").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("amt")
    )
    return per_day.groupBy("id_cliente", month_label("fecha_transaccion").alias("mes")).agg(
        F.sum("n").cast("long").alias("movimientos"),
        F.sum("amt").cast(MONEY_TOTAL).alias("monto_total"),
        F.count(F.lit(1)).alias("dias_activos"),
    )


def channel_type_cube(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Movements and amount by month, channel and type with every subtotal.

    ``nivel`` is Spark's grouping id: 4 when the month is rolled up, plus 2 for the
    channel, plus 1 for the type, so a NULL channel value is told apart from a subtotal.
    """
    moves = SourceTables(spark, folder, as_of).movements.where(
        F.col("fecha_transaccion").isNotNull() & (F.col("fecha_transaccion") <= day(as_of))
    )
    # Summed first, so that the cube multiplies sums and not movements.
    sums = moves.groupBy(month_label("fecha_transaccion").alias("mes"), "canal", "tipo_transaccion").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("amount")
    )
    return sums.cube("mes", "canal", "tipo_transaccion").agg(
        F.grouping_id().cast("int").alias("nivel"),
        F.sum("n").alias("movimientos"),
        F.sum("amount").cast(MONEY_TOTAL).alias("monto_total"),
    ).select("mes", "canal", "tipo_transaccion", "nivel", "movimientos", "monto_total")


def approx_monthly_active_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month: approximate distinct active customers (HyperLogLog) and exact movements."""
    used = SourceTables(spark, folder, as_of).used
    return used.groupBy(month_label("fecha_transaccion").alias("mes")).agg(
        approx_distinct("id_cliente").alias("clientes_aprox"),
        F.count(F.lit(1)).alias("movimientos"),
    )


def approx_daily_active_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per day: approximate distinct customers moving money and exact movements."""
    used = SourceTables(spark, folder, as_of).used
    return used.groupBy(F.col("fecha_transaccion").alias("fecha")).agg(
        approx_distinct("id_cliente").alias("clientes_aprox"),
        F.count(F.lit(1)).alias("movimientos"),
    )


def approx_amount_quantiles_by_segment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per segment: movement count and the median, p90 and p99 of amounts.

    A quantile is the amount at the rank nearest to q*n.  Movements are first counted per
    (customer, amount) and then per (segment, amount), so that only distinct amounts are
    sorted, however many movements an account or a segment has.
    """
    src = SourceTables(spark, folder, as_of)
    per_customer = src.used.where(F.col("monto").isNotNull()).groupBy("id_cliente", "monto").agg(F.count(F.lit(1)).alias("n"))
    amounts = (
        per_customer.join(src.customers.select("id_cliente", "segmento_cliente"), "id_cliente")
        .groupBy("segmento_cliente", "monto")
        .agg(F.sum("n").alias("n"))
    )
    segment = Window.partitionBy("segmento_cliente")
    ranked = amounts.select(
        "segmento_cliente",
        "monto",
        F.sum("n").over(segment.orderBy("monto")).alias("last_rank"),
        F.sum("n").over(segment).alias("total"),
    )

    def quantile(q: float) -> F.Column:
        nearest = F.greatest(F.lit(1), F.round(F.col("total") * F.lit(q)))
        return F.min(F.when(F.col("last_rank") >= nearest, F.col("monto")))

    return ranked.groupBy("segmento_cliente").agg(
        F.max("total").alias("n"), *[quantile(q).alias(name) for name, q in QUANTILES.items()]
    )
