"""Reports over the star tables and the customer-360 view.

Every ordering carries a tie-break, so top-k lists are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.tables import (
    ABANDONED,
    ABANDONED_DAYS,
    BATCH,
    MONEY_TOTAL,
    SPANISH_MONTH_ABBREVIATIONS,
)
from churnlake.functions import month_label

DASHBOARD_VALUE = "decimal(29,2)"


def _mean(c: str) -> F.Column:
    """Mean as double(sum) / count, exact for decimal and integer inputs."""
    return (F.sum(c).cast("double") / F.count(c)).alias(c)


def preview_customers(dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the smallest ids, all dimension columns."""
    return dim.orderBy("id_cliente").limit(n)


def segment_distribution(dim: DataFrame) -> DataFrame:
    """Customers per segment (exact text, NULL its own row), largest first."""
    return (
        dim.groupBy("segmento_cliente")
        .agg(F.count(F.lit(1)).alias("total_clientes"))
        .orderBy(F.col("total_clientes").desc(), F.col("segmento_cliente").asc_nulls_last())
    )


def top_abandoned(fact: DataFrame, dim: DataFrame, min_days: int = ABANDONED_DAYS, k: int = 20) -> DataFrame:
    """The ``k`` longest-idle customers among those idle ``min_days`` or more."""
    return (
        fact.where(F.col("dias_sin_transaccion") >= min_days)
        .join(dim, "id_cliente")
        .select(
            "id_cliente",
            "nombre_completo",
            "segmento_cliente",
            "dias_sin_transaccion",
            "ultima_transaccion",
            "transacciones_historicas",
            "monto_total_historico",
        )
        .orderBy(F.col("dias_sin_transaccion").desc(), F.col("id_cliente").asc())
        .limit(k)
    )


def abandonment_by_segment(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per segment: abandoned customers, mean idle days, mean lifetime amount, oldest last day."""
    joined = fact.join(dim.select("id_cliente", "segmento_cliente"), "id_cliente")
    return (
        joined.groupBy("segmento_cliente")
        .agg(
            F.count_distinct("id_cliente").alias("clientes_abandonados"),
            (F.sum("dias_sin_transaccion").cast("double") / F.count("dias_sin_transaccion")).alias(
                "promedio_dias_abandono"
            ),
            (F.sum("monto_total_historico").cast("double") / F.count("monto_total_historico")).alias(
                "promedio_monto_historico"
            ),
            F.min("ultima_transaccion").alias("abandono_mas_antiguo"),
        )
        .orderBy(F.col("clientes_abandonados").desc(), F.col("segmento_cliente").asc_nulls_last())
    )


def top_reactivations(fact: DataFrame, dim: DataFrame, min_tx: int = 2, k: int = 20) -> DataFrame:
    """The ``k`` latest returns followed by at least ``min_tx`` movements."""
    return (
        fact.where(F.col("transacciones_post_reactivacion") >= min_tx)
        .join(dim, "id_cliente")
        .select(
            "id_cliente",
            "nombre_completo",
            "segmento_cliente",
            "dias_abandono",
            "fecha_reactivacion",
            "transacciones_post_reactivacion",
            "monto_post_reactivacion",
        )
        .orderBy(F.col("fecha_reactivacion").desc(), F.col("id_cliente").asc())
        .limit(k)
    )


def reactivation_by_segment(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per segment: returns, returning customers, mean gap and mean amount after returning."""
    joined = fact.join(dim.select("id_cliente", "segmento_cliente"), "id_cliente")
    return (
        joined.groupBy("segmento_cliente")
        .agg(
            F.count(F.lit(1)).alias("reactivaciones"),
            F.count_distinct("id_cliente").alias("clientes_reactivados"),
            (F.sum("dias_abandono").cast("double") / F.count("dias_abandono")).alias("promedio_dias_abandono"),
            (F.sum("monto_post_reactivacion").cast("double") / F.count("monto_post_reactivacion")).alias(
                "promedio_monto_post"
            ),
        )
        .orderBy(F.col("reactivaciones").desc(), F.col("segmento_cliente").asc_nulls_last())
    )


AMOUNT_LABEL = "Monto Total Transaccionado (Dic 2024)"


def dashboard_amount_label(run_date: str) -> str:
    """Label of the batch-amount metric, e.g. ``Monto Total Transaccionado (Dic 2024)``."""
    year, month = int(run_date[:4]), int(run_date[5:7])
    return f"Monto Total Transaccionado ({SPANISH_MONTH_ABBREVIATIONS[month - 1]} {year})"


def executive_dashboard(
    dim: DataFrame,
    fact_tx: DataFrame,
    fact_abandono: DataFrame,
    fact_reactivacion: DataFrame,
    run_date: str,
    min_days: int = ABANDONED_DAYS,
    distinct_active: bool = False,
    dated_label: bool = False,
) -> DataFrame:
    """Five (metrica, valor) rows for one batch.

    ``Clientes Activos`` counts the batch's fact rows (movements), as the established
    report does; ``distinct_active=True`` counts distinct customers instead.  The label of
    the amount is the established one, too; ``dated_label=True`` names the batch's month.
    """
    batch = fact_tx.where(F.col(BATCH) == run_date)
    active = F.count_distinct("id_cliente") if distinct_active else F.count(F.lit(1))

    amount_label = dashboard_amount_label(run_date) if dated_label else AMOUNT_LABEL

    def metrics(df: DataFrame, *rows: tuple[int, str, F.Column]) -> DataFrame:
        """The given (position, label, value) rows from one aggregate of ``df``."""
        values = [
            F.struct(F.lit(i).alias("i"), F.lit(label).alias("metrica"), value.cast(DASHBOARD_VALUE).alias("valor"))
            for i, label, value in rows
        ]
        return df.agg(F.array(*values).alias("rows")).select(F.inline("rows"))

    away = fact_abandono.where(F.col("dias_sin_transaccion") >= min_days)
    return (
        metrics(dim, (1, "Total Clientes", F.count(F.lit(1))))
        .union(metrics(batch, (2, "Clientes Activos", active), (5, amount_label, F.round(F.sum("monto"), 2))))
        .union(metrics(away, (3, f"Clientes Abandonados ({min_days}+ dias)", F.count_distinct("id_cliente"))))
        .union(metrics(fact_reactivacion, (4, "Clientes Reactivados", F.count_distinct("id_cliente"))))
        .orderBy("i")
        .select("metrica", "valor")
    )


def batch_slice(fact_tx: DataFrame, run_date: str, columns: tuple[str, ...] = ("id_cliente", "fecha_id", "monto")) -> DataFrame:
    """Chosen columns of one batch; on a partitioned table this reads one partition."""
    return fact_tx.where(F.col(BATCH) == run_date).select(*columns)


def lifecycle_summary(fact_abandono: DataFrame, fact_reactivacion: DataFrame, by_segment: DataFrame) -> DataFrame:
    """One row: how many left, how many came back, how long they were away, what they did after.

    The three parts are one-row aggregates stacked and folded with ``max``, which
    ignores the NULLs each part leaves in the others' columns.
    """
    left = fact_abandono.agg(
        F.count(F.lit(1)).alias("abandonados"),
        (F.sum("dias_sin_transaccion").cast("double") / F.count("dias_sin_transaccion")).alias(
            "promedio_dias_sin_transaccion"
        ),
    )
    back = fact_reactivacion.agg(
        F.count(F.lit(1)).alias("reactivaciones"),
        F.count_distinct("id_cliente").alias("clientes_reactivados"),
        (F.sum("dias_abandono").cast("double") / F.count("dias_abandono")).alias("promedio_dias_abandono"),
        (F.sum("transacciones_post_reactivacion").cast("double") / F.count("transacciones_post_reactivacion")).alias(
            "promedio_transacciones_post"
        ),
        (F.sum("monto_post_reactivacion").cast("double") / F.count("monto_post_reactivacion")).alias(
            "promedio_monto_post"
        ),
    )
    worst = by_segment.limit(1).select(F.col("segmento_cliente").alias("segmento_mas_abandono"))
    stacked = left.unionByName(back, allowMissingColumns=True).unionByName(worst, allowMissingColumns=True)
    cols = [
        "abandonados",
        "promedio_dias_sin_transaccion",
        "reactivaciones",
        "clientes_reactivados",
        "promedio_dias_abandono",
        "promedio_transacciones_post",
        "promedio_monto_post",
        "segmento_mas_abandono",
    ]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def status_by_segment(c360: DataFrame) -> DataFrame:
    """Customers per (segment, status) and their share of the segment."""
    counts = c360.groupBy("segmento_cliente", "estado_cliente").agg(F.count(F.lit(1)).alias("clientes"))
    per_segment = Window.partitionBy("segmento_cliente")
    return counts.select(
        "segmento_cliente",
        "estado_cliente",
        "clientes",
        (F.col("clientes") / F.sum("clientes").over(per_segment)).alias("share"),
    )


def abandonment_rate_by(c360: DataFrame, key: F.Column, name: str, with_mean_age: bool = False) -> DataFrame:
    """Customers, abandoned customers and their share per value of ``key``."""
    aggs = [
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(F.col("estado_cliente") == ABANDONED).alias("abandonados"),
    ]
    if with_mean_age:
        aggs.append(F.avg(F.col("edad").cast("double")).alias("edad_media"))
    out = c360.groupBy(key.alias(name)).agg(*aggs)
    cols = [name, "clientes", "abandonados", (F.col("abandonados") / F.col("clientes")).alias("tasa_abandono")]
    if with_mean_age:
        cols.append("edad_media")
    return out.select(*cols)


def age_band(age: F.Column, width: int = 10) -> F.Column:
    """Lower bound of the ``width``-year band (floor division, so -1 falls in -10)."""
    return (F.floor(age / F.lit(width)) * width).cast("int")


def gap_histogram(fact_reactivacion: DataFrame, bin_days: int = 30) -> DataFrame:
    """Returns binned by days away (``bin_days`` wide): returns, customers, mean movements after."""
    return (
        fact_reactivacion.groupBy(
            (F.floor(F.col("dias_abandono") / F.lit(bin_days)) * bin_days).cast("int").alias("desde_dias")
        )
        .agg(
            F.count(F.lit(1)).alias("reactivaciones"),
            F.count_distinct("id_cliente").alias("clientes"),
            (F.sum("transacciones_post_reactivacion").cast("double") / F.count(F.lit(1))).alias("promedio_post"),
        )
    )


def monthly_activity(used_any: DataFrame) -> DataFrame:
    """Per month: distinct active ids, movements and amount."""
    return used_any.groupBy(month_label("fecha_transaccion").alias("mes")).agg(
        F.count_distinct("id_cliente").alias("clientes_activos"),
        F.count(F.lit(1)).alias("movimientos"),
        F.sum("monto").cast(MONEY_TOTAL).alias("monto_total"),
    )


def segment_migration(changes: DataFrame, status: DataFrame) -> DataFrame:
    """Per (previous, new) segment: customers who moved, and how many are abandoned now."""
    movers = changes.select("id_cliente", "segmento_anterior", "segmento_nuevo").distinct()
    joined = movers.join(status, "id_cliente", "left")
    return joined.groupBy("segmento_anterior", "segmento_nuevo").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(F.col("estado_cliente") == ABANDONED).alias("abandonados"),
        (F.count_if(F.col("estado_cliente") == ABANDONED) / F.count(F.lit(1))).alias("tasa_abandono"),
    )
