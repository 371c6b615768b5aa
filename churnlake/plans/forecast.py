"""How likely customers are to leave, learnt from those who were watched earlier.

On past days it was just as open who would leave within the next 60 days, and by now it is
known.  Each such day gives a row per customer who hadn't left then: what was known about the
customer on that day, and what happened.  A logistic regression over these rows then judges the
customers of today.  Only batches up to the day of the forecast are read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions import day
from churnlake.plans.inputs import SourceTables
from churnlake.tables import ABANDONED_DAYS, BATCH

# The latest day whose outcome is known at the end of the delivered batches.
LAST_KNOWN_START = "2024-10-16"
# Past days to learn from, this far apart; the last one is ABANDONED_DAYS before the forecast.
WATCHED_DAYS, DAYS_BETWEEN = 6, 30
# Activity is counted over these many last days.
RECENT = (30, 90, 180)
FEATURES = ["idle", "idle_log", *(f"days_{n}" for n in RECENT), "usual_gap", "overdue"]


def known_activity(movements: DataFrame, days: list[date]) -> DataFrame:
    """What is known on each of ``days`` of every id with movements until then:
    ``id_cliente, dia, dias_sin_transaccion`` and the ``FEATURES``."""
    dated = movements.where("id_cliente IS NOT NULL AND fecha_transaccion IS NOT NULL")
    active = dated.groupBy("id_cliente", "fecha_transaccion").agg(F.to_date(F.min(BATCH)).alias("delivered"))
    seen = active.select("*", F.explode(F.array(*map(F.lit, days))).alias("dia")).where(
        (F.col("fecha_transaccion") <= F.col("dia")) & (F.col("delivered") <= F.col("dia"))
    )
    age = F.datediff("dia", "fecha_transaccion")
    known = seen.groupBy("id_cliente", "dia").agg(
        F.min(age).alias("dias_sin_transaccion"),
        F.max(age).alias("oldest"),
        F.count("*").alias("active_days"),
        *(F.log1p(F.count_if(age < n)).alias(f"days_{n}") for n in RECENT),
    )
    idle = F.col("dias_sin_transaccion")
    gap = (F.col("oldest") - idle + 30) / F.col("active_days")
    return known.select(
        "id_cliente",
        "dia",
        "dias_sin_transaccion",
        idle.cast("double").alias("idle"),
        F.log1p(idle).alias("idle_log"),
        *(f"days_{n}" for n in RECENT),
        F.log1p(gap).alias("usual_gap"),
        F.log1p(idle / gap).alias("overdue"),
    )


def watched_customers(movements: DataFrame, as_of: str) -> DataFrame:
    """Customers who hadn't left on earlier days, with ``left`` 1 for those without a movement
    in the ``ABANDONED_DAYS`` days that followed."""
    last = date.fromisoformat(as_of) - timedelta(ABANDONED_DAYS)
    known = known_activity(movements, [last - timedelta(DAYS_BETWEEN * i) for i in range(WATCHED_DAYS)])
    known = known.where(F.col("dias_sin_transaccion") < ABANDONED_DAYS)
    active = movements.select("id_cliente", "fecha_transaccion").distinct()
    later = known.select("id_cliente", "dia").join(active, "id_cliente").where(
        (F.col("fecha_transaccion") > F.col("dia"))
        & (F.datediff("fecha_transaccion", "dia") <= ABANDONED_DAYS)
    )
    stayed = later.select("id_cliente", "dia", F.lit(0.0).alias("stayed")).distinct()
    return known.join(stayed, ["id_cliente", "dia"], "left").select("*", F.coalesce("stayed", F.lit(1.0)).alias("left"))


def chance_to_leave(watched: DataFrame) -> Column:
    """Probability from the ``FEATURES``, fitted on ``watched``.  Where all stayed or all left,
    it is their share, drawn towards one half."""
    rows = watched.select(*FEATURES, "left").persist()
    try:
        count, left = rows.agg(F.count("*"), F.coalesce(F.sum("left"), F.lit(0.0))).first()
        if left in (0, count):
            return F.lit((left + 1) / (count + 2))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        model = LogisticRegression(labelCol="left", regParam=0.001, maxIter=50).fit(vectors)
    finally:
        rows.unpersist()
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        score += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-score))


def abandonment_forecast(spark: SparkSession, folder: str, as_of: str = LAST_KNOWN_START) -> DataFrame:
    """Per current customer who hasn't left by ``as_of``, the chance to have no movement in the
    next 60 days: ``id_cliente, dias_sin_transaccion, probabilidad``."""
    src = SourceTables(spark, folder, as_of)
    today = known_activity(src.used, [date.fromisoformat(as_of)]).drop("dias_sin_transaccion")
    # Movements dated ahead of as_of are no outcome yet.
    watched = watched_customers(src.movements.where(F.col("fecha_transaccion") <= day(as_of)), as_of)
    view = src.c360.where(F.col("dias_sin_transaccion") < ABANDONED_DAYS).select("id_cliente", "dias_sin_transaccion")
    chance = chance_to_leave(watched)
    return view.join(today, "id_cliente").select("id_cliente", "dias_sin_transaccion", chance.alias("probabilidad"))
