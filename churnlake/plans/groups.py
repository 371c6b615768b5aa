"""Groups of customers who behave alike, for campaigns against churn."""

from __future__ import annotations

from functools import reduce
from math import dist
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.plans.inputs import SourceTables
from churnlake.sources.lake import staged

MEASURES = ["recencia", "frecuencia", "valor"]
# One start can end in a poor division; the best of several rarely does.
STARTS = 10
# Most rounds of a k-means run, and the distance by which centres may still move at its end.
ROUNDS = 100
SETTLED = 1e-6
# Edge of the cubes in which customers are summed up to compare starts, in standard deviations.
CELL = 0.05


def behaviour_measures(view: DataFrame) -> DataFrame:
    """``id_cliente`` and the ``MEASURES`` of every customer with movements: logarithms of idle
    days, movements and amount, each with mean 0 and standard deviation 1 over all rows, or 0
    where all customers are equal."""
    amount = F.greatest(F.coalesce("monto_total", F.lit(0)), F.lit(0)).cast("double")
    raw = view.where("total_transacciones > 0").select(
        "id_cliente",
        F.log1p("dias_sin_transaccion").alias("recencia"),
        F.log1p("total_transacciones").alias("frecuencia"),
        F.log1p(amount).alias("valor"),
    )
    spread = raw.agg(*(f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    scaled = [
        F.lit(0.0) if spread[f"min_{m}"] == spread[f"max_{m}"] else (F.col(m) - spread[f"avg_{m}"]) / spread[f"stddev_pop_{m}"]
        for m in MEASURES
    ]
    return raw.select("id_cliente", *(value.alias(m) for m, value in zip(MEASURES, scaled, strict=True)))


def cells(measures: DataFrame) -> DataFrame:
    """All rows of ``measures`` summed up: per cube with edges of ``CELL``, their number (``n``) and
    means.  There are as many as the values spread over, however many customers there are."""
    return measures.groupBy(*(F.floor(F.col(m) / CELL).alias(f"cell_{m}") for m in MEASURES)).agg(
        F.count(F.lit(1)).cast("double").alias("n"), *(F.avg(m).alias(m) for m in MEASURES)
    )


def best_division(points: DataFrame, k: int) -> list[list[float]]:
    """Centres of the k-means model with the smallest sum of squared distances among ``STARTS``
    starts, over ``points`` that count ``n`` times."""
    fits = (KMeans(k=k, seed=seed, maxIter=ROUNDS, tol=SETTLED, weightCol="n").fit(points) for seed in range(STARTS))
    return [list(map(float, centre)) for centre in min(fits, key=lambda model: model.summary.trainingCost).clusterCenters()]


def nearest(centres: list[list[float]]) -> Column:
    """Place, from 1, of the centre that is nearest to a row's ``MEASURES``."""
    squares = (((F.col(m) - value) * (F.col(m) - value) for m, value in zip(MEASURES, centre, strict=True)) for centre in centres)
    distances = F.array(*(reduce(add, parts) for parts in squares))
    return F.array_position(distances, F.array_min(distances)).cast("int")


def settled(measures: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """``centres`` moved to the means of the customers nearest to them until they stay there."""
    for _ in range(ROUNDS):
        means = measures.groupBy(nearest(centres).alias("grupo")).agg(*(F.avg(m) for m in MEASURES)).collect()
        moved = max(dist(centres[place - 1], mean) for place, *mean in means)
        centres = [mean for _, *mean in sorted(means)]
        if moved <= SETTLED:
            break
    return centres


def behaviour_groups(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Divide the customers with movements into ``k`` groups by how recently, how often and with
    how much money they move: ``id_cliente``, the measures and ``grupo`` from 1 to ``k``.

    Groups have no order.  Fewer than ``k`` are used when fewer customers differ.  The starts are
    compared on :func:`cells`; the best one is then completed over all customers.
    """
    view = SourceTables(spark, folder, as_of).c360
    used = view.select("id_cliente", "dias_sin_transaccion", "total_transacciones", "monto_total")
    measures = behaviour_measures(staged(used.where("total_transacciones > 0"), "behaviour"))
    summed = staged(cells(measures), "cells")
    if summed.isEmpty():
        return measures.withColumn("grupo", F.lit(None).cast("int"))
    points = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(summed).persist()
    measures.persist()
    try:
        centres = settled(measures, best_division(points, k))
    finally:
        points.unpersist()
        measures.unpersist()
    return measures.withColumn("grupo", nearest(centres))
