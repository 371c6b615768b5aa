import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.plans.groups import MEASURES, behaviour_groups, behaviour_measures, cells


def smallest_sum(points, k, starts=60):
    """Squared distances to the centres of the best division found from many random starts."""
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def test_groups_are_tight_and_every_customer_is_in_the_nearest(spark, sf001):
    found = behaviour_groups(spark, sf001).toPandas()
    points, group = found[MEASURES].to_numpy(), found["grupo"].to_numpy()
    assert found["id_cliente"].is_unique and set(group) == {1, 2, 3, 4, 5}
    assert np.allclose(points.mean(0), 0) and np.allclose(points.std(0), 1)
    centres = np.array([points[group == i].mean(0) for i in range(1, 6)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    own = distances[np.arange(len(points)), group - 1]
    assert own.sum() <= 1.05 * smallest_sum(points, 5)
    assert (distances.min(1) < own).mean() <= 0.01


@pytest.mark.parametrize("amounts", [[None, -5, 0], []])
def test_equal_customers_and_none(spark, amounts):
    rows = [(str(i), 3, 2, amount) for i, amount in enumerate(amounts)] + [("without movements", None, 0, 0)]
    view = spark.createDataFrame(rows, "id_cliente string, dias_sin_transaccion int, total_transacciones long, monto_total int")
    measures = behaviour_measures(view).collect()
    assert [tuple(r)[1:] for r in measures] == [(0.0, 0.0, 0.0)] * len(amounts)


def test_starts_are_compared_on_cells_that_hold_every_customer(spark):
    measures = spark.range(40000).select(*(F.sin(F.col("id") * (i + 1)).alias(m) for i, m in enumerate(MEASURES)))
    summed = cells(measures).toPandas()
    assert len(summed) < 4000 and summed["n"].sum() == 40000
    means = measures.agg(*(F.avg(m) for m in MEASURES)).first()
    assert np.allclose(np.average(summed[MEASURES], axis=0, weights=summed["n"]), means)
