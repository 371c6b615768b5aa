import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.operators.conform import conform_transactions
from churnlake.plans.forecast import abandonment_forecast
from churnlake.plans.inputs import SourceTables
from tests.conftest import data_folder


def quality(spark, folder, as_of):
    """Share of rightly ordered pairs, and squared error against that of the plain share."""
    found = abandonment_forecast(spark, folder, as_of)
    moves = conform_transactions(spark.read.parquet(f"{folder}/clientes_transacciones.parquet"))
    after = F.datediff("fecha_transaccion", F.lit(as_of).cast("date"))
    stayed = moves.where(after.between(1, 60)).select("id_cliente", F.lit(0).alias("left")).distinct()
    rows = found.join(stayed, "id_cliente", "left").select("probabilidad", F.coalesce("left", F.lit(1))).collect()
    chance, left = np.array(rows, float).T
    gone, here = chance[left == 1][:, None], chance[left == 0][None, :]
    share = left.mean()
    return len(rows), ((gone > here) + 0.5 * (gone == here)).mean(), ((chance - left) ** 2).mean() / (share * (1 - share))


@pytest.mark.parametrize("as_of", ["2024-10-16", "2024-06-01"])
def test_forecast_against_what_happened(spark, as_of):
    rows, ordered, error = quality(spark, data_folder("sf0.01"), as_of)
    assert rows > 500 and ordered > 0.7 and error < 0.9


def test_rows_are_the_customers_who_have_not_left(spark):
    folder, as_of = data_folder("sf0.001"), "2024-10-16"
    found = {r["id_cliente"]: r for r in abandonment_forecast(spark, folder, as_of).collect()}
    view = SourceTables(spark, folder, as_of).c360.where("dias_sin_transaccion < 60").collect()
    assert {k: r["dias_sin_transaccion"] for k, r in found.items()} == {r["id_cliente"]: r["dias_sin_transaccion"] for r in view}
    assert all(0 <= r["probabilidad"] <= 1 for r in found.values())
