"""Survival, balance trends, monthly snapshots and published reports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from churnlake.operators.customer_view import customer_snapshots
from churnlake.plans.inputs import SourceTables
from churnlake.plans.star import batch_slice
from tests.conftest import data_folder, plan_text

AS_OF = "2023-04-10"


def test_snapshots_equal_the_customer_view_of_each_day(spark):
    folder = data_folder("sf0.001")
    whole = SourceTables(spark, folder, "2024-12-15")
    snapshots = customer_snapshots(whole.typed_customers, whole.movements, "2023-05-31", "2024-12-15").cache()
    assert snapshots.select("fecha_rutina").distinct().count() == 19
    for as_of in ("2023-05-31", "2024-02-29", "2024-11-30"):
        want = SourceTables(spark, folder, as_of).c360
        found = snapshots.where(F.col("fecha_rutina") == as_of)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_snapshots_shuffle_changes_not_months(spark):
    whole = SourceTables(spark, data_folder("sf0.001"), "2024-12-15")
    plan = plan_text(customer_snapshots(whole.typed_customers, whole.movements, "2023-01-31", "2024-12-15"), "simple")
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    # Months are filled in last, so that no shuffle has a row for each of them.
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")
