"""The daily run on a lake that earlier days built equals a build of everything at once."""

import os
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlake.operators.activity import (
    activity_days,
    activity_intervals,
    customer_activity,
    daily_activity,
    episodes_of,
    interval_returns,
    interval_totals,
    reactivations,
    used_movements,
)
from churnlake.plans.conforming import typed_table_name
from churnlake.plans.daily import daily_refresh, refresh_day, store_history
from churnlake.plans.inputs import SourceTables
from churnlake.plans.star import build_star
from churnlake.sources.lake import Lake, fresh_run_root
from churnlake.tables import BATCH, TRANSACTIONS
from tests.conftest import data_folder

DAYS = ["2024-12-13", "2024-12-14", "2024-12-15"]


def files_of(path):
    return {os.path.join(top, name) for top, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def lake(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS diario")
    lake = Lake(fresh_run_root(spark, "daily"), "diario")
    store_history(spark, data_folder("sf0.001"), DAYS[0], lake)
    return lake


def test_day_by_day_equals_a_full_build(spark, lake):
    folder = data_folder("sf0.001")
    refresh_day(spark, folder, DAYS[0], lake)
    typed = lake.path(typed_table_name(TRANSACTIONS))
    earlier = files_of(typed)
    for run_date in DAYS[1:]:
        built = refresh_day(spark, folder, run_date, lake)
    assert earlier <= files_of(typed)

    whole = build_star(spark, SourceTables(spark, folder, DAYS[-1]), Lake.for_session(spark))
    for name in ("customer_view", "dim_customer", "calendar", "abandonment", "reactivation"):
        assert rows(getattr(built, name)) == rows(getattr(whole, name)), name
    for name, code in (("channels", "canal"), ("types", "tipo_transaccion")):
        assert rows(getattr(built, name).select(code, "categoria")) == rows(getattr(whole, name).select(code, "categoria"))
    per_batch = [F.count("*"), F.sum("monto"), F.sum("saldo"), F.sum("fecha_id")]
    assert rows(built.fact.groupBy(BATCH).agg(*per_batch)) == rows(whole.fact.groupBy(BATCH).agg(*per_batch))


def test_a_day_reads_one_batch_of_movements(spark, lake):
    """The earlier movement files of the lake may even be unreadable."""
    hidden = Lake(fresh_run_root(spark, "one-batch"), "diario_uno")
    spark.sql("CREATE DATABASE IF NOT EXISTS diario_uno")
    folder = data_folder("sf0.001")
    store_history(spark, folder, DAYS[-1], hidden)
    typed = hidden.path(typed_table_name(TRANSACTIONS))
    for name in files_of(typed):
        with open(name, "wb") as out:
            out.write(b"no parquet")
    built = refresh_day(spark, folder, DAYS[-1], hidden)
    whole = SourceTables(spark, folder, DAYS[-1])
    assert rows(built.customer_view) == rows(whole.c360)
    assert rows(built.reactivation) == rows(whole.fact_reactivation)


def test_intervals_merged_in_any_pieces_equal_the_episodes(spark):
    """Random days with late ones, repeats and days ahead of their batch, made up for the test."""
    pick = random.Random(3)
    start = date(2024, 1, 1)
    moves = []
    for i in range(600):
        batch = pick.randrange(0, 360, 30)
        dated = max(0, batch - pick.choice([0, 1, 2, 45, 61, 100, -20, -70]))
        moves.append((f"C{pick.randrange(12)}", start + timedelta(dated), pick.choice([None, Decimal(i)]), str(start + timedelta(batch))))
    typed = spark.createDataFrame(moves, "id_cliente string, fecha_transaccion date, monto decimal(18,2), fecha_rutina string")
    known = None
    for batch in sorted({m[3] for m in moves}):
        new = activity_days(typed.where(F.col(BATCH) == batch))
        found = activity_intervals(new if known is None else new.unionByName(known), batch)
        known = spark.createDataFrame(found.collect(), found.schema)
        used = used_movements(typed, batch)
        assert rows(interval_returns(known, batch)) == rows(reactivations(episodes_of(daily_activity(used))))
        columns = ["id_cliente", "total_transacciones", F.coalesce("monto_total", F.lit(0).cast("decimal(28,2)")), "primera_transaccion", "ultima_transaccion"]
        assert [tuple(r) for r in interval_totals(known, batch).select(columns).orderBy("id_cliente").collect()] == [
            tuple(r) for r in customer_activity(used).select(columns).orderBy("id_cliente").collect()
        ]


def test_repeated_and_quiet_days(spark, lake):
    folder = data_folder("sf0.001")
    first = rows(daily_refresh(spark, folder, DAYS[-1], lake))
    assert rows(daily_refresh(spark, folder, DAYS[-1], lake)) == first
    quiet = {r["tabla"]: r["filas"] for r in daily_refresh(spark, folder, "2025-03-01", lake).collect()}
    assert quiet["clientes_transacciones"] == quiet["maestra_clientes"] == quiet["fact_transacciones"] == 0
    assert quiet["clientes_360"] == quiet["dim_cliente"] > 0
