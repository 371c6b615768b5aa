"""Corrected batches: the lake afterwards equals one built from the corrected tables."""

import pytest
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.operators.activity import activity_days, activity_intervals
from churnlake.operators.conform import conform
from churnlake.plans.conforming import typed_table_name
from churnlake.plans.corrections import changed_customers, restate_corrected_batches, store_deliveries
from churnlake.plans.daily import INTERVALS, refresh_intervals
from churnlake.plans.inputs import SourceTables
from churnlake.plans.star import build_star, stored_star
from churnlake.sources.lake import Lake, fresh_run_root, write_batches
from churnlake.sources.landing import has_open_quote, latest_upload_per_batch, parse_landing_bodies
from churnlake.sources.raw import read_source
from churnlake.tables import BATCH, CUSTOMERS, LANDING_FILES, TRANSACTIONS
from tests.conftest import data_folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_lake_equals_a_full_build(spark, scale):
    folder = data_folder(scale)
    spark.sql("CREATE DATABASE IF NOT EXISTS corregido")
    lake = Lake(fresh_run_root(spark), "corregido", fresh=True)
    store_deliveries(spark, folder, DEFAULT_AS_OF, lake)
    refresh_intervals(spark, lake, spark.table(lake.table_name(typed_table_name(TRANSACTIONS))), DEFAULT_AS_OF)
    changes = restate_corrected_batches(spark, folder, lake=lake)

    files, typed = read_source(spark, folder, LANDING_FILES), {}
    for dataset in (TRANSACTIONS, CUSTOMERS):
        latest = latest_upload_per_batch(files, dataset).where(F.col(BATCH) <= DEFAULT_AS_OF)
        kept = read_source(spark, folder, dataset).join(latest, BATCH, "left_anti")
        typed[dataset] = conform(kept.unionByName(parse_landing_bodies(latest, dataset, closed_only=True)), dataset)
    whole = build_star(spark, SourceTables(spark, folder, DEFAULT_AS_OF, typed=typed), Lake.for_session(spark))
    built = stored_star(spark, lake, DEFAULT_AS_OF)
    for name in ("customer_view", "dim_customer", "abandonment", "reactivation"):
        assert rows(getattr(built, name)) == rows(getattr(whole, name)), name
    per_batch = [F.count("*"), F.sum("monto"), F.sum("saldo"), F.sum("fecha_id")]
    corrected = built.fact.where(F.col(BATCH) <= DEFAULT_AS_OF)
    assert rows(corrected.groupBy(BATCH).agg(*per_batch)) == rows(whole.fact.groupBy(BATCH).agg(*per_batch))

    intervals = spark.table(lake.table_name(INTERVALS)).where(F.col(BATCH) == DEFAULT_AS_OF).drop(BATCH)
    moves = typed[TRANSACTIONS].where(F.col(BATCH) <= DEFAULT_AS_OF)
    assert rows(intervals) == rows(activity_intervals(activity_days(moves), DEFAULT_AS_OF))

    before = SourceTables(spark, folder, DEFAULT_AS_OF).c360
    assert rows(changes) == rows(changed_customers(before, whole.customer_view)) != []
    assert restate_corrected_batches(spark, folder, lake=lake).count() == 0


def test_stored_batches_are_typed_without_a_shuffle(spark):
    lake = Lake.for_session(spark)
    days = spark.range(40).select(F.col("id").cast("string").alias("id_cliente"), F.lit("2024-12-01").alias(BATCH))
    files = {gathered: write_batches(days.repartition(4), lake.path(str(gathered)), gathered=gathered) for gathered in (False, True)}
    # Tasks that keep their rows write one file each.
    assert [len(spark.read.parquet(files[gathered]).inputFiles()) for gathered in (False, True)] == [1, 4]


def test_open_quotes(spark):
    # Invented lines for the test.
    lines = spark.createDataFrame([('a,"b",c',), ('a,"b,c',), ("",)], "line string")
    assert [r[0] for r in lines.select(has_open_quote("line")).collect()] == [False, True, False]
