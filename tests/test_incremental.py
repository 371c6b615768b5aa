"""Incremental maintenance equals a full rebuild: master merge, history, dimensions."""

from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.tables import CUSTOMERS
from churnlake.operators import master
from churnlake.operators.conform import conform_customers
from churnlake.operators.master import apply_history_delta, current_master, customer_versions, merge_master_delta
from churnlake.plans.master_data import customer_history, customer_master_upsert
from churnlake.plans.star import build_channels, build_calendar, build_types
from churnlake.plans.inputs import SourceTables
from churnlake.sources.lake import Lake
from churnlake.sources.raw import read_source


def rows(df, order):
    return sorted((tuple(r) for r in df.select(*order).collect()), key=repr)


def test_master_merged_batch_by_batch_equals_full_merge(spark, sf001):
    typed = conform_customers(read_source(spark, sf001, CUSTOMERS)).where("fecha_rutina <= '2023-03-31'").cache()
    batches = sorted(r[0] for r in typed.select("fecha_rutina").distinct().collect())
    cut = batches[len(batches) // 2]
    first = current_master(typed.where(f"fecha_rutina <= '{cut}'"))
    merged = merge_master_delta(first, typed.where(f"fecha_rutina > '{cut}'"))
    full = current_master(typed)
    assert rows(merged, full.columns) == rows(full, full.columns)


def test_history_delta_equals_full_history(spark, sf001):
    typed = conform_customers(read_source(spark, sf001, CUSTOMERS)).cache()
    cut = "2024-03-01"
    base = customer_versions(typed.where(f"fecha_rutina < '{cut}'"))
    grown = apply_history_delta(base, typed.where(f"fecha_rutina >= '{cut}'"))
    full = customer_versions(typed)
    assert rows(grown, full.columns) == rows(full, full.columns)
    open_versions = full.groupBy("id_cliente").agg(F.count_if("vigente").alias("n")).where("n != 1")
    assert open_versions.count() == 0


def deliver(spark, sf001, folder, condition):
    """Add the master deliveries that meet ``condition`` to the raw table in ``folder``."""
    read_source(spark, sf001, CUSTOMERS).where(condition).write.mode("append").parquet(f"{folder}/{CUSTOMERS}.parquet")


def test_master_and_history_read_only_new_deliveries(spark, sf001, tmp_path, monkeypatch):
    lake = Lake.for_session(spark)
    folder = str(tmp_path)
    deliver(spark, sf001, folder, "fecha_rutina < '2024-01-01' AND fecha_rutina != '2023-02-01'")
    first = customer_master_upsert(spark, folder, lake=lake)
    customer_history(spark, folder, lake=lake)
    before = first.collect()
    deliver(spark, sf001, folder, "fecha_rutina >= '2024-01-01'")
    with monkeypatch.context() as patch:
        # Neither may start again from all deliveries.
        patch.setattr(master, "current_master", None)
        patch.setattr(master, "customer_versions", None)
        grown = customer_master_upsert(spark, folder, lake=lake)
        versions = customer_history(spark, folder, lake=lake)
    typed = conform_customers(spark.read.parquet(f"{folder}/{CUSTOMERS}.parquet"))
    assert rows(grown, grown.columns) == rows(current_master(typed, DEFAULT_AS_OF), grown.columns)
    assert rows(versions, versions.columns) == rows(customer_versions(typed), versions.columns)
    # Whoever still reads the version before is not disturbed.
    assert sorted(first.collect(), key=repr) == sorted(before, key=repr)

    deliver(spark, sf001, folder, "fecha_rutina = '2023-02-01'")
    typed = conform_customers(read_source(spark, sf001, CUSTOMERS))
    late = customer_master_upsert(spark, folder, lake=lake)
    assert rows(late, late.columns) == rows(current_master(typed, DEFAULT_AS_OF), late.columns)
    versions = customer_history(spark, folder, lake=lake)
    assert rows(versions, versions.columns) == rows(customer_versions(typed), versions.columns)
    earlier = customer_master_upsert(spark, folder, "2023-06-30", lake)
    assert rows(earlier, earlier.columns) == rows(current_master(typed, "2023-06-30"), earlier.columns)


def test_dimensions_are_append_only_with_stable_keys(spark, sf001):
    lake = Lake.for_session(spark)
    early = SourceTables(spark, sf001, "2023-06-30")
    late = SourceTables(spark, sf001, "2024-12-15")
    first_channels = {r["canal"]: r["canal_id"] for r in build_channels(spark, lake, early.movements, early.channel_categories).collect()}
    first_types = {r["tipo_transaccion"]: r["tipo_id"] for r in build_types(spark, lake, early.movements, early.type_categories).collect()}
    first_days = build_calendar(spark, lake, early.movements).count()
    channels = build_channels(spark, lake, late.movements, late.channel_categories).collect()
    types = build_types(spark, lake, late.movements, late.type_categories).collect()
    calendar = build_calendar(spark, lake, late.movements)
    by_value = {r["canal"]: r["canal_id"] for r in channels}
    assert all(by_value[v] == k for v, k in first_channels.items())
    assert len({r["canal_id"] for r in channels}) == len(channels)
    assert all({r["tipo_transaccion"]: r["tipo_id"] for r in types}[v] == k for v, k in first_types.items())
    new_keys = sorted(k for v, k in by_value.items() if v not in first_channels)
    assert new_keys == list(range(max(first_channels.values()) + 1, max(first_channels.values()) + 1 + len(new_keys)))
    assert (None in by_value) == (by_value.get(None) == 0)
    assert calendar.count() >= first_days
    assert calendar.select("fecha_id").distinct().count() == calendar.count()
    # A rerun on the same data adds nothing.
    again = build_channels(spark, lake, late.movements, late.channel_categories).count()
    assert again == len(channels)


def test_first_build_keys_follow_code_point_order(spark, sf001):
    lake = Lake.for_session(spark)
    src = SourceTables(spark, sf001, "2024-12-15")
    channels = build_channels(spark, lake, src.movements, src.channel_categories).collect()
    named = sorted((r["canal"], r["canal_id"]) for r in channels if r["canal"] is not None)
    assert [k for _, k in named] == list(range(1, len(named) + 1))
    categories = {r["canal"]: r["categoria"] for r in channels}
    assert categories.get("TELEFONO", "otro") == "otro"
    assert categories["WEB"] == "digital"
