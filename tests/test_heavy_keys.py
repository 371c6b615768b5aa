from pyspark.sql import functions as F

from churnlake.operators.heavy_keys import heavy_keys, join_heavy_apart


def test_heavy_keys_are_those_above_the_share(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 10 < 3, "big").when(F.col("id") % 10 == 3, None).otherwise(F.col("id").cast("string")).alias("k")
    )
    assert [r["k"] for r in heavy_keys(rows, "k").collect()] == ["big"]
    assert heavy_keys(rows.limit(0), "k").count() == 0


def test_join_equals_an_ordinary_left_join(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, None).otherwise((F.col("id") % 400).cast("string")).alias("k"),
        "id",
    )
    lookup = spark.range(300).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    for known in (lookup, lookup.union(spark.createDataFrame([("big", -1)], lookup.schema))):
        got = join_heavy_apart(rows, known, "k", heavy_keys(rows, "k"))
        assert got.columns == ["k", "id", "v"]
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(known, "k", "left").collect()))


def test_no_task_gets_a_whole_heavy_key(spark):
    """Without adaptive execution, and with too large a lookup to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(0, 40000, 1, 8).select(F.when(F.col("id") % 3 > 0, "big").otherwise(F.col("id").cast("string")).alias("k"))
    lookup = spark.range(100).select(F.col("id").cast("string").alias("k"), "id")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_heavy_apart(rows, lookup, "k", heavy_keys(rows, "k"))
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in sizes) == 40000
    assert max(r["count"] for r in sizes) < 6000
