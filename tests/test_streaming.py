"""Streaming jobs give the batch result, across several triggers and a restart."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnlake.tables import CUSTOMERS, LANDING_FILES, TRANSACTIONS
from churnlake.operators.conform import conform_customers, conform_transactions
from churnlake.operators.master import current_master
from churnlake.plans.inputs import SourceTables
from churnlake.sources.lake import Lake
from churnlake.sources.landing import land_uploads, read_landing_files
from churnlake.sources.raw import read_source
from churnlake.streaming.batch_totals import totals_stream
from churnlake.streaming.common import folder_stream, run_to_completion, table_stream
from churnlake.streaming.landing_stream import land_stream, landing_file_stream
from churnlake.streaming.watch import watch_stream


def drop_files(df, folder, parts, start=0):
    """Write ``parts`` (filters over ``df``) as separate Parquet drops into ``folder``."""
    for i, cond in enumerate(parts, start):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop-{i:03d}"))


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_landing_stream_equals_batch_landing_across_restart_and_reupload(spark, sf001):
    files = read_source(spark, sf001, LANDING_FILES).cache()
    first = files.orderBy("arrived_at").first()
    # A later re-upload of the first file's day, with made-up content, arriving after a restart.
    reupload = files.where(F.col("file_id") == first["file_id"]).select(
        (F.col("file_id") + 1000).alias("file_id"),
        "object_key",
        (F.col("arrived_at") + F.expr("INTERVAL 2 HOURS")).alias("arrived_at"),
        F.lit("id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\nCNEW,2024-12-01,X,1,2,WEB\n").alias(
            "body"
        ),
    )
    everything = files.unionByName(reupload).cache()
    source = tempfile.mkdtemp(prefix="run-landing-src-")
    ids = [r["file_id"] for r in files.orderBy("arrived_at").collect()]
    lake = Lake.for_session(spark)
    drop_files(files, source, [F.col("file_id") == i for i in ids[:2]])
    land_stream(spark, folder_stream(spark, source, files.schema, 1), lake)
    drop_files(files, source, [F.col("file_id") == i for i in ids[2:]], start=2)
    drop_files(reupload, source, [F.lit(True)], start=len(ids))
    typed = land_stream(spark, folder_stream(spark, source, files.schema, 1), lake)
    want = conform_transactions(land_uploads(everything, TRANSACTIONS))
    assert as_set(typed, want.columns) == as_set(want)
    assert typed.where(F.col("id_cliente") == "CNEW").count() == 1


@pytest.mark.parametrize("files", [0, 1, 3])
def test_a_table_is_streamed_from_one_file_or_a_folder_of_files(spark, tmp_path, files):
    source = tmp_path / "numbers.parquet"
    if files:
        spark.range(30).repartition(files).write.parquet(str(source))
    else:
        spark.range(30).toPandas().to_parquet(source)
    spark.range(5).write.parquet(str(tmp_path / "others.parquet"))
    found = []
    stream = table_stream(spark, str(tmp_path), "numbers")
    run_to_completion(stream, lambda rows, epoch: found.extend(r[0] for r in rows.collect()), str(tmp_path / "checkpoint"))
    assert sorted(found) == list(range(30))


def test_running_totals_equal_batch_totals(spark, sf001):
    raw = read_source(spark, sf001, TRANSACTIONS).cache()
    source = tempfile.mkdtemp(prefix="run-totals-src-")
    lake = Lake.for_session(spark)
    drop_files(raw, source, [F.col("fecha_rutina") < "2023-09-01"])
    totals_stream(spark, folder_stream(spark, source, raw.schema, 1), lake)
    drop_files(raw, source, [F.col("fecha_rutina").between("2023-09-01", "2024-03-31"), F.col("fecha_rutina") > "2024-03-31"], 1)
    got = totals_stream(spark, folder_stream(spark, source, raw.schema, 1), lake)
    typed = conform_transactions(raw)
    want = typed.groupBy("fecha_rutina", "canal").agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.sum("monto").cast("decimal(28,2)").alias("monto_total"),
        F.count_if(F.col("monto").isNull()).alias("sin_monto"),
    )
    assert as_set(got, want.columns) == as_set(want)


def test_watch_in_one_trigger_matches_batch_facts(spark, sf001):
    raw = read_source(spark, sf001, TRANSACTIONS)
    source = tempfile.mkdtemp(prefix="run-watch-src-")
    drop_files(raw, source, [F.lit(True)])
    as_of = raw.agg(F.max("fecha_rutina")).first()[0]
    customers = current_master(conform_customers(read_source(spark, sf001, CUSTOMERS)), as_of)
    alerts = watch_stream(spark, folder_stream(spark, source, raw.schema), customers, Lake.for_session(spark))
    src = SourceTables(spark, sf001, as_of)
    returns = alerts.where("alerta = 'reactivacion'").select("id_cliente", "fecha_alerta", "dias_inactivo")
    want_returns = src.fact_reactivation.select("id_cliente", "fecha_reactivacion", "dias_abandono")
    assert as_set(returns) == as_set(want_returns)
    # Whoever is away now, and whoever came back, reached 60 idle days at some time.
    abandoned = alerts.where("alerta = 'abandono'").select("id_cliente")
    want = src.fact_abandonment.select("id_cliente").unionAll(src.fact_reactivation.select("id_cliente"))
    assert as_set(abandoned) == as_set(want)


def test_watch_over_several_triggers_raises_each_alert_once(spark, sf001):
    raw = read_source(spark, sf001, TRANSACTIONS)
    source = tempfile.mkdtemp(prefix="run-watch2-src-")
    cuts = ["2023-06-30", "2023-12-31", "2024-06-30"]
    parts = [F.col("fecha_rutina") <= cuts[0]]
    parts += [(F.col("fecha_rutina") > a) & (F.col("fecha_rutina") <= b) for a, b in zip(cuts, cuts[1:])]
    parts.append(F.col("fecha_rutina") > cuts[-1])
    drop_files(raw, source, parts)
    customers = current_master(conform_customers(read_source(spark, sf001, CUSTOMERS)))
    alerts = watch_stream(spark, folder_stream(spark, source, raw.schema, 1), customers, Lake.for_session(spark))
    assert alerts.select("reloj").distinct().count() == len(parts)
    dupes = alerts.groupBy("id_cliente", "alerta", "fecha_alerta").count().where("count > 1").count()
    assert dupes == 0


def test_landing_stream_from_csv_files_on_storage(spark, sf001):
    files = read_source(spark, sf001, LANDING_FILES).where(F.col("object_key").contains(TRANSACTIONS)).collect()
    landing = tempfile.mkdtemp(prefix="run-landing-files-")
    uploads = []
    for i, f in enumerate(files):
        drop = os.path.join(landing, f"drop-{i:03d}")
        os.makedirs(drop)
        path = os.path.join(drop, f"{TRANSACTIONS}.csv")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f["body"])
        arrived = datetime(2024, 12, 1 + i, 10, tzinfo=timezone.utc)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))
        uploads.append((i, path, arrived.replace(tzinfo=None), f["body"]))
    lake = Lake.for_session(spark)
    typed = land_stream(spark, landing_file_stream(spark, landing, 1), lake)
    batch = spark.createDataFrame(uploads, "file_id bigint, object_key string, arrived_at timestamp, body string")
    want = conform_transactions(land_uploads(batch, TRANSACTIONS))
    assert as_set(typed, want.columns) == as_set(want)
    assert typed.select("fecha_rutina").distinct().count() == len(files)


def test_long_landing_files_are_read_by_several_tasks(spark, tmp_path):
    # Names as uploads have them: a partition folder, a blank and brackets.
    folder = tmp_path / "fecha_rutina=2024-12-01" / "drop [1]"
    folder.mkdir(parents=True)
    lines = [f"C{i},2024-12-01,DEPOSITO,{i}.50,10,WEB" for i in range(20000)]
    header = "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal"
    path = folder / f"{TRANSACTIONS}.csv"
    path.write_text("\n".join([header, *lines]), encoding="utf-8")
    files = spark.createDataFrame([(f"file:{path}",)], "object_key string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128KB")
    try:
        raw = read_landing_files(files, TRANSACTIONS)
        assert raw.rdd.getNumPartitions() > 4
        assert raw.select("id_cliente").distinct().count() == raw.count() == len(lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_upload_with_a_header_only_empties_its_day(spark, tmp_path):
    landing, lake = tmp_path / "landing", Lake.for_session(spark)
    header = "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\n"
    for drop, (body, hour) in enumerate([(header + "C1,2024-12-01,X,1,2,WEB\n", 9), (header, 10)]):
        path = landing / f"drop-{drop}" / f"{TRANSACTIONS}.csv"
        path.parent.mkdir(parents=True)
        path.write_text(body, encoding="utf-8")
        arrived = datetime(2024, 12, 1, hour, tzinfo=timezone.utc).timestamp()
        os.utime(path, (arrived, arrived))
        typed = land_stream(spark, landing_file_stream(spark, str(landing)), lake)
        assert typed.count() == 1 - drop


def test_watch_resumes_after_a_stop(spark, sf001):
    raw = read_source(spark, sf001, TRANSACTIONS)
    customers = current_master(conform_customers(read_source(spark, sf001, CUSTOMERS)))
    cuts = ["2023-06-30", "2023-12-31", "2024-06-30"]
    parts = [F.col("fecha_rutina") <= cuts[0]]
    parts += [(F.col("fecha_rutina") > a) & (F.col("fecha_rutina") <= b) for a, b in zip(cuts, cuts[1:])]
    parts.append(F.col("fecha_rutina") > cuts[-1])
    straight = tempfile.mkdtemp(prefix="run-watch-straight-")
    drop_files(raw, straight, parts)
    want = watch_stream(spark, folder_stream(spark, straight, raw.schema, 1), customers, Lake.for_session(spark))
    resumed = tempfile.mkdtemp(prefix="run-watch-resumed-")
    lake = Lake.for_session(spark)
    drop_files(raw, resumed, parts[:2])
    watch_stream(spark, folder_stream(spark, resumed, raw.schema, 1), customers, lake)
    drop_files(raw, resumed, parts[2:], start=2)
    got = watch_stream(spark, folder_stream(spark, resumed, raw.schema, 1), customers, lake)
    assert as_set(got) == as_set(want)
