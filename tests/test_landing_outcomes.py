"""What becomes of each uploaded file, on uploads made up for the test."""

import os
import tempfile
from datetime import datetime

from churnlake.plans.landing import DEAD_LETTERS, land_uploads, landing_to_raw, malformed_rows, retry_rejected
from churnlake.sources.lake import Lake, fresh_run_root
from tests.conftest import data_folder

FILES = "file_id bigint, object_key string, arrived_at timestamp, body string"
HEADER = "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\n"


def upload(file_id, name, day, hour, *ids):
    return (file_id, name, datetime(2024, 12, day, hour), HEADER + "".join(f"{i},2024-12-01,PAGO,1,2,WEB\n" for i in ids))


def land(spark, lake, *rows):
    found = land_uploads(spark, spark.createDataFrame(list(rows), FILES), lake)
    return {r["file_id"]: (r["dataset"], r["fecha_rutina"], r["filas"], r["estado"]) for r in found.collect()}


def landed(spark, lake):
    return sorted((r["fecha_rutina"], r["id_cliente"]) for r in spark.table(lake.table_name("rdv_clientes_transacciones")).collect())


def test_outcomes_dead_letters_and_retry(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS subidas")
    lake = Lake(fresh_run_root(spark, "uploads"), "subidas")
    moves = "clientes_transacciones"
    first = [upload(1, "in/clientes_transacciones.csv", 1, 8, "A"), upload(2, "Clientes_Transacciones.csv", 1, 9, "B", "C"),
             upload(3, "movimientos.csv", 2, 9, "D"), upload(4, "clientes_transacciones.csv", 3, 9, "E")]
    assert land(spark, lake, *first) == {
        1: (moves, "2024-12-01", 1, "reemplazado"), 2: (moves, "2024-12-01", 2, "cargado"),
        3: (None, "2024-12-02", None, "rechazado"), 4: (moves, "2024-12-03", 1, "cargado"),
    }
    assert landed(spark, lake) == [("2024-12-01", "B"), ("2024-12-01", "C"), ("2024-12-03", "E")]

    # A later run: an older upload of a loaded day changes nothing, a newer empty one clears it.
    second = land(spark, lake, upload(5, "clientes_transacciones.csv", 1, 7, "Z"), upload(6, "clientes_transacciones.csv", 3, 10))
    assert second == {5: (moves, "2024-12-01", 1, "reemplazado"), 6: (moves, "2024-12-03", 0, "cargado")}
    assert landed(spark, lake) == [("2024-12-01", "B"), ("2024-12-01", "C")]

    names = spark.createDataFrame([(3, "clientes_transacciones.csv")], "file_id bigint, object_key string")
    assert [r["estado"] for r in retry_rejected(spark, lake, names).collect()] == ["cargado"]
    assert ("2024-12-02", "D") in landed(spark, lake)
    assert spark.table(lake.table_name(DEAD_LETTERS)).count() == 0


def test_one_file_by_path(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "upload.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(HEADER + "A,2024-12-01,PAGO,1,2,WEB\n")
    lake = Lake.for_session(spark)
    assert landing_to_raw(spark, "", path=path, run_date="2024-12-07", lake=lake).first()["estado"] == "rechazado"
    row = landing_to_raw(spark, "", path=path, file_name="clientes_transacciones", run_date="2024-12-07", lake=lake).first()
    assert (row["fecha_rutina"], row["filas"], row["estado"]) == ("2024-12-07", 1, "cargado")


def naive_faults(text, wanted):
    for number, line in enumerate(text.replace("\r\n", "\n").split("\n"), 1):
        if number == 1 or not line.strip(" \t\r\f\v"):
            continue
        fields, quoted = 1, False
        for c in line:
            quoted ^= c == '"'
            fields += c == "," and not quoted
        if quoted:
            yield number, "open_quote", line
        elif fields != wanted:
            yield number, "missing_fields" if fields < wanted else "extra_fields", line


def test_malformed_lines_equal_a_character_by_character_reading(spark):
    folder = data_folder("sf0.01")
    want = set()
    for r in spark.read.parquet(f"{folder}/archivos_landing.parquet").collect():
        name = r["object_key"].strip(" ").lower().rsplit("/", 1)[-1].removesuffix(".csv")
        wanted = {"clientes_transacciones": 6, "maestra_clientes": 7}.get(name)
        if wanted:
            want |= {(r["file_id"], line, name, reason, text) for line, reason, text in naive_faults(r["body"], wanted)}
    got = [tuple(r) for r in malformed_rows(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {reason for _, _, _, reason, _ in want} == {"open_quote", "missing_fields", "extra_fields"}
