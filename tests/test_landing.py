"""Landing CSV uploads into raw rows."""

import csv
import os
import tempfile
from datetime import datetime

from churnlake.tables import CUSTOMERS, TRANSACTIONS, columns_of
from churnlake.sources.landing import (
    dataset_of_key,
    land_uploads,
    latest_upload_per_batch,
    parse_landing_bodies,
    read_landing_csv,
)
from churnlake.sources.raw import read_source

FILES_SCHEMA = "file_id bigint, object_key string, arrived_at timestamp, body string"

# Invented file contents for the test, covering the awkward CSV shapes.
BODY = (
    "ID,FECHA,TIPO,MONTO,SALDO,CANAL\r\n"
    "C1,2024-12-01,COMPRA,\"S/ 1,234.50\",10,WEB\r\n"
    "\r\n"
    "C2,2024-12-02,RETIRO,5\r\n"
    "C3,2024-12-03,PAGO,1,2,POS,extra,more\r\n"
    "C4, 2024-12-04 ,\"q\"\"r\",,\"\",APP\r\n"
    "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\r\n"
    "C5,\"open quote, and comma\r\n"
    "rest\",2024-12-05,X,1,2,3\r\n"
)

EXPECTED = [
    ("C1", "2024-12-01", "COMPRA", "S/ 1,234.50", "10", "WEB"),
    ("C2", "2024-12-02", "RETIRO", "5", None, None),
    ("C3", "2024-12-03", "PAGO", "1", "2", "POS"),
    ("C4", " 2024-12-04 ", 'q"r', None, None, "APP"),
    ("id_cliente", "fecha_transaccion", "tipo_transaccion", "monto", "saldo_cuenta", "canal"),
    ("C5", "open quote, and comma", None, None, None, None),
    ('rest"', "2024-12-05", "X", "1", "2", "3"),
]


def uploads(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_body_parsing_rules(spark):
    files = uploads(spark, [(1, "clientes_transacciones.csv", datetime(2024, 12, 15, 9), BODY)])
    got = land_uploads(files, TRANSACTIONS).collect()
    assert [tuple(r)[:6] for r in got] == EXPECTED
    assert {r["fecha_rutina"] for r in got} == {"2024-12-15"}


def test_latest_upload_of_a_day_wins_and_other_names_are_ignored(spark):
    header = "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\n"
    files = uploads(
        spark,
        [
            (1, "in/2024/clientes_transacciones.csv", datetime(2024, 12, 15, 8), header + "OLD,1,2,3,4,5\n"),
            (2, "landing/x/CLIENTES_TRANSACCIONES.CSV", datetime(2024, 12, 15, 9), header + "NEW,1,2,3,4,5\n"),
            (3, "clientes_transacciones.csv", datetime(2024, 12, 15, 9), header + "TIE,1,2,3,4,5\n"),
            (4, "otros.csv", datetime(2024, 12, 15, 10), header + "OTHER,1,2,3,4,5\n"),
            (5, "maestra_clientes.csv", datetime(2024, 12, 15, 11), "h\nM1,n,1990-01-01,F,Lima,Joven,2020-01-01\n"),
            (6, "clientes_transacciones.csv.gz", datetime(2024, 12, 15, 12), header + "GZ,1,2,3,4,5\n"),
            (7, "clientes_transacciones.csv", datetime(2024, 12, 14, 9), header + "DAY14,1,2,3,4,5\n"),
        ],
    )
    got = sorted((r["id_cliente"], r["fecha_rutina"]) for r in land_uploads(files, TRANSACTIONS).collect())
    assert got == [("DAY14", "2024-12-14"), ("TIE", "2024-12-15")]
    masters = land_uploads(files, CUSTOMERS).collect()
    assert [r["id_cliente"] for r in masters] == ["M1"]


def test_dataset_of_key(spark):
    keys = [
        ("clientes_transacciones.csv", "clientes_transacciones"),
        ("in/2024/maestra_clientes.csv", "maestra_clientes"),
        ("MAESTRA_CLIENTES.CSV", "maestra_clientes"),
        ("Maestra_Clientes.csv", "maestra_clientes"),
        ("maestra_clientes", "maestra_clientes"),
        (" maestra_clientes.csv ", "maestra_clientes"),
        ("maestra_clientes.csv.gz", None),
        ("otros.csv", None),
    ]
    df = spark.createDataFrame([(k,) for k, _ in keys], "k string")
    assert [r[0] for r in df.select(dataset_of_key("k")).collect()] == [v for _, v in keys]


def test_body_parser_matches_spark_csv_reader_on_files(spark):
    # The same invented content read from a real file by the CSV source.
    body = BODY.replace("C5,\"open quote, and comma\r\nrest\",2024-12-05,X,1,2,3\r\n", "")
    folder = tempfile.mkdtemp(prefix="run-landing-")
    with open(os.path.join(folder, "clientes_transacciones.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(body)
    from_files = read_landing_csv(spark, folder, TRANSACTIONS).collect()
    files = uploads(spark, [(1, "clientes_transacciones.csv", datetime(2024, 12, 15), body)])
    from_bodies = parse_landing_bodies(latest_upload_per_batch(files, TRANSACTIONS), TRANSACTIONS).collect()
    assert [tuple(r) for r in from_files] == [tuple(r)[:6] for r in from_bodies]


def python_csv_rows(body: str, width: int):
    """Brute-force reading of one upload with Python's csv module, line by line."""
    lines = body.replace("\r\n", "\n").split("\n")[1:]
    out = []
    for line in lines:
        if not line.strip():
            continue
        fields = next(csv.reader([line]))
        fields = (fields + [None] * width)[:width]
        out.append(tuple(v if v != "" else None for v in fields))
    return out


def test_landing_table_matches_python_csv_reading(spark, sf001):
    files = read_source(spark, sf001, "archivos_landing")
    for dataset in (TRANSACTIONS, CUSTOMERS):
        width = len(columns_of(dataset))
        chosen = latest_upload_per_batch(files, dataset).collect()
        want = sorted(
            (row + (f["fecha_rutina"],) for f in chosen for row in python_csv_rows(f["body"], width)),
            key=repr,
        )
        got = sorted((tuple(r) for r in land_uploads(files, dataset).collect()), key=repr)
        assert got == want
