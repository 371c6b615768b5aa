"""Single days and odd deliveries, on small inputs made up for the tests."""

import pytest
from pyspark.sql import functions as F

from churnlake.functions import parse_date
from churnlake.operators.quality import flag_transactions
from churnlake.operators.reports import executive_dashboard
from churnlake.plans.conforming import raw_to_typed
from churnlake.plans.trends import approx_distinct
from churnlake.sources.lake import REPORT_CSV, Lake, export_report, fresh_run_root
from churnlake.streaming.watch import STATE_SCHEMA, watch_step
from churnlake.tables import TRANSACTIONS

MOVEMENT = (
    "id_cliente string, fecha_transaccion string, tipo_transaccion string, monto string, saldo_cuenta string,"
    " canal string, fecha_rutina string"
)


def movements(spark, rows):
    """Movements from ``(id, day, batch)``."""
    return spark.createDataFrame([(c, day, "PAGO", "1.00", "5.00", "WEB", batch) for c, day, batch in rows], MOVEMENT)


def alerts_of(spark, triggers):
    """Alerts of the watch over several loads, each with the state the one before left."""
    customers = spark.createDataFrame([("C1",), ("C2",)], "id_cliente string")
    state, found = spark.createDataFrame([], STATE_SCHEMA), []
    for rows in triggers:
        new_state, alerts, _ = watch_step(state, movements(spark, rows), customers)
        found += [(r["id_cliente"], r["alerta"], str(r["fecha_alerta"])) for r in alerts.collect()]
        state = spark.createDataFrame(new_state.collect(), STATE_SCHEMA)
    return sorted(found)


def test_every_gap_raises_both_alerts_however_loads_are_cut(spark):
    rows = [("C1", "2024-01-01", "2024-01-01"), ("C2", "2024-01-10", "2024-01-10"), ("C1", "2024-04-01", "2024-04-01"),
            ("C2", "2024-04-02", "2024-04-02"), ("C1", "2024-07-01", "2024-07-01")]
    want = sorted([
        ("C1", "abandono", "2024-03-01"), ("C1", "reactivacion", "2024-04-01"), ("C1", "abandono", "2024-05-31"),
        ("C1", "reactivacion", "2024-07-01"), ("C2", "abandono", "2024-03-10"), ("C2", "reactivacion", "2024-04-02"),
        ("C2", "abandono", "2024-06-01"),
    ])
    assert alerts_of(spark, [rows]) == want
    assert alerts_of(spark, [[r] for r in rows]) == want
    assert alerts_of(spark, [rows[:2], rows[2:]]) == want


def test_a_movement_dated_ahead_counts_once_its_day_comes(spark):
    loads = [[("C1", "2024-01-01", "2024-02-15"), ("C1", "2024-02-20", "2024-02-15")], [("C2", "2024-03-05", "2024-03-05")]]
    assert alerts_of(spark, loads) == []
    assert alerts_of(spark, [*loads, [("C2", "2024-04-20", "2024-04-20")]]) == [("C1", "abandono", "2024-04-20")]


def test_typing_a_day_without_rows_succeeds(spark):
    raw = movements(spark, [("C1", "2024-01-01", "2024-01-01")])
    lake = Lake.for_session(spark)
    raw_to_typed(spark, raw, TRANSACTIONS, lake, run_date="2024-01-01")
    table, counts = raw_to_typed(spark, raw, TRANSACTIONS, lake, run_date="2024-01-02")
    assert counts == {"filas_tabla": 1, "filas_lote": 0, "filas_tipadas": 0}
    assert table.count() == 1


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", " "])
def test_text_after_a_date_or_amount_is_not_overlooked(spark, end):
    raw = movements(spark, [("C1", f"2024-01-01{end}", "2024-01-01")]).withColumn("monto", F.lit(f"10.00{end}"))
    assert raw.select(parse_date("fecha_transaccion")).first()[0] is None
    assert flag_transactions(raw).first()["motivos"] == ["bad_date", "ambiguous_amount"]


def test_report_text_survives_export(spark):
    rows = [(" Premium ",), ("",), (None,), ('a "quoted", b',)]
    path = f"{fresh_run_root(spark)}/report"
    export_report(spark.createDataFrame(rows, "segmento string").withColumn("n", F.lit(1)), path)
    back = spark.read.options(**REPORT_CSV).csv(path, schema="segmento string, n int")
    assert {r["segmento"] for r in back.collect()} == {r[0] for r in rows}


def test_distinct_estimate_counts_empty_text(spark):
    assert spark.createDataFrame([("",), ("a",), (None,)], "id string").agg(approx_distinct("id")).first()[0] == 2


def test_dashboard_label_does_not_follow_the_date(spark):
    empty = spark.createDataFrame([], "id_cliente string, monto decimal(18,2), fecha_rutina string, dias_sin_transaccion int")
    labels = [r["metrica"] for r in executive_dashboard(empty, empty, empty, empty, "2024-11-15").collect()]
    assert labels[-1] == "Monto Total Transaccionado (Dic 2024)"
