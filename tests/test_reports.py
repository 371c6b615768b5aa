"""The standard reports on a few hand-made customers."""

from datetime import date
from decimal import Decimal

import pytest

from churnlake.operators.reports import abandonment_by_segment, executive_dashboard, top_abandoned, top_reactivations

AWAY = (
    "id_cliente string, dias_sin_transaccion int, ultima_transaccion date, transacciones_historicas long,"
    " monto_total_historico decimal(28,2)"
)
BACK = (
    "id_cliente string, dias_abandono int, fecha_reactivacion date, transacciones_post_reactivacion long,"
    " monto_post_reactivacion decimal(28,2)"
)


@pytest.fixture(scope="module")
def tables(spark):
    names = [("A", "Ana", "Joven"), ("B", "Beto", "Joven"), ("C", "Caro", None), ("D", "Dora", "Pyme")]
    dim = spark.createDataFrame(names, "id_cliente string, nombre_completo string, segmento_cliente string")
    away = [("A", 60, date(2024, 10, 16), 3, Decimal(30)), ("B", 90, date(2024, 9, 16), 1, Decimal(10)),
            ("C", 90, date(2024, 9, 16), 2, Decimal(5)), ("X", 99, date(2024, 9, 7), 2, Decimal(5))]
    back = [("D", 61, date(2024, 5, 1), 2, Decimal(7)), ("D", 70, date(2024, 9, 1), 1, Decimal(1)),
            ("A", 80, date(2024, 5, 1), 5, None), ("C", 65, date(2024, 6, 1), 2, Decimal(2))]
    return dim, spark.createDataFrame(away, AWAY), spark.createDataFrame(back, BACK)


def test_abandonment_by_segment(tables):
    dim, away, _ = tables
    found = [tuple(r) for r in abandonment_by_segment(away, dim).collect()]
    assert found == [("Joven", 2, 75.0, 20.0, date(2024, 9, 16)), (None, 1, 90.0, 5.0, date(2024, 9, 16))]


def test_longest_idle_customers_first_and_ties_by_id(tables):
    dim, away, _ = tables
    assert [r["id_cliente"] for r in top_abandoned(away, dim).collect()] == ["B", "C", "A"]
    assert [r["id_cliente"] for r in top_abandoned(away, dim, min_days=61, k=1).collect()] == ["B"]


def test_latest_returns_with_enough_movements(tables):
    dim, _, back = tables
    found = [(r["id_cliente"], r["dias_abandono"]) for r in top_reactivations(back, dim).collect()]
    assert found == [("C", 65), ("A", 80), ("D", 61)]


def test_dashboard_values(spark, tables):
    dim, away, back = tables
    rows = [("A", Decimal("1.50"), "2024-12-15"), ("A", None, "2024-12-15"), ("B", Decimal(9), "2024-12-14")]
    moves = spark.createDataFrame(rows, "id_cliente string, monto decimal(18,2), fecha_rutina string")
    found = [r["valor"] for r in executive_dashboard(dim, moves, away, back, "2024-12-15").collect()]
    assert found == [4, 2, 4, 3, Decimal("1.50")]
