"""Lifecycle boundaries: statuses at 29/30 and 59/60 idle days, returns, unknown ids."""

from datetime import date
from decimal import Decimal

import pytest

from churnlake.operators.activity import daily_activity, episodes_of, of_customers, reactivations, used_movements
from churnlake.operators.conform import conform_customers, conform_transactions
from churnlake.operators.customer_view import customer_360
from churnlake.operators.master import current_master

AS_OF = "2024-12-15"
TX = "id_cliente string, fecha_transaccion string, tipo_transaccion string, monto string, " \
    "saldo_cuenta string, canal string, fecha_rutina string"
CUST = "id_cliente string, nombre_completo string, fecha_nacimiento string, genero string, ciudad string, " \
    "segmento_cliente string, fecha_alta_cliente string, fecha_rutina string"

# Invented customers and movements for the test.
DAYS = {
    "C100001": ["2024-12-15"],
    "C100002": ["2024-11-16"],
    "C100003": ["2024-11-15"],
    "C100004": ["2024-10-17"],
    "C100005": ["2024-10-16"],
    "C100006": [],
    "C100007": ["2024-01-01", "2024-03-01", "2024-03-01", "2024-04-29", "2024-12-01"],
    "C100008": ["2024-01-01", "2024-06-01"],
    "C100009": ["2024-10-01", "2025-01-10"],
}


@pytest.fixture(scope="module")
def tables(spark):
    tx = [(cid, d, "COMPRA", "10.00", "1", "WEB", AS_OF if d <= AS_OF else d) for cid, ds in DAYS.items() for d in ds]
    tx.append(("C999999", "2024-12-01", "COMPRA", "10.00", "1", "WEB", AS_OF))
    tx.append(("C100001", "2024-12-15", "COMPRA", "N/A", "1", "WEB", AS_OF))
    cust = [(cid, f"Cliente {cid}", "1990-01-01", "F", "Lima", "Joven", "2020-01-01", "2023-01-01") for cid in DAYS]
    cust.append(("C100001", "Cliente C100001", "1990-01-01", "F", "Lima", "Joven", "2020-01-01", "2023-01-01"))
    typed_tx = conform_transactions(spark.createDataFrame(tx, TX))
    customers = current_master(conform_customers(spark.createDataFrame(cust, CUST)), AS_OF)
    used = used_movements(typed_tx, AS_OF)
    c360 = customer_360(customers, used, AS_OF)
    returns = reactivations(episodes_of(of_customers(daily_activity(used), customers)))
    return c360, returns


def test_statuses_and_idle_days(tables):
    c360, _ = tables
    got = {r["id_cliente"]: (r["dias_sin_transaccion"], r["estado_cliente"]) for r in c360.collect()}
    assert got == {
        "C100001": (0, "activo"),
        "C100002": (29, "activo"),
        "C100003": (30, "inactivo"),
        "C100004": (59, "inactivo"),
        "C100005": (60, "abandonado"),
        "C100006": (None, "inactivo"),
        "C100007": (14, "activo"),
        "C100008": (197, "abandonado"),
        "C100009": (75, "abandonado"),
    }


def test_customer_without_movements_and_null_amounts(tables):
    c360, _ = tables
    rows = {r["id_cliente"]: r for r in c360.collect()}
    quiet = rows["C100006"]
    assert (quiet["total_transacciones"], quiet["monto_total"], quiet["frecuencia_mensual"]) == (0, Decimal("0.00"), 0.0)
    assert quiet["ultima_transaccion"] is None
    busy = rows["C100001"]
    assert busy["total_transacciones"] == 2 and busy["monto_total"] == Decimal("10.00")
    assert rows["C100007"]["frecuencia_mensual"] == pytest.approx(5 / 12)


def test_returns(tables):
    _, returns = tables
    got = sorted(
        (r["id_cliente"], r["fecha_reactivacion"], r["dias_abandono"], r["transacciones_post_reactivacion"])
        for r in returns.collect()
    )
    assert got == [
        ("C100007", date(2024, 3, 1), 60, 3),
        ("C100007", date(2024, 12, 1), 216, 1),
        ("C100008", date(2024, 6, 1), 152, 1),
    ]
