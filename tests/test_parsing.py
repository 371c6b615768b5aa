"""Typing of dates and amounts, and the validation reasons for stretched values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlake.functions import age_years, blank_to_null, customer_status, day, parse_date, parse_money
from churnlake.operators.quality import flag_transactions
from tests.conftest import plan_text

AMOUNTS = [
    ("1234.50", Decimal("1234.50")),
    ("S/ 1,234.50", Decimal("1234.50")),
    ("$-45.10", Decimal("-45.10")),
    ("10.005", Decimal("10.01")),
    ("-10.005", Decimal("-10.01")),
    (".5", Decimal("0.50")),
    ("5.", Decimal("5.00")),
    ("9999999999999999.99", Decimal("9999999999999999.99")),
    ("10000000000000000", None),
    ("9999999999999999.995", None),
    ("N/A", None),
    ("-", None),
    ("1.2.3", None),
    ("75.00-", None),
    ("S/. 100.00", None),
    ("", None),
    (None, None),
    ("S/. 100", Decimal("0.10")),
    ("12,50", Decimal("1250.00")),
    ("1.234,56", Decimal("1.23")),
    ("(75.00)", Decimal("75.00")),
    ("−12.00", Decimal("12.00")),
    ("1e3", Decimal("13.00")),
    ("USD 1234.50", Decimal("1234.50")),
]

DATES = [
    ("2024-02-29", date(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("15/12/2024", None),
    ("20241215", None),
    ("2024-12-15 10:30:00", None),
    ("", None),
    (None, None),
    ("2024-1-5", None),
    ("24-12-15", None),
    (" 2024-12-15", None),
    ("2024-12-15 ", None),
]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_parse_money(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_money("t")).first()[0] == expected


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date("t")).first()[0] == expected


def test_age_counts_completed_years_and_leap_birthdays(spark):
    rows = [
        (date(2000, 2, 29), "2001-02-28", 0),
        (date(2000, 2, 29), "2001-03-01", 1),
        (date(1990, 12, 15), "2024-12-15", 34),
        (date(1990, 12, 16), "2024-12-15", 33),
        (date(2024, 12, 16), "2024-12-15", -1),
        (date(2025, 6, 1), "2024-12-15", -1),
        (None, "2024-12-15", None),
    ]
    for birth, as_of, expected in rows:
        df = spark.createDataFrame([(birth,)], "b date")
        assert df.select(age_years("b", day(as_of))).first()[0] == expected, (birth, as_of)


def test_status_thresholds(spark):
    df = spark.createDataFrame([(d,) for d in (None, 0, 29, 30, 59, 60, 400)], "d int")
    got = [r[0] for r in df.select(customer_status("d")).collect()]
    assert got == ["inactivo", "activo", "activo", "inactivo", "inactivo", "abandonado", "abandonado"]


def test_blank_to_null_keeps_case_and_accents_and_is_idempotent(spark):
    # Made-up names for the test; the second uses a decomposed accent and a no-break space.
    values = ["  Ana \t María  López ", "Estéban", "   ", "", None, "ESTÁNDAR"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = df.select(blank_to_null("t").alias("t"))
    twice = once.select(blank_to_null("t").alias("t"))
    got = [r[0] for r in once.collect()]
    assert got == ["Ana María López", "Estéban", None, None, None, "ESTÁNDAR"]
    assert [r[0] for r in twice.collect()] == got


def test_transaction_reasons(spark):
    rows = [
        ("C1", "2024-12-01", "COMPRA", "150.00", "1", "WEB", "2024-12-15", []),
        (" ", "2024-12-01", "COMPRA", "150.00", "1", "WEB", "2024-12-15", ["missing_id"]),
        ("C1", "2024-1-5", "COMPRA", "150.00", "1", "WEB", "2024-12-15", ["bad_date"]),
        ("C1", "2024-12-20", "COMPRA", "150.00", "1", "WEB", "2024-12-15", ["future_date"]),
        ("C1", "2024-12-01", "COMPRA", "N/A", "1", "WEB", "2024-12-15", ["bad_amount"]),
        ("C1", "2024-12-01", "COMPRA", "12,50", "1", "WEB", "2024-12-15", ["ambiguous_amount"]),
        ("C1", "2024-12-01", "COMPRA", " 150.00 ", "1", "WEB", "2024-12-15", ["ambiguous_amount"]),
        ("C1", "2024-12-01", "COMPRA", "USD 10.00", "1", "WEB", "2024-12-15", ["ambiguous_amount"]),
        ("C1", "2024-12-01", "COMPRA", "S/ 1,234.50", "1", "WEB", "2024-12-15", []),
        (None, None, None, None, None, None, "2024-12-15", ["missing_id", "bad_date", "bad_amount"]),
    ]
    cols = "id_cliente string, fecha_transaccion string, tipo_transaccion string, monto string, " \
        "saldo_cuenta string, canal string, fecha_rutina string"
    df = spark.createDataFrame([r[:-1] for r in rows], cols)
    got = [r["motivos"] for r in flag_transactions(df).collect()]
    assert got == [r[-1] for r in rows]


def test_no_python_udf_in_typing(spark):
    df = spark.createDataFrame([("1", "2024-01-01")], "m string, d string")
    plan = plan_text(df.select(parse_money("m"), parse_date("d"), F.col("m")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
