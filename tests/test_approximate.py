"""Approximate queries against exact brute-force answers."""

import bisect

from churnlake.jobs import JOBS
from churnlake.plans.sql_base import with_lifecycle


def test_monthly_distinct_customers_within_five_percent(spark, duck, sf001):
    exact = dict(
        (m, (c, n))
        for m, c, n in duck.sql(
            with_lifecycle(
                "SELECT strftime(fecha_transaccion, '%Y-%m'), count(DISTINCT id_cliente), count(*) FROM used GROUP BY 1"
            )
        ).fetchall()
    )
    got = {r["mes"]: (r["clientes_aprox"], r["movimientos"]) for r in JOBS["approx_monthly_active_customers"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, (approx, moves) in got.items():
        distinct, rows = exact[month]
        assert moves == rows
        assert abs(approx - distinct) <= 0.05 * distinct, month


def test_daily_distinct_customers_within_five_percent(spark, duck, sf001):
    exact = dict(
        (d, (c, n))
        for d, c, n in duck.sql(
            with_lifecycle("SELECT fecha_transaccion, count(DISTINCT id_cliente), count(*) FROM used GROUP BY 1")
        ).fetchall()
    )
    got = {r["fecha"]: (r["clientes_aprox"], r["movimientos"]) for r in JOBS["approx_daily_active_customers"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (approx, moves) in got.items():
        distinct, rows = exact[day]
        assert moves == rows and abs(approx - distinct) <= 0.05 * distinct, day


def test_amount_quantiles_rank_within_one_percent(spark, duck, sf001):
    rows = duck.sql(
        with_lifecycle(
            "SELECT c.segmento_cliente, u.monto FROM used u JOIN cust c USING (id_cliente) WHERE u.monto IS NOT NULL"
        )
    ).fetchall()
    amounts = {}
    for segment, value in rows:
        amounts.setdefault(segment, []).append(value)
    got = JOBS["approx_amount_quantiles_by_segment"](spark, sf001).collect()
    assert {r["segmento_cliente"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["segmento_cliente"]])
        n = len(values)
        assert r["n"] == n
        for percent, col in ((50, "p50"), (90, "p90"), (99, "p99")):
            value = r[col]
            assert value in values
            lo, hi = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            # In hundredths of a rank: the target rank is percent * n / 100, the bound n / 100.
            target = percent * n
            distance = 0 if 100 * lo <= target <= 100 * hi else min(abs(100 * lo - target), abs(100 * hi - target))
            # In small groups no rank may lie that close; then the nearest rank is the best answer.
            nearest = min(max(1, (target + 50) // 100), n)
            assert distance <= max(n, abs(100 * nearest - target)), (r["segmento_cliente"], col, value)
