"""Randomised comparisons with plain-Python versions of the same rules."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from churnlake.functions import parse_date, parse_money
from churnlake.operators.activity import daily_activity, episodes_of, reactivations

MONEY_ALPHABET = list("0123456789..--,,  $S/()e") + ["USD", "−", "S/.", "N/A"]


def python_money(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.\-]", "", text)
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept):
        return None
    value = Decimal(kept).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e16") else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None
    return parsed


def test_money_rule_matches_python(spark):
    rng = random.Random(7)
    samples = [None, ""] + ["".join(rng.choice(MONEY_ALPHABET) for _ in range(rng.randint(1, 12))) for _ in range(600)]
    samples += [str(rng.randint(0, 10**18)) + "." + str(rng.randint(0, 9999)) for _ in range(100)]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    for text, value in zip(samples, got, strict=True):
        try:
            want = python_money(text)
        except InvalidOperation:
            want = None
        assert value == want, (text, value, want)


def test_date_rule_matches_python(spark):
    rng = random.Random(11)
    samples = [None, "", "2024-02-29", "2023-02-29"]
    for _ in range(500):
        y, m, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
        style = rng.randint(0, 4)
        if style == 0:
            samples.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif style == 1:
            samples.append(f"{y}-{m}-{d}")
        elif style == 2:
            samples.append(f"{d:02d}/{m:02d}/{y}")
        elif style == 3:
            samples.append(f" {y:04d}-{m:02d}-{d:02d}")
        else:
            samples.append(f"{y:04d}-{m:02d}-{d:02d} 10:30:00")
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    for text, value in zip(samples, got, strict=True):
        assert value == python_date(text), (text, value)


def python_returns(days_by_id, amounts, gap=60):
    """Returns per customer from sorted distinct active days (brute force)."""
    out = []
    for cid, days in days_by_id.items():
        active = sorted(set(days))
        starts = [i for i in range(1, len(active)) if (active[i] - active[i - 1]).days >= gap]
        for k, i in enumerate(starts):
            end = starts[k + 1] if k + 1 < len(starts) else len(active)
            window = set(active[i:end])
            moves = [x for x in days if x in window]
            total = sum((a for x, a in zip(days, amounts[cid], strict=True) if x in window and a is not None), Decimal(0))
            out.append((cid, (active[i] - active[i - 1]).days, active[i], len(moves), total))
    return sorted(out)


def test_returns_match_brute_force(spark):
    rng = random.Random(3)
    start = date(2023, 1, 1)
    days_by_id, amounts, rows = {}, {}, []
    for c in range(40):
        cid = f"C{c:03d}"
        n = rng.randint(0, 30)
        days = [start + timedelta(days=int(rng.expovariate(1 / 200)) if rng.random() < 0.5 else rng.randint(0, 700)) for _ in range(n)]
        days += [rng.choice(days)] if days and rng.random() < 0.5 else []
        money = [None if rng.random() < 0.1 else Decimal(rng.randint(1, 99999)) / 100 for _ in days]
        days_by_id[cid], amounts[cid] = days, money
        rows += [(cid, d, a) for d, a in zip(days, money, strict=True)]
    used = spark.createDataFrame(rows, "id_cliente string, fecha_transaccion date, monto decimal(18,2)")
    got = reactivations(episodes_of(daily_activity(used))).collect()
    got = sorted(
        (r["id_cliente"], r["dias_abandono"], r["fecha_reactivacion"], r["transacciones_post_reactivacion"],
         r["monto_post_reactivacion"])
        for r in got
    )
    assert got == python_returns(days_by_id, amounts)
