"""Data-quality reports over raw rows.  They flag and count; they never drop or fix rows.

Validation is opt-in: the typing jobs keep the lenient parsing rules, and these
operators say which rows those rules had to stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.tables import BATCH, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from churnlake.functions import day, is_blank, parse_date, parse_money, text_date

# Amount text that parses without surprises: optional currency, optional space, optional
# minus, digits with optional thousands commas, optional decimals.
PLAIN_AMOUNT = r"\A(S/|\$)? ?-?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]*)?|\.[0-9]+)\z"

# Reason codes, in the order they are reported.
MISSING_ID = "missing_id"
BAD_DATE = "bad_date"
MISSING_DATE = "missing_date"
FUTURE_DATE = "future_date"
BAD_AMOUNT = "bad_amount"
AMBIGUOUS_AMOUNT = "ambiguous_amount"
CONFLICT = "conflict"


def _reasons(*flags: tuple[str, object]) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in flags]))


def flag_transactions(raw: DataFrame) -> DataFrame:
    """Raw movements unchanged plus ``motivos``: the reasons each row is suspect."""
    typed_date = parse_date("fecha_transaccion")
    amount = parse_money("monto")
    motivos = _reasons(
        (MISSING_ID, is_blank("id_cliente")),
        (BAD_DATE, typed_date.isNull()),
        (FUTURE_DATE, typed_date > text_date(BATCH)),
        (BAD_AMOUNT, amount.isNull()),
        (AMBIGUOUS_AMOUNT, amount.isNotNull() & ~F.col("monto").rlike(PLAIN_AMOUNT)),
    )
    return raw.select(*TRANSACTION_COLUMNS, BATCH, motivos.alias("motivos"))


def flag_customers(raw: DataFrame) -> DataFrame:
    """Raw master rows unchanged plus ``motivos``.

    ``conflict`` marks rows whose (id, batch) pair was delivered with differing values;
    it needs one aggregation of the pair and a join back, with no per-group collection.
    """
    cols = list(CUSTOMER_COLUMNS) + [BATCH]
    row = F.struct(*cols)
    spread = (
        raw.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente", BATCH)
        .agg((~F.min(row).eqNullSafe(F.max(row))).alias("_conflict"))
        .where("_conflict")
    )
    flagged = raw.join(spread, ["id_cliente", BATCH], "left")
    birth, signup = parse_date("fecha_nacimiento"), parse_date("fecha_alta_cliente")

    def untyped(c: str, typed: F.Column) -> F.Column:
        return F.col(c).isNotNull() & typed.isNull()

    def empty(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) == "")

    motivos = _reasons(
        (MISSING_ID, is_blank("id_cliente")),
        (BAD_DATE, untyped("fecha_nacimiento", birth) | untyped("fecha_alta_cliente", signup)),
        (MISSING_DATE, empty("fecha_nacimiento") | empty("fecha_alta_cliente")),
        (FUTURE_DATE, (signup > text_date(BATCH)) | (birth > signup)),
        (CONFLICT, F.coalesce(F.col("_conflict"), F.lit(False))),
    )
    return flagged.select(*cols, motivos.alias("motivos"))


def quarantined(flagged: DataFrame) -> DataFrame:
    """Flagged rows: those with at least one reason."""
    return flagged.where(F.size("motivos") > 0)


def duplicate_rows(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) occurring two or more times."""
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") >= 2)
    )


def orphan_ids(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Movement ids matching no customer (exact text), with volume and batch range."""
    per_id = (
        movements.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("movimientos"),
            F.min(BATCH).alias("primer_lote"),
            F.max(BATCH).alias("ultimo_lote"),
        )
    )
    return per_id.join(customers.select("id_cliente"), "id_cliente", "left_anti")


def late_rows(typed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per batch with late rows: rows ``late_days`` or more behind the batch, the worst
    delay, and rows dated after their batch."""
    delay = F.datediff(text_date(BATCH), F.col("fecha_transaccion"))
    per_batch = (
        typed.where(F.col("fecha_transaccion").isNotNull())
        .groupBy(BATCH)
        .agg(
            F.count_if(delay >= late_days).alias("tardias"),
            F.max(delay).cast("int").alias("max_retraso"),
            F.count_if(delay < 0).alias("futuras"),
        )
    )
    return per_batch.where(F.col("tardias") > 0)


def volume_alerts(typed: DataFrame, as_of: str, days: int) -> DataFrame:
    """One row per calendar day from the first batch of typed movements to ``as_of``: its rows,
    those with id and date, their median over the ``days`` days before, and an alert.

    Each day hands its count on to the days that follow, so that no task sorts the calendar.
    """
    usable = F.col("id_cliente").isNotNull() & F.col("fecha_transaccion").isNotNull()
    batches = typed.groupBy(parse_date(BATCH).alias("dia")).agg(F.count("*").alias("filas"), F.count_if(usable).alias("utiles"))
    batches = batches.where((F.col("dia") <= day(as_of)))
    calendar = batches.agg(F.min("dia").alias("first")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", day(as_of))).alias("dia"))
    none = F.lit(0).cast("long")
    counts = calendar.join(batches, "dia", "left").select(
        "dia", F.coalesce("filas", none).alias("filas"), F.coalesce("utiles", none).alias("utiles")
    )
    later = F.explode(F.sequence(F.date_add("dia", 1), F.date_add("dia", days)))
    usual = counts.select(later.alias("dia"), "utiles").groupBy("dia").agg(F.median("utiles").alias("mediana"), F.count("*").alias("known"))
    usual = usual.where(F.col("known") == days).drop("known")
    alert = (
        F.when(F.col("filas") == 0, "falta")
        .when(F.col("utiles") < F.col("mediana") / 2, "bajo")
        .when(F.col("utiles") > F.col("mediana") * 2, "alto")
    )
    return counts.join(usual, "dia", "left").select(
        F.col("dia").cast("string").alias(BATCH), "filas", "utiles", "mediana", alert.alias("alerta")
    )
