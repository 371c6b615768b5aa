"""Customer master: delta deliveries merged into one current row per customer,
versioned history, conflicting deliveries and text cleanup.

Every merge is an aggregation (``max`` over a struct), so the work is combined map-side
before the shuffle and a customer with many deliveries never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.tables import BATCH, CUSTOMER_COLUMNS
from churnlake.functions import blank_to_null
from churnlake.operators.heavy_keys import heavy_keys, join_heavy_apart

# Master values in tie-break order: within one batch the greatest tuple wins
# (NULL lowest, text by code point).
WINNER_ORDER = (
    "fecha_alta_cliente",
    "nombre_completo",
    "segmento_cliente",
    "ciudad",
    "genero",
    "fecha_nacimiento",
)
MASTER_VALUES = CUSTOMER_COLUMNS[1:]
TEXT_COLUMNS = ("id_cliente", "nombre_completo", "genero", "ciudad", "segmento_cliente")


def batch_winners(typed: DataFrame) -> DataFrame:
    """One row per (non-NULL id, batch): that batch's winning master values."""
    return (
        typed.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente", BATCH)
        .agg(F.max(F.struct(*WINNER_ORDER)).alias("w"))
        .select("id_cliente", BATCH, *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER])
    )


def _current_from_winners(winners: DataFrame) -> DataFrame:
    merged = winners.groupBy("id_cliente").agg(
        F.max(F.struct(BATCH, *WINNER_ORDER)).alias("w"),
        F.min(BATCH).alias("primera_entrega"),
        F.count(F.lit(1)).alias("entregas"),
    )
    return merged.select(
        "id_cliente",
        *[F.col(f"w.{c}").alias(c) for c in MASTER_VALUES],
        F.col(f"w.{BATCH}").alias(BATCH),
        "primera_entrega",
        "entregas",
    )


def current_master(typed: DataFrame, run_date: str | None = None) -> DataFrame:
    """Current master as of ``run_date``: one row per non-NULL ``id_cliente`` (exact text).

    The winning row comes from the id's latest batch on or before ``run_date``; inside that
    batch the greatest row by :data:`WINNER_ORDER` wins.  ``primera_entrega`` is the id's
    first batch and ``entregas`` the number of batches that delivered it.
    """
    rows = typed if run_date is None else typed.where(F.col(BATCH) <= run_date)
    return _current_from_winners(batch_winners(rows))


def merge_master_delta(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert typed delta batches into a current-master table.

    ``delta`` must only hold batches later than those already merged (the daily flow);
    the result then equals :func:`current_master` over all batches at once.
    """
    previous = current.select(
        "id_cliente",
        F.col(BATCH),
        *WINNER_ORDER,
        F.col("primera_entrega"),
        F.col("entregas"),
    )
    fresh = batch_winners(delta).select(
        "id_cliente",
        BATCH,
        *WINNER_ORDER,
        F.col(BATCH).alias("primera_entrega"),
        F.lit(1).cast("long").alias("entregas"),
    )
    merged = previous.unionByName(fresh).groupBy("id_cliente").agg(
        F.max(F.struct(BATCH, *WINNER_ORDER)).alias("w"),
        F.min("primera_entrega").alias("primera_entrega"),
        F.sum("entregas").alias("entregas"),
    )
    return merged.select(
        "id_cliente",
        *[F.col(f"w.{c}").alias(c) for c in MASTER_VALUES],
        F.col(f"w.{BATCH}").alias(BATCH),
        "primera_entrega",
        "entregas",
    )


def customer_versions(typed: DataFrame) -> DataFrame:
    """Versioned history: one row per period in which a customer's master values held.

    A version opens at the id's first batch and at every batch whose winning row differs
    from the previous one (NULL equal to NULL).  ``valido_hasta`` is the next version's
    batch, NULL for the open version.  The windows run over per-batch winners, so a
    customer's window is bounded by its number of deliveries, not by its rows.
    """
    return customer_versions_from_winners(batch_winners(typed).select("id_cliente", BATCH, *MASTER_VALUES))


def apply_history_delta(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Close open versions whose values change in ``delta`` and append the new versions.

    ``delta`` holds typed batches later than any batch already in ``history``.
    Untouched customers keep their rows as they are.
    """
    fresh = batch_winners(delta).select("id_cliente", BATCH, *MASTER_VALUES)
    touched = fresh.select("id_cliente").distinct()
    open_now = (
        history.where("vigente")
        .join(touched, "id_cliente", "left_semi")
        .select("id_cliente", F.col("valido_desde").alias(BATCH), *MASTER_VALUES)
    )
    combined = customer_versions_from_winners(open_now.unionByName(fresh))
    kept = history.join(touched, "id_cliente", "left_anti")
    reopened = history.where(~F.col("vigente")).join(touched, "id_cliente", "left_semi")
    return kept.unionByName(reopened).unionByName(combined)


def customer_versions_from_winners(winners: DataFrame) -> DataFrame:
    """:func:`customer_versions` over rows that are already one per (id, batch)."""
    by_id = Window.partitionBy("id_cliente").orderBy(BATCH)
    values = F.struct(*MASTER_VALUES)
    prev = F.lag(values).over(by_id)
    opened = winners.select("*", (prev.isNull() | ~prev.eqNullSafe(values)).alias("_opens")).where("_opens")
    versions = opened.select(
        "id_cliente",
        F.col(BATCH).alias("valido_desde"),
        F.lead(BATCH).over(by_id).alias("valido_hasta"),
        *MASTER_VALUES,
    )
    return versions.select(
        "id_cliente",
        "valido_desde",
        "valido_hasta",
        F.col("valido_hasta").isNull().alias("vigente"),
        *MASTER_VALUES,
    )


def with_values_of_the_day(movements: DataFrame, versions: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Each typed movement with ``values`` and ``valido_desde`` of the customer version that was
    valid on its date; NULL where there was none.

    Versions are gathered per customer, at most one for each delivery.  So every movement meets
    one row, and heavy accounts can be joined apart.
    """
    known = versions.groupBy("id_cliente").agg(F.collect_list(F.struct("valido_desde", "valido_hasta", *values)).alias("versions"))
    joined = join_heavy_apart(movements, known, "id_cliente", heavy_keys(movements, "id_cliente"))
    moved = F.col("fecha_transaccion").cast("string")

    def valid(version: Column) -> Column:
        return (version["valido_desde"] <= moved) & (version["valido_hasta"].isNull() | (moved < version["valido_hasta"]))

    found = F.get(F.filter("versions", valid), F.lit(0))
    return joined.select(*movements.columns, *(found[c].alias(c) for c in (*values, "valido_desde")))


def master_conflicts(raw: DataFrame) -> DataFrame:
    """(id, batch) pairs delivered as two or more differing rows (exact text, NULL = NULL).

    ``filas`` counts the rows of the pair, ``versiones`` its distinct rows.
    """
    cols = list(CUSTOMER_COLUMNS) + [BATCH]
    distinct_rows = raw.where(F.col("id_cliente").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("id_cliente", BATCH)
        .agg(F.sum("n").alias("filas"), F.count(F.lit(1)).alias("versiones"))
        .where(F.col("versiones") >= 2)
        .select("id_cliente", BATCH, "filas", "versiones")
    )


def normalize_text(df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Collapse white space, trim and turn empty text into NULL in ``columns``.

    Case, accents and Unicode composition are kept, and the column order is unchanged.
    """
    wanted = set(columns)
    return df.select([blank_to_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def segment_changes(typed: DataFrame) -> DataFrame:
    """(id, previous segment, new segment, batch) for every version whose segment differs
    from the previous version's (NULL equal to NULL)."""
    versions = customer_versions(typed)
    by_id = Window.partitionBy("id_cliente").orderBy("valido_desde")
    previous = F.lag("segmento_cliente").over(by_id)
    first = F.row_number().over(by_id) == 1
    marked = versions.select(
        "id_cliente",
        "valido_desde",
        previous.alias("segmento_anterior"),
        F.col("segmento_cliente").alias("segmento_nuevo"),
        first.alias("_first"),
    )
    return marked.where(~F.col("_first") & ~F.col("segmento_anterior").eqNullSafe(F.col("segmento_nuevo"))).drop(
        "_first"
    )
