"""Raw (all-text) batches to typed rows.

Typing never drops a row: bad dates and amounts become NULL.  Columns outside the
dataset layout are dropped, the layout order is fixed and the batch column goes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructType

from churnlake.tables import BATCH, CUSTOMERS, LEGACY_BATCH, TYPED_CUSTOMERS, TYPED_TRANSACTIONS, columns_of
from churnlake.functions import parse_date, parse_money


def stamp_batch(df: DataFrame, run_date: str) -> DataFrame:
    """Add the constant batch date ``fecha_rutina``."""
    return df.withColumn(BATCH, F.lit(run_date))


def select_batch(raw: DataFrame, run_date: str | None = None) -> DataFrame:
    """Rows of batch ``run_date``, or of every batch, with the batch column ``fecha_rutina``.

    Legacy loads call it ``fecha``.  Rows without a batch column all belong to ``run_date``.
    """
    found = [name for name in (BATCH, LEGACY_BATCH) if name in raw.columns]
    if not found:
        return raw if run_date is None else stamp_batch(raw, run_date)
    rows = raw if run_date is None else raw.where(raw[found[0]] == run_date)
    return rows.withColumnRenamed(found[0], BATCH)


# How raw text becomes a column of a typed layout; other types pass the text through.
TYPING = {DateType: parse_date, DecimalType: parse_money}


def typed_columns(raw: DataFrame, layout: StructType) -> DataFrame:
    """The columns of ``layout`` in its order, each typed by the rule for its type."""
    return raw.select(*[TYPING.get(type(f.dataType), F.col)(f.name).alias(f.name) for f in layout])


def conform_transactions(raw: DataFrame) -> DataFrame:
    """Typed movements: real dates, decimal(18,2) amounts, text passed through unchanged."""
    return typed_columns(raw, TYPED_TRANSACTIONS)


def conform_customers(raw: DataFrame) -> DataFrame:
    """Typed master rows: real birth and sign-up dates, text passed through unchanged."""
    return typed_columns(raw, TYPED_CUSTOMERS)


def conform(raw: DataFrame, dataset: str) -> DataFrame:
    """Type ``raw`` under the layout of ``dataset``; an unknown dataset is a ``ValueError``."""
    key = dataset.strip().lower()
    columns_of(key)
    if key == CUSTOMERS:
        return conform_customers(raw)
    return conform_transactions(raw)
