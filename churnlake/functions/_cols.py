from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value: Column | str) -> Column:
    """A column name or an existing Column."""
    return F.col(value) if isinstance(value, str) else value


def day(iso: str) -> Column:
    """Literal date from ISO ``yyyy-MM-dd`` text."""
    return F.to_date(F.lit(iso))
