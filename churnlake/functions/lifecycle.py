"""Date arithmetic behind the customer lifecycle: age, tenure, recency, frequency, status.

Arguments are Columns or column names; use :func:`day` for a literal date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.tables import ABANDONED, ABANDONED_DAYS, ACTIVE, INACTIVE, INACTIVE_DAYS
from churnlake.functions._cols import as_col, day


def yyyymmdd(d: Column | str) -> Column:
    """Integer key ``year*10000 + month*100 + day`` of a date (NULL stays NULL)."""
    c = as_col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def age_years(birth: Column | str, as_of: Column | str) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    Computed as ``floor((yyyymmdd(as_of) - yyyymmdd(birth)) / 10000)``, so a 29 February
    birthday is reached on 1 March in common years, and a birth date after ``as_of`` gives
    a negative age.
    """
    diff = yyyymmdd(as_of) - yyyymmdd(birth)
    return F.floor(diff / F.lit(10000)).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``start`` is later)."""
    return F.datediff(as_col(end), as_col(start))


def month_number(d: Column | str) -> Column:
    """Months since year 0: ``year*12 + month - 1``; differences give calendar-month distance."""
    c = as_col(d)
    return F.year(c) * 12 + F.month(c) - 1


def months_inclusive(first: Column | str, last: Column | str) -> Column:
    """Calendar months from ``first``'s month to ``last``'s month, both included."""
    return month_number(last) - month_number(first) + 1


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(as_col(d), "yyyy-MM")


def customer_status(
    idle_days: Column | str,
    inactive: int = INACTIVE_DAYS,
    abandoned: int = ABANDONED_DAYS,
) -> Column:
    """``activo`` under ``inactive`` idle days, ``abandonado`` at ``abandoned`` or more,
    ``inactivo`` in between and for customers with no activity (NULL idle days)."""
    d = as_col(idle_days)
    return (
        F.when(d.isNull(), F.lit(INACTIVE))
        .when(d < inactive, F.lit(ACTIVE))
        .when(d >= abandoned, F.lit(ABANDONED))
        .otherwise(F.lit(INACTIVE))
    )


__all__ = [
    "age_years",
    "customer_status",
    "day",
    "days_between",
    "month_label",
    "month_number",
    "months_inclusive",
    "yyyymmdd",
]
