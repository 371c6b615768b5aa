"""Typing of raw text: calendar dates and two-place money amounts.

Bad input never fails a job; it becomes NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.tables import MONEY
from churnlake.functions._cols import as_col

# A raw date must be exactly four digits, dash, two digits, dash, two digits.
# "$" would also match before a final line break.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Everything that is not a digit, a dot or a minus sign is removed from an amount.
MONEY_NOISE = r"[^0-9.\-]"


def parse_date(raw: Column | str) -> Column:
    """``yyyy-MM-dd`` text that names a real calendar day, else NULL (no trimming)."""
    c = as_col(raw)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def text_date(raw: Column | str) -> Column:
    """Batch-date text (always well formed when written by this library) as a date."""
    return F.try_to_date(as_col(raw), "yyyy-MM-dd")


def parse_money(raw: Column | str) -> Column:
    """Keep digits, '.' and '-', then read as decimal(18,2), rounding half up.

    Empty, malformed or overflowing (over 16 integer digits) text is NULL.  The rule is
    lenient on purpose, so ``'12,50'`` reads as 1250.00 and ``'(75.00)'`` as 75.00; the
    validation operators flag such values as ambiguous.
    """
    return F.regexp_replace(as_col(raw), MONEY_NOISE, "").try_cast(MONEY)
