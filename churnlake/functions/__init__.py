"""Column expressions.  Every function returns a ``Column`` built from Spark built-ins only,
so it stays inside whole-stage code generation."""

from churnlake.functions._cols import day
from churnlake.functions.lifecycle import (
    age_years,
    customer_status,
    days_between,
    month_label,
    month_number,
    months_inclusive,
    yyyymmdd,
)
from churnlake.functions.parsing import parse_date, parse_money, text_date
from churnlake.functions.text import blank_to_null, collapse_whitespace, is_blank

__all__ = [
    "age_years",
    "blank_to_null",
    "collapse_whitespace",
    "customer_status",
    "day",
    "days_between",
    "is_blank",
    "month_label",
    "month_number",
    "months_inclusive",
    "parse_date",
    "parse_money",
    "text_date",
    "yyyymmdd",
]
