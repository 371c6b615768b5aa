"""Free-text cleanup that keeps case, accents and Unicode composition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions._cols import as_col

# Any run of white space, Unicode-aware (tabs, CR, LF, no-break and ideographic spaces...).
WHITESPACE_RUN = r"(?U)\s+"


def collapse_whitespace(raw: Column | str) -> Column:
    """Each white-space run becomes one space; leading and trailing spaces go."""
    return F.trim(F.regexp_replace(as_col(raw), WHITESPACE_RUN, " "))


def blank_to_null(raw: Column | str) -> Column:
    """Collapse white space, trim, and turn the empty result into NULL.  Idempotent."""
    cleaned = collapse_whitespace(raw)
    return F.when(cleaned != "", cleaned)


def is_blank(raw: Column | str) -> Column:
    """True for NULL or text that is empty after trimming spaces."""
    c = as_col(raw)
    return c.isNull() | (F.trim(c) == "")
