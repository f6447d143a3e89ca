"""Column expressions shared by the jobs.

All helpers build native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.  Parsing is strict and never throws under
ANSI mode: unparseable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """Trimmed text of optional sign and digits as BIGINT, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(WHOLE_NUMBER_RE), t.try_cast("bigint"))


def number(c: str | Column) -> Column:
    """Trimmed text of a plain decimal number as DOUBLE, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def norm_status(c: str | Column = "status") -> Column:
    """Status with case and surrounding blanks ignored."""
    return F.lower(F.trim(col(c)))


def not_cancelled(c: str | Column = "status") -> Column:
    """True unless the normalised status is 'cancelled' (NULL status kept)."""
    return ~F.coalesce(norm_status(c) == F.lit("cancelled"), F.lit(False))


def month_key(c: str | Column = "invoice_date") -> Column:
    """Calendar month as 'yyyy-MM' text."""
    return F.date_format(col(c), "yyyy-MM")


def months_back(c: str | Column, months: int) -> Column:
    """Date minus whole calendar months, day clamped to the month end."""
    return F.add_months(col(c), -months)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Calendar days from start to end."""
    return F.datediff(col(end), col(start))


def title_case(c: str | Column) -> Column:
    return F.initcap(col(c))
