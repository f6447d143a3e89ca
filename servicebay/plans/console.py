"""SQL console: read-only SQL over the raw tables and mart views.

``register_views`` exposes every raw table and mart view of a context as a
temporary view; ``run_sql`` runs one read-only statement (a query starting
with SELECT or WITH) with named parameters through ``spark.sql``.  Catalyst
plans the statement like any DataFrame job.
"""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.plans import marts
from servicebay.sources.raw import RAW_TABLES

READ_ONLY = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


def register_views(t: Tables, prefix: str = "") -> list[str]:
    """Register raw tables and mart views as temp views; return their names."""
    names = []
    for name in RAW_TABLES:
        t.raw(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, fn in marts.mart_views().items():
        fn(t).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def run_sql(t: Tables, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run one read-only statement over the registered views."""
    if not READ_ONLY.match(statement) or ";" in statement.strip().rstrip(";"):
        raise ValueError("only a single SELECT or WITH statement is allowed")
    register_views(t)
    # As a subquery only a query parses: WITH ... INSERT is a syntax error here.
    return t.spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=args or {})


REVENUE_BY_MAKE_MONTH_STATEMENT = """
SELECT d.make, d.month, round(sum(d.total), 2) AS revenue, count(*) AS invoices
FROM invoices_with_dimensions d
WHERE d.month IS NOT NULL AND d.status IS DISTINCT FROM 'cancelled' AND d.make IS NOT NULL
  AND d.month >= :from_month
GROUP BY d.make, d.month
"""


@job
def revenue_by_make_month(t: Tables, from_month: str = "0000-00") -> DataFrame:
    """Revenue and invoices per vehicle make and month, as SQL over the mart views."""
    return run_sql(t, REVENUE_BY_MAKE_MONTH_STATEMENT, {"from_month": from_month}).select(
        "make", "month", "revenue", F.col("invoices").cast("bigint"))


REVENUE_BY_MAKE_MONTH_SQL = f"""WITH {marts.CURRENT_INVOICES_SQL}
SELECT v.make, strftime(i.invoice_date, '%Y-%m') AS month, round(sum(i.total), 2) AS revenue,
       count(*) AS invoices
FROM cur i JOIN vehicles v ON v.vehicle_id = i.vehicle_id
WHERE i.invoice_date IS NOT NULL
  AND (lower(trim(i.status)) IS NULL OR lower(trim(i.status)) <> 'cancelled')
GROUP BY 1, 2"""
