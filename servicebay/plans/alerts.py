"""Rule-based alerts per branch and their summary.

Each rule is its own small DataFrame with one alert schema; the feed is their
union.  Per-branch "first 10" uses the salted top-k helper, so a branch with
a huge stock list never becomes one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import DEFAULT_AS_OF, Tables, job
from servicebay.functions.columns import norm_status
from servicebay.operators.topk import top_k_per_group
from servicebay.plans.analytics import monthly_revenue_cumulative
from servicebay.plans.inventory import (
    REPLENISHMENT_CTES_SQL,
    REPLENISHMENT_SELECT_SQL,
    replenishment_plan,
)

LOW_STOCK_PER_BRANCH = 10
DROP_THRESHOLD = -0.20
PENDING_DAYS = 60


def _shape(df: DataFrame, alert_type: str, severity: str, subject=None, value=None,
           amount=None) -> DataFrame:
    none_long, none_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    return df.select(F.lit(alert_type).alias("alert_type"), F.col("branch_id").cast("int"),
                     (subject if subject is not None else none_long).cast("bigint").alias("subject_id"),
                     F.lit(severity).alias("severity"),
                     (value if value is not None else none_double).cast("double").alias("value"),
                     (amount if amount is not None else none_double).cast("double").alias("amount"))


def low_stock_alerts(t: Tables) -> DataFrame:
    reorder = replenishment_plan(t).where(F.col("action") == "Reorder")
    first = top_k_per_group(reorder, ["branch_id"], [F.col("product_id")],
                            LOW_STOCK_PER_BRANCH, unique_col="product_id")
    return _shape(first, "low_stock", "critical", F.col("product_id"), F.col("order_qty"))


def revenue_drop_alerts(t: Tables) -> DataFrame:
    monthly = monthly_revenue_cumulative(t)
    newest = Window.partitionBy("branch_id").orderBy(F.col("month").desc())
    last2 = (monthly.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= 2)
             .groupBy("branch_id")
             .agg(F.max(F.when(F.col("_k") == 1, F.col("revenue"))).alias("last"),
                  F.max(F.when(F.col("_k") == 2, F.col("revenue"))).alias("prev")))
    ratio = (F.col("last") - F.col("prev")) / F.col("prev")
    hit = last2.where((F.col("prev") > 0) & (ratio < DROP_THRESHOLD))
    return _shape(hit, "revenue_drop", "critical", value=ratio)


def pending_invoice_alerts(t: Tables, as_of: dt.date) -> DataFrame:
    old = t.current.where((norm_status() == "pending")
                          & (F.datediff(F.lit(as_of), F.col("invoice_date")) > PENDING_DAYS))
    per = old.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("amt"))
    return _shape(per, "pending_invoices", "medium", value=F.col("n"), amount=F.col("amt"))


@job
def alert_feed(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Low stock, month-over-month revenue drop and long-pending invoice alerts."""
    return t.memo(("alert_feed", as_of), lambda: (
        low_stock_alerts(t).unionByName(revenue_drop_alerts(t))
        .unionByName(pending_invoice_alerts(t, as_of))))


@job
def alert_summary(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Alerts by severity and type."""
    return (alert_feed(t, as_of=as_of).groupBy("severity", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts")))


ALERT_FEED_SQL = f"""WITH {REPLENISHMENT_CTES_SQL},
base AS (SELECT * FROM cur WHERE invoice_date IS NOT NULL
          AND coalesce(lower(trim(status)) <> 'cancelled', true)
          AND customer_id IN (SELECT customer_id FROM shop_customers)
          AND vehicle_id IN (SELECT vehicle_id FROM vehicles)),
rp AS ({REPLENISHMENT_SELECT_SQL}),
low AS (SELECT * EXCLUDE (rn_) FROM (
            SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY product_id) AS rn_
            FROM rp WHERE action = 'Reorder') WHERE rn_ <= 10),
m AS (SELECT branch_id, strftime(invoice_date, '%Y-%m') AS month, sum(total) AS revenue
      FROM base GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY month DESC) AS k FROM m),
l2 AS (SELECT branch_id, max(revenue) FILTER (WHERE k = 1) AS last,
              max(revenue) FILTER (WHERE k = 2) AS prev FROM k WHERE k <= 2 GROUP BY 1),
pend AS (SELECT branch_id, count(*) AS n, sum(total) AS amt FROM cur
         WHERE lower(trim(status)) = 'pending'
           AND date_diff('day', invoice_date, DATE '2025-07-01') > 60 GROUP BY 1)
SELECT 'low_stock' AS alert_type, branch_id, product_id AS subject_id, 'critical' AS severity,
       CAST(order_qty AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS amount FROM low
UNION ALL
SELECT 'revenue_drop', branch_id, NULL, 'critical', (last - prev) / prev, NULL FROM l2
WHERE prev > 0 AND (last - prev) / prev < -0.20
UNION ALL
SELECT 'pending_invoices', branch_id, NULL, 'medium', CAST(n AS DOUBLE), amt FROM pend"""
