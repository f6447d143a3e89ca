"""Revenue and customers over time: what was known earlier, what is known now, and what may come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.functions.columns import month_key, not_cancelled
from servicebay.operators.invoices import BASE_INVOICES_SQL
from servicebay.plans.forecast import revenue_forecast, revenue_series
from servicebay.plans.portfolio import scenario_grid


@job
def restated_revenue(t: Tables) -> DataFrame:
    """Revenue per branch and month as known at month end, and as known now.

    A version is an invoice's closed state for just the months that end while
    it is the latest one loaded.  It can only count for the month of its own
    date, so comparing that month's end with the load times of the version and
    its successor finds all closed states in one pass over the feed.
    """
    versions = (t.feed.select("invoice_id", "branch_id", "invoice_date", "total", "status", "updated_at")
                .repartition("invoice_id").dropDuplicates(["invoice_id", "updated_at"]))
    replaced_at = F.lead("updated_at").over(Window.partitionBy("invoice_id").orderBy("updated_at"))
    month_end = F.add_months(F.trunc("invoice_date", "month"), 1).cast("timestamp_ntz")
    states = (versions.withColumn("replaced_at", replaced_at)
              .where(F.col("invoice_date").isNotNull() & not_cancelled("status"))
              .select("invoice_id", "branch_id", month_key().alias("month"), "total",
                      F.col("replaced_at").isNull().alias("current"),
                      ((F.col("updated_at") < month_end)
                       & F.coalesce(F.col("replaced_at") >= month_end, F.lit(True))).alias("closed"))
              .where("current or closed"))
    # An invoice has at most one closed and one current state in a month.
    total = lambda state: F.sum(F.when(F.col(state), F.col("total")))
    invoices = states.groupBy("invoice_id", "branch_id", "month").agg(
        total("closed").alias("closed_total"), total("current").alias("current_total"),
        F.bool_or("closed").alias("closed"), F.bool_or("current").alias("current"))
    revenue = lambda state: F.coalesce(F.sum(f"{state}_total"), F.lit(0.0)).alias(f"{state}_revenue")
    return invoices.groupBy("branch_id", "month").agg(
        revenue("closed"), revenue("current"),
        F.count_if("closed").alias("closed_invoices"), F.count_if("current").alias("current_invoices"),
        F.count_if(F.expr("current and not closed")).alias("added"),
        F.count_if(F.expr("closed and not current")).alias("removed"))


# Month by month: pick each invoice's latest version before the month's end, then the latest of all.
RESTATED_REVENUE_SQL = """
WITH v AS (SELECT DISTINCT * FROM invoices),
months AS (SELECT DISTINCT date_trunc('month', invoice_date) AS m FROM v WHERE invoice_date IS NOT NULL),
closed AS (
    SELECT m, invoice_id, arg_max(struct_pack(b := branch_id, d := invoice_date, t := total, s := status), updated_at) AS r
    FROM months JOIN v ON v.updated_at < m + INTERVAL 1 MONTH GROUP BY 1, 2),
now AS (
    SELECT invoice_id, arg_max(struct_pack(b := branch_id, d := invoice_date, t := total, s := status), updated_at) AS r
    FROM v GROUP BY 1),
c AS (SELECT invoice_id, r.b AS branch_id, strftime(m, '%Y-%m') AS month, r.t AS total FROM closed
      WHERE date_trunc('month', r.d) = m AND coalesce(lower(trim(r.s)) <> 'cancelled', true)),
n AS (SELECT invoice_id, r.b AS branch_id, strftime(r.d, '%Y-%m') AS month, r.t AS total FROM now
      WHERE r.d IS NOT NULL AND coalesce(lower(trim(r.s)) <> 'cancelled', true))
SELECT branch_id, month, coalesce(sum(c.total), 0) AS closed_revenue, coalesce(sum(n.total), 0) AS current_revenue,
       count(c.invoice_id) AS closed_invoices, count(n.invoice_id) AS current_invoices,
       count(*) FILTER (c.invoice_id IS NULL) AS added, count(*) FILTER (n.invoice_id IS NULL) AS removed
FROM c FULL JOIN n USING (invoice_id, branch_id, month) GROUP BY 1, 2"""


@job
def customer_cohorts(t: Tables) -> DataFrame:
    """Customers by the month of their first visit: how many return, and what they spend, in each later month."""
    month = F.trunc("invoice_date", "month")
    # One row per customer and month, so a customer with many invoices is no burden.
    visits = t.base.groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("revenue"))
    first = visits.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = (visits.join(first, "customer_id").groupBy("cohort", since)
              .agg(F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    last = t.base.agg(F.max(month)).scalar()
    every = (first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
             .withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int")))))
    found = F.coalesce("active", F.lit(0))
    return every.join(active, ["cohort", "months_since"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", "customers", found.alias("active"),
        (found / F.col("customers")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


CUSTOMER_COHORTS_SQL = f"""
WITH {BASE_INVOICES_SQL},
f AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS c FROM base GROUP BY 1),
s AS (SELECT c, count(*) AS customers FROM f GROUP BY 1),
g AS (SELECT c, customers, unnest(generate_series(0, date_diff('month', c,
          (SELECT date_trunc('month', max(invoice_date)) FROM base)))) AS k FROM s)
SELECT strftime(g.c, '%Y-%m') AS cohort, CAST(k AS INTEGER) AS months_since, customers,
       count(DISTINCT b.customer_id) AS active, count(DISTINCT b.customer_id) / customers AS retention,
       coalesce(sum(b.total), 0) AS revenue
FROM g LEFT JOIN (SELECT f.c, base.* FROM base JOIN f USING (customer_id)) b
    ON b.c = g.c AND date_diff('month', g.c, date_trunc('month', b.invoice_date)) = k
GROUP BY g.c, k, customers"""


@job
def revenue_outlook(t: Tables) -> DataFrame:
    """Monthly revenue per branch in one series: history, forecast with its band, and three scenarios."""
    unknown = F.lit(None).cast("double")
    return (revenue_series(t).select("branch_id", F.lit("history").alias("kind"), "month", "revenue",
                                     unknown.alias("lower"), unknown.alias("upper"))
            .union(revenue_forecast(t).select("branch_id", F.lit("forecast"), "month", "predicted", "lower", "upper"))
            .union(scenario_grid(t).select("branch_id", "preset", "month", "revenue", unknown, unknown)))
