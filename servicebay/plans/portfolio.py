"""Portfolio metrics per branch and the twelve-month what-if scenario grid.

All per-branch series are built by aggregating to (branch, month) first;
windows then run per branch over at most a few dozen month rows.  Scenario
presets and subscription plans are expanded with ``explode`` over literal
arrays, so the grid is a generator on the per-branch rows, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.functions.columns import month_key, months_back
from servicebay.operators.invoices import BASE_INVOICES_SQL
from servicebay.plans.analytics import score_rfm
from servicebay.plans.marts import rfm_base

# Scenario presets: (name, customer growth g, ticket growth tg, churn adjustment,
# next-best-action churn reduction).
PRESETS = (
    ("conservative", 0.03, 0.01, 1.0, 0.0),
    ("base", 0.08, 0.03, 1.0, 0.15),
    ("aggressive", 0.20, 0.06, 0.7, 0.40),
)
GROSS_MARGIN = 0.42          # variable cost = revenue x (1 - margin)
FIXED_COST_SHARE = 0.60      # fixed cost = monthly revenue of the base period x share
HORIZON_MONTHS = 12
RECOVERY_RATE = 0.30         # share of revenue at risk deemed recoverable
# Subscription plans with a monthly price (Enterprise is quoted, not listed).
PLAN_PRICES = (("Core", 150000.0), ("Pro", 450000.0))


def window_rows(base: DataFrame) -> DataFrame:
    """Base rows of each branch's last twelve months (after max - 12 months)."""
    maxd = base.groupBy("branch_id").agg(F.max("invoice_date").alias("max_date"))
    return (base.join(maxd, "branch_id")
            .where(F.col("invoice_date") > months_back("max_date", 12)))


def _base_12m(t: Tables) -> DataFrame:
    """One pass: customer and month items of the window rows, aggregated per key."""
    w = window_rows(t.base)
    null_d = F.lit(None).cast("double")
    items = F.array(
        F.struct(F.lit("c").alias("kind"), F.col("customer_id").cast("string").alias("key"),
                 F.col("total").alias("total")),
        F.struct(F.lit("m").alias("kind"), month_key().alias("key"), null_d.alias("total")))
    per_key = (w.select("branch_id", "max_date", F.explode(items).alias("i"))
               .select("branch_id", "max_date", "i.*")
               .groupBy("branch_id", "kind", "key")
               .agg(F.max("max_date").alias("max_date"), F.sum("total").alias("s"),
                    F.count("total").alias("nt")))
    c = F.col("kind") == "c"
    per = (per_key.groupBy("branch_id")
           .agg(F.max("max_date").alias("max_date"),
                F.count(F.when(c, 1)).alias("active_customers"),
                F.sum(F.when(c, F.col("s"))).alias("revenue_12m"),
                F.sum(F.when(c, F.col("nt"))).alias("_nt"),
                F.count(F.when(~c, 1)).cast("int").alias("months_in_sample")))
    return per.select("branch_id", "max_date", "active_customers", "revenue_12m",
                      F.try_divide(F.col("revenue_12m"), F.nullif(F.col("_nt"), F.lit(0))
                                   ).alias("avg_ticket"),
                      "months_in_sample", F.month("max_date").alias("last_month"))


@job
def portfolio_base_12m(t: Tables) -> DataFrame:
    """Active customers, revenue, ticket, months and last month of the last 12 months."""
    return t.memo("base_12m", lambda: _base_12m(t))


def _implicit_churn(t: Tables) -> DataFrame:
    w = window_rows(t.base)
    monthly = (w.select("branch_id", month_key().alias("month"), "customer_id").distinct()
               .groupBy("branch_id", "month").agg(F.count(F.lit(1)).alias("c")))
    asc = Window.partitionBy("branch_id").orderBy("month")
    desc = Window.partitionBy("branch_id").orderBy(F.col("month").desc())
    per = (monthly.withColumn("_a", F.row_number().over(asc))
           .withColumn("_d", F.row_number().over(desc))
           .groupBy("branch_id")
           .agg(F.count(F.lit(1)).cast("int").alias("months"),
                F.avg(F.when(F.col("_a") <= 3, F.col("c"))).alias("first3"),
                F.avg(F.when(F.col("_d") <= 3, F.col("c"))).alias("last3"),
                F.max(F.when(F.col("_a") == 1, F.col("c"))).alias("first1"),
                F.max(F.when(F.col("_d") == 1, F.col("c"))).alias("last1")))
    m = F.col("months")
    ratio = (F.when(m >= 6, F.try_divide(F.col("last3"), F.nullif(F.col("first3"), F.lit(0))))
             .when(m >= 2, F.try_divide(F.col("last1").cast("double"),
                                        F.nullif(F.col("first1"), F.lit(0)))))
    retention = F.coalesce(ratio, F.lit(1.0))
    churn = F.round(F.least(F.lit(0.12), F.greatest(F.lit(0.005), 1 - retention)), 4)
    return per.select("branch_id", "months", retention.alias("retention"), churn.alias("churn"))


@job
def implicit_churn(t: Tables) -> DataFrame:
    """Monthly churn implied by the change in monthly active customers."""
    return t.memo("implicit_churn", lambda: _implicit_churn(t))


def _seasonal_factors(t: Tables) -> DataFrame:
    per = (t.base.groupBy("branch_id", F.month("invoice_date").alias("month_of_year"))
           .agg(F.sum("total").alias("revenue")))
    branch = Window.partitionBy("branch_id")
    return (per.withColumn("_mean", F.avg("revenue").over(branch))
            .withColumn("_n", F.count(F.lit(1)).over(branch))
            .where((F.col("_n") >= 3) & (F.col("_mean") != 0))
            .select("branch_id", "month_of_year", "revenue",
                    F.round(F.col("revenue") / F.col("_mean"), 4).alias("factor")))


@job
def seasonal_factors(t: Tables) -> DataFrame:
    """Month-of-year revenue over the branch's mean month (>= 3 months present)."""
    return t.memo("seasonal_factors", lambda: _seasonal_factors(t))


@job
def portfolio_health(t: Tables) -> DataFrame:
    """ARPU, churn, retention, LTV, revenue at risk and recoverable value per branch."""
    b12 = portfolio_base_12m(t)
    ch = implicit_churn(t)
    scored = score_rfm(rfm_base(t.base, t.customers, ("branch_id",)), ("branch_id",))
    at_risk = F.col("segment").isin("At risk", "Lost")
    risk = (scored.groupBy("branch_id")
            .agg(F.sum("monetary").alias("portfolio_value"),
                 F.coalesce(F.sum(F.when(at_risk, F.col("monetary"))), F.lit(0.0)
                            ).alias("at_risk_revenue"),
                 F.count(F.when(at_risk, 1)).alias("at_risk_customers")))
    arpu = F.col("revenue_12m") / 12 / F.greatest(F.col("active_customers"), F.lit(1))
    churn = F.col("churn")
    return (b12.join(ch, "branch_id").join(risk, "branch_id")
            .select("branch_id", "active_customers", "revenue_12m", arpu.alias("arpu_monthly"),
                    "churn", F.greatest(F.lit(0.0), 1 - churn).alias("retention"),
                    F.when(churn == 0, F.lit(0.0)).otherwise(arpu / churn).alias("ltv"),
                    "portfolio_value", "at_risk_revenue", "at_risk_customers",
                    F.when(F.col("portfolio_value") == 0, F.lit(0.0))
                    .otherwise(F.col("at_risk_revenue") / F.col("portfolio_value"))
                    .alias("share_at_risk"),
                    (F.col("at_risk_revenue") * RECOVERY_RATE).alias("recoverable")))


@job
def monthly_sparklines(t: Tables) -> DataFrame:
    """Revenue, active customers and ARPU per branch and month over its last 12 months."""
    w = window_rows(t.base).withColumn("month", month_key())
    rev = w.groupBy("branch_id", "month").agg(F.sum("total").alias("rev"))
    cust = (w.select("branch_id", "month", "customer_id").distinct()
            .groupBy("branch_id", "month").agg(F.count(F.lit(1)).alias("customers")))
    return (rev.join(cust, ["branch_id", "month"])
            .select("branch_id", "month", F.round("rev", 2).alias("revenue"), "customers",
                    F.when(F.col("customers") > 0, F.round(F.col("rev") / F.col("customers"), 2))
                    .otherwise(F.lit(0.0)).alias("arpu")))


def _scenario_raw(t: Tables) -> DataFrame:
    """Unrounded grid: branch x preset x step."""
    b12 = portfolio_base_12m(t)
    ch = implicit_churn(t).select("branch_id", F.col("churn").alias("h"))
    presets = F.array(*[F.struct(F.lit(n).alias("preset"), F.lit(g).alias("g"),
                                 F.lit(tg).alias("tg"), F.lit(ca).alias("churn_adj"),
                                 F.lit(nba).alias("nba"))
                        for n, g, tg, ca, nba in PRESETS])
    t0 = F.when(F.coalesce(F.col("avg_ticket"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(
        F.col("avg_ticket"))
    grid = (b12.join(ch, "branch_id")
            .select("branch_id", "max_date", "revenue_12m", "months_in_sample", "last_month",
                    F.col("active_customers").cast("double").alias("c0"), t0.alias("t0"), "h",
                    F.explode(presets).alias("p"))
            .select("*", "p.*").drop("p")
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)))))
    i = F.col("step")
    churn = F.greatest(F.lit(0.0), F.round(F.col("h") * F.col("churn_adj"), 4) * (1 - F.col("nba")))
    grid = (grid.withColumn("_churn", churn)
            .withColumn("month_of_year", ((F.col("last_month") - 1 + i) % 12 + 1).cast("int")))
    factors = seasonal_factors(t).select("branch_id", "month_of_year", "factor")
    customers = F.col("c0") * F.pow((1 + F.col("g") / 12) * (1 - F.col("_churn")), i)
    ticket = F.col("t0") * F.pow(1 + F.col("tg") / 12, i)
    fixed = F.col("revenue_12m") / F.greatest(F.lit(12), F.col("months_in_sample")) * FIXED_COST_SHARE
    revenue = customers * ticket * F.coalesce(F.col("factor"), F.lit(1.0))
    return (grid.join(factors, ["branch_id", "month_of_year"], "left")
            .select("branch_id", "preset", "step",
                    F.date_format(F.add_months("max_date", i), "yyyy-MM").alias("month"),
                    customers.alias("customers"), ticket.alias("ticket"),
                    revenue.alias("revenue"), (revenue * (1 - GROSS_MARGIN)).alias("variable_cost"),
                    fixed.alias("fixed_cost"),
                    (revenue - revenue * (1 - GROSS_MARGIN) - fixed).alias("ebitda")))


@job
def scenario_grid(t: Tables) -> DataFrame:
    """Twelve-month projection per branch under three presets (rounded outputs)."""
    def build():
        raw = _scenario_raw(t)
        return raw.select("branch_id", "preset", F.col("step").cast("int"), "month",
                          F.round("customers", 1).alias("customers"),
                          *[F.round(c, 2).alias(c) for c in
                            ("ticket", "revenue", "variable_cost", "fixed_cost", "ebitda")])
    return t.memo("scenario_grid", build)


@job
def scenario_comparison(t: Tables) -> DataFrame:
    """Twelve-month totals per preset vs the conservative preset and the last year."""
    g = scenario_grid(t)
    tot = (g.groupBy("branch_id", "preset")
           .agg(F.sum("revenue").alias("total_revenue"), F.sum("ebitda").alias("total_ebitda"),
                F.round(F.max(F.when(F.col("step") == HORIZON_MONTHS, F.col("customers"))), 0
                        ).alias("final_customers")))
    branch = Window.partitionBy("branch_id")

    def cons(c: str):
        # Three rows per branch: the window only spans that branch's presets.
        return F.max(F.when(F.col("preset") == "conservative", F.col(c))).over(branch)

    b12 = portfolio_base_12m(t).select("branch_id", "revenue_12m")
    return (tot.join(b12, "branch_id")
            .select("branch_id", "preset", "total_revenue", "total_ebitda", "final_customers",
                    F.when(F.col("total_revenue") == 0, F.lit(0.0))
                    .otherwise(F.col("total_ebitda") / F.col("total_revenue")).alias("ebitda_margin"),
                    (F.col("total_revenue") - cons("total_revenue")).alias("delta_revenue"),
                    (F.col("total_ebitda") - cons("total_ebitda")).alias("delta_ebitda"),
                    F.when(F.col("revenue_12m") != 0,
                           (F.col("total_revenue") / F.col("revenue_12m") - 1) * 100
                           ).alias("vs_last12_pct")))


@job
def plan_value(t: Tables) -> DataFrame:
    """Value of each priced plan per branch against its yearly cost."""
    health = portfolio_health(t).select("branch_id", "recoverable")
    aggressive = (scenario_comparison(t).where(F.col("preset") == "aggressive")
                  .select("branch_id", "delta_revenue"))
    plans = F.array(*[F.struct(F.lit(n).alias("plan"), F.lit(p).alias("monthly_price"))
                      for n, p in PLAN_PRICES])
    rows = (health.join(aggressive, "branch_id")
            .select("branch_id", "recoverable", "delta_revenue", F.explode(plans).alias("x"))
            .select("branch_id", "x.plan", "x.monthly_price", "recoverable", "delta_revenue"))
    annual = F.col("monthly_price") * 12
    total = F.greatest(F.col("delta_revenue"), F.col("recoverable"))
    return rows.select("branch_id", "plan", "monthly_price", annual.alias("annual_cost"),
                       "recoverable", "delta_revenue", total.alias("total_value"),
                       (total / annual).alias("roi"))


# The same definitions in DuckDB SQL, as independent checks.
_WINDOW_SQL = BASE_INVOICES_SQL + """,
mx AS (SELECT branch_id, max(invoice_date) AS max_date FROM base GROUP BY branch_id),
w AS (SELECT b.*, mx.max_date FROM base b JOIN mx USING (branch_id)
      WHERE b.invoice_date > mx.max_date - INTERVAL 12 MONTH),
b12 AS (
    SELECT branch_id, max(max_date) AS max_date, count(DISTINCT customer_id) AS active_customers,
           sum(total) AS revenue_12m, avg(total) AS avg_ticket,
           CAST(count(DISTINCT strftime(invoice_date, '%Y-%m')) AS INTEGER) AS months_in_sample,
           CAST(month(max(max_date)) AS INTEGER) AS last_month
    FROM w GROUP BY branch_id
),
mc AS (SELECT branch_id, strftime(invoice_date, '%Y-%m') AS month,
              count(DISTINCT customer_id) AS c FROM w GROUP BY 1, 2),
mr AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY month) AS a,
              row_number() OVER (PARTITION BY branch_id ORDER BY month DESC) AS d FROM mc),
mp AS (SELECT branch_id, count(*) AS months, avg(c) FILTER (WHERE a <= 3) AS f3,
              avg(c) FILTER (WHERE d <= 3) AS l3, max(c) FILTER (WHERE a = 1) AS f1,
              max(c) FILTER (WHERE d = 1) AS l1 FROM mr GROUP BY branch_id),
ch AS (
    SELECT branch_id, CAST(months AS INTEGER) AS months, ret AS retention,
           round(least(0.12, greatest(0.005, 1 - ret)), 4) AS churn
    FROM (SELECT *, CASE WHEN months >= 6 AND f3 <> 0 THEN l3 / f3
                         WHEN months >= 2 AND months < 6 AND f1 <> 0 THEN l1 / f1
                         ELSE 1.0 END AS ret FROM mp)
),
sper AS (SELECT branch_id, CAST(month(invoice_date) AS INTEGER) AS month_of_year,
                sum(total) AS revenue FROM base GROUP BY 1, 2),
sf AS (
    SELECT branch_id, month_of_year, revenue, round(revenue / mean, 4) AS factor
    FROM (SELECT *, avg(revenue) OVER (PARTITION BY branch_id) AS mean,
                 count(*) OVER (PARTITION BY branch_id) AS n FROM sper)
    WHERE n >= 3 AND mean <> 0
)"""

PORTFOLIO_BASE_12M_SQL = f"WITH {_WINDOW_SQL}\nSELECT * FROM b12"
IMPLICIT_CHURN_SQL = f"WITH {_WINDOW_SQL}\nSELECT * FROM ch"
SEASONAL_FACTORS_SQL = f"WITH {_WINDOW_SQL}\nSELECT * FROM sf"

MONTHLY_SPARKLINES_SQL = f"""WITH {_WINDOW_SQL}
SELECT branch_id, strftime(invoice_date, '%Y-%m') AS month, round(sum(total), 2) AS revenue,
       count(DISTINCT customer_id) AS customers,
       round(sum(total) / count(DISTINCT customer_id), 2) AS arpu
FROM w GROUP BY 1, 2"""

PORTFOLIO_HEALTH_SQL = f"""WITH {_WINDOW_SQL},
rfm AS (SELECT b.branch_id, b.customer_id,
               date_diff('day', max(b.invoice_date), max(mx.max_date)) AS recency_days,
               count(*) AS frequency, coalesce(sum(b.total), 0) AS monetary
        FROM base b JOIN mx USING (branch_id) GROUP BY 1, 2),
rk AS (SELECT *, count(*) OVER (PARTITION BY branch_id) AS n,
              row_number() OVER (PARTITION BY branch_id ORDER BY recency_days, customer_id) AS rr,
              row_number() OVER (PARTITION BY branch_id ORDER BY frequency, customer_id) AS rf,
              row_number() OVER (PARTITION BY branch_id ORDER BY monetary, customer_id) AS rm
       FROM rfm),
sc AS (SELECT *,
         CASE WHEN n < 2 THEN 0 ELSE 5 - greatest(1, ceil((rr - 1) * 4.0 / (n - 1))) END AS r,
         CASE WHEN n < 2 THEN 0 ELSE greatest(1, ceil((rf - 1) * 4.0 / (n - 1))) END AS f,
         CASE WHEN n < 2 THEN 0 ELSE greatest(1, ceil((rm - 1) * 4.0 / (n - 1))) END AS m
       FROM rk),
seg AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
                       WHEN m >= 4 AND f >= 3 THEN 'High value'
                       WHEN r = 0 AND f = 0 AND m = 0 THEN 'Unscored'
                       WHEN r <= 2 AND f <= 2 THEN 'At risk' WHEN r <= 2 THEN 'Lost'
                       WHEN r >= 3 AND f >= 2 THEN 'Active' ELSE 'Average' END AS segment
        FROM sc),
risk AS (SELECT branch_id, sum(monetary) AS pv,
                coalesce(sum(monetary) FILTER (WHERE segment IN ('At risk', 'Lost')), 0) AS ar,
                count(*) FILTER (WHERE segment IN ('At risk', 'Lost')) AS ac
         FROM seg GROUP BY branch_id)
SELECT branch_id, active_customers, revenue_12m,
       revenue_12m / 12 / greatest(active_customers, 1) AS arpu_monthly, churn,
       greatest(0, 1 - churn) AS retention,
       CASE WHEN churn = 0 THEN 0 ELSE revenue_12m / 12 / greatest(active_customers, 1) / churn END AS ltv,
       pv AS portfolio_value, ar AS at_risk_revenue, ac AS at_risk_customers,
       CASE WHEN pv = 0 THEN 0 ELSE ar / pv END AS share_at_risk, 0.30 * ar AS recoverable
FROM b12 JOIN ch USING (branch_id) JOIN risk USING (branch_id)"""

SCENARIO_GRID_SQL = f"""WITH {_WINDOW_SQL},
presets(preset, g, tg, ca, nba) AS (VALUES ('conservative', 0.03, 0.01, 1.0, 0.0),
                                           ('base', 0.08, 0.03, 1.0, 0.15),
                                           ('aggressive', 0.20, 0.06, 0.7, 0.40)),
x AS (SELECT b.branch_id, p.preset, s.i AS step, b.max_date, b.revenue_12m,
             b.months_in_sample, b.last_month, CAST(b.active_customers AS DOUBLE) AS c0,
             CASE WHEN coalesce(b.avg_ticket, 0) = 0 THEN 1.0 ELSE b.avg_ticket END AS t0,
             greatest(0, round(ch.churn * p.ca, 4) * (1 - p.nba)) AS churn, p.g, p.tg
      FROM b12 b JOIN ch USING (branch_id) CROSS JOIN presets p CROSS JOIN range(1, 13) s(i)),
y AS (SELECT x.*, c0 * pow((1 + g / 12) * (1 - churn), step) AS cust,
             t0 * pow(1 + tg / 12, step) AS ticket,
             revenue_12m / greatest(12, months_in_sample) * 0.60 AS fixed,
             coalesce(sf.factor, 1.0) AS factor
      FROM x LEFT JOIN sf ON sf.branch_id = x.branch_id
                         AND sf.month_of_year = ((x.last_month - 1 + x.step) % 12) + 1)
SELECT branch_id, preset, CAST(step AS INTEGER) AS step,
       strftime(max_date + to_months(CAST(step AS INTEGER)), '%Y-%m') AS month,
       round(cust, 1) AS customers, round(ticket, 2) AS ticket,
       round(cust * ticket * factor, 2) AS revenue,
       round(cust * ticket * factor * 0.58, 2) AS variable_cost, round(fixed, 2) AS fixed_cost,
       round(cust * ticket * factor * 0.42 - fixed, 2) AS ebitda
FROM y"""
