"""Business KPIs over the base invoices: revenue, customers, services, stock, fleet.

Everything aggregates with partial (map-side) aggregation before any
shuffle.  Distinct counts are computed as a group-by on (group, value)
followed by a count, so no operator expands rows per distinct column.
Windows only run after aggregation to (group, month) or on a few result
rows; top lists use ``orderBy().limit()`` (per-partition top-k, then merge).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import DEFAULT_AS_OF, Tables, job
from servicebay.functions.columns import month_key, norm_status, safe_div
from servicebay.operators import line_items as li
from servicebay.operators.invoices import BASE_INVOICES_SQL, CURRENT_INVOICES_SQL
from servicebay.operators.ranking import global_rank, quartile_from_rank
from servicebay.operators.topk import top_k_per_group
from servicebay.plans import marts

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _sql(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def _rank_rows(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already-limited result (a handful of rows)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def _distinct_count(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    return (df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)))


# ------------------------------------------------------------ headline KPIs

@job
def global_kpis(t: Tables) -> DataFrame:
    """Headline KPIs per branch, in one pass over the base invoices.

    Each invoice becomes items keyed by kind: one customer item carrying its
    total and discount, one vehicle item and one item per service token.  A
    single aggregation per (branch, kind, key), partial before the shuffle,
    yields per-customer spend and the distinct vehicles and services; a second
    tiny aggregation folds them per branch.  The feed is scanned and collapsed
    once, whatever the number of KPIs.
    """
    svc = F.filter(F.transform(F.split(F.col("line_items"), ";"),
                               lambda tok: F.trim(F.split(tok, ":")[0])),
                   lambda x: x != F.lit(""))
    null_d = F.lit(None).cast("double")

    def item(kind, key, total, discount, n):
        return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                        total.alias("total"), discount.alias("discount"), F.lit(n).alias("n"))

    items = F.concat(
        F.array(item("c", F.col("customer_id"), F.col("total"), F.col("discount"), 1),
                item("v", F.col("vehicle_id"), null_d, null_d, 0)),
        F.transform(F.coalesce(svc, F.array().cast("array<string>")),
                    lambda x: item("s", x, null_d, null_d, 0)))
    per_key = (t.base.select("branch_id", F.explode(items).alias("i"))
               .select("branch_id", "i.*")
               .groupBy("branch_id", "kind", "key")
               .agg(F.sum("total").alias("s"), F.count("total").alias("nt"),
                    F.sum("discount").alias("d"), F.sum("n").alias("cnt")))
    c, v, sv = (F.col("kind") == "c"), (F.col("kind") == "v"), (F.col("kind") == "s")
    per = (per_key.groupBy("branch_id")
           .agg(F.sum(F.when(c, F.col("s"))).alias("rev"),
                F.sum(F.when(c, F.col("cnt"))).alias("invoices"),
                F.sum(F.when(c, F.col("nt"))).alias("nt"),
                F.sum(F.when(c, F.col("d"))).alias("disc"),
                F.count(F.when(c, 1)).alias("active_customers"),
                F.avg(F.when(c, F.coalesce(F.col("s"), F.lit(0.0)))).alias("mcv"),
                F.count(F.when(v & F.col("key").isNotNull(), 1)).alias("vehicles_served"),
                F.count(F.when(sv, 1)).alias("distinct_services")))
    return per.select("branch_id", F.round("rev", 2).alias("revenue"),
                      F.col("invoices").cast("bigint").alias("invoices"),
                      F.round(safe_div(F.col("rev"), F.col("nt")), 2).alias("avg_ticket"),
                      "active_customers", "vehicles_served", "distinct_services",
                      F.round("disc", 2).alias("discounts"),
                      F.round("mcv", 2).alias("mean_customer_value"))


GLOBAL_KPIS_SQL = _sql(BASE_INVOICES_SQL, """,
svc AS (
    SELECT branch_id, count(DISTINCT s) AS distinct_services FROM (
        SELECT branch_id, trim(split_part(tok, ':', 1)) AS s
        FROM (SELECT branch_id, unnest(string_split(line_items, ';')) AS tok FROM base))
    WHERE s <> '' GROUP BY branch_id
),
per_customer AS (
    SELECT branch_id, customer_id, coalesce(sum(total), 0) AS spend
    FROM base GROUP BY branch_id, customer_id
)
SELECT b.branch_id, round(sum(total), 2) AS revenue, count(*) AS invoices,
       round(avg(total), 2) AS avg_ticket, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT vehicle_id) AS vehicles_served,
       coalesce(any_value(svc.distinct_services), 0) AS distinct_services,
       round(sum(discount), 2) AS discounts,
       (SELECT round(avg(spend), 2) FROM per_customer p WHERE p.branch_id = b.branch_id)
           AS mean_customer_value
FROM base b LEFT JOIN svc USING (branch_id)
GROUP BY b.branch_id""")


@job
def monthly_revenue_cumulative(t: Tables) -> DataFrame:
    """Monthly revenue per branch with its running total."""
    monthly = (t.base.groupBy("branch_id", month_key().alias("month"))
               .agg(F.sum("total").alias("revenue")))
    running = (Window.partitionBy("branch_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative", F.sum("revenue").over(running))


MONTHLY_REVENUE_CUMULATIVE_SQL = _sql(BASE_INVOICES_SQL, """
SELECT branch_id, month, revenue,
       sum(revenue) OVER (PARTITION BY branch_id ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM (SELECT branch_id, strftime(invoice_date, '%Y-%m') AS month, sum(total) AS revenue
      FROM base GROUP BY 1, 2)""")


@job
def most_requested_services(t: Tables, n: int = 15) -> DataFrame:
    """The n services sold on the most invoice lines (quantity ignored)."""
    counts = (li.token_ids(t.base.select("line_items")).groupBy("service_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), "service_id").limit(n)
    names = t.catalog.select("service_id", "service_name")
    return (_rank_rows(top, [F.col("requests").desc(), "service_id"])
            .join(names, "service_id", "left")
            .select(F.col("rank").cast("int"), "service_id",
                    F.coalesce("service_name", F.col("service_id").cast("string")).alias("service"),
                    "requests"))


MOST_REQUESTED_SERVICES_SQL = _sql(BASE_INVOICES_SQL, """,
tok AS (
    SELECT TRY_CAST(trim(split_part(t, ':', 1)) AS BIGINT) AS service_id
    FROM (SELECT unnest(string_split(line_items, ';')) AS t FROM base)
    WHERE trim(t) <> '' AND regexp_full_match(trim(split_part(t, ':', 1)), '[+-]?[0-9]+')
),
top AS (
    SELECT service_id, count(*) AS requests FROM tok GROUP BY service_id
    ORDER BY requests DESC, service_id LIMIT 15
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, service_id) AS INTEGER) AS rank,
       service_id, coalesce(c.service_name, CAST(service_id AS VARCHAR)) AS service, requests
FROM top LEFT JOIN service_catalog c USING (service_id)""")


@job
def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The n customers with the highest spend."""
    per = (t.base.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend"),
                F.max("invoice_date").alias("last_visit")))
    order = [F.col("spend").desc_nulls_last(), F.col("customer_id")]
    top = per.orderBy(*order).limit(n)
    names = t.customers.select("customer_id", F.col("full_name").alias("customer_name"))
    return (_rank_rows(top, order).join(names, "customer_id", "left")
            .select(F.col("rank").cast("int"), "customer_id", "customer_name", "invoices",
                    "spend", "last_visit"))


TOP_CUSTOMERS_SQL = _sql(BASE_INVOICES_SQL, """,
per AS (
    SELECT customer_id, count(*) AS invoices, sum(total) AS spend,
           max(invoice_date) AS last_visit
    FROM base GROUP BY customer_id ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, c.full_name AS customer_name, invoices, spend, last_visit
FROM per LEFT JOIN shop_customers c USING (customer_id)""")


# ---------------------------------------------------------------- RFM

SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4)),
    ("Loyal", lambda r, f, m: (r >= 4) & (f >= 3)),
    ("High value", lambda r, f, m: (m >= 4) & (f >= 3)),
    ("Unscored", lambda r, f, m: (r == 0) & (f == 0) & (m == 0)),
    ("At risk", lambda r, f, m: (r <= 2) & (f <= 2)),
    ("Lost", lambda r, f, m: r <= 2),
    ("Active", lambda r, f, m: (r >= 3) & (f >= 2)),
)


def segment_of(r, f, m):
    expr = None
    for label, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Average")


def score_rfm(rfm: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Quartile scores 1-4 on recency, frequency and monetary, plus segment.

    Ranks are exact global positions from the range-partitioned rank helper
    (ordered by key group first, so a group's rows are contiguous); the
    position inside a group is the global position minus the group's first.
    """
    out = rfm
    for metric, name in (("recency_days", "r"), ("frequency", "f"), ("monetary", "m")):
        order = [F.col(k) for k in keys] + [F.col(metric), F.col("customer_id")]
        ranked = global_rank(out, order, rank_col=f"_{name}_pos", total_col=f"_{name}_all")
        if keys:
            groups = (ranked.groupBy(*keys)
                      .agg(F.min(f"_{name}_pos").alias("_first"),
                           F.count(F.lit(1)).alias(f"_{name}_n")))
            ranked = (ranked.join(groups, list(keys))
                      .withColumn(f"_{name}_pos", F.col(f"_{name}_pos") - F.col("_first") + 1)
                      .drop("_first", f"_{name}_all"))
        else:
            ranked = ranked.withColumnRenamed(f"_{name}_all", f"_{name}_n")
        k = quartile_from_rank(F.col(f"_{name}_pos"), F.col(f"_{name}_n"))
        score = (F.when(F.col(f"_{name}_n") >= 2, 5 - k).otherwise(0) if name == "r" else k)
        out = ranked.withColumn(f"{name}_score", score.cast("int")).drop(
            f"_{name}_pos", f"_{name}_n")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (out.withColumn("rfm_score", (r + f + m).cast("int"))
            .withColumn("segment", segment_of(r, f, m)))


def rfm_scored(t: Tables) -> DataFrame:
    return t.memo("rfm_scored", lambda: score_rfm(marts.rfm_base(t.base, t.customers)))


@job
def rfm_segments(t: Tables) -> DataFrame:
    """RFM quartile scores and one of seven segments per customer."""
    return rfm_scored(t).select("customer_id", "customer_name", "recency_days", "frequency",
                                "monetary", "r_score", "f_score", "m_score", "rfm_score",
                                "segment")


@job
def rfm_segment_counts(t: Tables) -> DataFrame:
    """Customers per segment, share, and the dominant segment."""
    counts = rfm_scored(t).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    # At most eight rows: global windows here are trivially small.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("customers").desc(), F.col("segment"))
    return (counts.withColumn("share", F.col("customers") / F.sum("customers").over(everything))
            .withColumn("dominant", F.row_number().over(order) == 1)
            .select("segment", "customers", "share", "dominant"))


# --------------------------------------------------------------- seasonality

@job
def seasonality_by_month(t: Tables) -> DataFrame:
    """Revenue and invoices per calendar month, all twelve months present."""
    per = (t.base.groupBy(F.month("invoice_date").alias("month_of_year"))
           .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices")))
    months = t.spark.range(1, 13).select(F.col("id").cast("int").alias("month_of_year"))
    return (months.join(per, "month_of_year", "left")
            .select("month_of_year", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices")))


SEASONALITY_BY_MONTH_SQL = _sql(BASE_INVOICES_SQL, """
SELECT CAST(m AS INTEGER) AS month_of_year, coalesce(sum(b.total), 0) AS revenue,
       count(b.invoice_id) AS invoices
FROM range(1, 13) r(m) LEFT JOIN base b ON month(b.invoice_date) = r.m
GROUP BY m""")


@job
def seasonality_by_weekday(t: Tables) -> DataFrame:
    """Revenue per day of the week, Monday (1) to Sunday (7), all present."""
    per = (t.base.groupBy((F.weekday("invoice_date") + 1).alias("day_number"))
           .agg(F.sum("total").alias("revenue")))
    days = t.spark.createDataFrame(list(enumerate(WEEKDAYS, start=1)),
                                   "day_number int, weekday string")
    return (days.join(per, "day_number", "left")
            .select("day_number", "weekday", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


SEASONALITY_BY_WEEKDAY_SQL = _sql(BASE_INVOICES_SQL, """
SELECT CAST(d AS INTEGER) AS day_number,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d] AS weekday,
       coalesce(sum(b.total), 0) AS revenue
FROM range(1, 8) r(d) LEFT JOIN base b ON isodow(b.invoice_date) = r.d
GROUP BY d""")


@job
def metric_correlations(t: Tables) -> DataFrame:
    """Pearson correlations of total, discount, tenure and year (16 pairs)."""
    reg = t.customers.select("customer_id", "registered_on")
    v = (t.base.join(reg, "customer_id", "left")
         .select(F.col("total").alias("total"), F.col("discount").alias("discount"),
                 F.datediff("invoice_date", "registered_on").cast("double").alias("tenure_days"),
                 F.year("invoice_date").cast("double").alias("year")))
    names = ["total", "discount", "tenure_days", "year"]
    def pearson(x: str, y: str) -> Column:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    aggs = [pearson(x, y).alias(f"{x}|{y}") for x in names for y in names]
    wide = v.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), F.col(f"`{x}|{y}`").alias("c"))
        for x in names for y in names])).alias("p")).select("p.*")
    return stacked.select("var_x", "var_y",
                          F.when(F.isnan("c"), None).otherwise(F.round("c", 3)).alias("correlation"))


@job
def visit_gaps(t: Tables) -> DataFrame:
    """Invoices and mean days between consecutive visits per customer.

    Consecutive gaps of a date-ordered series telescope, so their mean is
    (last - first) / (visits - 1): a plain aggregation, no per-customer
    window, which keeps a customer with a huge share of invoices cheap.
    """
    per = (t.base.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))
    names = t.customers.select("customer_id", F.col("full_name").alias("customer_name"))
    gap = F.when(F.col("invoices") > 1,
                 F.datediff("last", "first") / (F.col("invoices") - 1))
    return (per.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "invoices", gap.alias("avg_gap_days")))


VISIT_GAPS_SQL = _sql(BASE_INVOICES_SQL, """
SELECT customer_id, any_value(c.full_name) AS customer_name, count(*) AS invoices,
       avg(gap) AS avg_gap_days
FROM (SELECT customer_id,
             date_diff('day', lag(invoice_date) OVER (PARTITION BY customer_id
                 ORDER BY invoice_date, invoice_id), invoice_date) AS gap
      FROM base) g
JOIN shop_customers c USING (customer_id)
GROUP BY customer_id""")


@job
def service_kpis(t: Tables) -> DataFrame:
    """Service revenue, invoices with services and revenue per invoice."""
    lines = li.line_items_clean(t.base, t.customers, t.catalog)
    main = lines.agg(F.sum("subtotal").alias("rev"), F.count(F.lit(1)).alias("lines"),
                     F.count_distinct("invoice_id").alias("invoices_with_services"))
    return (main
            .select(F.round("rev", 2).alias("service_revenue"), "invoices_with_services",
                    "lines",
                    F.round(safe_div(F.col("rev"), F.col("invoices_with_services")), 2
                            ).alias("revenue_per_invoice")))


@job
def period_comparison(t: Tables, start: dt.date = dt.date(2025, 4, 1),
                      end: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Revenue, invoices, ticket and active customers vs the preceding period."""
    days = (end - start).days + 1
    prev_start, prev_end = start - dt.timedelta(days=days), start - dt.timedelta(days=1)
    d = F.col("invoice_date")
    tagged = (t.base.where(d.between(F.lit(prev_start), F.lit(end)))
              .withColumn("period", F.when(d >= F.lit(start), "current").otherwise("previous")))
    sums = tagged.groupBy("period").agg(F.sum("total").alias("revenue"),
                                        F.count(F.lit(1)).alias("invoices"),
                                        F.avg("total").alias("avg_ticket"))
    active = _distinct_count(tagged, ["period"], "customer_id", "active_customers")
    periods = t.spark.createDataFrame([("current",), ("previous",)], "period string")
    per = (periods.join(sums, "period", "left").join(active, "period", "left")
           .select("period",
                   F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                   F.coalesce("invoices", F.lit(0)).cast("double").alias("invoices"),
                   F.col("avg_ticket"),
                   F.coalesce("active_customers", F.lit(0)).cast("double").alias("active_customers")))
    metrics = ["revenue", "invoices", "avg_ticket", "active_customers"]
    long = per.select("period", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
    ])).alias("x")).select("period", "x.*")
    wide = (long.groupBy("metric")
            .agg(F.max(F.when(F.col("period") == "current", F.col("v"))).alias("current"),
                 F.max(F.when(F.col("period") == "previous", F.col("v"))).alias("previous")))
    return wide.select("metric", "current", "previous",
                       (safe_div(F.col("current") - F.col("previous"), F.col("previous")) * 100
                        ).alias("change_pct"))


@job
def invoice_status_counts(t: Tables) -> DataFrame:
    """Current invoices per normalised status (NULL status its own row)."""
    return (t.current.groupBy(norm_status().alias("status"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("total")))


INVOICE_STATUS_COUNTS_SQL = _sql(CURRENT_INVOICES_SQL, """
SELECT lower(trim(status)) AS status, count(*) AS invoices, sum(total) AS total
FROM cur GROUP BY 1""")


# --------------------------------------------------------------- inventory

@job
def inventory_kpis(t: Tables) -> DataFrame:
    """Stock value, low-stock count and mean margin per branch."""
    return (marts.inventory_state(t.stock).groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.round(F.sum("stock_value"), 2).alias("stock_value"),
                 F.count(F.when(F.col("stock_state") == "Low", 1)).alias("low_stock"),
                 F.round(F.avg("margin_pct"), 1).alias("avg_margin_pct")))


INVENTORY_KPIS_SQL = f"""
SELECT branch_id, count(*) AS products, round(sum(stock_value), 2) AS stock_value,
       count(*) FILTER (WHERE stock_state = 'Low') AS low_stock,
       round(avg(margin_pct), 1) AS avg_margin_pct
FROM ({marts.INVENTORY_STATUS_SQL}) s GROUP BY branch_id"""


@job
def inventory_by_category(t: Tables) -> DataFrame:
    """Units, value and low-stock count per branch and category."""
    return (marts.inventory_state(t.stock).groupBy("branch_id", "category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("stock_on_hand").cast("bigint").alias("units"),
                 F.round(F.sum("stock_value"), 2).alias("stock_value"),
                 F.count(F.when(F.col("stock_state") == "Low", 1)).alias("low_stock")))


INVENTORY_BY_CATEGORY_SQL = f"""
SELECT branch_id, category, count(*) AS products, sum(stock_on_hand) AS units,
       round(sum(stock_value), 2) AS stock_value,
       count(*) FILTER (WHERE stock_state = 'Low') AS low_stock
FROM ({marts.INVENTORY_STATUS_SQL}) s GROUP BY branch_id, category"""


# ------------------------------------------------------------------- fleet

def vehicle_age(as_of: dt.date):
    return F.greatest(F.lit(0), F.lit(as_of.year) - F.col("model_year"))


@job
def fleet_kpis(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Vehicles, makes, mean/max odometer and mean age of the fleet."""
    return t.vehicles.agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_distinct("make").alias("makes"),
        F.avg("odometer_km").alias("mean_km"), F.max("odometer_km").alias("max_km"),
        F.avg(F.when(F.col("model_year").isNotNull(), vehicle_age(as_of))).alias("mean_age"))


FLEET_KPIS_SQL = """
SELECT count(*) AS vehicles, count(DISTINCT make) AS makes, avg(odometer_km) AS mean_km,
       max(odometer_km) AS max_km,
       avg(CASE WHEN model_year IS NOT NULL THEN greatest(0, 2025 - model_year) END) AS mean_age
FROM vehicles"""


@job
def odometer_histogram(t: Tables, bins: int = 25) -> DataFrame:
    """Vehicle odometer readings in equal-width bins between min and max."""
    km = t.vehicles.select("odometer_km").where(F.col("odometer_km").isNotNull())
    lo = km.agg(F.min("odometer_km")).scalar()
    hi = km.agg(F.max("odometer_km")).scalar()
    w = (hi - lo) / bins
    b = F.when(w == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("odometer_km") - lo) / w) + 1, F.lit(bins))).cast("int")
    counts = km.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("vehicles"))
    frame = (t.spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .withColumn("lo", lo).withColumn("w", w).where(F.col("lo").isNotNull()))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles")))


AGE_BANDS = (("(0,3]", 0, 3), ("(3,6]", 3, 6), ("(6,10]", 6, 10), ("(10,15]", 10, 15),
             ("(15,200]", 15, 200))


@job
def vehicle_age_bins(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Vehicles per age band; ages outside every band form a NULL band."""
    age = vehicle_age(as_of)
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return t.vehicles.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("vehicles"))


VEHICLE_AGE_BINS_SQL = """
SELECT CASE WHEN a > 0 AND a <= 3 THEN '(0,3]' WHEN a > 3 AND a <= 6 THEN '(3,6]'
            WHEN a > 6 AND a <= 10 THEN '(6,10]' WHEN a > 10 AND a <= 15 THEN '(10,15]'
            WHEN a > 15 AND a <= 200 THEN '(15,200]' END AS band, count(*) AS vehicles
FROM (SELECT greatest(0, 2025 - model_year) AS a FROM vehicles) GROUP BY 1"""


@job
def top_vehicle_kpis(t: Tables, n: int = 50) -> DataFrame:
    """Revenue, visits, mean revenue and best vehicle among the top n."""
    top = marts.vehicle_revenue(t, n=n)
    order = [F.col("revenue").desc_nulls_last(), F.col("invoices").desc(), F.col("vehicle_id")]
    ranked = _rank_rows(top, order, "_r")
    return ranked.agg(
        F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices"),
        (F.sum("revenue") / F.count(F.lit(1))).alias("mean_revenue"),
        F.min_by("vehicle_id", "_r").alias("best_vehicle_id"),
        F.min_by("plate", "_r").alias("best_plate"))


# ------------------------------------------------------------ concentration

@job
def revenue_concentration(t: Tables, top_n: int = 10) -> DataFrame:
    """Share of each branch's revenue coming from its top customers."""
    spend = (t.base.groupBy("branch_id", "customer_id")
             .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("spend")))
    top = top_k_per_group(spend, ["branch_id"], [F.col("spend").desc(), F.col("customer_id")],
                          top_n, unique_col="customer_id")
    top_sum = top.groupBy("branch_id").agg(F.sum("spend").alias("top10_revenue"))
    total = spend.groupBy("branch_id").agg(F.sum("spend").alias("revenue"))
    share = F.col("top10_revenue") / F.col("revenue")
    return (total.where(F.col("revenue") > 0).join(top_sum, "branch_id")
            .select("branch_id", "revenue", "top10_revenue", share.alias("top10_share"),
                    (share >= 0.5).alias("concentrated")))


REVENUE_CONCENTRATION_SQL = _sql(BASE_INVOICES_SQL, """,
spend AS (SELECT branch_id, customer_id, coalesce(sum(total), 0) AS s FROM base GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY s DESC, customer_id) rn
           FROM spend)
SELECT branch_id, sum(s) AS revenue, sum(s) FILTER (WHERE rn <= 10) AS top10_revenue,
       sum(s) FILTER (WHERE rn <= 10) / sum(s) AS top10_share,
       sum(s) FILTER (WHERE rn <= 10) / sum(s) >= 0.5 AS concentrated
FROM ranked GROUP BY branch_id HAVING sum(s) > 0""")


def monthly_series(base: DataFrame, keys: list[str]) -> DataFrame:
    return base.groupBy(*keys, month_key().alias("month")).agg(F.sum("total").alias("revenue"))


@job
def revenue_trend(t: Tables) -> DataFrame:
    """Last three months of revenue vs the three before, per branch."""
    monthly = monthly_series(t.base, ["branch_id"])
    newest = Window.partitionBy("branch_id").orderBy(F.col("month").desc())
    per = (monthly.withColumn("_k", F.row_number().over(newest))
           .groupBy("branch_id")
           .agg(F.count(F.lit(1)).alias("months"),
                F.sum(F.when(F.col("_k") <= 3, F.col("revenue"))).alias("recent"),
                F.sum(F.when(F.col("_k").between(4, 6), F.col("revenue"))).alias("previous")))
    change = (F.col("recent") - F.col("previous")) / F.col("previous")
    return (per.where((F.col("months") >= 4) & (F.col("previous") != 0))
            .select("branch_id", "recent", "previous", change.alias("change"),
                    F.when(change >= 0.05, "up").when(change <= -0.05, "down")
                    .otherwise("stable").alias("trend")))


REVENUE_TREND_SQL = _sql(BASE_INVOICES_SQL, """,
m AS (SELECT branch_id, strftime(invoice_date, '%Y-%m') AS month, sum(total) AS revenue
      FROM base GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY month DESC) AS k FROM m),
p AS (SELECT branch_id, count(*) AS months, sum(revenue) FILTER (WHERE k <= 3) AS recent,
             sum(revenue) FILTER (WHERE k BETWEEN 4 AND 6) AS previous FROM k GROUP BY 1)
SELECT branch_id, recent, previous, (recent - previous) / previous AS change,
       CASE WHEN (recent - previous) / previous >= 0.05 THEN 'up'
            WHEN (recent - previous) / previous <= -0.05 THEN 'down' ELSE 'stable' END AS trend
FROM p WHERE months >= 4 AND previous <> 0""")


@job
def peak_trough_months(t: Tables) -> DataFrame:
    """Peak and trough calendar months of revenue."""
    s = seasonality_by_month(t)
    m = F.col("month_of_year")
    one = s.agg(
        F.max_by(m, F.struct(F.col("revenue"), -m)).alias("peak_month"),
        F.max(F.col("revenue")).alias("peak_revenue"),
        F.min_by(m, F.struct(F.col("revenue"), m)).alias("trough_month"),
        F.min(F.col("revenue")).alias("trough_revenue"),
        F.sum("revenue").alias("_total"))
    return (one.where(F.col("_total") > 0)
            .select("peak_month", "peak_revenue", "trough_month", "trough_revenue",
                    (F.col("peak_month") != F.col("trough_month")).alias("marked")))


# ------------------------------------------------------------- approximate

@job
def approx_active_customers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active customers per branch and month (HyperLogLog++)."""
    return (t.base.groupBy("branch_id", month_key().alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers")))


@job
def approx_spend_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of invoice totals per branch."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (t.base.where(F.col("total").isNotNull()).groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("n_totals"), q.alias("q"))
            .select("branch_id", "n_totals", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({marts.CUSTOMER_RFM_BASE_SQL}),
n AS (SELECT count(*) AS n FROM rfm),
r AS (
    SELECT rfm.*, n.n,
           row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS rf,
           row_number() OVER (ORDER BY monetary, customer_id) AS rm
    FROM rfm, n
),
s AS (
    SELECT *,
      CAST(CASE WHEN n < 2 THEN 0 ELSE 5 - greatest(1, ceil((rr - 1) * 4.0 / (n - 1))) END AS INTEGER) r,
      CAST(CASE WHEN n < 2 THEN 0 ELSE greatest(1, ceil((rf - 1) * 4.0 / (n - 1))) END AS INTEGER) f,
      CAST(CASE WHEN n < 2 THEN 0 ELSE greatest(1, ceil((rm - 1) * 4.0 / (n - 1))) END AS INTEGER) m
    FROM r
)
SELECT customer_id, customer_name, recency_days, frequency, monetary, r AS r_score,
       f AS f_score, m AS m_score, r + f + m AS rfm_score,
       CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
            WHEN m >= 4 AND f >= 3 THEN 'High value' WHEN r = 0 AND f = 0 AND m = 0 THEN 'Unscored'
            WHEN r <= 2 AND f <= 2 THEN 'At risk' WHEN r <= 2 THEN 'Lost'
            WHEN r >= 3 AND f >= 2 THEN 'Active' ELSE 'Average' END AS segment
FROM s"""

ODOMETER_HISTOGRAM_SQL = """
WITH v AS (SELECT odometer_km AS x FROM vehicles WHERE odometer_km IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 25 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((x - s.lo) / s.w) AS INTEGER) + 1, 25) END
             AS bin FROM v, s)
SELECT CAST(r.i AS INTEGER) AS bin, s.lo + (r.i - 1) * s.w AS lower, s.lo + r.i * s.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = r.i) AS vehicles
FROM range(1, 26) r(i), s WHERE s.lo IS NOT NULL"""

PERIOD_COMPARISON_SQL = _sql(BASE_INVOICES_SQL, """,
cur_p AS (SELECT * FROM base WHERE invoice_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
prev_p AS (SELECT * FROM base WHERE invoice_date BETWEEN DATE '2024-12-31' AND DATE '2025-03-31')
SELECT m, c, p, CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE (c - p) / p * 100 END AS change_pct FROM (
    SELECT 'revenue' AS m, coalesce((SELECT sum(total) FROM cur_p), 0) AS c,
           coalesce((SELECT sum(total) FROM prev_p), 0) AS p
    UNION ALL SELECT 'invoices', (SELECT count(*) FROM cur_p), (SELECT count(*) FROM prev_p)
    UNION ALL SELECT 'avg_ticket', (SELECT avg(total) FROM cur_p), (SELECT avg(total) FROM prev_p)
    UNION ALL SELECT 'active_customers', (SELECT count(DISTINCT customer_id) FROM cur_p),
                     (SELECT count(DISTINCT customer_id) FROM prev_p))""")

METRIC_CORRELATIONS_SQL = _sql(BASE_INVOICES_SQL, """,
v AS (SELECT b.total, b.discount,
             CAST(date_diff('day', c.registered_on, b.invoice_date) AS DOUBLE) AS tenure_days,
             CAST(year(b.invoice_date) AS DOUBLE) AS year
      FROM base b LEFT JOIN shop_customers c USING (customer_id)),
l AS (SELECT unnest(['total', 'discount', 'tenure_days', 'year']) AS name)
SELECT x.name AS var_x, y.name AS var_y,
       round((SELECT corr(CASE x.name WHEN 'total' THEN total WHEN 'discount' THEN discount
                                       WHEN 'tenure_days' THEN tenure_days ELSE year END,
                          CASE y.name WHEN 'total' THEN total WHEN 'discount' THEN discount
                                       WHEN 'tenure_days' THEN tenure_days ELSE year END)
              FROM v), 3) AS correlation
FROM l x, l y""")

SERVICE_KPIS_SQL = f"""WITH {BASE_INVOICES_SQL}, lines AS (WITH {li.LINE_ITEMS_CLEAN_SQL})
SELECT round(sum(subtotal), 2) AS service_revenue, count(DISTINCT invoice_id) AS invoices_with_services,
       count(*) AS lines, round(sum(subtotal) / nullif(count(DISTINCT invoice_id), 0), 2)
       AS revenue_per_invoice
FROM lines"""

TOP_VEHICLE_KPIS_SQL = f"""WITH top AS ({marts.VEHICLE_REVENUE_SQL}
    ORDER BY revenue DESC NULLS LAST, invoices DESC, vehicle_id LIMIT 50)
SELECT sum(revenue) AS revenue, sum(invoices) AS invoices, sum(revenue) / count(*) AS mean_revenue,
       arg_min(vehicle_id, rk) AS best_vehicle_id, arg_min(plate, rk) AS best_plate
FROM (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, invoices DESC, vehicle_id) AS rk
      FROM top)"""


@job
def visit_intervals(t: Tables) -> DataFrame:
    """Per base invoice, the customer's previous visit and the days since it.

    Visits are ordered by (invoice_date, invoice_id) within each customer.
    The lag runs on range partitions of (customer, date, id), so a customer
    with a large share of all invoices is spread over many tasks.
    """
    from servicebay.operators.ranking import lag_within_groups
    rows = t.base.select("invoice_id", "customer_id", "invoice_date")
    lagged = lag_within_groups(rows, ["customer_id"], [F.col("invoice_date"), F.col("invoice_id")],
                               "invoice_date", out_col="prev_visit")
    return lagged.select("invoice_id", "customer_id", "invoice_date", "prev_visit",
                         F.datediff("invoice_date", "prev_visit").alias("days_since_prev"))


VISIT_INTERVALS_SQL = _sql(BASE_INVOICES_SQL, """
SELECT invoice_id, customer_id, invoice_date,
       lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS prev_visit,
       CAST(date_diff('day', lag(invoice_date) OVER (PARTITION BY customer_id
            ORDER BY invoice_date, invoice_id), invoice_date) AS INTEGER) AS days_since_prev
FROM base""")
