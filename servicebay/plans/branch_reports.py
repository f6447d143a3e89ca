"""The tables of five management reports, for all branches at once.

Every table is computed for all branches in one job: ranks, limits and
reference days are those of each branch's own rows.  Only the churn and the
revenue model learn from all branches.  A table is stored once, whatever the
number of reports that show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicebay.context import DEFAULT_AS_OF, Tables, job
from servicebay.operators import line_items as li
from servicebay.operators.topk import top_k_per_group
from servicebay.plans import analytics, churn, forecast, marts, recommend
from servicebay.plans.inventory import replenishment_plan
from servicebay.sources.tables import read_table, replace_table

KEY = ("branch_id",)
REPORTS = {
    "summary": ("kpis", "sales", "seasonality", "actions"),
    "sales": ("sales", "seasonality", "services"),
    "customers": ("segments", "top_customers", "churn", "actions"),
    "inventory": ("stock", "services"),
    "forecasts": ("revenue", "demand", "churn", "stock"),
}
INSIGHTS = "insights"
MAX_INSIGHTS = 6


def seasonality(t: Tables) -> DataFrame:
    """Revenue and invoices per branch and calendar month, all twelve months present."""
    found = (t.base.groupBy(*KEY, F.month("invoice_date").alias("month_of_year"))
             .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices")))
    months = found.select(*KEY).distinct().withColumn("month_of_year", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.join(found, [*KEY, "month_of_year"], "left").select(
        *KEY, "month_of_year", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"))


def services(t: Tables, n: int = 15) -> DataFrame:
    """The n services that each branch sold on the most invoice lines."""
    counts = (li.token_ids(t.base.select(*KEY, "line_items")).groupBy(*KEY, "service_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    top = top_k_per_group(counts, list(KEY), [F.col("requests").desc(), F.col("service_id")], n, unique_col="service_id")
    return (top.join(t.catalog.select("service_id", "service_name"), "service_id", "left")
            .select(*KEY, F.col("rank").cast("int").alias("rank"), "service_id",
                    F.coalesce("service_name", F.col("service_id").cast("string")).alias("service"), "requests"))


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The n customers who spent most at each branch."""
    per = (t.base.groupBy(*KEY, "customer_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend"), F.max("invoice_date").alias("last_visit")))
    top = top_k_per_group(per, list(KEY), [F.col("spend").desc_nulls_last(), F.col("customer_id")], n,
                          unique_col="customer_id")
    names = t.customers.select("customer_id", F.col("full_name").alias("customer_name"))
    return top.join(names, "customer_id", "left").select(
        *KEY, F.col("rank").cast("int").alias("rank"), "customer_id", "customer_name", "invoices", "spend", "last_visit")


def demand(t: Tables) -> DataFrame:
    """Unit forecast of the services that each branch sold most."""
    top = top_k_per_group(forecast.trend_table(t, KEY), list(KEY), [F.col("lines").desc(), F.col("service_id")],
                          forecast.FORECAST_SERVICES, unique_col="service_id")
    return forecast.extend_trends(top.where(F.col("months") >= forecast.MIN_TREND_MONTHS), forecast.HORIZON, KEY)


def customer_values(t: Tables) -> DataFrame:
    """Recency, frequency and monetary value per branch and customer."""
    return t.memo("branch_rfm", lambda: marts.rfm_base(t.base, t.customers, KEY))


def churn_scores(t: Tables) -> DataFrame:
    return t.memo("branch_churn", lambda: churn.score_churn(
        t, churn.value_features(customer_values(t), t.customers, KEY), KEY))


def actions(t: Tables, n: int = 25) -> DataFrame:
    """The n most pressing customer actions of each branch."""
    owned = customer_values(t).select(*KEY, "customer_id").join(
        t.vehicles.select("customer_id", "vehicle_id"), "customer_id").select(*KEY, "vehicle_id")
    due = recommend.due_services(t, DEFAULT_AS_OF, KEY, owned)
    chosen = churn.choose_actions(churn_scores(t), recommend.spend_percentiles(customer_values(t), keys=KEY), due, KEY)
    top = top_k_per_group(chosen, list(KEY), [F.col("priority").desc(), F.col("customer_id")], n, unique_col="customer_id")
    return top.select(*KEY, F.col("rank").cast("int").alias("rank"), *churn.ACTION_COLUMNS)


def segments(t: Tables) -> DataFrame:
    return analytics.score_rfm(customer_values(t), KEY).select(
        *KEY, "customer_id", "customer_name", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_score", "segment")


SECTIONS = {
    "kpis": analytics.global_kpis, "sales": analytics.monthly_revenue_cumulative, "seasonality": seasonality,
    "actions": actions, "services": services, "segments": segments, "top_customers": top_customers,
    "churn": lambda t: churn_scores(t).drop("recency_days"), "stock": replenishment_plan,
    "revenue": forecast.revenue_forecast, "demand": demand,
}


def insights(stored: dict[str, DataFrame]) -> DataFrame:
    """Up to six ranked findings per branch, from its stored tables: rank, kind, tone, value, detail."""
    newest = Window.partitionBy(*KEY).orderBy(F.desc("month"))
    halves = (stored["sales"].withColumn("k", F.row_number().over(newest)).groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("months"), F.sum(F.when(F.col("k") <= 3, F.col("revenue"))).alias("recent"),
                   F.sum(F.when(F.col("k").between(4, 6), F.col("revenue"))).alias("before"))
              .where("months >= 4 and before != 0").withColumn("change", 100 * (F.col("recent") / F.col("before") - 1)))
    revenue = stored["sales"].groupBy(*KEY).agg(F.sum("revenue").alias("all"))
    biggest = (stored["top_customers"].groupBy(*KEY).agg(F.sum("spend").alias("top")).join(revenue, list(KEY))
               .where(F.col("all") != 0).withColumn("share", 100 * F.col("top") / F.col("all")))
    order = F.struct("revenue", -F.col("month_of_year"))
    season = stored["seasonality"].where("invoices > 0").groupBy(*KEY).agg(
        F.max("revenue").alias("peak"), F.max_by("month_of_year", order).alias("high"),
        F.min_by("month_of_year", F.struct("revenue", "month_of_year")).alias("low"))
    visits = stored["segments"].groupBy(*KEY).agg(
        F.avg("frequency").alias("visits"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("segment").isin("At risk", "Lost")).alias("risk"))
    stock = stored["stock"].groupBy(*KEY).agg(F.count_if(F.col("action") == "Reorder").alias("low"))
    positive, negative, note = F.lit("positive"), F.lit("negative"), F.lit("note")

    def finding(df, order, kind, tone, value, text, *shown):
        return df.select(*KEY, F.lit(order).alias("ord"), F.lit(kind).alias("kind"), tone.alias("tone"),
                         F.col(value).cast("double").alias("value"), F.format_string(text, *shown).alias("detail"))

    found = finding(halves, 1, "trend", F.when(F.col("change") >= 5, positive).when(F.col("change") <= -5, negative)
                    .otherwise(note), "change", "%.1f%% change of revenue in three months", "change")
    for more in (
        finding(biggest, 2, "concentration", F.when(F.col("share") >= 50, negative).otherwise(positive), "share",
                "%.1f%% of revenue from the ten biggest customers", "share"),
        finding(season, 3, "seasonality", note, "peak", "peak month %d, trough month %d", "high", "low"),
        finding(visits, 4, "visits", note, "visits", "%.2f visits per customer", "visits"),
        finding(visits, 5, "segments", F.when(F.col("risk") > 0, negative).otherwise(positive), "risk",
                "%d of %d customers at risk or lost", "risk", "n"),
        finding(stock, 6, "critical_stock", F.when(F.col("low") > 0, negative).otherwise(positive), "low",
                "%d products to reorder", "low"),
        finding(stored["services"].where("rank = 1"), 7, "top_service", positive, "requests", "%s", "service"),
    ):
        found = found.union(more)
    urgency = F.when(F.col("tone") == "negative", 0).when(F.col("tone") == "positive", 1).otherwise(2)
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(urgency, "ord"))  # seven rows a branch
    return (found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= MAX_INSIGHTS)
            .select(*KEY, "rank", "kind", "tone", "value", "detail"))


def reports_layer(t: Tables) -> str:
    return f"{t.lake}/reports"


def report_table(spark: SparkSession, layer: str, section: str, branch_id: int) -> DataFrame:
    """One stored report table as a branch sees it; ``section`` may also be 'insights'."""
    return read_table(spark, layer, section).where(F.col("branch_id") == branch_id)


@job
def branch_report_tables(t: Tables) -> DataFrame:
    """Write every report table for all branches and list them in report order.

    The result has one row per branch, report and table with its number of
    rows, 0 if the branch has none.  Earlier tables are replaced.
    """
    layer = reports_layer(t)
    with t.shared():
        for name, build in SECTIONS.items():
            replace_table(build(t), layer, name)
    stored = {name: read_table(t.spark, layer, name) for name in SECTIONS}
    replace_table(insights(stored), layer, INSIGHTS)
    counts = None
    for name, df in stored.items():
        one = df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).withColumn("section", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    listed = F.array(*[F.struct(F.lit(report).alias("report"), F.lit(i).alias("position"), F.lit(name).alias("section"))
                       for report, names in REPORTS.items() for i, name in enumerate(names, 1)])
    return (stored["kpis"].select(*KEY, F.inline(listed)).join(counts, [*KEY, "section"], "left")
            .select(*KEY, "report", "position", "section", F.coalesce("n", F.lit(0)).alias("row_count")))
