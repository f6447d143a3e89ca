"""Insight cards and report bundles.

Insight cards turn KPI results into up to six short findings with a tone;
each card is a one-row DataFrame built from an aggregate, and the cards are
ranked and limited together.  A report bundle is the ordered set of result
tables of one report type, optionally restricted to one branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.plans import analytics, marts
from servicebay.plans.analytics import monthly_series, rfm_scored
from servicebay.plans.recommend import maintenance_due

MAX_CARDS = 6


def _card(df: DataFrame, ord_: int, kind: str, tone, title: str, value, detail) -> DataFrame:
    return df.select(F.lit(ord_).alias("ord"), F.lit(kind).alias("kind"), tone.alias("tone"),
                     F.lit(title).alias("title"), value.cast("double").alias("value"),
                     detail.alias("detail"))


def trend_card(base: DataFrame) -> DataFrame:
    monthly = monthly_series(base, [])
    newest = Window.orderBy(F.col("month").desc())  # one row per month: small
    agg = (monthly.withColumn("_k", F.row_number().over(newest))
           .agg(F.count(F.lit(1)).alias("m"),
                F.sum(F.when(F.col("_k") <= 3, F.col("revenue"))).alias("recent"),
                F.sum(F.when(F.col("_k").between(4, 6), F.col("revenue"))).alias("previous"))
           .where((F.col("m") >= 4) & (F.col("previous") != 0)))
    change = (F.col("recent") - F.col("previous")) / F.col("previous")
    tone = F.when(change >= 0.05, "positive").when(change <= -0.05, "negative").otherwise("note")
    return _card(agg, 1, "trend", tone, "Revenue of the last three months vs the three before",
                 change * 100, F.format_string("%.1f%% change", change * 100))


def concentration_card(base: DataFrame) -> DataFrame:
    spend = base.groupBy("customer_id").agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("s"))
    top = spend.orderBy(F.col("s").desc(), "customer_id").limit(10).agg(F.sum("s").alias("top"))
    total = spend.agg(F.sum("s").alias("all"))
    share = top.select("top").scalar() / total.select("all").scalar()
    row = spend.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    tone = F.when(share >= 0.5, "negative").otherwise("positive")
    return _card(row, 2, "concentration", tone, "Share of revenue from the ten biggest customers",
                 share * 100, F.format_string("%.1f%% of revenue", share * 100))


def seasonality_card(t: Tables) -> DataFrame:
    peak = analytics.peak_trough_months(t)
    return _card(peak, 3, "seasonality", F.lit("note"), "Peak and trough months",
                 F.col("peak_revenue"),
                 F.format_string("peak month %d, trough month %d", "peak_month", "trough_month"))


def visits_card(base: DataFrame) -> DataFrame:
    agg = base.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"))
    visits = F.col("n") / F.col("c")
    return _card(agg.where(F.col("c") > 0), 4, "visits", F.lit("note"),
                 "Visits per active customer", visits,
                 F.format_string("%.2f visits per customer", visits))


def segments_card(t: Tables) -> DataFrame:
    scored = rfm_scored(t)
    agg = scored.agg(F.count(F.when(F.col("segment").isin("At risk", "Lost"), 1)).alias("risk"),
                     F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    tone = F.when(F.col("risk") > 0, "negative").otherwise("positive")
    return _card(agg, 5, "segments", tone, "Customers at risk or lost", F.col("risk"),
                 F.format_string("%d of %d customers", "risk", "n"))


def stock_card(t: Tables) -> DataFrame:
    state = marts.inventory_state(t.stock)
    agg = state.agg(F.count(F.when(F.col("stock_state") == "Low", 1)).alias("low"))
    tone = F.when(F.col("low") > 0, "negative").otherwise("positive")
    return _card(agg, 6, "critical_stock", tone, "Products at or below minimum stock",
                 F.col("low"), F.format_string("%d products", "low"))


def top_service_card(t: Tables) -> DataFrame:
    top = analytics.most_requested_services(t, n=1)
    return _card(top, 7, "top_service", F.lit("positive"), "Most requested service",
                 F.col("requests"), F.col("service"))


def cards_for(t: Tables, base: DataFrame) -> DataFrame:
    cards = [trend_card(base), concentration_card(base), seasonality_card(t), visits_card(base),
             segments_card(t), stock_card(t), top_service_card(t)]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out


@job
def insight_cards(t: Tables) -> DataFrame:
    """Up to six ranked findings with a positive, negative or note tone."""
    cards = cards_for(t, t.base)
    tone_rank = F.when(F.col("tone") == "negative", 0).when(F.col("tone") == "positive", 1) \
        .otherwise(2)
    order = [tone_rank, F.col("ord")]
    return (cards.orderBy(*order).limit(MAX_CARDS)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "kind", "tone", "title", "value", "detail"))


REPORT_TYPES = ("executive", "sales", "customers", "inventory")


def report_tables(t: Tables, report: str, branch_id: int | None = None) -> dict[str, DataFrame]:
    """The ordered result tables of one report type (optionally for one branch)."""
    if report not in REPORT_TYPES:
        raise ValueError(f"unknown report type {report!r}; expected one of {REPORT_TYPES}")
    if branch_id is not None:
        t = t.for_branch(branch_id)
    if report == "executive":
        return {"kpis": analytics.global_kpis(t), "monthly_revenue": marts.monthly_revenue(t),
                "insights": insight_cards(t), "segments": analytics.rfm_segment_counts(t)}
    if report == "sales":
        return {"monthly_revenue": analytics.monthly_revenue_cumulative(t),
                "by_make": marts.revenue_by_make(t),
                "top_services": analytics.most_requested_services(t),
                "seasonality": analytics.seasonality_by_month(t)}
    if report == "customers":
        return {"top_customers": analytics.top_customers(t),
                "segments": analytics.rfm_segment_counts(t),
                "visit_gaps": analytics.visit_gaps(t),
                "maintenance": maintenance_due(t)}
    return {"status": marts.inventory_status(t), "by_category": analytics.inventory_by_category(t),
            "kpis": analytics.inventory_kpis(t)}


@job
def report_bundle(t: Tables, report: str = "executive", branch_id: int | None = None) -> DataFrame:
    """Index of a report bundle: one row per section with its order, rows and columns.

    Each section's rows are counted by Spark; the section tables themselves
    come from ``report_tables``.
    """
    scope = t.for_branch(branch_id) if branch_id is not None else t
    with scope.shared():
        rows = []
        for i, (name, df) in enumerate(report_tables(scope, report).items(), start=1):
            rows.append((report, branch_id, i, name, df.count(), ",".join(df.columns)))
        return t.spark.createDataFrame(
            rows, "report string, branch_id int, section_order int, section string, rows bigint, "
                  "columns string")
