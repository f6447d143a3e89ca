"""Spare-part demand by category and the replenishment plan.

Sold services map to part categories through keywords contained in the
service name.  The keyword test runs once per distinct service label (an
equi-join on substrings, see ``operators.keywords``); the facts then take
their category through an ordinary equi-join on the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.functions.columns import months_back
from servicebay.operators.invoices import CURRENT_INVOICES_SQL
from servicebay.operators.keywords import keyword_matches
from servicebay.operators.line_items import LINE_ITEM_FACTS_SQL
from servicebay.session import ensure_checkpoint_dir

LEAD_TIME_MONTHS = 1.5
SAFETY_FACTOR = 1.2
NO_DEMAND_COVER = 999.0


def label_categories(labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """(service, category) of the lowest-match_order keyword each label contains."""
    matches = keyword_matches(labels, "service", keywords, "keyword")
    return (matches.groupBy("service")
            .agg(F.min_by("category", "match_order").alias("category")))


def categorised_facts(t: Tables) -> DataFrame:
    def build():
        # One row per branch, service and day before the join on the few service labels.  Kept, as
        # the labels, the newest days and the demand all start from these rows.
        ensure_checkpoint_dir(t.spark)
        facts = (t.facts.where(F.col("invoice_date").isNotNull() & F.col("service").isNotNull())
                 .groupBy("branch_id", "service", "invoice_date")
                 .agg(F.sum("quantity").alias("quantity"), F.sum("subtotal").alias("subtotal"))
                 .checkpoint(eager=True))
        labels = facts.select("service").distinct()
        return facts.join(label_categories(labels, t.keywords), "service")
    return t.memo("categorised_facts", build)


@job
def category_demand(t: Tables, months: int = 3) -> DataFrame:
    """Units, revenue and monthly demand per branch and part category, last h months."""
    facts = categorised_facts(t)
    ref = facts.groupBy("branch_id").agg(F.max("invoice_date").alias("ref_day"))
    return (facts.join(ref, "branch_id")
            .where(F.col("invoice_date") >= months_back("ref_day", months))
            .groupBy("branch_id", "category")
            .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
            .withColumn("monthly_demand", F.round(F.col("units") / months, 2)))


@job
def replenishment_plan(t: Tables, months: int = 3) -> DataFrame:
    """Target stock, cover and order quantity per stocked product."""
    mn = F.coalesce(F.col("stock_min"), F.lit(0))
    stock = t.stock.select("product_id", "branch_id", "category", "unit_price",
                           mn.alias("mn"),
                           F.coalesce(F.col("stock_on_hand"), F.lit(0)).alias("stock"),
                           F.coalesce(F.col("unit_cost"), F.lit(0.0)).alias("cost"))
    weights = (stock.where(F.col("category").isNotNull()).groupBy("branch_id", "category")
               .agg(F.sum(F.col("mn") + 1).alias("_wsum")))
    demand_by_cat = category_demand(t, months=months).select("branch_id", "category",
                                                             "monthly_demand")
    demand = F.coalesce(F.col("monthly_demand") * (F.col("mn") + 1) / F.col("_wsum"),
                        F.lit(0.0))
    rows = (stock.join(weights, ["branch_id", "category"], "left")
            .join(demand_by_cat, ["branch_id", "category"], "left")
            .withColumn("demand", demand))
    target = F.col("mn") + F.greatest(F.col("demand"), F.lit(0.0)) * LEAD_TIME_MONTHS * SAFETY_FACTOR
    cover = (F.when(F.col("demand") > 0, F.col("stock") / F.col("demand"))
             .when(F.col("stock") > 0, F.lit(NO_DEMAND_COVER)).otherwise(F.lit(0.0)))
    rows = rows.withColumn("target", target)
    action = (F.when(F.col("stock") <= F.col("mn"), "Reorder")
              .when(F.col("stock") < F.col("target"), "Watch").otherwise("Enough"))
    return rows.select(
        "product_id", "branch_id", "category", F.col("stock").cast("int").alias("stock"),
        F.round("demand", 2).alias("demand"), F.round("target", 1).alias("target"),
        F.round(F.least(cover, F.lit(NO_DEMAND_COVER)), 1).alias("cover_months"),
        F.ceil(F.greatest(F.col("target") - F.col("stock"), F.lit(0.0))).cast("int").alias("order_qty"),
        action.alias("action"),
        F.round(F.col("stock") * F.col("cost"), 2).alias("stock_value"),
        F.round(F.col("unit_price") - F.col("cost"), 2).alias("unit_margin"))


# DuckDB SQL of the same results (keyword test as a plain contains join).
_CATEGORISED_SQL = f"""{CURRENT_INVOICES_SQL},
facts AS (WITH {LINE_ITEM_FACTS_SQL}),
cat AS (SELECT service, category FROM (
            SELECT l.service, k.category,
                   row_number() OVER (PARTITION BY l.service ORDER BY k.match_order) AS rn
            FROM (SELECT DISTINCT service FROM facts WHERE service IS NOT NULL) l
            JOIN category_keywords k ON contains(lower(l.service), k.keyword)) WHERE rn = 1),
cf AS (SELECT f.*, c.category FROM facts f JOIN cat c USING (service)
       WHERE f.invoice_date IS NOT NULL),
ref AS (SELECT branch_id, max(invoice_date) AS ref_day FROM cf GROUP BY branch_id),
cd AS (SELECT branch_id, category, sum(quantity) AS units, sum(subtotal) AS revenue,
              round(sum(quantity) / 3, 2) AS monthly_demand
       FROM cf JOIN ref USING (branch_id)
       WHERE invoice_date >= ref_day - INTERVAL 3 MONTH GROUP BY 1, 2)"""

CATEGORY_DEMAND_SQL = f"WITH {_CATEGORISED_SQL}\nSELECT * FROM cd"

REPLENISHMENT_CTES_SQL = f"""{_CATEGORISED_SQL},
s AS (SELECT product_id, branch_id, category, unit_price, coalesce(stock_min, 0) AS mn,
             coalesce(stock_on_hand, 0) AS stock, coalesce(unit_cost, 0.0) AS cost
      FROM stock_products),
wsum AS (SELECT branch_id, category, sum(mn + 1) AS ws FROM s WHERE category IS NOT NULL
         GROUP BY 1, 2),
d AS (SELECT s.*, coalesce(cd.monthly_demand * (s.mn + 1) / wsum.ws, 0.0) AS demand
      FROM s LEFT JOIN wsum USING (branch_id, category) LEFT JOIN cd USING (branch_id, category)),
t AS (SELECT *, mn + greatest(demand, 0) * 1.5 * 1.2 AS target FROM d)"""

REPLENISHMENT_SELECT_SQL = """
SELECT product_id, branch_id, category, CAST(stock AS INTEGER) AS stock, round(demand, 2) AS demand,
       round(target, 1) AS target,
       round(least(CASE WHEN demand > 0 THEN stock / demand WHEN stock > 0 THEN 999.0 ELSE 0.0 END,
                   999.0), 1) AS cover_months,
       CAST(ceil(greatest(target - stock, 0)) AS INTEGER) AS order_qty,
       CASE WHEN stock <= mn THEN 'Reorder' WHEN stock < target THEN 'Watch' ELSE 'Enough' END AS action,
       round(stock * cost, 2) AS stock_value, round(unit_price - cost, 2) AS unit_margin
FROM t"""

REPLENISHMENT_PLAN_SQL = f"WITH {REPLENISHMENT_CTES_SQL}\n{REPLENISHMENT_SELECT_SQL}"
