"""Invoice feed operators.

The invoice table arrives as a change feed: each row is one version of an
invoice, re-deliveries are exact copies, and rows arrive roughly (not
strictly) in ``updated_at`` order.  ``current_invoices`` collapses it to one
row per invoice with a single hash shuffle on ``invoice_id`` and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.functions.columns import not_cancelled

FEED_COLUMNS = [
    "invoice_id", "branch_id", "customer_id", "vehicle_id", "invoice_date", "total",
    "discount", "status", "line_items", "updated_at",
]
CURRENT_COLUMNS = FEED_COLUMNS + ["first_loaded_at", "version_count"]


def current_invoices(feed: DataFrame) -> DataFrame:
    """Latest version per invoice_id, with first load time and version count.

    Copies (same invoice_id and updated_at) count once.  Order of arrival does
    not matter.  The newest version is an invoice's last row; what is counted
    up to it covers all versions, and copies share their rank.
    """
    oldest_first = Window.partitionBy("invoice_id").orderBy("updated_at")
    return (feed.select(*FEED_COLUMNS).repartition("invoice_id")
            .withColumns({"_newest": F.lead(F.lit(1)).over(oldest_first).isNull(),
                          "first_loaded_at": F.min("updated_at").over(oldest_first),
                          "version_count": F.dense_rank().over(oldest_first)})
            .where("_newest").select(*CURRENT_COLUMNS))


def analysed(current: DataFrame) -> DataFrame:
    """Invoices the analyses count: dated and not cancelled (NULL status kept)."""
    return current.where(F.col("invoice_date").isNotNull() & not_cancelled("status"))


def base_invoices(current: DataFrame, customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Dated, non-cancelled current invoices whose customer and vehicle exist.

    Existence checks are semi joins: Spark broadcasts the key side when its
    measured size is small and otherwise shuffles both sides, with adaptive
    skew splitting for the heavy fleet customer.
    """
    return (analysed(current)
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
            .select(*FEED_COLUMNS))


def with_dimensions(current: DataFrame, customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``customer_rows`` and ``vehicle_rows``: the attributes found for each invoice, null without any.

    Still one row per invoice where a dimension repeats a key, so whatever needs
    the attributes or only their existence can start from the same joins.
    """
    cust = customers.groupBy("customer_id").agg(F.collect_list(
        F.struct(F.col("full_name").alias("customer_name"), "email")).alias("customer_rows"))
    veh = vehicles.groupBy("vehicle_id").agg(F.collect_list(
        F.struct("make", "model", "model_year", "plate")).alias("vehicle_rows"))
    return current.join(cust, "customer_id", "left").join(veh, "vehicle_id", "left")


def with_attributes(described: DataFrame) -> DataFrame:
    """Invoices of :func:`with_dimensions` left-joined to their attributes, as columns."""
    return (described.withColumn("_customer", F.explode_outer("customer_rows"))
            .withColumn("_vehicle", F.explode_outer("vehicle_rows"))
            .select(*CURRENT_COLUMNS, "_customer.*", "_vehicle.*"))


def known_base(described: DataFrame) -> DataFrame:
    """The rows of :func:`base_invoices`, from those of :func:`with_dimensions`."""
    return (analysed(described).where("customer_rows is not null and vehicle_rows is not null")
            .select(*FEED_COLUMNS))


# The same definitions in plain SQL over the raw tables, used as independent
# checks of the jobs built on them.
CURRENT_INVOICES_SQL = """
cur AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn_
        FROM invoices) WHERE rn_ = 1
)"""

BASE_INVOICES_SQL = CURRENT_INVOICES_SQL + """,
base AS (
    SELECT * FROM cur
    WHERE invoice_date IS NOT NULL
      AND coalesce(lower(trim(status)) <> 'cancelled', true)
      AND customer_id IN (SELECT customer_id FROM shop_customers)
      AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
)"""
