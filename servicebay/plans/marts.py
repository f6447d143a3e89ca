"""Mart views: the analytics layer published next to the core tables.

Each view is a lazy DataFrame over the raw tables.  They all start from the
current invoices (one shuffle on invoice_id) and add dimension joins that
Spark plans from measured sizes (broadcast when small, shuffle otherwise,
skewed keys split adaptively).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.functions.columns import month_key, norm_status
from servicebay.operators import line_items as li
from servicebay.operators.invoices import BASE_INVOICES_SQL, CURRENT_INVOICES_SQL, with_attributes
from servicebay.session import ensure_checkpoint_dir


def _sql(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def counted_in_views(current: DataFrame) -> DataFrame:
    """Invoices the SQL-style views count: dated, status known, not cancelled."""
    s = norm_status("status")
    return current.where(F.col("invoice_date").isNotNull() & s.isNotNull()
                         & (s != F.lit("cancelled")))


# ---------------------------------------------------------------- invoices

@job
def invoices_with_dimensions(t: Tables) -> DataFrame:
    """Every current invoice with customer and vehicle attributes (left joins)."""
    return (with_attributes(t.described)
            .select("invoice_id", "invoice_date", month_key().alias("month"), "branch_id",
                    "customer_id", "customer_name", "email", "vehicle_id", "make", "model",
                    "model_year", "plate", "total", "discount",
                    norm_status("status").alias("status")))


INVOICES_WITH_DIMENSIONS_SQL = _sql(CURRENT_INVOICES_SQL, """
SELECT i.invoice_id, i.invoice_date, strftime(i.invoice_date, '%Y-%m') AS month, i.branch_id,
       i.customer_id, c.full_name AS customer_name, c.email, i.vehicle_id, v.make, v.model,
       v.model_year, v.plate, i.total, i.discount, lower(trim(i.status)) AS status
FROM cur i
LEFT JOIN shop_customers c ON c.customer_id = i.customer_id
LEFT JOIN vehicles v ON v.vehicle_id = i.vehicle_id""")


@job
def monthly_revenue(t: Tables) -> DataFrame:
    """Revenue, invoice count and average ticket per calendar month."""
    return (counted_in_views(t.current)
            .groupBy(month_key().alias("month"))
            .agg(F.round(F.sum("total"), 2).alias("revenue"),
                 F.count(F.lit(1)).alias("invoices"),
                 F.round(F.avg("total"), 2).alias("avg_ticket")))


MONTHLY_REVENUE_SQL = _sql(CURRENT_INVOICES_SQL, """
SELECT strftime(invoice_date, '%Y-%m') AS month, round(sum(total), 2) AS revenue,
       count(*) AS invoices, round(avg(total), 2) AS avg_ticket
FROM cur
WHERE invoice_date IS NOT NULL AND lower(trim(status)) <> 'cancelled'
GROUP BY 1""")


@job
def revenue_by_make(t: Tables) -> DataFrame:
    """Revenue, invoices and average ticket per vehicle make (not rounded).

    Invoices are added up per vehicle first, so the join moves a row per vehicle.
    """
    per = t.base.groupBy("vehicle_id").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices"), F.count("total").alias("priced"))
    return (per.join(t.vehicles.select("vehicle_id", "make"), "vehicle_id")
            .groupBy("make")
            .agg(F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices"),
                 F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_ticket")))


REVENUE_BY_MAKE_SQL = _sql(BASE_INVOICES_SQL, """
SELECT v.make, sum(b.total) AS revenue, count(*) AS invoices, avg(b.total) AS avg_ticket
FROM base b JOIN vehicles v USING (vehicle_id)
GROUP BY v.make""")


@job
def vehicle_revenue(t: Tables, n: int | None = None) -> DataFrame:
    """Revenue, visits and last visit per vehicle; optionally the top n."""
    per = (t.base.groupBy("vehicle_id")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"),
                F.max("invoice_date").alias("last_visit")))
    attrs = t.vehicles.select("vehicle_id", "make", "model", "plate", "model_year", "color",
                              "odometer_km")
    out = per.join(attrs, "vehicle_id").select(
        "vehicle_id", "invoices", "revenue", "last_visit", "make", "model", "plate",
        "model_year", "color", "odometer_km")
    if n is not None:
        out = out.orderBy(F.col("revenue").desc_nulls_last(), F.col("invoices").desc(),
                          F.col("vehicle_id")).limit(n)
    return out


VEHICLE_REVENUE_SQL = _sql(BASE_INVOICES_SQL, """
SELECT b.vehicle_id, count(*) AS invoices, sum(b.total) AS revenue,
       max(b.invoice_date) AS last_visit, any_value(v.make) AS make, any_value(v.model) AS model,
       any_value(v.plate) AS plate, any_value(v.model_year) AS model_year,
       any_value(v.color) AS color, any_value(v.odometer_km) AS odometer_km
FROM base b JOIN vehicles v USING (vehicle_id)
GROUP BY b.vehicle_id""")


# -------------------------------------------------------------- line items

@job
def line_items_view(t: Tables) -> DataFrame:
    """Line items per current invoice; invoices without lines kept; raw tokens."""
    return t.view_lines.select("invoice_id", "pos", "invoice_date", "customer_id",
                               "vehicle_id", "status", "service_token", "service_id",
                               "quantity", "subtotal", "service")


@job
def line_items_denormalized(t: Tables) -> DataFrame:
    """Line items with invoice, customer, vehicle, branch and catalog attributes.

    The joins come before the explosion: they move and sort invoices, not
    their several lines each.
    """
    br = t.branches.select("branch_id", "branch_name")
    cat = t.catalog.select("service_id", "base_price")
    invoices = with_attributes(t.described).join(br, "branch_id", "left")
    lines = li.line_items_view(invoices, t.catalog, ("customer_name", "make", "model", "plate", "branch_name"))
    return (lines.join(cat, "service_id", "left")
            .select("invoice_id", "pos", "invoice_date", "status", "branch_id", "branch_name",
                    "customer_id", "customer_name", "vehicle_id", "make", "model", "plate",
                    "service_id", "service", "base_price", "quantity", "subtotal"))


@job
def line_items_clean(t: Tables) -> DataFrame:
    """Fully parsed line items of non-cancelled base invoices with list price."""
    return li.line_items_clean(t.base, t.customers, t.catalog)


@job
def monthly_service_revenue(t: Tables) -> DataFrame:
    """Service revenue per (month, service) plus an 'ALL' row per service.

    Each month's row also counts towards its service's total, so both come from
    one pass over the facts.
    """
    facts = li.line_item_facts(counted_in_views(t.current), t.catalog)
    monthly = (facts.groupBy(month_key().alias("month"), "service_id")
               .agg(F.sum("subtotal").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                    F.sum("quantity").alias("quantity"), F.max("service").alias("service")))
    return (monthly.withColumn("month", F.explode(F.array("month", F.lit("ALL"))))
            .groupBy("month", "service_id")
            .agg(F.max("service").alias("service"), F.round(F.sum("revenue"), 2).alias("revenue"),
                 F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")))


@job
def monthly_service_demand(t: Tables) -> DataFrame:
    """Units per (month, service), cancelled sales included."""
    return (t.view_lines
            .where(F.col("invoice_date").isNotNull() & F.col("service_id").isNotNull())
            .groupBy(month_key().alias("month"), "service_id")
            .agg(F.min("service").alias("service"),
                 F.sum(F.coalesce(F.col("quantity"), F.lit(1))).cast("bigint").alias("demand"),
                 F.count(F.lit(1)).alias("lines")))


# --------------------------------------------------------------- customers

def rfm_base(base: DataFrame, customers: DataFrame, keys: tuple[str, ...] = (), keep: bool = False) -> DataFrame:
    """Recency, frequency and monetary value per customer (within ``keys``).

    The reference day is the latest invoice day of the base rows (per key
    group when keys are given).  The global reference day is a scalar
    subquery Spark evaluates first, so no cross join is planned.  With
    ``keep`` the invoices are added up at once and only then: whatever uses
    the result starts from the stored row per customer.
    """
    group = [*keys, "customer_id"]
    per = (base.groupBy(*group)
           .agg(F.max("invoice_date").alias("last_visit"), F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("total"), F.lit(0.0)).alias("monetary")))
    days = base.select(*keys, "invoice_date")
    if keep:
        ensure_checkpoint_dir(per.sparkSession)
        per = per.checkpoint(eager=True)
        days = per.select(*keys, F.col("last_visit").alias("invoice_date"))
    if keys:
        ref = days.groupBy(*keys).agg(F.max("invoice_date").alias("ref_day"))
        per = per.join(ref, list(keys))
    else:
        per = per.withColumn("ref_day", days.agg(F.max("invoice_date")).scalar())
    names = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    return (per.join(names, "customer_id", "left")
            .select(*keys, "customer_id", "customer_name",
                    F.datediff("ref_day", "last_visit").alias("recency_days"),
                    "frequency", "monetary", "ref_day"))


def customer_values(t: Tables) -> DataFrame:
    """The rows of :func:`rfm_base`, added up once for all jobs that run on them."""
    return t.memo("rfm_base", lambda: rfm_base(t.base, t.customers, keep=True))


@job
def customer_rfm_base(t: Tables) -> DataFrame:
    """Recency (days), frequency and monetary value per customer."""
    return t.memo("rfm_base", lambda: rfm_base(t.base, t.customers)).drop("ref_day")


CUSTOMER_RFM_BASE_SQL = _sql(BASE_INVOICES_SQL, """
SELECT b.customer_id, any_value(c.full_name) AS customer_name,
       CAST(date_diff('day', max(b.invoice_date), (SELECT max(invoice_date) FROM base)) AS INTEGER)
           AS recency_days,
       count(*) AS frequency, coalesce(sum(b.total), 0) AS monetary
FROM base b JOIN shop_customers c USING (customer_id)
GROUP BY b.customer_id""")


@job
def customer_churn_flag(t: Tables) -> DataFrame:
    """RFM base plus at_risk = more than 90 days since the last visit."""
    return customer_rfm_base(t).withColumn("at_risk", F.col("recency_days") > 90)


# --------------------------------------------------------------- inventory

def inventory_state(stock: DataFrame) -> DataFrame:
    cost, on_hand, mn = F.col("unit_cost"), F.col("stock_on_hand"), F.col("stock_min")
    margin = F.col("unit_price") - cost
    state = (F.when(mn.isNull(), "Optimal").when(on_hand <= mn, "Low")
             .when(on_hand <= mn * 1.5, "Medium").otherwise("Optimal"))
    return stock.select(
        "product_id", "branch_id", "product_name", "category", "unit_cost", "unit_price",
        "stock_on_hand", "stock_min",
        F.round(on_hand * cost, 2).alias("stock_value"),
        F.round(margin, 2).alias("margin"),
        F.round(F.try_divide(margin, F.nullif(cost, F.lit(0.0))) * 100, 1).alias("margin_pct"),
        state.alias("stock_state"))


@job
def inventory_status(t: Tables) -> DataFrame:
    """Stock value, unit margin and stock state per product."""
    return inventory_state(t.stock)


INVENTORY_STATUS_SQL = """
SELECT product_id, branch_id, product_name, category, unit_cost, unit_price, stock_on_hand,
       stock_min, round(stock_on_hand * unit_cost, 2) AS stock_value,
       round(unit_price - unit_cost, 2) AS margin,
       round((unit_price - unit_cost) / nullif(unit_cost, 0) * 100, 1) AS margin_pct,
       CASE WHEN stock_min IS NULL THEN 'Optimal' WHEN stock_on_hand <= stock_min THEN 'Low'
            WHEN stock_on_hand <= 1.5 * stock_min THEN 'Medium' ELSE 'Optimal' END AS stock_state
FROM stock_products"""


# ------------------------------------------------------------ wide frame

def enrich(current_rows: DataFrame, customers: DataFrame, vehicles: DataFrame,
           how: str = "inner") -> DataFrame:
    cust = customers.select("customer_id", "full_name", "email", "registered_on")
    veh = vehicles.select("vehicle_id", "make", "model", "model_year", "plate", "odometer_km")
    d = F.col("invoice_date")
    return (current_rows.join(cust, "customer_id", how).join(veh, "vehicle_id", how)
            .select("invoice_id", "branch_id", "customer_id", "vehicle_id", "invoice_date",
                    "total", "discount", norm_status("status").alias("status"), "line_items",
                    "full_name", "email", "registered_on", "make", "model", "model_year",
                    "plate", "odometer_km",
                    F.datediff(d, "registered_on").alias("tenure_days"),
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                    F.month(d).alias("month"), month_key().alias("month_key"),
                    F.date_format(d, "EEEE").alias("weekday"),
                    F.weekday(d).alias("weekday_index")))


@job
def enriched_invoices(t: Tables, join_type: str = "inner") -> DataFrame:
    """The wide analysis frame of non-cancelled current invoices.

    join_type 'inner' keeps invoices whose customer and vehicle exist;
    'left' also keeps the others with NULL attributes.
    """
    from servicebay.operators.invoices import analysed
    if join_type not in ("inner", "left"):
        raise ValueError("join_type must be 'inner' or 'left'")
    # Persisted once per context: every analysis of one run reuses it.
    return t.memo(("enriched", join_type),
                  lambda: enrich(analysed(t.current), t.customers, t.vehicles,
                                 join_type).persist())


def mart_views() -> dict:
    """The eleven mart views by name."""
    return {
        "invoices_with_dimensions": invoices_with_dimensions,
        "monthly_revenue": monthly_revenue,
        "revenue_by_make": revenue_by_make,
        "vehicle_revenue": vehicle_revenue,
        "line_items_view": line_items_view,
        "line_items_denormalized": line_items_denormalized,
        "monthly_service_revenue": monthly_service_revenue,
        "monthly_service_demand": monthly_service_demand,
        "customer_rfm_base": customer_rfm_base,
        "customer_churn_flag": customer_churn_flag,
        "inventory_status": inventory_status,
    }


LINE_ITEMS_VIEW_SQL = _sql(CURRENT_INVOICES_SQL + ",", li.LINE_ITEMS_VIEW_SQL)

LINE_ITEMS_DENORMALIZED_SQL = _sql(CURRENT_INVOICES_SQL + ",", f"""
v AS (WITH {li.LINE_ITEMS_VIEW_SQL})
SELECT v.invoice_id, v.pos, v.invoice_date, v.status, i.branch_id, b.branch_name, v.customer_id,
       cu.full_name AS customer_name, v.vehicle_id, ve.make, ve.model, ve.plate, v.service_id,
       v.service, c.base_price, v.quantity, v.subtotal
FROM v JOIN cur i ON i.invoice_id = v.invoice_id
LEFT JOIN shop_customers cu ON cu.customer_id = v.customer_id
LEFT JOIN vehicles ve ON ve.vehicle_id = v.vehicle_id
LEFT JOIN branches b ON b.branch_id = i.branch_id
LEFT JOIN service_catalog c ON c.service_id = v.service_id""")

LINE_ITEMS_CLEAN_SQL = _sql(BASE_INVOICES_SQL + ",", li.LINE_ITEMS_CLEAN_SQL)

MONTHLY_SERVICE_REVENUE_SQL = _sql(CURRENT_INVOICES_SQL + ",", f"""
src AS (SELECT * FROM cur
        WHERE invoice_date IS NOT NULL AND lower(trim(status)) <> 'cancelled'),
{li.KEPT_TOKENS_SQL.strip()},
facts AS (WITH {li.LINE_ITEM_FACTS_SQL_BODY}),
m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, service_id, max(service) AS service,
             sum(subtotal) AS revenue, count(*) AS lines, sum(quantity) AS quantity
      FROM facts GROUP BY 1, 2)
SELECT month, service_id, service, round(revenue, 2) AS revenue, lines, quantity FROM m
UNION ALL
SELECT 'ALL', service_id, max(service), round(sum(revenue), 2), sum(lines), sum(quantity)
FROM m GROUP BY service_id""")

MONTHLY_SERVICE_DEMAND_SQL = _sql(CURRENT_INVOICES_SQL + ",", f"""
v AS (WITH {li.LINE_ITEMS_VIEW_SQL})
SELECT strftime(invoice_date, '%Y-%m') AS month, service_id, min(service) AS service,
       CAST(sum(coalesce(quantity, 1)) AS BIGINT) AS demand, count(*) AS lines
FROM v WHERE invoice_date IS NOT NULL AND service_id IS NOT NULL
GROUP BY 1, 2""")

CUSTOMER_CHURN_FLAG_SQL = f"""
SELECT *, recency_days > 90 AS at_risk FROM ({CUSTOMER_RFM_BASE_SQL})"""

ENRICHED_INVOICES_SQL = _sql(BASE_INVOICES_SQL, """
SELECT b.invoice_id, b.branch_id, b.customer_id, b.vehicle_id, b.invoice_date, b.total,
       b.discount, lower(trim(b.status)) AS status, b.line_items, c.full_name, c.email,
       c.registered_on, v.make, v.model, v.model_year, v.plate, v.odometer_km,
       CAST(date_diff('day', c.registered_on, b.invoice_date) AS INTEGER) AS tenure_days,
       CAST(year(b.invoice_date) AS INTEGER) AS year,
       CAST(quarter(b.invoice_date) AS INTEGER) AS quarter,
       CAST(month(b.invoice_date) AS INTEGER) AS month,
       strftime(b.invoice_date, '%Y-%m') AS month_key,
       strftime(b.invoice_date, '%A') AS weekday,
       CAST(isodow(b.invoice_date) - 1 AS INTEGER) AS weekday_index
FROM base b JOIN shop_customers c USING (customer_id) JOIN vehicles v USING (vehicle_id)""")
