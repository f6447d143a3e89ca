"""Customer and vehicle recommendations: spend percentiles, reactivation,
preventive maintenance due, and the next-best-action queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import DEFAULT_AS_OF, Tables, job
from servicebay.functions.columns import title_case
from servicebay.operators.invoices import BASE_INVOICES_SQL, CURRENT_INVOICES_SQL
from servicebay.operators.keywords import keyword_matches
from servicebay.operators.line_items import LINE_ITEM_FACTS_SQL
from servicebay.operators.ranking import rank_within
from servicebay.plans import marts
from servicebay.session import ensure_checkpoint_dir

REACTIVATION_DAYS = 120
NEVER_SERVICED_MONTHS = 999.0
DUE_SOON_MONTHS = 2


def spend_percentiles(rfm: DataFrame, q: float = 0.8, keys: tuple[str, ...] = ()) -> DataFrame:
    """Percentile rank of monetary value and its q-th percentile (interpolated), within ``keys``.

    Ranks come from the range-partitioned rank helper; customers sharing a
    value take the highest position of their tie group.  The q-th percentile
    reads the one or two rows at positions floor/ceil(q (n - 1)) + 1.
    """
    ranked = rank_within(rfm.select(*keys, "customer_id", "monetary"), list(keys),
                         [F.col("monetary"), F.col("customer_id")], rank_col="_pos", total_col="_n")
    ties = ranked.groupBy(*keys, "monetary").agg(F.max("_pos").alias("_upto"))
    at = F.lit(q) * (F.col("_n") - 1)
    lo, hi = F.floor(at) + 1, F.ceil(at) + 1
    pct = (ranked.where((F.col("_pos") == lo) | (F.col("_pos") == hi)).groupBy(*keys)
           .agg(F.max(F.when(F.col("_pos") == lo, F.col("monetary"))).alias("v_lo"),
                F.max(F.when(F.col("_pos") == hi, F.col("monetary"))).alias("v_hi"),
                F.max(at - F.floor(at)).alias("frac"))
           .select(*keys, (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("p80")))
    placed = (ranked.join(ties, [*keys, "monetary"])
              .select(*keys, "customer_id", "monetary", (F.col("_upto") / F.col("_n")).alias("percentile")))
    placed = placed.join(pct, list(keys)) if keys else placed.withColumn("p80", pct.scalar())
    return placed.withColumn("top_value", F.col("monetary") >= F.col("p80"))


@job
def spend_percentile(t: Tables) -> DataFrame:
    """Each customer's spend percentile and the 80th percentile of spend."""
    return t.memo("spend_percentile", lambda: spend_percentiles(marts.customer_values(t)))


@job
def reactivation_suggestions(t: Tables, n: int = 15) -> DataFrame:
    """The n customers longest without a visit, with a suggestion each."""
    order = [F.col("recency_days").desc(), F.col("customer_id")]
    top = marts.customer_values(t).orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "customer_id", "customer_name",
                    F.date_sub("ref_day", F.col("recency_days")).alias("last_visit"),
                    F.col("recency_days").alias("days_without_visit"),
                    F.when(F.col("recency_days") > REACTIVATION_DAYS, "reactivation_offer")
                    .otherwise("maintenance_reminder").alias("suggestion")))


def due_services(t: Tables, as_of: dt.date, keys: tuple[str, ...] = (), owned: DataFrame | None = None) -> DataFrame:
    """Most urgent due service per vehicle; with ``keys``, per vehicle as each key's own invoices show it.

    ``owned`` then holds the (keys, vehicle_id) to look at.
    """
    vehicle = [*keys, "vehicle_id"]
    # One row per vehicle and service before the join on the few service labels.  Kept, as the
    # labels, the last services and the missing kinds all start from these rows.
    ensure_checkpoint_dir(t.spark)
    facts = (t.facts.where("vehicle_id is not null and invoice_date is not null and service is not null")
             .groupBy(*vehicle, "service").agg(F.max("invoice_date").alias("invoice_date"))
             .checkpoint(eager=True))
    labels = facts.select("service").distinct()
    intervals = t.intervals.select("service_key", "interval_months")
    # Interval kinds in the order a never-serviced kind is most urgent: the
    # never-serviced urgency grows with the interval, so the first kind a
    # vehicle lacks is its only never-serviced candidate.  The interval table
    # is a small dimension; numbering it needs one tiny window.
    kinds = intervals.withColumn(
        "kind_rank", F.row_number().over(Window.orderBy("interval_months", "service_key")))
    matches = keyword_matches(labels, "service", kinds.select("service_key", "kind_rank"),
                              "service_key")
    serviced = (facts.join(matches, "service")
                .groupBy(*vehicle, "service_key", "kind_rank")
                .agg(F.max("invoice_date").alias("last")))
    ranks_seen = (serviced.groupBy(*vehicle)
                  .agg(F.array_sort(F.collect_set("kind_rank")).alias("seen")))
    veh = t.vehicles.select("vehicle_id", "customer_id", "plate", "model_year", "odometer_km")
    if owned is not None:
        veh = owned.join(veh, "vehicle_id")
    first_missing = F.aggregate(F.coalesce(F.col("seen"), F.array().cast("array<int>")),
                                F.lit(1), lambda acc, x: F.when(x == acc, acc + 1).otherwise(acc))
    never = (veh.select(*vehicle).join(ranks_seen, vehicle, "left")
             .select(*vehicle, first_missing.alias("kind_rank"))
             .join(kinds, "kind_rank")
             .select(*vehicle, "service_key", "interval_months",
                     F.lit(NEVER_SERVICED_MONTHS).alias("ms")))
    seen = (serviced.join(kinds.select("kind_rank", "interval_months"), "kind_rank")
            .select(*vehicle, "service_key", "interval_months",
                    (F.datediff(F.lit(as_of), F.col("last")) / 30.0).alias("ms")))
    i, ms = F.col("interval_months"), F.col("ms")
    note = F.when(ms >= i, "overdue").when(i - ms <= DUE_SOON_MONTHS, "due_soon")
    urgency = F.when(ms >= i, F.least(i - ms, F.lit(0.0)) / i).otherwise((i - ms) / i)
    cand = (never.unionByName(seen)
            .withColumn("note", note).where(F.col("note").isNotNull())
            .withColumn("urgency", urgency))
    best = (cand.groupBy(*vehicle)
            .agg(F.min_by(F.struct("service_key", "interval_months", "ms", "note"),
                          F.struct("urgency", "service_key")).alias("b"))
            .select(*vehicle, "b.*"))
    names = t.customers.select("customer_id", F.col("full_name").alias("customer_name"))
    age = F.coalesce(F.greatest(F.lit(0), F.lit(as_of.year) - F.col("model_year")), F.lit(0))
    km = F.coalesce(F.col("odometer_km"), F.lit(0.0))
    overdue = F.col("note") == "overdue"
    bump = (F.when(overdue & (ms < 1.5 * i), 1).otherwise(0)
            + F.when(overdue & (ms >= 1.5 * i), 2).otherwise(0)
            + F.when(F.col("km") >= 80000, 1).otherwise(0)
            + F.when(F.col("age") >= 10, 1).otherwise(0)
            + F.when(F.col("km") >= 150000, 1).otherwise(0)
            + F.when(F.col("age") >= 15, 1).otherwise(0))
    return (best.join(veh, vehicle)
            .join(names, "customer_id", "left")
            .withColumn("age", F.when(F.col("model_year").isNull(), F.lit(0)).otherwise(age))
            .withColumn("km", km)
            .select(*vehicle, "customer_id", "customer_name", "plate",
                    F.col("age").cast("int").alias("age"), "km",
                    title_case("service_key").alias("suggested_service"), "note",
                    F.round(ms, 1).alias("months_since"),
                    F.col("interval_months").cast("int").alias("interval_months"),
                    F.least(F.lit(5), 3 + bump).cast("int").alias("priority")))


@job
def maintenance_due(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per vehicle, the most urgent preventive service overdue or due within two months."""
    return t.memo(("maintenance_due", as_of), lambda: due_services(t, as_of))


@job
def maintenance_kpis(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Vehicles due, high-priority ones, overdue ones and the longest time since a visit."""
    return maintenance_due(t, as_of=as_of).agg(
        F.count(F.lit(1)).alias("vehicles_due"),
        F.count(F.when(F.col("priority") >= 4, 1)).alias("high_priority"),
        F.count(F.when(F.col("note") == "overdue", 1)).alias("overdue"),
        F.max("months_since").alias("max_months_since"))


# DuckDB SQL of the same results.  The maintenance check pairs every vehicle
# with every interval kind (fine for a check on small data; the job itself
# never builds those pairs).
MAINTENANCE_DUE_SQL = f"""WITH {CURRENT_INVOICES_SQL},
facts AS (WITH {LINE_ITEM_FACTS_SQL}),
last AS (SELECT f.vehicle_id, i.service_key, max(f.invoice_date) AS last
         FROM facts f JOIN service_intervals i ON contains(lower(f.service), i.service_key)
         WHERE f.vehicle_id IS NOT NULL AND f.invoice_date IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT v.vehicle_id, i.service_key, i.interval_months AS im,
                 coalesce(date_diff('day', l.last, DATE '2025-07-01') / 30.0, 999.0) AS ms
          FROM vehicles v CROSS JOIN service_intervals i
          LEFT JOIN last l ON l.vehicle_id = v.vehicle_id AND l.service_key = i.service_key),
noted AS (SELECT *, CASE WHEN ms >= im THEN 'overdue' WHEN im - ms <= 2 THEN 'due_soon' END AS note,
                 CASE WHEN ms >= im THEN least(im - ms, 0) / im ELSE (im - ms) / im END AS urgency
          FROM pairs),
best AS (SELECT * EXCLUDE (rn_) FROM (
             SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY urgency, service_key) AS rn_
             FROM noted WHERE note IS NOT NULL) WHERE rn_ = 1),
j AS (SELECT b.*, v.customer_id, c.full_name AS customer_name, v.plate,
             CASE WHEN v.model_year IS NULL THEN 0 ELSE greatest(0, 2025 - v.model_year) END AS age,
             coalesce(v.odometer_km, 0.0) AS km
      FROM best b JOIN vehicles v USING (vehicle_id)
      LEFT JOIN shop_customers c ON c.customer_id = v.customer_id)
SELECT vehicle_id, customer_id, customer_name, plate, CAST(age AS INTEGER) AS age, km,
       array_to_string(list_transform(string_split(service_key, ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS suggested_service,
       note, round(ms, 1) AS months_since, CAST(im AS INTEGER) AS interval_months,
       CAST(least(5, 3 + CASE WHEN note = 'overdue' AND ms < 1.5 * im THEN 1 ELSE 0 END
                       + CASE WHEN note = 'overdue' AND ms >= 1.5 * im THEN 2 ELSE 0 END
                       + CASE WHEN km >= 80000 THEN 1 ELSE 0 END + CASE WHEN age >= 10 THEN 1 ELSE 0 END
                       + CASE WHEN km >= 150000 THEN 1 ELSE 0 END + CASE WHEN age >= 15 THEN 1 ELSE 0 END)
            AS INTEGER) AS priority
FROM j"""

SPEND_PERCENTILE_SQL = f"""WITH rfm AS ({marts.CUSTOMER_RFM_BASE_SQL})
SELECT customer_id, monetary, cume_dist() OVER (ORDER BY monetary) AS percentile,
       (SELECT quantile_cont(monetary, 0.8) FROM rfm) AS p80,
       monetary >= (SELECT quantile_cont(monetary, 0.8) FROM rfm) AS top_value
FROM rfm"""

REACTIVATION_SUGGESTIONS_SQL = f"""WITH {BASE_INVOICES_SQL}, rfm AS ({marts.CUSTOMER_RFM_BASE_SQL})
SELECT CAST(row_number() OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name,
       CAST((SELECT max(invoice_date) FROM base) - recency_days AS DATE) AS last_visit,
       recency_days AS days_without_visit,
       CASE WHEN recency_days > 120 THEN 'reactivation_offer' ELSE 'maintenance_reminder' END
           AS suggestion
FROM rfm ORDER BY recency_days DESC, customer_id LIMIT 15"""
