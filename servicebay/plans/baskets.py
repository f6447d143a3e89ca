"""Services that are bought together, and what to offer a customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.operators import line_items as li
from servicebay.operators.invoices import BASE_INVOICES_SQL


def companions(baskets: DataFrame) -> DataFrame:
    """For each service, all others bought with it: service_id, others, shares.

    ``baskets`` has one row per invoice with the array ``services``.  A share is
    the part of the service's invoices that have the other one too; both arrays
    start with the likeliest.  Equal baskets are counted before pairs are made:
    a frequent service costs as much as its different baskets.
    """
    kinds = baskets.groupBy(F.array_sort("services").alias("services")).agg(F.count(F.lit(1)).alias("n"))
    pairs = (kinds.select("services", "n", F.explode("services").alias("service_id"))
             .select("service_id", "n", F.explode("services").alias("other"))
             .groupBy("service_id", "other").agg(F.sum("n").alias("n")))
    # A service pairs with itself once per invoice: that is its number of invoices.
    alone = F.max(F.when(F.col("other") == F.col("service_id"), F.col("n")))
    others = F.array_sort(F.collect_list(F.when(F.col("other") != F.col("service_id"),
                                                F.struct((-F.col("n")).alias("order"), "other"))))
    return (pairs.groupBy("service_id").agg(alone.alias("alone"), others.alias("found"))
            .select("service_id", F.col("found.other").alias("others"),
                    F.transform("found.order", lambda n: -n / F.col("alone")).alias("shares")))


@job
def complementary_service(t: Tables) -> DataFrame:
    """For every customer, the service not bought yet that most often goes with one they did buy.

    A service has one list of companions, no longer than the catalog.  Each
    bought service offers its first companion that the customer lacks, so no
    customer is ever paired with all services.
    """
    known = t.catalog.select("service_id", "service_name")
    sold = (li.token_ids(t.base.select("invoice_id", "customer_id", "line_items"))
            .select("invoice_id", "customer_id", "service_id")
            .join(known.select("service_id"), "service_id", "left_semi"))
    baskets = sold.groupBy("invoice_id").agg(F.collect_set("service_id").alias("services"))
    bought = (sold.groupBy("customer_id").agg(F.collect_set("service_id").alias("bought"))
              .select("customer_id", "bought", F.explode("bought").alias("service_id")))
    offer = F.get(F.array_except("others", "bought"), F.lit(0))
    share = F.get("shares", F.array_position("others", F.col("offer")).cast("int") - 1)
    offers = (bought.join(companions(baskets), "service_id")
              .select("customer_id", "service_id", offer.alias("offer"), "others", "shares").where("offer is not null")
              .select("customer_id", "service_id", "offer", (-share).alias("order")))
    best = F.min(F.struct("order", F.col("offer").alias("service_id"), F.col("service_id").alias("because_of")))
    return (offers.groupBy("customer_id").agg(best.alias("best"))
            .select("customer_id", "best.service_id", "best.because_of", (-F.col("best.order")).alias("likelihood"))
            .join(known, "service_id")
            .select("customer_id", "service_id", F.col("service_name").alias("service"), "because_of", "likelihood"))


COMPLEMENTARY_SERVICE_SQL = f"""
WITH {BASE_INVOICES_SQL},
s AS (SELECT DISTINCT invoice_id, customer_id, TRY_CAST(trim(split_part(x, ':', 1)) AS BIGINT) AS id
      FROM (SELECT invoice_id, customer_id, unnest(string_split(line_items, ';')) AS x FROM base)
      WHERE regexp_full_match(trim(split_part(x, ':', 1)), '[+-]?[0-9]+')
        AND TRY_CAST(trim(split_part(x, ':', 1)) AS BIGINT) IN (SELECT service_id FROM service_catalog)),
n AS (SELECT id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.id AS s, b.id AS t, count(*) / any_value(n.n) AS likelihood
      FROM s a JOIN s b ON a.invoice_id = b.invoice_id AND a.id <> b.id JOIN n ON n.id = a.id GROUP BY 1, 2),
o AS (SELECT DISTINCT customer_id, id FROM s),
r AS (SELECT o.customer_id, p.*, row_number() OVER (PARTITION BY o.customer_id ORDER BY likelihood DESC, t, s) AS k
      FROM o JOIN p ON p.s = o.id WHERE (o.customer_id, p.t) NOT IN (SELECT (customer_id, id) FROM o))
SELECT customer_id, t AS service_id, service_name AS service, s AS because_of, likelihood
FROM r JOIN service_catalog ON service_id = t WHERE k = 1"""
