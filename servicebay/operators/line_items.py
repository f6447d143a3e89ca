"""Line items packed in ``invoices.line_items``.

The packed text is ``service_id:quantity:subtotal`` tokens joined by ';'.
Exploding it is a narrow operation (``posexplode`` in the same stage as the
scan); the only shuffle-free join is the catalog lookup, which Spark
broadcasts when the catalog's measured size is small.  Positions are the
token's place inside its own invoice, so the fact key (invoice_id, pos) needs
no global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.functions.columns import number, whole_number


def kept_tokens(text: Column) -> Column:
    """Tokens of a packed string, blanks (after trimming) dropped."""
    return F.filter(F.split(text, ";"), lambda t: F.trim(t) != F.lit(""))


def _part(tok: Column, i: int) -> Column:
    """i-th ':'-part (0-based, at most three parts) of a token, trimmed."""
    return F.trim(F.get(F.split(tok, ":", 3), i))


def line_item_facts(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact row per kept token of every current invoice.

    Defaults: a NULL subtotal becomes base_price x quantity (0 when either is
    unknown); afterwards a NULL quantity becomes 1.  ``service`` is the
    catalog name, else the id as text.
    """
    cat = catalog.select("service_id", "service_name", "base_price")
    exploded = (current
                .select("invoice_id", "invoice_date", "branch_id", "customer_id", "vehicle_id",
                        F.posexplode(kept_tokens(F.col("line_items"))).alias("p0", "tok"))
                .select("*",
                        whole_number(_part(F.col("tok"), 0)).alias("service_id"),
                        number(_part(F.col("tok"), 1)).alias("q_raw"),
                        number(_part(F.col("tok"), 2)).alias("s_raw")))
    return (exploded.join(cat, "service_id", "left")
            .select(
                "invoice_id",
                (F.col("p0") + 1).cast("int").alias("pos"),
                "invoice_date", "branch_id", "customer_id", "vehicle_id", "service_id",
                F.coalesce(F.col("q_raw"), F.lit(1.0)).alias("quantity"),
                F.coalesce(F.col("s_raw"),
                           F.coalesce(F.col("base_price") * F.col("q_raw"), F.lit(0.0))
                           ).alias("subtotal"),
                F.coalesce(F.col("service_name"), F.col("service_id").cast("string")
                           ).alias("service")))


def line_items_view(current: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mart view: tokens of every current invoice, raw token kept, no defaults.

    Invoices without a kept token give one row with NULL line fields.  The
    invoice's branch_id and its columns in ``keep`` are carried along.
    """
    cat = catalog.select("service_id", "service_name")
    exploded = (current
                .select("invoice_id", "invoice_date", "branch_id", "customer_id", "vehicle_id",
                        "status", *keep, F.posexplode_outer(kept_tokens(F.col("line_items"))).alias("p0", "tok"))
                .select("*",
                        _part(F.col("tok"), 0).alias("service_token"),
                        number(_part(F.col("tok"), 1)).alias("q_raw"),
                        number(_part(F.col("tok"), 2)).alias("subtotal"))
                .withColumn("service_id", whole_number("service_token")))
    return (exploded.join(cat, "service_id", "left")
            .select(
                "invoice_id",
                (F.col("p0") + 1).cast("int").alias("pos"),
                "invoice_date", "customer_id", "vehicle_id", "status", "service_token",
                "service_id", "branch_id", *keep,
                F.round(F.col("q_raw"), 0).try_cast("bigint").alias("quantity"),
                "subtotal",
                F.coalesce(F.col("service_name"), F.col("service_token")).alias("service")))


def line_items_clean(base: DataFrame, customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Analysis line items: fully parsed tokens of base invoices, list price attached.

    Positions count every token of the split, blanks included; tokens
    without ':' or with any unparseable part are dropped.
    """
    cat = catalog.select("service_id", "service_name", "base_price")
    names = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    parsed = (base
              .select("invoice_id", "invoice_date", "customer_id",
                      F.posexplode(F.split(F.col("line_items"), ";")).alias("p0", "tok"))
              .where(F.col("tok").contains(":"))
              .select("*",
                      whole_number(_part(F.col("tok"), 0)).alias("service_id"),
                      number(_part(F.col("tok"), 1)).alias("quantity"),
                      number(_part(F.col("tok"), 2)).alias("subtotal"))
              .where(F.col("service_id").isNotNull() & F.col("quantity").isNotNull()
                     & F.col("subtotal").isNotNull()))
    return (parsed.join(names, "customer_id", "left").join(cat, "service_id", "left")
            .select("invoice_id",
                    (F.col("p0") + 1).cast("int").alias("pos"),
                    "invoice_date", "customer_name", "service_id",
                    F.coalesce(F.col("service_name"), F.col("service_id").cast("string")
                               ).alias("service"),
                    F.coalesce(F.col("base_price"), F.lit(0.0)).alias("unit_price"),
                    "quantity", "subtotal"))


def token_ids(df: DataFrame) -> DataFrame:
    """(row fields, service_id) per kept token whose id part is a whole number."""
    return (df.select("*", F.explode(kept_tokens(F.col("line_items"))).alias("tok"))
            .withColumn("service_id", whole_number(F.split(F.col("tok"), ":")[0]))
            .where(F.col("service_id").isNotNull()))


def _quantity_text(q: Column) -> Column:
    """Shortest plain decimal text, never with an exponent."""
    plain = q.try_cast("decimal(38,15)").cast("string")
    return F.coalesce(F.regexp_replace(plain, r"\.?0+$", ""), q.cast("string"))


def repack_line_items(facts: DataFrame) -> DataFrame:
    """Inverse of the explosion: one packed string per invoice, tokens in pos order.

    The tokens gathered per invoice are that invoice's own lines, bounded by
    the size of the source row.
    """
    token = F.concat(F.coalesce(F.col("service_id").cast("string"), F.lit("")), F.lit(":"),
                     _quantity_text(F.col("quantity")), F.lit(":"),
                     F.round(F.col("subtotal"), 2).cast("decimal(38,2)").cast("string"))
    return (facts
            .groupBy("invoice_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("pos"), token.alias("t")))
                              ).alias("toks"),
                 F.count(F.lit(1)).cast("int").alias("line_count"),
                 F.round(F.sum("subtotal"), 2).alias("subtotal_sum"))
            .select("invoice_id",
                    F.array_join(F.transform("toks", lambda x: x["t"]), ";").alias("packed"),
                    "line_count", "subtotal_sum"))


# The same parsing rules in DuckDB SQL, as independent checks of the jobs.
def _whole_sql(p: str) -> str:
    return f"CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN CAST({p} AS BIGINT) END"


def _number_sql(p: str) -> str:
    return (f"CASE WHEN regexp_full_match({p}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({p} AS DOUBLE) END")


TOKEN_PARTS_SQL = """
    trim(split_part(tok, ':', 1)) AS p1,
    CASE WHEN strpos(tok, ':') > 0 THEN trim(split_part(tok, ':', 2)) END AS p2,
    CASE WHEN regexp_matches(tok, '^[^:]*:[^:]*:')
         THEN trim(regexp_extract(tok, '^[^:]*:[^:]*:(.*)$', 1)) END AS p3"""

KEPT_TOKENS_SQL = """
listed AS (
    SELECT *, list_filter(string_split(line_items, ';'), lambda x: trim(x) <> '') AS l FROM src
),
kept AS (
    SELECT *, unnest(l) AS tok, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos FROM listed
)"""

LINE_ITEM_FACTS_SQL_BODY = f"""
parsed AS (
    SELECT invoice_id, pos, invoice_date, branch_id, customer_id, vehicle_id,
           {_whole_sql('p1')} AS service_id, {_number_sql('p2')} AS q, {_number_sql('p3')} AS s
    FROM (SELECT *, {TOKEN_PARTS_SQL} FROM kept)
)
SELECT p.invoice_id, p.pos, p.invoice_date, p.branch_id, p.customer_id, p.vehicle_id,
       p.service_id, coalesce(q, 1.0) AS quantity,
       coalesce(s, coalesce(c.base_price * q, 0.0)) AS subtotal,
       coalesce(c.service_name, CAST(p.service_id AS VARCHAR)) AS service
FROM parsed p LEFT JOIN service_catalog c ON c.service_id = p.service_id"""

# Facts of current invoices: needs a CTE ``cur`` of current invoices before it.
LINE_ITEM_FACTS_SQL = f"""src AS (SELECT * FROM cur),{KEPT_TOKENS_SQL},{LINE_ITEM_FACTS_SQL_BODY}"""

LINE_ITEMS_VIEW_SQL = f"""src AS (SELECT * FROM cur),{KEPT_TOKENS_SQL},
parsed AS (
    SELECT invoice_id, pos, invoice_date, customer_id, vehicle_id, status, p1 AS service_token,
           {_whole_sql('p1')} AS service_id, round({_number_sql('p2')}) AS q,
           {_number_sql('p3')} AS subtotal
    FROM (SELECT *, {TOKEN_PARTS_SQL} FROM kept)
    UNION ALL
    SELECT invoice_id, NULL, invoice_date, customer_id, vehicle_id, status, NULL, NULL, NULL, NULL
    FROM listed WHERE l IS NULL OR len(l) = 0
)
SELECT p.invoice_id, p.pos, p.invoice_date, p.customer_id, p.vehicle_id, p.status,
       p.service_token, p.service_id, CAST(p.q AS BIGINT) AS quantity, p.subtotal,
       coalesce(c.service_name, p.service_token) AS service
FROM parsed p LEFT JOIN service_catalog c ON c.service_id = p.service_id"""

LINE_ITEMS_CLEAN_SQL = f"""
toks AS (
    SELECT *, unnest(string_split(line_items, ';')) AS tok,
           CAST(generate_subscripts(string_split(line_items, ';'), 1) AS INTEGER) AS pos
    FROM base
),
parsed AS (
    SELECT invoice_id, pos, invoice_date, customer_id, {_whole_sql('p1')} AS service_id,
           {_number_sql('p2')} AS quantity, {_number_sql('p3')} AS subtotal
    FROM (SELECT *, {TOKEN_PARTS_SQL} FROM toks WHERE strpos(tok, ':') > 0)
)
SELECT p.invoice_id, p.pos, p.invoice_date, cu.full_name AS customer_name, p.service_id,
       coalesce(c.service_name, CAST(p.service_id AS VARCHAR)) AS service,
       coalesce(c.base_price, 0.0) AS unit_price, p.quantity, p.subtotal
FROM parsed p
LEFT JOIN shop_customers cu ON cu.customer_id = p.customer_id
LEFT JOIN service_catalog c ON c.service_id = p.service_id
WHERE p.service_id IS NOT NULL AND p.quantity IS NOT NULL AND p.subtotal IS NOT NULL"""
