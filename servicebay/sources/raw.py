"""Raw tables of the workshop chain and their declared schemas.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine raw tables, in load order (dimensions before facts).
RAW_TABLES = (
    "branches",
    "service_catalog",
    "stock_products",
    "category_keywords",
    "service_intervals",
    "shop_customers",
    "vehicles",
    "invoices",
    "invoice_landing",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(("branch_id", I), ("branch_name", S), ("region", S), ("plan", S),
                        ("opened_on", DT)),
    "service_catalog": _schema(("service_id", L), ("service_name", S), ("base_price", D),
                               ("est_minutes", I)),
    "stock_products": _schema(("product_id", L), ("branch_id", I), ("product_name", S),
                              ("category", S), ("unit_cost", D), ("unit_price", D),
                              ("stock_on_hand", I), ("stock_min", I), ("last_sold_on", DT)),
    "category_keywords": _schema(("match_order", I), ("keyword", S), ("category", S)),
    "service_intervals": _schema(("service_key", S), ("interval_months", I)),
    "shop_customers": _schema(("customer_id", L), ("branch_id", I), ("full_name", S),
                              ("phone", S), ("email", S), ("registered_on", DT)),
    "vehicles": _schema(("vehicle_id", L), ("customer_id", L), ("make", S), ("model", S),
                        ("model_year", I), ("plate", S), ("color", S), ("odometer_km", D)),
    "invoices": _schema(("invoice_id", L), ("branch_id", I), ("customer_id", L),
                        ("vehicle_id", L), ("invoice_date", DT), ("total", D), ("discount", D),
                        ("status", S), ("line_items", S), ("updated_at", T.TimestampNTZType())),
    "invoice_landing": _schema(("landing_id", L), ("source_file", S), ("line_no", I),
                               ("invoice_id", S), ("customer_id", S), ("vehicle_id", S),
                               ("invoice_date", S), ("total", S), ("discount", S),
                               ("status", S), ("line_items", S)),
}

# Declared primary keys (first column of each dimension table).
PRIMARY_KEYS = {
    "branches": "branch_id",
    "shop_customers": "customer_id",
    "vehicles": "vehicle_id",
    "service_catalog": "service_id",
    "stock_products": "product_id",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def schema_problems(df: DataFrame, name: str) -> list[tuple[str, str]]:
    """Compare a table with its declared schema: (level, message) pairs."""
    declared = DECLARED_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    out: list[tuple[str, str]] = []
    for f in declared.fields:
        if f.name not in actual:
            out.append(("error", f"{name}: missing column {f.name}"))
        elif actual[f.name] != f.dataType:
            out.append(("warning", f"{name}.{f.name}: type {actual[f.name].simpleString()}"
                                   f" instead of {f.dataType.simpleString()}"))
    for extra in sorted(set(actual) - {f.name for f in declared.fields}):
        out.append(("warning", f"{name}: unexpected column {extra}"))
    return out
