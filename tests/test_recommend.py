import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicebay.plans import inventory, marts, recommend
from tests.oracle import check_against_sql

CASES = [
    (recommend.maintenance_due, recommend.MAINTENANCE_DUE_SQL),
    (recommend.spend_percentile, recommend.SPEND_PERCENTILE_SQL),
    (recommend.reactivation_suggestions, recommend.REACTIVATION_SUGGESTIONS_SQL),
    (inventory.category_demand, inventory.CATEGORY_DEMAND_SQL),
    (inventory.replenishment_plan, inventory.REPLENISHMENT_PLAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("fn", [recommend.maintenance_due, inventory.replenishment_plan])
def test_lines_are_exploded_once(spark, small_dir, fn):
    """The sold services are kept; what is built on them doesn't go back to the invoices."""
    assert not [f for f in fn(spark, small_dir).inputFiles() if "/invoices.parquet" in f]


def test_invoices_are_added_up_once(spark, small_dir):
    """Whatever starts from the customers' values doesn't go back to the invoices."""
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda day: read.add(1) or day, "date")
    base = spark.createDataFrame(
        [(1, dt.date(2025, 1, 5), 10.0), (1, dt.date(2025, 1, 9), None), (2, dt.date(2025, 1, 2), None)],
        "customer_id long, invoice_date date, total double").withColumn("invoice_date", counted("invoice_date"))
    customers = spark.createDataFrame([(1, "A"), (3, "C")], "customer_id long, full_name string")
    values = marts.rfm_base(base, customers, keep=True)
    for _ in range(2):
        assert sorted(map(tuple, values.collect())) == [(1, "A", 0, 2, 10.0, dt.date(2025, 1, 9)),
                                                        (2, None, 7, 1, 0.0, dt.date(2025, 1, 9))]
    assert read.value == 3
    suggested = recommend.reactivation_suggestions(spark, small_dir)
    assert not [f for f in suggested.inputFiles() if "/invoices.parquet" in f]


def test_keyword_matches_against_brute_force(spark):
    """Substring equi-join finds exactly the pairs a plain contains test finds."""
    from servicebay.operators.keywords import keyword_matches
    labels = spark.createDataFrame(  # made-up labels, odd cases included
        [("Oil change",), ("  BRAKE pad ",), ("foil wrap",), ("",), ("Air Conditioning Service",),
         ("spark plug x",), ("x",)], "service string")
    kws = spark.createDataFrame([(1, "oil", "L"), (2, "brake", "B"), (3, "air conditioning", "C"),
                                 (4, "spark plug", "E"), (5, "ex", "Z")],
                                "match_order int, keyword string, category string")
    got = {(r["service"], r["keyword"]) for r in keyword_matches(labels, "service", kws, "keyword").collect()}
    want = {(s, k) for (s,) in map(tuple, labels.collect()) for (_, k, _) in map(tuple, kws.collect())
            if k in s.lower()}
    assert got == want
