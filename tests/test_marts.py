import pytest

from servicebay.plans import marts
from tests.oracle import check_against_sql

CASES = [
    (marts.invoices_with_dimensions, marts.INVOICES_WITH_DIMENSIONS_SQL),
    (marts.monthly_revenue, marts.MONTHLY_REVENUE_SQL),
    (marts.revenue_by_make, marts.REVENUE_BY_MAKE_SQL),
    (marts.vehicle_revenue, marts.VEHICLE_REVENUE_SQL),
    (marts.customer_rfm_base, marts.CUSTOMER_RFM_BASE_SQL),
    (marts.inventory_status, marts.INVENTORY_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mart_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql)


def test_current_invoices_one_per_invoice(spark, odd_dir):
    from servicebay.context import Tables
    t = Tables(spark, odd_dir)
    cur = t.current
    assert cur.count() == t.feed.select("invoice_id").distinct().count()
    # Feeding every row twice changes nothing.
    from servicebay.operators.invoices import current_invoices
    doubled = current_invoices(t.feed.unionByName(t.feed))
    assert sorted(map(tuple, doubled.collect())) == sorted(map(tuple, cur.collect()))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_feed_is_collapsed_without_aggregation(spark, small_dir):
    from servicebay.context import Tables
    assert "Aggregate" not in _plan(Tables(spark, small_dir).current)


def test_attributes_are_joined_before_lines_are_exploded(spark, small_dir):
    plan = _plan(marts.line_items_denormalized(spark, small_dir))
    below = plan[plan.index("Generate posexplode"):]
    for key in ("customer_id", "vehicle_id", "branch_id"):
        assert f"Join LeftOuter, ({key}#" in below


def test_service_totals_come_from_the_same_pass_as_the_months(spark, small_dir):
    assert _plan(marts.monthly_service_revenue(spark, small_dir)).count("Generate posexplode") == 1


def test_marts_of_one_job_share_their_joins(spark, small_dir):
    from servicebay.context import Tables
    with Tables(spark, small_dir).shared() as t:
        for df in (t.base, marts.invoices_with_dimensions(t)):
            assert "Join" not in _plan(df).partition("InMemoryRelation")[0]


def test_repeated_and_missing_dimension_keys(spark):
    from servicebay.operators import invoices as ops
    feed = spark.createDataFrame(
        [(i, 1, c, v, None, 1.0, 0.0, "paid", "", None) for i, c, v in ((1, 1, 1), (2, 2, 1), (3, None, 1), (4, 1, 9))],
        "invoice_id long, branch_id int, customer_id long, vehicle_id long, invoice_date date, total double, "
        "discount double, status string, line_items string, updated_at timestamp_ntz").selectExpr(
        "* except(invoice_date)", "date'2024-01-01' as invoice_date")
    # Made-up people: one comes twice, one has no name, one no key.
    people = spark.createDataFrame([(1, "A", "a@x"), (1, "B", None), (2, None, None), (None, "C", "c@x")],
                                   "customer_id long, full_name string, email string")
    cars = spark.createDataFrame([(1, "M", "m", 2000, "P")],
                                 "vehicle_id long, make string, model string, model_year int, plate string")
    current = ops.current_invoices(feed)
    described = ops.with_dimensions(current, people, cars)
    assert sorted(r.invoice_id for r in ops.known_base(described).collect()) == [1, 2] == sorted(
        r.invoice_id for r in ops.base_invoices(current, people, cars).collect())
    found = [(r.invoice_id, r.customer_name or "", r.make or "") for r in ops.with_attributes(described).collect()]
    assert sorted(found) == [(1, "A", "M"), (1, "B", "M"), (2, "", "M"), (3, "", "M"), (4, "A", ""), (4, "B", "")]
