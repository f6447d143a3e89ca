import datetime as dt

import pytest

from servicebay.context import Tables
from servicebay.plans import baskets, history
from tests.oracle import check_against_sql

CASES = [
    (history.restated_revenue, history.RESTATED_REVENUE_SQL),
    (history.customer_cohorts, history.CUSTOMER_COHORTS_SQL),
    (baskets.complementary_service, baskets.COMPLEMENTARY_SERVICE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql, rel=1e-9, abs_=1e-6)


def test_late_moved_and_cancelled_invoices(spark):
    # Made-up feed: one invoice in time, one late, one cancelled later, one moved to another month.
    day, at = dt.date, dt.datetime
    rows = [(1, 7, day(2025, 1, 5), 10.0, "paid", at(2025, 1, 6)), (1, 7, day(2025, 1, 5), 10.0, "paid", at(2025, 1, 6)),
            (2, 7, day(2025, 1, 9), 20.0, None, at(2025, 2, 1)),
            (3, 7, day(2025, 1, 7), 40.0, "paid", at(2025, 1, 8)), (3, 7, day(2025, 1, 7), 40.0, " Cancelled", at(2025, 3, 1)),
            (4, 7, day(2025, 1, 8), 80.0, "paid", at(2025, 1, 9)), (4, 7, day(2025, 2, 8), 80.0, "paid", at(2025, 2, 9))]
    t = Tables(spark, "unused")
    t._raw["invoices"] = spark.createDataFrame(
        rows, "invoice_id long, branch_id int, invoice_date date, total double, status string, updated_at timestamp_ntz")
    got = sorted(tuple(r) for r in history.restated_revenue(t).collect())
    assert got == [(7, "2025-01", 130.0, 30.0, 3, 2, 1, 2), (7, "2025-02", 80.0, 80.0, 1, 1, 0, 0)]
    for *_, closed, current, added, removed in got:
        assert closed + added - removed == current
