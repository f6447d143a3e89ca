import pytest

from servicebay.context import Tables
from servicebay.plans import console
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_revenue_by_make_month(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(console.revenue_by_make_month(spark, data_dir), data_dir,
                      console.REVENUE_BY_MAKE_MONTH_SQL)


def test_only_read_only_statements(spark, small_dir):
    t = Tables(spark, small_dir)
    with pytest.raises(ValueError):
        console.run_sql(t, "DROP VIEW invoices")
    with pytest.raises(ValueError):
        console.run_sql(t, "SELECT 1; DROP VIEW invoices")
    n = console.run_sql(t, "SELECT count(*) AS n FROM monthly_revenue WHERE month >= :m",
                        {"m": "2025-01"}).first()["n"]
    assert n == 6
