import pytest

from servicebay.plans import analytics as a
from tests.oracle import check_against_sql

CASES = [
    (a.global_kpis, a.GLOBAL_KPIS_SQL),
    (a.monthly_revenue_cumulative, a.MONTHLY_REVENUE_CUMULATIVE_SQL),
    (a.most_requested_services, a.MOST_REQUESTED_SERVICES_SQL),
    (a.top_customers, a.TOP_CUSTOMERS_SQL),
    (a.seasonality_by_month, a.SEASONALITY_BY_MONTH_SQL),
    (a.seasonality_by_weekday, a.SEASONALITY_BY_WEEKDAY_SQL),
    (a.visit_gaps, a.VISIT_GAPS_SQL),
    (a.invoice_status_counts, a.INVOICE_STATUS_COUNTS_SQL),
    (a.inventory_kpis, a.INVENTORY_KPIS_SQL),
    (a.inventory_by_category, a.INVENTORY_BY_CATEGORY_SQL),
    (a.fleet_kpis, a.FLEET_KPIS_SQL),
    (a.vehicle_age_bins, a.VEHICLE_AGE_BINS_SQL),
    (a.revenue_concentration, a.REVENUE_CONCENTRATION_SQL),
    (a.revenue_trend, a.REVENUE_TREND_SQL),
    (a.rfm_segments, a.RFM_SEGMENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql)


def test_segment_counts_and_peaks(spark, odd_dir):
    counts = a.rfm_segment_counts(spark, odd_dir).collect()
    assert sum(r["dominant"] for r in counts) == 1
    assert abs(sum(r["share"] for r in counts) - 1.0) < 1e-9
    peak = a.peak_trough_months(spark, odd_dir).collect()
    assert len(peak) == 1 and 1 <= peak[0]["peak_month"] <= 12


def test_correlations_symmetric(spark, odd_dir):
    rows = {(r["var_x"], r["var_y"]): r["correlation"]
            for r in a.metric_correlations(spark, odd_dir).collect()}
    assert len(rows) == 16
    for (x, y), c in rows.items():
        assert c == rows[(y, x)]
        if x == y and c is not None:
            assert c == 1.0


def test_histogram_covers_all_values(spark, odd_dir):
    from servicebay.context import Tables
    rows = a.odometer_histogram(spark, odd_dir).collect()
    assert [r["bin"] for r in rows] == list(range(1, 26)) or len(rows) == 25
    n = Tables(spark, odd_dir).vehicles.where("odometer_km is not null").count()
    assert sum(r["vehicles"] for r in rows) == n


def test_approx_within_bounds(spark, odd_dir):
    from tests.oracle import duck
    from servicebay.operators.invoices import BASE_INVOICES_SQL
    approx = {(r["branch_id"], r["month"]): r["active_customers"]
              for r in a.approx_active_customers(spark, odd_dir).collect()}
    exact = dict(((b, m), n) for b, m, n in duck(odd_dir).execute(
        f"WITH {BASE_INVOICES_SQL} SELECT branch_id, strftime(invoice_date, '%Y-%m'), "
        "count(DISTINCT customer_id) FROM base GROUP BY 1, 2").fetchall())
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2 if n < 40 else 0, 0.05 * n)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_visit_intervals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(a.visit_intervals(spark, data_dir), data_dir, a.VISIT_INTERVALS_SQL)
