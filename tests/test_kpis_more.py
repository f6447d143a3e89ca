import pytest

from servicebay.plans import alerts, analytics as a, forecast
from tests.oracle import check_against_sql

CASES = [
    (a.odometer_histogram, a.ODOMETER_HISTOGRAM_SQL),
    (a.period_comparison, a.PERIOD_COMPARISON_SQL),
    (a.metric_correlations, a.METRIC_CORRELATIONS_SQL),
    (a.service_kpis, a.SERVICE_KPIS_SQL),
    (a.top_vehicle_kpis, a.TOP_VEHICLE_KPIS_SQL),
    (forecast.service_trend_lines, forecast.SERVICE_TREND_LINES_SQL),
    (forecast.service_demand_forecast, forecast.SERVICE_DEMAND_FORECAST_SQL),
    (alerts.alert_feed, alerts.ALERT_FEED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql, rel=1e-7)


def test_alert_summary_adds_up(spark, odd_dir):
    from servicebay.context import Tables
    t = Tables(spark, odd_dir)
    assert sum(r["alerts"] for r in alerts.alert_summary(t).collect()) == alerts.alert_feed(t).count()


def test_approx_quantiles_within_rank_span(spark, odd_dir):
    """Each reported quantile occupies ranks within 1% of n of the target rank."""
    import math

    from servicebay.operators.invoices import BASE_INVOICES_SQL
    from tests.oracle import duck
    con = duck(odd_dir)
    rows = a.approx_spend_quantiles(spark, odd_dir).collect()
    assert rows
    for r in rows:
        vals = sorted(v for (v,) in con.execute(
            f"WITH {BASE_INVOICES_SQL} SELECT total FROM base WHERE total IS NOT NULL "
            f"AND branch_id = {r['branch_id']}").fetchall())
        n = len(vals)
        assert r["n_totals"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first = vals.index(got) + 1
            last = n - vals[::-1].index(got)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n
