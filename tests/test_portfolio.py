import pytest

from servicebay.plans import portfolio as p
from tests.oracle import check_against_sql

CASES = [
    (p.portfolio_base_12m, p.PORTFOLIO_BASE_12M_SQL),
    (p.implicit_churn, p.IMPLICIT_CHURN_SQL),
    (p.seasonal_factors, p.SEASONAL_FACTORS_SQL),
    (p.monthly_sparklines, p.MONTHLY_SPARKLINES_SQL),
    (p.portfolio_health, p.PORTFOLIO_HEALTH_SQL),
    (p.scenario_grid, p.SCENARIO_GRID_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fn(spark, data_dir), data_dir, sql, rel=1e-7)


def test_comparison_and_plans(spark, odd_dir):
    from servicebay.context import Tables
    t = Tables(spark, odd_dir)
    comp = p.scenario_comparison(t).collect()
    grid = p.scenario_grid(t).collect()
    for r in comp:
        mine = [g for g in grid if g["branch_id"] == r["branch_id"] and g["preset"] == r["preset"]]
        assert len(mine) == 12
        assert abs(sum(g["revenue"] for g in mine) - r["total_revenue"]) < 1e-6
        if r["preset"] == "conservative":
            assert r["delta_revenue"] == 0 and r["delta_ebitda"] == 0
    plans = p.plan_value(t).collect()
    assert {r["plan"] for r in plans} == {"Core", "Pro"}
    for r in plans:
        assert r["total_value"] == max(r["delta_revenue"], r["recoverable"])
        assert r["annual_cost"] == 12 * r["monthly_price"]
