"""Model jobs: invariants of the outputs and reuse through the registry."""

import math
import tempfile

import pytest

from servicebay.context import Tables
from servicebay.plans import churn, forecast, models


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001",
                  lake=tempfile.mkdtemp(prefix="lake-"))


def test_churn_model_invariants(tables):
    rows = churn.churn_model(tables).collect()
    n = len(rows)
    assert n == len({r["customer_id"] for r in rows}) == churn.churn_features(tables).count()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    test = sorted(r["customer_id"] for r in rows if r["in_test"])
    assert len(test) == math.ceil(0.2 * n)
    assert min(test) > max(r["customer_id"] for r in rows if not r["in_test"])
    assert all(r["churned"] == (r["recency_days"] > 90)
               for r in churn.churn_scores(tables).collect())


def test_feature_importance_sums_to_one(tables):
    rows = churn.churn_feature_importance(tables).collect()
    assert [r["feature"] for r in rows] == ["frequency", "monetary", "tenure_days", "mean_ticket"]
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert len({(r["churn_rate"], r["churned_customers"]) for r in rows}) == 1


def test_revenue_forecast_bands(tables):
    rows = forecast.revenue_forecast(tables).collect()
    assert rows
    for r in rows:
        assert 0 <= r["lower"] <= r["predicted"] <= r["upper"]
    per_branch = {}
    for r in rows:
        per_branch.setdefault(r["branch_id"], []).append(r["step"])
    assert all(sorted(v) == [1, 2, 3, 4, 5, 6] for v in per_branch.values())


def test_metrics_and_registry_reuse(spark, tables):
    metrics = {(r["model"], r["metric"]) for r in churn.model_metrics(tables).collect()}
    assert metrics == {("revenue", m) for m in ("mae", "rmse", "mape", "naive_mae")} | \
        {("churn", "accuracy"), ("churn", "f1")}
    # A fresh context over the same data reuses both stored models.
    again = Tables(spark, tables.data_dir, lake=tables._lake)
    state = {r["model_type"]: r for r in models.model_registry(again).collect()}
    assert state["revenue_gbt"]["reused"] and state["churn_rf"]["reused"]
    # Retiring forces the next run to train again.
    reg = models.registry(again)
    reg.retire("churn_rf", again.data_dir)
    assert reg.load_fresh("churn_rf", again.data_dir, churn.churn_fit(again)["n"]) is None


def test_next_best_action_rules(tables):
    rows = churn.next_best_action(tables).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    prios = [r["priority"] for r in rows]
    assert prios == sorted(prios, reverse=True)
    for r in rows:
        if r["churn_probability"] >= 0.6:
            assert r["action"] == "reactivate" and r["channel"] == "whatsapp"
        elif r["suggested_service"]:
            assert r["action"] == "preventive_reminder" and r["channel"] == "email"
    kpi = churn.action_queue_kpis(tables).first()
    assert kpi["actions"] == len(rows)


def test_revenue_model_starts_from_kept_series(tables):
    # No raw table is read again for what builds on the monthly series.
    assert forecast.revenue_panel(tables).inputFiles() == []
    assert forecast.revenue_series(tables) is forecast.revenue_series(tables)
