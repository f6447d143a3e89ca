import pytest

from servicebay.context import Tables
from servicebay.plans import analytics, branch_reports, churn, forecast, inventory, recommend
from tests.oracle import rows_match

#: Each report table and the job that gives it for a single branch.
ALONE = {"sales": analytics.monthly_revenue_cumulative, "seasonality": analytics.seasonality_by_month,
         "services": analytics.most_requested_services, "segments": analytics.rfm_segments,
         "top_customers": analytics.top_customers, "stock": inventory.replenishment_plan,
         "demand": forecast.service_demand_forecast, "kpis": analytics.global_kpis}


@pytest.fixture(scope="module")
def written(spark, small_dir):
    t = Tables(spark, small_dir)
    return t, branch_reports.branch_report_tables(t).collect()


def test_tables_equal_those_of_a_branch_alone(spark, written):
    t, listed = written
    for branch in sorted({r.branch_id for r in listed})[:2]:
        alone = t.for_branch(branch)
        for section, build in ALONE.items():
            found = branch_reports.report_table(spark, branch_reports.reports_layer(t), section, branch)
            expected = build(alone)
            cent = 0.0100001 if section == "kpis" else 1e-6  # money rounded after sums in another order
            rows_match(found.select(*expected.columns).collect(), expected.collect(), abs_=cent)


def test_actions_of_a_branch(spark, written):
    t, listed = written
    branch = listed[0].branch_id
    alone, layer = t.for_branch(branch), branch_reports.reports_layer(t)
    due = {}
    for r in sorted(recommend.maintenance_due(alone).collect(), key=lambda r: (-r.priority, r.vehicle_id)):
        due.setdefault(r.customer_id, r.suggested_service)
    percentile = {r.customer_id: r for r in recommend.spend_percentile(alone).collect()}
    scores = {r.customer_id: r for r in branch_reports.report_table(spark, layer, "churn", branch).collect()}
    expected = {r.customer_id: r for r in churn.churn_scores(alone).collect()}
    assert {c: r.in_test for c, r in scores.items()} == {c: r.in_test for c, r in expected.items()}
    got = branch_reports.report_table(spark, layer, "actions", branch).orderBy("rank").collect()
    assert len(got) == min(25, len(scores))
    priority = {c: 0.55 * s.churn_probability + 0.3 * percentile[c].percentile
                + 0.15 * min(1, expected[c].recency_days / 180) for c, s in scores.items()}
    best = sorted(priority, key=lambda c: (-round(priority[c], 3), c))[:25]
    assert [r.customer_id for r in got] == best
    assert all(r.suggested_service == due.get(r.customer_id, "") for r in got)


def test_listing_and_insights(spark, written):
    t, listed = written
    branches = {r.branch_id for r in analytics.global_kpis(t).collect()}
    order = [(report, i, name) for report, names in branch_reports.REPORTS.items() for i, name in enumerate(names, 1)]
    assert sorted((r.branch_id, r.report, r.position, r.section) for r in listed) == sorted(
        (b, *row) for b in branches for row in order)
    insights = branch_reports.report_table(spark, branch_reports.reports_layer(t), "insights", min(branches)).collect()
    assert 0 < len(insights) <= 6 and sorted(r["rank"] for r in insights) == list(range(1, len(insights) + 1))


def test_every_customer_gets_a_message(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = churn.action_messages(t).collect()
    people = {r.customer_id: r for r in t.customers.collect()}
    assert {r.customer_id for r in rows} == {r.customer_id for r in churn.churn_model(t).collect()}
    for r in rows:
        person = people[r.customer_id]
        assert r.contact == (person.phone if r.channel == "whatsapp" else person.email)
        assert r.message.startswith(f"Hello {person.full_name}, ") and r.suggested_service in r.message \
            or r.action != "preventive_reminder"
    top = sorted(rows, key=lambda r: (-r.priority, r.customer_id))[:25]
    assert [r.customer_id for r in top] == [r.customer_id for r in churn.next_best_action(t).orderBy("rank").collect()]
