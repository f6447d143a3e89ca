"""Churn classifier on customer value features, and what builds on its scores.

Features come from the per-customer RFM aggregate (one row per customer,
computed with partial aggregation).  The test split is the last 20% of
customers by id, found with the range-partitioned rank helper rather than a
global window.  Class weights are n / (2 x class rows) from a two-row
aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.operators.ranking import rank_within
from servicebay.plans import marts
from servicebay.plans.forecast import revenue_holdout_metrics
from servicebay.plans.models import registry
from servicebay.plans.recommend import maintenance_due, spend_percentile

CHURN_DAYS = 90
TEST_SHARE = 0.2
FEATURES = ["frequency", "monetary_f", "tenure_f", "mean_ticket"]
FEATURE_NAMES = ["frequency", "monetary", "tenure_days", "mean_ticket"]
REACTIVATE_AT = 0.60
CRITICAL_AT = 0.75


def value_features(rfm: DataFrame, customers: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Model features per customer (within ``keys``); the last fifth by id is the test part."""
    feats = (rfm.join(customers.select("customer_id", "registered_on"), "customer_id", "left")
             .select(*keys, "customer_id", "frequency", "monetary", "recency_days",
                     F.coalesce(F.datediff("ref_day", "registered_on"), F.lit(0)).cast("int").alias("tenure_days"),
                     (F.col("monetary") / F.col("frequency")).alias("mean_ticket"),
                     (F.col("recency_days") > CHURN_DAYS).alias("churned")))
    ranked = rank_within(feats, list(keys), [F.col("customer_id")], rank_col="_pos", total_col="_n")
    test_from = F.col("_n") - F.ceil(F.col("_n") * TEST_SHARE)
    return (ranked.withColumn("in_test", F.col("_pos") > test_from)
            .withColumn("label", F.col("churned").cast("double"))
            .withColumn("monetary_f", F.col("monetary").cast("double"))
            .withColumn("tenure_f", F.col("tenure_days").cast("double"))
            .drop("_pos"))


def churn_features(t: Tables) -> DataFrame:
    return t.memo("churn_features", lambda: value_features(marts.customer_values(t), t.customers))


def churn_fit(t: Tables) -> dict:
    """Train (or reuse) the random forest; one-class training falls back to the rule."""
    def build():
        feats = churn_features(t)
        train = feats.where(~F.col("in_test"))
        classes = {r["label"]: r["n"] for r in
                   train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        n = sum(classes.values())
        if len(classes) < 2:
            return {"model": None, "n": n, "reused": False}
        weights = F.when(F.col("label") == 1.0, n / (2.0 * classes[1.0])).otherwise(
            n / (2.0 * classes[0.0]))
        reg = registry(t)
        model = reg.load_fresh("churn_rf", t.data_dir, n)
        reused = model is not None
        if model is None:
            rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="w",
                                        numTrees=200, seed=42)
            pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), rf])
            rows = train.withColumn("w", weights)
            path = reg.save("churn_rf", t.data_dir, pipe.fit(rows), n, {"trees": 200})
            # Score with the stored model: a freshly fitted forest keeps a
            # training summary bound to the session, which cannot ship to tasks.
            model = PipelineModel.load(path)
        return {"model": model, "n": n, "reused": reused}
    return t.memo("churn_fit", build)


def score_churn(t: Tables, feats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Churn probability of customers with the given features, by the model of all branches."""
    model = churn_fit(t)["model"]
    if model is None:
        scored = feats.withColumn("churn_probability", F.when(F.col("churned"), 1.0).otherwise(0.0))
    else:
        scored = model.transform(feats).withColumn("churn_probability", vector_to_array("probability")[1])
    return scored.select(*keys, "customer_id", "frequency", "monetary", "tenure_days", "mean_ticket", "churned",
                         "in_test", "churn_probability", "recency_days")


def churn_scores(t: Tables) -> DataFrame:
    return t.memo("churn_scores", lambda: score_churn(t, churn_features(t)))


@job
def churn_model(t: Tables) -> DataFrame:
    """Churn probability for every customer from a 200-tree random forest."""
    return churn_scores(t).drop("recency_days")


@job
def churn_feature_importance(t: Tables) -> DataFrame:
    """Feature importances of the churn forest with churn rate and churned count."""
    model = churn_fit(t)["model"]
    if model is None:
        values = [0.0] * len(FEATURE_NAMES)
    else:
        values = model.stages[-1].featureImportances.toArray().tolist()
    imp = t.spark.createDataFrame(list(zip(FEATURE_NAMES, [float(v) for v in values])),
                                  "feature string, importance double")
    rates = churn_scores(t).agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                                F.count(F.when(F.col("churned"), 1)).alias("churned_customers"))
    return (imp.withColumn("churn_rate", rates.select("churn_rate").scalar())
            .withColumn("churned_customers", rates.select("churned_customers").scalar()))


@job
def model_metrics(t: Tables) -> DataFrame:
    """Held-out quality of the revenue and churn models."""
    test = churn_scores(t).where(F.col("in_test"))
    pred = F.col("churn_probability") >= 0.5
    actual = F.col("churned")
    agg = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pred == actual, 1)).alias("correct"),
        F.count(F.when(pred & actual, 1)).alias("tp"),
        F.count(F.when(pred & ~actual, 1)).alias("fp"),
        F.count(F.when(~pred & actual, 1)).alias("fn"))
    f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    churn = agg.select(F.explode(F.array(
        F.struct(F.lit("churn").alias("model"), F.lit("accuracy").alias("metric"),
                 F.round(F.col("correct") / F.col("n"), 4).alias("value"),
                 F.col("n").alias("test_rows")),
        F.struct(F.lit("churn").alias("model"), F.lit("f1").alias("metric"),
                 F.round(f1, 4).alias("value"), F.col("n").alias("test_rows")))).alias("x")
    ).select("x.*")
    return revenue_holdout_metrics(t).unionByName(churn)


@job
def churn_risk_alerts(t: Tables, k: int = 8) -> DataFrame:
    """The k customers most likely to churn (probability >= 0.60)."""
    order = [F.col("churn_probability").desc(), F.col("customer_id")]
    return (churn_scores(t).where(F.col("churn_probability") >= REACTIVATE_AT)
            .orderBy(*order).limit(k)
            .select("customer_id", "churn_probability",
                    F.when(F.col("churn_probability") >= CRITICAL_AT, "critical")
                    .otherwise("medium").alias("severity"),
                    "recency_days", "frequency", "monetary"))


ACTION_COLUMNS = ["customer_id", "action", "channel", "priority", "churn_probability", "monetary", "recency_days",
                  "suggested_service"]
MESSAGES = {
    "reactivate": ("Hello ", ", we would like to see you again: 15% off your next visit."),
    "preventive_reminder": ("Hello ", ", your ", " is scheduled for this month."),
    "loyalty": ("Hello ", ", thank you for trusting us. Ask for your exclusive benefit."),
    "upsell": ("Hello ", ", we recommend adding a maintenance check to your next visit."),
}


def choose_actions(scores: DataFrame, percentiles: DataFrame, due: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One action, channel and priority per scored customer (within ``keys``)."""
    customer = [*keys, "customer_id"]
    first = F.struct(-F.col("priority"), F.col("vehicle_id"))
    best_due = (due.where(F.col("customer_id").isNotNull()).groupBy(*customer)
                .agg(F.min_by("suggested_service", first).alias("suggested_service")))
    rows = (scores.join(percentiles.select(*customer, "percentile", "p80"), customer, "left")
            .join(best_due, customer, "left")
            .withColumn("suggested_service", F.coalesce("suggested_service", F.lit(""))))
    p = F.col("churn_probability")
    action = (F.when(p >= REACTIVATE_AT, "reactivate")
              .when(F.col("suggested_service") != "", "preventive_reminder")
              .when(F.col("monetary") >= F.col("p80"), "loyalty").otherwise("upsell"))
    priority = F.round(0.55 * p + 0.30 * F.col("percentile")
                       + 0.15 * F.least(F.col("recency_days") / 180.0, F.lit(1.0)), 3)
    channel = F.when(F.col("action").isin("reactivate", "upsell"), "whatsapp").otherwise("email")
    return (rows.withColumn("action", action).withColumn("priority", priority).withColumn("channel", channel)
            .select(*keys, *ACTION_COLUMNS))


def recommended_actions(t: Tables) -> DataFrame:
    """The action for every customer."""
    return t.memo("recommended_actions",
                  lambda: choose_actions(churn_scores(t), spend_percentile(t), maintenance_due(t)))


@job
def next_best_action(t: Tables, n: int = 25) -> DataFrame:
    """Customers ranked by churn risk, spend percentile and recency, with an action."""
    order = [F.col("priority").desc(), F.col("customer_id")]
    return t.memo(("next_best_action", n), lambda: (
        recommended_actions(t).orderBy(*order).limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ACTION_COLUMNS)))


@job
def action_messages(t: Tables) -> DataFrame:
    """Outreach list: every customer's action with the contact to use and the finished message."""
    contacts = t.customers.select("customer_id", "full_name", "phone", "email")
    inserted = (F.coalesce("full_name", F.lit("")), F.col("suggested_service"))
    message = F.coalesce(*[
        F.when(F.col("action") == action, F.concat(F.lit(parts[0]), *[
            piece for value, text in zip(inserted, parts[1:]) for piece in (value, F.lit(text))]))
        for action, parts in MESSAGES.items()])
    contact = F.when(F.col("channel") == "whatsapp", F.col("phone")).otherwise(F.col("email"))
    return (recommended_actions(t).join(contacts, "customer_id", "left")
            .select("customer_id", "action", "channel", contact.alias("contact"), message.alias("message"),
                    "priority", "suggested_service"))


@job
def action_queue_kpis(t: Tables, n: int = 25) -> DataFrame:
    """Actions, retention-and-preventive actions and mean churn probability of the queue."""
    return next_best_action(t, n=n).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("action").isin("reactivate", "preventive_reminder"), 1)
                ).alias("retention_and_preventive"),
        F.avg("churn_probability").alias("mean_churn_probability"))

