"""Demand trend lines per service and the revenue forecast per branch.

Service trends are closed-form least squares (``regr_slope`` /
``regr_intercept``) grouped by service: every service in one job.  The
revenue forecast is one gradient-boosted tree model trained on the monthly
series of all branches (a panel), then rolled forward step by step on a
frame of one row per branch; each step is checkpointed so the lineage stays
one step long.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.context import Tables, job
from servicebay.functions.columns import month_key, whole_number
from servicebay.operators.invoices import BASE_INVOICES_SQL
from servicebay.operators.line_items import kept_tokens
from servicebay.plans.analytics import monthly_revenue_cumulative
from servicebay.plans.models import registry
from servicebay.session import ensure_checkpoint_dir

MIN_TREND_MONTHS = 5
FORECAST_SERVICES = 8
HORIZON = 6
MIN_SERIES_MONTHS = 8
HOLDOUT_SHARE = 0.2
BAND_Z = 1.96
TRAINING_ROWS_PER_TASK = 50_000
FEATURES = ["month_num", "year", "lag1", "lag2", "lag3"]


def service_units(t: Tables) -> DataFrame:
    """(service_id, branch_id, month, units) per parsed token of base invoices, catalog ids only."""
    def build():
        toks = t.base.select("invoice_date", "branch_id",
                             F.explode(kept_tokens(F.col("line_items"))).alias("tok"))
        parts = F.split(F.col("tok"), ":")
        units_text = F.get(parts, 1)
        parsed = toks.select(
            "branch_id", month_key().alias("month"),
            whole_number(parts[0]).alias("service_id"),
            F.when(units_text.isNull(), F.lit(1).cast("bigint"))
            .otherwise(whole_number(units_text)).alias("units"))
        known = t.catalog.select("service_id", "service_name")
        return (parsed.where(F.col("service_id").isNotNull() & F.col("units").isNotNull())
                .join(known, "service_id"))
    return t.memo("service_units", build)


def trend_table(t: Tables, keys: tuple[str, ...] = ()) -> DataFrame:
    """Linear trend of monthly units per service (within ``keys``)."""
    monthly = (service_units(t).groupBy(*keys, "service_id", "month")
               .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines"),
                    F.max("service_name").alias("service")))
    # One window partition per service over its months: bounded by the calendar.
    idx = F.row_number().over(Window.partitionBy(*keys, "service_id").orderBy("month")) - 1
    return (monthly.withColumn("t", idx.cast("double"))
            .groupBy(*keys, "service_id")
            .agg(F.max("service").alias("service"), F.count(F.lit(1)).cast("int").alias("months"),
                 F.sum("lines").alias("lines"),
                 F.regr_slope(F.col("units").cast("double"), "t").alias("slope"),
                 F.regr_intercept(F.col("units").cast("double"), "t").alias("intercept"),
                 F.max("month").alias("last_month")))


@job
def service_trend_lines(t: Tables) -> DataFrame:
    """Least-squares monthly unit trend per service with at least five months."""
    return (trend_table(t).where(F.col("months") >= MIN_TREND_MONTHS)
            .select("service_id", "service", "months", "lines", "slope", "intercept"))


def extend_trends(trends: DataFrame, horizon: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Predicted units of the months that follow each service's last one."""
    step = F.col("step")
    start = F.to_date(F.concat(F.col("last_month"), F.lit("-01")))
    pred = F.col("intercept") + F.col("slope") * (F.col("months") - 1 + step)
    return (trends.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select(*keys, "service_id", "service",
                    F.date_format(F.add_months(start, step), "yyyy-MM").alias("month"),
                    step.cast("int").alias("step"),
                    F.round(F.greatest(F.lit(0.0), pred), 1).alias("predicted_units"),
                    F.round("slope", 2).alias("trend")))


@job
def service_demand_forecast(t: Tables, horizon: int = HORIZON,
                            services: int = FORECAST_SERVICES) -> DataFrame:
    """Unit forecast for the most sold services by extending their linear trend."""
    top = trend_table(t).orderBy(F.col("lines").desc(), "service_id").limit(services)
    return extend_trends(top.where(F.col("months") >= MIN_TREND_MONTHS), horizon)


@job
def forecast_pivot(t: Tables, horizon: int = HORIZON) -> DataFrame:
    """Service demand forecast as one row per month and one column per service."""
    fc = service_demand_forecast(t, horizon=horizon)
    return (fc.groupBy("month").pivot("service").agg(F.first("predicted_units"))
            .orderBy("month"))


# ------------------------------------------------------------ revenue model

def revenue_series(t: Tables) -> DataFrame:
    """Monthly revenue entries per branch; a month whose totals are all unknown counts 0.

    Training, forecast and metrics all start from these few rows, so they are
    kept: the feed is collapsed once, not once per use.
    """
    def build():
        ensure_checkpoint_dir(t.spark)
        return (monthly_revenue_cumulative(t)
                .select("branch_id", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
                .checkpoint(eager=True))
    return t.memo("revenue_series", build)


def revenue_panel(t: Tables) -> DataFrame:
    """Feature rows of every branch series with its three lags and split flag."""
    def build():
        series = revenue_series(t)
        w = Window.partitionBy("branch_id").orderBy("month")
        feats = (series
                 .withColumn("month_num", F.substring("month", 6, 2).cast("double"))
                 .withColumn("year", F.substring("month", 1, 4).cast("double"))
                 .withColumn("lag1", F.lag("revenue", 1).over(w))
                 .withColumn("lag2", F.lag("revenue", 2).over(w))
                 .withColumn("lag3", F.lag("revenue", 3).over(w))
                 .withColumn("series_len", F.count(F.lit(1)).over(Window.partitionBy("branch_id"))))
        usable = feats.where(F.col("lag3").isNotNull() & F.col("revenue").isNotNull())
        per = Window.partitionBy("branch_id")
        back = Window.partitionBy("branch_id").orderBy(F.col("month").desc())
        hold = F.ceil(F.count(F.lit(1)).over(per) * HOLDOUT_SHARE)
        return (usable.withColumn("_back", F.row_number().over(back))
                .withColumn("held_out", F.col("_back") <= hold).drop("_back"))
    return t.memo("revenue_panel", build)


def revenue_fit(t: Tables) -> dict:
    """Train (or reuse) the panel GBT model; memoised per context."""
    def build():
        panel = revenue_panel(t)
        train = panel.where(~F.col("held_out")).persist()
        n = train.count()
        reg = registry(t)
        model = reg.load_fresh("revenue_gbt", t.data_dir, n)
        reused = model is not None
        if model is None and n > 0:
            gbt = GBTRegressor(featuresCol="features", labelCol="revenue", maxIter=200,
                               maxDepth=3, stepSize=0.1, seed=42, cacheNodeIds=True)
            pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                    gbt])
            # Each of the many small jobs of the training runs a task per partition.
            rows = train.coalesce(1 + n // TRAINING_ROWS_PER_TASK)
            path = reg.save("revenue_gbt", t.data_dir, pipe.fit(rows), n,
                            {"trees": 200, "depth": 3})
            model = PipelineModel.load(path)
        return {"model": model, "train": train, "n": n, "reused": reused}
    return t.memo("revenue_fit", build)


@job
def revenue_forecast(t: Tables, horizon: int = HORIZON) -> DataFrame:
    """Six-month revenue forecast per branch with a 95% band."""
    fit = revenue_fit(t)
    model, train = fit["model"], fit["train"]
    spark = t.spark
    schema = "branch_id int, step int, month string, predicted double, lower double, upper double"
    if model is None:
        return spark.createDataFrame([], schema)
    ensure_checkpoint_dir(spark)
    sigma = (model.transform(train)
             .groupBy("branch_id")
             .agg(F.stddev_pop(F.col("revenue") - F.col("prediction")).alias("s")))
    series = revenue_series(t)
    newest = Window.partitionBy("branch_id").orderBy(F.col("month").desc())
    last3 = (series.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= 3)
             .groupBy("branch_id")
             .agg(F.max("month").alias("last_month"),
                  F.max(F.when(F.col("_k") == 1, F.col("revenue"))).alias("lag1"),
                  F.max(F.when(F.col("_k") == 2, F.col("revenue"))).alias("lag2"),
                  F.max(F.when(F.col("_k") == 3, F.col("revenue"))).alias("lag3")))
    # Short series help to train the model but are too short to be continued.
    eligible = revenue_panel(t).where(F.col("series_len") >= MIN_SERIES_MONTHS).select("branch_id").distinct()
    state = (last3.join(eligible, "branch_id")
             .withColumn("start", F.to_date(F.concat(F.col("last_month"), F.lit("-01"))))
             .checkpoint(eager=True))
    steps = []
    for step in range(1, horizon + 1):
        when = F.add_months(F.col("start"), step)
        feats = state.select("branch_id", "start", "lag1", "lag2", "lag3",
                             F.month(when).cast("double").alias("month_num"),
                             F.year(when).cast("double").alias("year"),
                             F.date_format(when, "yyyy-MM").alias("month"))
        scored = (model.transform(feats)
                  .select("branch_id", "start", "lag1", "lag2", "lag3", "month",
                          F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted"))
                  .checkpoint(eager=True))
        steps.append(scored.select("branch_id", F.lit(step).alias("step"), "month", "predicted"))
        state = scored.select("branch_id", "start", F.col("predicted").alias("lag1"),
                              F.col("lag1").alias("lag2"), F.col("lag2").alias("lag3"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return (out.join(sigma, "branch_id", "left")
            .select("branch_id", F.col("step").cast("int"), "month", "predicted",
                    F.greatest(F.lit(0.0), F.col("predicted") - BAND_Z * F.coalesce("s", F.lit(0.0))
                               ).alias("lower"),
                    (F.col("predicted") + BAND_Z * F.coalesce("s", F.lit(0.0))).alias("upper")))


def revenue_holdout_metrics(t: Tables) -> DataFrame:
    """MAE, RMSE and MAPE over the held-out entries, and the MAE of always predicting a branch's mean over all."""
    model = revenue_fit(t)["model"]
    if model is None:
        return t.spark.createDataFrame([], "model string, metric string, value double, test_rows long")
    panel = revenue_panel(t)
    err = F.col("prediction") - F.col("revenue")
    tested = model.transform(panel.where(F.col("held_out"))).agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("revenue") != 0, F.abs(err) / F.abs(F.col("revenue")) * 100)).alias("mape"),
        F.count(F.lit(1)).alias("test_rows"))
    means = panel.groupBy("branch_id").agg(F.avg("revenue").alias("mean"))
    naive = panel.join(means, "branch_id").agg(
        F.avg(F.abs(F.col("revenue") - F.col("mean"))).alias("naive_mae"), F.count(F.lit(1)).alias("test_rows"))
    listed = lambda df, names: df.select(F.inline(F.array(*[
        F.struct(F.lit("revenue").alias("model"), F.lit(m).alias("metric"), F.round(F.col(m), 2).alias("value"),
                 F.col("test_rows")) for m in names])))
    return listed(tested, ["mae", "rmse", "mape"]).unionByName(listed(naive, ["naive_mae"]))


# DuckDB SQL of the trend lines and their extension.
_TREND_SQL = f"""{BASE_INVOICES_SQL},
toks AS (SELECT invoice_date, unnest(list_filter(string_split(line_items, ';'),
                                              lambda x: trim(x) <> '')) AS tok FROM base),
parsed AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month,
           CASE WHEN regexp_full_match(trim(split_part(tok, ':', 1)), '[+-]?[0-9]+')
                THEN CAST(trim(split_part(tok, ':', 1)) AS BIGINT) END AS service_id,
           CASE WHEN strpos(tok, ':') = 0 THEN 1
                WHEN regexp_full_match(trim(split_part(tok, ':', 2)), '[+-]?[0-9]+')
                THEN CAST(trim(split_part(tok, ':', 2)) AS BIGINT) END AS units
    FROM toks
),
known AS (SELECT p.*, c.service_name FROM parsed p JOIN service_catalog c USING (service_id)
          WHERE p.units IS NOT NULL),
monthly AS (SELECT service_id, month, sum(units) AS units, count(*) AS lines,
                   max(service_name) AS service FROM known GROUP BY 1, 2),
indexed AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY month) - 1 AS t
            FROM monthly),
trend AS (SELECT service_id, max(service) AS service, CAST(count(*) AS INTEGER) AS months,
                 sum(lines) AS lines, regr_slope(units, t) AS slope,
                 regr_intercept(units, t) AS intercept, max(month) AS last_month
          FROM indexed GROUP BY service_id)"""

SERVICE_TREND_LINES_SQL = f"""WITH {_TREND_SQL}
SELECT service_id, service, months, lines, slope, intercept FROM trend WHERE months >= 5"""

SERVICE_DEMAND_FORECAST_SQL = f"""WITH {_TREND_SQL},
top AS (SELECT * FROM trend ORDER BY lines DESC, service_id LIMIT 8)
SELECT service_id, service,
       strftime(CAST(last_month || '-01' AS DATE) + to_months(CAST(s.i AS INTEGER)), '%Y-%m') AS month,
       CAST(s.i AS INTEGER) AS step,
       round(greatest(0, intercept + slope * (months - 1 + s.i)), 1) AS predicted_units,
       round(slope, 2) AS trend
FROM top CROSS JOIN range(1, 7) s(i) WHERE months >= 5"""
