"""Model registry: trained pipelines keyed by type, with metadata.

A model is saved as a Spark ML ``PipelineModel`` in its own version folder;
one metadata row per save (type, scope, samples, metrics, path, time) is
appended to a registry table.  ``load_fresh`` reuses the newest model of a
type and scope while its sample count is unchanged; ``retire`` appends a
tombstone row so the next run retrains.  Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from servicebay.context import Tables, job

REGISTRY_SCHEMA = ("model_type string, scope string, n_samples long, metrics string, "
                   "path string, event string, recorded_at timestamp_ntz")


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/") + "/models"

    def _log(self) -> str:
        return f"{self.root}/_registry"

    def _append(self, row: tuple) -> None:
        (self.spark.createDataFrame([row], REGISTRY_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self._log()))

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self._log())
        except AnalysisException:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def save(self, model_type: str, scope: str, model: PipelineModel, n_samples: int,
             metrics: dict | None = None) -> str:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        path = f"{self.root}/{model_type}/version-{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        model.write().save(path)
        self._append((model_type, scope, int(n_samples), json.dumps(metrics or {}), path,
                      "saved", now))
        return path

    def retire(self, model_type: str, scope: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append((model_type, scope, None, "{}", None, "retired", now))

    def latest(self, model_type: str, scope: str):
        row = (self.entries()
               .where((F.col("model_type") == model_type) & (F.col("scope") == scope))
               .orderBy(F.col("recorded_at").desc()).first())
        return row if row is not None and row["event"] == "saved" else None

    def load_fresh(self, model_type: str, scope: str, n_samples: int) -> PipelineModel | None:
        row = self.latest(model_type, scope)
        if row is None or row["n_samples"] != int(n_samples):
            return None
        return PipelineModel.load(row["path"])


def registry(t: Tables) -> ModelRegistry:
    return ModelRegistry(t.spark, t.lake)


@job
def model_registry(t: Tables) -> DataFrame:
    """Train (or reuse) the revenue and churn models and list the registry state.

    One row per model type and scope: newest event, samples, path, metrics,
    and whether this run reused the stored model.
    """
    from servicebay.plans.churn import churn_fit
    from servicebay.plans.forecast import revenue_fit
    used = {"revenue_gbt": revenue_fit(t)["reused"], "churn_rf": churn_fit(t)["reused"]}
    entries = registry(t).entries().where(F.col("scope") == t.data_dir)
    latest = (entries.groupBy("model_type", "scope")
              .agg(F.max_by(F.struct("event", "n_samples", "path", "metrics", "recorded_at"),
                            "recorded_at").alias("e"),
                   F.count(F.lit(1)).alias("events"))
              .select("model_type", "scope", "e.*", "events"))
    reused = t.spark.createDataFrame(list(used.items()), "model_type string, reused boolean")
    return latest.join(reused, "model_type", "left")
