"""Daily activity of an event stream, late events included.

Spark keeps the state: the watermark says how late an event may come, after
which its day is closed, written once and forgotten.  What a batch writes goes
to a partition of its own, so a batch that runs again after a stop replaces
itself.  Days still open are added up from the events that have arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP = 0.2
CLOSED = "day date, event_type string, events long, value double"


def _totals(events: DataFrame, day: Column) -> DataFrame:
    return events.groupBy(day.alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))


def with_drops(days: DataFrame) -> DataFrame:
    """Add ``drop_alert``: the value is more than DROP below that of the type's previous day with events."""
    before = F.lag("value").over(Window.partitionBy("event_type").orderBy("day"))
    return days.withColumn("drop_alert", F.coalesce((before > 0) & (F.col("value") < (1 - DROP) * before), F.lit(False)))


def closed_days(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{CLOSED}, batch long").parquet(f"{target}/closed")


def alerts(spark: SparkSession, target: str) -> DataFrame:
    """Drop alerts of closed days, each once."""
    return spark.read.schema(f"{CLOSED}, batch long").parquet(f"{target}/alerts").drop("batch")


def watch_activity(spark: SparkSession, source: str, schema: T.StructType, target: str, *,
                   lateness: str = "3 days", files_per_batch: int = 8) -> None:
    """Read all event files that have arrived since the last run; close the days that are over.

    Rows equal in every column count once; rows without ``ts`` don't count.
    Days are those of UTC, the session's time zone.
    """
    for part in ("closed", "alerts"):
        spark.createDataFrame([], CLOSED).write.mode("overwrite").parquet(f"{target}/{part}/batch=-1")

    def close(days: DataFrame, batch: int) -> None:
        days.write.mode("overwrite").parquet(f"{target}/closed/batch={batch}")
        # Days close in order, so the last closed day of each type is all that is needed from before.
        stored = closed_days(spark, target).where(F.col("batch") <= batch)
        latest = (stored.where(F.col("batch") < batch).groupBy("event_type")
                  .agg(F.max_by(F.struct("day", "events", "value", "batch"), "day").alias("d"))
                  .select("d.day", "event_type", "d.events", "d.value", "d.batch"))
        fresh = with_drops(stored.where(F.col("batch") == batch).unionByName(latest)).where(F.col("batch") == batch)
        (fresh.where("drop_alert").select("day", "event_type", "events", "value")
         .write.mode("overwrite").parquet(f"{target}/alerts/batch={batch}"))

    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))
    window = F.window("ts", "1 day").alias("window")
    timed = events.where("ts is not null").withColumn("ts", F.col("ts").cast("timestamp"))
    days = (timed.withWatermark("ts", lateness).dropDuplicates(events.columns)
            .groupBy(window, "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
            .select(F.to_date("window.start").alias("day"), "event_type", "events", "value"))
    (days.writeStream.outputMode("append").foreachBatch(close).option("checkpointLocation", f"{target}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def daily_activity(spark: SparkSession, source: str, schema: T.StructType, target: str) -> DataFrame:
    """Events and value per day and type so far: closed days as written, open ones from the files."""
    closed = closed_days(spark, target).drop("batch")
    last = closed.agg(F.max("day")).first()[0]
    arrived = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(source).where("ts is not null")
    if last is not None:
        arrived = arrived.where(F.col("ts") >= F.date_add(F.lit(last), 1).cast(schema["ts"].dataType))
    return with_drops(closed.unionByName(_totals(arrived.distinct(), F.to_date("ts"))))
