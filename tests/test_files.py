import tempfile

from pyspark.sql import functions as F

from servicebay.sources.files import DatasetSpec, format_of, load_dataset


def test_format_dispatch():
    spec = DatasetSpec("vehicles", [])
    assert format_of(spec, "/x/v.CSV") == ("csv", {})
    assert format_of(spec, "/x/v.tsv") == ("csv", {"sep": "\t"})
    assert format_of(spec, "/x/v.parquet") == ("parquet", {})
    assert format_of(DatasetSpec("vehicles", [], fmt="json"), "/x/v.csv") == ("json", {})


def test_csv_with_renames_duplicates_and_bad_values(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="files-")
    src = spark.read.parquet(f"{small_dir}/vehicles.parquet")
    # Made-up damage for the test: Spanish headers, a repeated column, bad years.
    damaged = src.select(
        F.col("vehicle_id").alias("id"), F.col("customer_id").alias("cliente_id"),
        F.col("make").alias("marca"), "model",
        F.when(F.col("vehicle_id") % 10 == 0, F.lit("xx"))
         .otherwise(F.col("model_year").cast("string")).alias("model_year"),
        "plate", "color", "odometer_km", F.lit("dup").alias("plate"))
    damaged.coalesce(1).write.option("header", "true").csv(f"{folder}/vehicles.csv")
    spec = DatasetSpec("vehicles", [f"{folder}/missing.csv", f"{folder}/vehicles.csv"],
                       rename={"id": "vehicle_id", "cliente_id": "customer_id", "marca": "make"})
    typed, problems, lost = load_dataset(spark, spec)
    assert problems == []
    assert typed.schema == src.schema
    assert typed.count() == src.count()
    lost_by = {r["column_name"]: r["lost"] for r in lost.collect()}
    bad = src.where((F.col("vehicle_id") % 10 == 0) & F.col("model_year").isNotNull()).count()
    assert lost_by["model_year"] == bad and lost_by["vehicle_id"] == 0
    # The first "plate" column wins over the repeated one.
    assert typed.where(F.col("plate") == "dup").count() == 0
