"""Operator checks against brute force, with a hot value holding a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from servicebay.operators.ranking import global_rank, quartile_from_rank
from servicebay.operators.topk import top_k_per_group


def _skewed(spark, n=3000):
    # Made-up rows: a third share value 7 (and group 1), the rest spread out.
    return spark.range(n).select(
        F.col("id").alias("uid"),
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 37 % 101).cast("double")).alias("v"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5).alias("g"))


def test_global_rank_matches_row_number(spark):
    df = _skewed(spark)
    got = global_rank(df, [F.col("v"), F.col("uid")], num_partitions=7)
    brute = df.withColumn("rn", F.row_number().over(Window.orderBy("v", "uid")))
    a = {r["uid"]: (r["rank_no"], r["rank_total"]) for r in got.collect()}
    b = {r["uid"]: r["rn"] for r in brute.collect()}
    assert a == {k: (v, 3000) for k, v in b.items()}


def test_quartiles_split_evenly(spark):
    ranked = global_rank(_skewed(spark), [F.col("v"), F.col("uid")])
    q = ranked.select(quartile_from_rank(F.col("rank_no"), F.col("rank_total")).alias("q"))
    counts = {r["q"]: r["c"] for r in q.groupBy("q").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert set(counts) == {1, 2, 3, 4} and max(counts.values()) - min(counts.values()) <= 2


def test_top_k_per_group_matches_brute_force(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("uid")]
    got = top_k_per_group(df, ["g"], order, 10, unique_col="uid", salt_buckets=13)
    brute = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
             .where("rank <= 10"))
    def key(r):
        return r["g"], r["rank"], r["uid"]
    assert sorted(map(key, got.collect())) == sorted(map(key, brute.collect()))


def test_lag_within_groups_matches_window(spark):
    from servicebay.operators.ranking import lag_within_groups
    df = _skewed(spark)
    got = lag_within_groups(df, ["g"], [F.col("v"), F.col("uid")], "uid", out_col="prev",
                            num_partitions=9)
    brute = df.withColumn("prev", F.lag("uid").over(Window.partitionBy("g").orderBy("v", "uid")))
    assert sorted(map(tuple, got.select("uid", "prev").collect())) == \
        sorted(map(tuple, brute.select("uid", "prev").collect()))


def test_lag_within_groups_with_empty_partitions(spark):
    from servicebay.operators.ranking import lag_within_groups
    # Made-up rows: far fewer rows than partitions, so some partitions stay empty.
    df = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 2, 5), (4, 1, 12)],
                               "uid long, g int, v int")
    got = lag_within_groups(df, ["g"], [F.col("v"), F.col("uid")], "v", out_col="prev",
                            num_partitions=16)
    assert {r["uid"]: r["prev"] for r in got.collect()} == {1: None, 2: 10, 3: None, 4: 11}
