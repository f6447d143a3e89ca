"""Top-k rows per group that stays balanced when one group is huge.

A plain ``row_number() over (partition by g order by v)`` sends each group to
one task; a group holding a third of all rows becomes one giant task.  Here
rows are first spread over ``salt_buckets`` sub-groups by a hash of a unique
column, the top k is taken per sub-group, and a second window picks the top
k among the at most k x salt_buckets survivors of each group.  The result is
exact: every member of the true top k is in the top k of its sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, *,
                    unique_col: str, rank_col: str = "rank", salt_buckets: int | None = None
                    ) -> DataFrame:
    """Rows ranked 1..k within each ``keys`` group under ``order`` (total order).

    ``salt_buckets`` defaults to the session's shuffle partition count, so a hot
    group is spread over as many tasks as the cluster runs in a stage.
    """
    if salt_buckets is None:
        salt_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(unique_col)), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_salt"))
    second = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(second))
            .where(F.col(rank_col) <= k))
