"""Exact global ranking without a single-partition window.

``Window.orderBy`` with no partition pulls every row into one task.  Instead:

1. range-partition on the full sort key (value, then the unique tie-breaker),
   so even a value held by a third of all rows is split across partitions by
   the tie-breaker;
2. sort within partitions and take each row's position from
   ``monotonically_increasing_id`` (partition index in the high bits, record
   index in the low 33 bits);
3. checkpoint to the shared checkpoint folder, so the sampled range bounds
   and positions are fixed even if an executor is lost and work re-runs;
4. count rows per partition (one row per partition), turn the counts into
   offsets and broadcast them: their size is the partition count we chose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicebay.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: list[Column], *, rank_col: str = "rank_no",
                total_col: str = "rank_total", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position ``rank_col`` under ``order`` and the row count.

    ``order`` must end with a unique tie-breaker so the order is total.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(df, num_partitions)
    placed = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a global window over it is tiny by construction.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(everything).alias(total_col))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + position + 1)
            .drop("_pid", "_mid", "_off"))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], *, rank_col: str = "rank_no",
                total_col: str = "rank_total") -> DataFrame:
    """Like :func:`global_rank`, but position and row count are those within each ``keys`` group.

    A group's rows are contiguous in the global order, so its positions are the
    global ones less the group's first.
    """
    ranked = global_rank(df, [*map(F.col, keys), *order], rank_col=rank_col, total_col=total_col)
    if not keys:
        return ranked
    groups = ranked.groupBy(*keys).agg(F.min(rank_col).alias("_first"), F.count(F.lit(1)).alias("_in_group"))
    return (ranked.join(groups, keys).withColumn(rank_col, F.col(rank_col) - F.col("_first") + 1)
            .withColumn(total_col, F.col("_in_group")).drop("_first", "_in_group"))


def quartile_from_rank(rank_no: Column, total: Column) -> Column:
    """Quartile 1..4 of a 1-based rank among ``total`` rows, equal-count cuts.

    k = max(1, ceil((rank - 1) * 4 / (total - 1))); 0 when total < 2.
    """
    k = F.greatest(F.lit(1), F.ceil((rank_no - 1) * 4 / (total - 1)))
    return F.when(total >= 2, k).otherwise(F.lit(0)).cast("int")


def lag_within_groups(df: DataFrame, group: list[str], order: list[Column], value: str,
                      *, out_col: str = "prev_value", num_partitions: int | None = None
                      ) -> DataFrame:
    """``lag(value)`` over ``partition by group order by order`` without hot-group tasks.

    Rows are range-partitioned on (group, order) - ``order`` must end with a
    unique column - so one group may span several partitions.  The lag is
    taken inside (partition, group) segments; a segment's first row takes the
    last row of the nearest earlier non-empty partition when that row belongs
    to the same group.  The per-partition last rows form a table of at most
    ``num_partitions`` rows, broadcast by construction.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(df, num_partitions)
    keys = [F.col(g) for g in group]
    placed = (df.repartitionByRange(n_parts, *keys, *order)
              .sortWithinPartitions(*keys, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    segment = Window.partitionBy("_pid", *group).orderBy("_mid")
    inside = placed.withColumn(out_col, F.lag(value).over(segment)) \
        .withColumn("_first", F.row_number().over(segment) == 1)
    tail = (placed.groupBy("_pid")
            .agg(F.max_by(F.struct(*[F.col(g) for g in group], F.col(value).alias("_v")),
                          "_mid").alias("_last")))
    # One row per partition id, empty ones included: the last row of the
    # nearest earlier non-empty partition (a window over n_parts rows).
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.range(n_parts).select(F.col("id").cast("int").alias("_pid"))
    full = (parts.join(F.broadcast(tail), "_pid", "left")
            .select("_pid", F.last("_last", ignorenulls=True).over(earlier).alias("_prev")))
    same = None
    for g in group:
        cond = F.col(f"_prev.{g}").eqNullSafe(F.col(g))
        same = cond if same is None else same & cond
    fixed = (inside.join(F.broadcast(full), "_pid", "left")
             .withColumn(out_col, F.when(F.col("_first") & same, F.col("_prev._v"))
                         .when(F.col("_first"), F.lit(None)).otherwise(F.col(out_col))))
    return fixed.drop("_pid", "_mid", "_first", "_prev")
