"""Mix sources to target weights with balanced (cube-method) sampling.

Every source gets a target share of words.  A document of a source that is to
give r times its words is taken floor(r) times for certain and once more with
probability r - floor(r).  The extra copies are drawn with the cube method:
inclusion probabilities move through the null space of two constraints - the
number of words and the number of documents - so both totals stay exact until
fewer documents are undecided than there are constraints; only those last few
are rounded.

A document that holds a large part of its piece's words is drawn before the
movement starts, and the others' probabilities make up for it: rounding it at
the end could miss the target by half its words.

The movement runs in parallel over pieces of a source.  Each piece leaves at
most two undecided documents, which meet in one small second pass per source.
"""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Share of a piece's words from which a document is drawn first.
LONG = 0.03


def source_targets(sizes: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """source, source_size, target for a table of (source, size).

    Sources in code-point order, null last, weigh 5, 2, 1, 5, 2, ...; together
    they are to give ``total_share`` times all words, none more than
    ``most_repeats`` times its own, with the excess shared by weight.  That
    level is found by filling sources in the order in which they reach their
    limit.  Windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    fill = Window.orderBy("level", F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (by_source.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("level", F.col("most") / F.col("weight"))
              .withColumn("goal", F.sum("source_size").over(everything) * F.lit(float(total_share)))
              .withColumn("open", (F.col("goal") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    # The first source whose limit lies above the level open to it fixes the level of all after it.
    fixed = F.min_by(F.when(F.col("level") > F.col("open"), F.col("open")),
                     F.when(F.col("level") > F.col("open"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size",
                         F.least("most", F.coalesce(F.col("weight") * fixed, "most")).alias("target"))


def draw_long(sizes: list[float], chance: float, seed: int) -> list[float]:
    """Chances after drawing the long entries, each of which had ``chance``.

    The rest share one new chance that keeps the sum weighted by size.  Where
    only taking or only leaving an entry keeps that sum within reach, that is
    done; where neither does, it stays undecided.  Otherwise the mean over
    seeds of each result is ``chance``.
    """
    draw, drawn = random.Random(seed), {}
    rest = sum(sizes)
    goal, least = chance * rest, LONG * rest
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        others = rest - sizes[i]
        if sizes[i] <= least:
            break
        can_take, can_leave = sizes[i] <= goal, goal <= others
        if can_take or can_leave:
            drawn[i] = float(can_take and (not can_leave or draw.random() * rest < goal))
            rest, goal = others, goal - drawn[i] * sizes[i]
    shared = min(1.0, max(0.0, goal / rest)) if drawn and rest else chance
    return [drawn.get(i, shared) for i in range(len(sizes))]


def cube_flight(sizes: list[float], chances: list[float], seed: int) -> list[float]:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by size.

    At most two entries stay in between.  The mean over seeds of each result
    is its chance.
    """
    p, draw = list(chances), random.Random(seed)
    active: list[int] = []
    for i in range(len(p)):
        if 0.0 < p[i] < 1.0:
            active.append(i)
        while len(active) == 3:
            a, b, c = active
            move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            up = min(((1 - p[j]) / m if m > 0 else -p[j] / m) for j, m in zip(active, move, strict=True) if m)
            down = min((p[j] / m if m > 0 else (p[j] - 1) / m) for j, m in zip(active, move, strict=True) if m)
            step = up if draw.random() * (up + down) < down else -down
            for j, m in zip(active, move, strict=True):
                moved = p[j] + step * m
                p[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            active = [j for j in active if 0.0 < p[j] < 1.0]
    return p


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Round the few undecided entries so that the words stay nearest to their total."""
    rest = [i for i, p in enumerate(chances) if 0.0 < p < 1.0]
    goal = sum(sizes[i] * chances[i] for i in rest)
    options = ([float(bits >> k & 1) for k in range(len(rest))] for bits in range(1 << len(rest)))
    best = min(options, key=lambda o: (abs(sum(sizes[i] * x for i, x in zip(rest, o, strict=True)) - goal), o))
    out = list(chances)
    for i, x in zip(rest, best, strict=True):
        out[i] = x
    return out


def _flight(final: bool):
    def run(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["row_key", "size"], kind="stable")
        sizes, chances = piece["size"].astype(float).tolist(), piece["chance"].tolist()
        first = piece.iloc[0]
        seed = zlib.crc32(f"{first['source']}|{first['piece']}|{final}".encode())
        if not final and 0.0 < chances[0] < 1.0:  # a source's documents start with equal chances
            chances = draw_long(sizes, chances[0], seed)
        moved = cube_flight(sizes, chances, seed + 1)
        return piece.assign(chance=np.array(land(sizes, moved) if final else moved, float))
    return run


def mix_sources(docs: DataFrame, total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Per row of ``docs`` (row_key, source, size): source_size, target and copies taken.

    Rows keep any columns they bring.  Documents of size 0 weigh nothing and
    are drawn like others; an empty table gives an empty result.  The same
    rows give the same draw, however they are partitioned.
    """
    targets = source_targets(docs, total_share, most_repeats)
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    per_source = (targets.join(counts, targets["source"].eqNullSafe(counts["source"])).drop(counts["source"])
                  .withColumnRenamed("source", "of_source"))
    # Share of a source's words to take, exact at the limit.
    repeats = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    placed = (docs.join(per_source, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
              .withColumn("certain", F.floor(repeats)).withColumn("chance", repeats - F.col("certain"))
              .withColumn("piece", F.pmod(F.xxhash64("row_key"), F.ceil(F.sqrt("n") / 8)).cast("long")).drop("n"))
    flown = stored(placed.groupBy("source", "piece").applyInPandas(_flight(False), placed.schema), "mix")
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = (flown.where(undecided).withColumn("piece", F.lit(0).cast("long"))
              .groupBy("source").applyInPandas(_flight(True), placed.schema))
    return (flown.where(~undecided).union(landed)
            .withColumn("copies", (F.col("certain") + F.col("chance")).cast("long"))
            .drop("certain", "chance", "piece"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, repeated ones as repeated rows, with their columns."""
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    sizes = stored(keyed.select("row_key", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("long").alias("size")), "sizes")
    copies = mix_sources(sizes).groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return (keyed.dropDuplicates(["row_key"]).join(copies, "row_key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))
