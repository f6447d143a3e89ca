"""Whitening of embeddings, fitted on distinct vectors.

Vectors are put on an integer grid, so that copies are equal and sums are
exact.  Equal vectors are grouped first: the covariance gives each distinct
vector the weight one, or its number of rows, and each is whitened once.  The
results are then joined back to the rows.

Spark tasks centre their vectors and multiply them as one matrix; only sums of
the size of one covariance matrix reach the driver, which finds its
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

#: A vector that holds more than this share of the rows is joined in several parts.
PARTS = 256


@dataclass
class Space:
    """What was fitted for the vectors of one length."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def grid_vectors(df: DataFrame, embedding: str, scale: int) -> DataFrame:
    """Rows with a usable vector, and ``x``: its components as floor(scale * c).

    Vectors that are null, empty, or hold a null or non-finite component are
    left out.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    values = F.col(f"`{embedding}`").cast("array<double>")
    return (df.where((F.size(values) > 0) & F.forall(values, finite))
            .withColumn("x", F.transform(values, lambda c: F.floor(c * F.lit(float(scale))))))


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, vectors and weights of each batch, one length at a time."""
    for batch in batches:
        for length, rows in batch.groupby(batch["x"].str.len()):
            yield int(length), np.stack(rows["x"].to_numpy()), rows["weight"].to_numpy(np.int64)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of a task's vectors, by length."""
    totals: dict[int, np.ndarray] = {}
    for length, x, weight in _matrices(batches):
        totals[length] = totals.get(length, 0) + np.append(weight @ x, weight.sum())
    for length, total in totals.items():
        yield pd.DataFrame({"length": [length], "part": [0], "total": [total]})


def _products(means: dict[int, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Products of a task's centred vectors: one row for each row of the matrix."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for length, x, weight in _matrices(batches):
            centred = x - means[length]
            totals[length] = totals.get(length, 0) + (centred * weight[:, None]).T @ centred
        for length, total in totals.items():
            yield pd.DataFrame({"length": length, "part": range(length), "total": list(total)})
    return multiply


def _collect(distinct: DataFrame, step: Callable, kind: str) -> dict[int, np.ndarray]:
    """Add up what ``step`` gives for each task; one matrix for each vector length."""
    add = lambda rows: pd.DataFrame({"length": rows["length"][:1], "part": rows["part"][:1],
                                     "total": [np.sum(np.stack(rows["total"].to_numpy()), axis=0)]})
    schema = f"length int, part int, total array<{kind}>"
    parts = (distinct.mapInPandas(step, schema).groupBy("length", "part").applyInPandas(add, schema)
             .toPandas().sort_values(["length", "part"]))
    return {int(length): np.stack(rows["total"].to_numpy()) for length, rows in parts.groupby("length")}


def fit(distinct: DataFrame, components: int) -> dict[int, Space]:
    """Principal components of the vectors ``x``, each counted ``weight`` times.

    Vectors of different lengths are spaces of their own.  A component without
    variance, as when all vectors are equal, gets the variance nan.
    """
    sums = {length: total[0] for length, total in _collect(distinct, _sums, "long").items()}
    means = {length: total[:-1] / total[-1] for length, total in sums.items()}
    spaces = {}
    for length, products in _collect(distinct, _products(means), "double").items():
        n = int(sums[length][-1])
        values, vectors = np.linalg.eigh(products / n)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])])
        trace = np.trace(products) / n
        values = np.where(values > trace * length * np.finfo(float).eps, values, np.nan)
        explained = np.nan_to_num(values) / trace if trace > 0 else np.full(len(values), np.nan)
        spaces[length] = Space(n, sums[length][:-1], vectors, values, explained)
    return spaces


def _whiten(spaces: dict[int, Space]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["x"].str.len()):
                space, x = spaces[int(length)], np.stack(rows["x"].to_numpy())
                whitened = (x - space.sums / space.n) @ space.components / np.sqrt(space.variances)
                # Integers wrap around, so the sum is exact whenever it fits.
                distance = space.n * x - space.sums
                fits = ((space.n * x.astype(float) - space.sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                yield rows.assign(
                    n=space.n, whitened=list(whitened), explained=[space.explained] * len(rows),
                    deviation=pd.Series((distance * distance).sum(axis=1), rows.index, "Int64").where(fits))
    return whiten


def _identity_error(vectors: DataFrame, components: int) -> float | None:
    """Largest difference between the whitened vectors' covariance and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    value = lambda i: F.nanvl(F.get("whitened", F.lit(i)), F.lit(None))
    mean = lambda c: F.sum(c * F.col("weight")) / F.sum(F.when(c.isNotNull(), F.col("weight")))
    covariance = [F.abs(mean(value(i) * value(j)) - mean(value(i)) * mean(value(j)) - int(i == j))
                  for i, j in pairs]
    errors = vectors.groupBy(F.size("x")).agg(F.array_max(F.array(*covariance)).alias("error"))
    return errors.agg(F.max("error")).first()[0]


def whitened(df: DataFrame, embedding: str = "embedding", *, scale: int = 256, components: int = 4,
             weigh_copies: bool = False) -> DataFrame:
    """Each usable row's whitened components, beside the columns that ``df`` has.

    New columns, which replace others of the same name: ``component`` (from 1,
    by falling variance), ``n`` (vectors in the fit), ``deviation`` (sum of
    (n * x - S)^2 with S the sum of the fit's vectors; null beyond a long),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``.
    ``weigh_copies`` counts a vector once for each of its rows instead of once.

    Vectors shorter than ``components`` have fewer components.  Where a
    component has no variance, ``whitened`` is null.  Repeated rows stay; an
    empty table gives no rows.
    """
    new = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in df.columns if c.lower() not in new]
    rows = grid_vectors(df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                                  F.col(f"`{embedding}`").alias("embedding")), "embedding", scale).select("row", "x")
    weight = F.col("times") if weigh_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("times")).withColumn("weight", weight), "distinct")
    vectors = stored(distinct.mapInPandas(
        _whiten(fit(distinct, components)),
        "x array<long>, times long, weight long, n long, deviation long, whitened array<double>, "
        "explained array<double>"), "whitened")
    error = _identity_error(vectors, components)
    total = vectors.agg(F.sum("times")).first()[0] or 0

    # At most PARTS vectors have more than one part, so their list is small at any size.
    parts = F.ceil(F.col("times") * PARTS / F.lit(max(total, 1))).cast("int")
    common = F.broadcast(vectors.select("x", parts.alias("parts")).where("parts > 1"))
    rows = (rows.join(common, "x", "left")
            .withColumn("part", F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).cast("int")))
    vectors = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    value = F.nanvl(F.col("found.whitened"), F.lit(None).cast("double"))
    found = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return (rows.join(vectors, ["x", "part"]).select("row", "n", "deviation", found)
            .select("row.*", (F.col("place") + 1).alias("component"), "n", "deviation", value.alias("whitened"),
                    F.nanvl(F.col("found.explained"), F.lit(None).cast("double")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of all embeddings."""
    return whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")).drop("embedding")
