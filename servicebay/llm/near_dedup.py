"""Near-duplicate classes by BagMinHash signatures over five-word shingles.

A text is a bag of shingles: how often a shingle occurs is its weight.
BagMinHash lets every shingle emit the points of a Poisson process whose rate
is its weight; each point falls into one of the signature's slots, and a slot
keeps its earliest point.  Two texts agree in a slot with probability equal to
their weighted Jaccard similarity.  Weights are cut into intervals of doubling
width with a process each, so heavy shingles cost no more than a few light
ones, and points are only drawn up to the time by which all slots are filled.

Candidates share a band of slots.  Within a band's bucket, texts are sorted by
the slots that follow and first meet their next neighbours in that order.  Bags
of candidates are then compared exactly, and linked texts form classes.

Neighbours are all there is in a small bucket.  Where a larger one still holds
several classes, as when different texts share a long passage, its texts are
joined by their rarest shingles: two bags that are 0.8 alike must share one of
those, while a passage that many texts have is too common to be among them.

Equal texts are folded into one before all this, so thousands of exact copies
cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

WORDS, SIMILAR = 5, 0.8
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
NEIGHBOURS = 3
#: Pairs whose signatures agree less are 0.8 alike with a chance under one in a thousand.
LEAST_AGREEMENT = 0.68
#: Counters for how common a shingle is; several shingles share one.
COUNTERS = 2**18

_RANDOM = np.random.Generator(np.random.PCG64(5))
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_STEP, _POINT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x632BE59BD9B4E019)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct five-word shingles, ascending, and how often each occurs.

    Words are lower-case runs between blanks.  A text of one to four words has
    one shingle, a text without words none.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    at = np.flatnonzero(data > 32)
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = (np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))).astype(np.uint64)
    words = mixed(np.add.reduceat(_BYTE[data[at]] * (_PLACE[place & np.uint64(63)] + place), first))
    n = max(1, len(words) - WORDS + 1)
    bag = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        bag += words[k:k + n] * _PLACE[k]
    return np.unique(mixed(bag), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures (16 bits a slot) of several non-empty bags at once."""
    out = np.zeros(len(bags) * SLOTS, np.uint16)
    sizes = np.array([int(c.sum()) for _, c in bags])
    owner = np.repeat(np.arange(len(bags)), [len(k) for k, _ in bags])
    keys, weights = (np.concatenate(x) for x in zip(*bags, strict=True))
    # Weight interval of each process: [0, 1), [1, 2), [2, 4), [4, 8), ...
    parts, low = [(owner, keys, weights, np.zeros(len(keys)), np.ones(len(keys)))], 1
    while (more := weights > low).any():
        n = int(more.sum())
        parts.append((owner[more], mixed(keys[more] + np.full(n, low, np.uint64)), weights[more],
                      np.full(n, float(low)), np.full(n, float(low))))
        low *= 2
    processes = [np.concatenate(x) for x in zip(*parts, strict=True)]
    until = SLOTS * (np.log(SLOTS) + 2) / sizes
    while len(processes[0]):
        owner, state, weight, start, width = processes
        time, points = np.zeros(len(owner)), []
        while len(owner):
            time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) / 2.0**53) / width
            alive = time < until[owner]
            owner, state, weight, start, width, time = (
                x[alive] for x in (owner, state, weight, start, width, time))
            point = mixed(state + _POINT)
            # A point counts if its place in the weight interval lies below the shingle's weight.
            counts = start + (point >> np.uint64(40)).astype(np.float64) / 2.0**24 * width < weight
            slot = owner * SLOTS + ((point >> np.uint64(16)) % np.uint64(SLOTS)).astype(np.int64)
            points.append((slot[counts], time[counts], mixed(point[counts]).astype(np.uint16)))
            state = mixed(state + _STEP)
        slot, time, value = (np.concatenate(x) for x in zip(*points, strict=True))
        earliest = np.full(len(out), np.inf)
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        out[slot[first]] = value[first]
        # Bags with a slot still open are drawn again, further in time.
        open_bags = np.isinf(earliest.reshape(-1, SLOTS)).any(axis=1)
        again = open_bags[processes[0]]
        processes = [x[again] for x in processes]
        until = until * 2
    return out.reshape(-1, SLOTS)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller counts over the sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(1, int(a[1].sum() + b[1].sum()) - shared)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 250):
            part = batch.iloc[at:at + 250]
            bags = [shingles(t) for t in part["text"]]
            full = np.flatnonzero([len(k) > 0 for k, _ in bags])
            found = [b""] * len(part)
            if len(full):
                for i, row in zip(full, signatures([bags[i] for i in full]), strict=True):
                    found[i] = row.tobytes()
            yield pd.DataFrame({"doc_id": part["doc_id"], "node": part["node"], "signature": found})


def _band_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each band: its bucket, and the four slots that follow as the order within."""
    for batch in batches:
        if not len(batch):
            continue
        slots = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, SLOTS).astype(np.uint64)
        after = np.concatenate([slots, slots], axis=1)
        bucket, order = [], []
        for band in range(BANDS):
            at = band * ROWS
            own = (slots[:, at:at + ROWS] * _PLACE[:ROWS]).sum(axis=1, dtype=np.uint64)
            bucket.append(mixed(own + np.uint64(band)))
            order.append(sum(after[:, at + ROWS + i] << np.uint64(48 - 16 * i) for i in range(4)))
        yield pd.DataFrame({"bucket": np.concatenate(bucket).view(np.int64),
                            "place": np.concatenate(order).view(np.int64),
                            "node": np.tile(batch["node"].to_numpy(), BANDS)})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near rows in one bucket, without bucket and place.

    Rows of buckets too large for all their rows to meet come back with their
    bucket, the rows at a partition's ends with bucket and place.
    """
    held, first = None, True
    empty = np.empty(0, np.int64)
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        fresh = 0 if held is None else len(held)
        bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
        left, right = [empty], [empty]
        for k in range(1, NEIGHBOURS + 1):
            both = np.flatnonzero(bucket[k:] == bucket[:-k]) if len(bucket) > k else empty
            both = both[both + k >= fresh]
            left.append(node[both])
            right.append(node[both + k])
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pd.DataFrame({"a": pairs[0], "b": pairs[1], "bucket": pd.NA, "place": pd.NA}) \
            .astype({"bucket": "Int64", "place": "Int64"})
        far = NEIGHBOURS + 1
        apart = np.flatnonzero(bucket[far:] == bucket[:-far]) if len(bucket) > far else empty
        crowded = np.unique(apart[apart + far >= fresh][:, None] + np.arange(far + 1))
        yield _bucket_rows(rows.iloc[crowded].assign(place=pd.NA))
        if first and len(batch):
            yield _bucket_rows(rows.iloc[:far])
            first = False
        held = rows.iloc[-far:]
    if held is not None:
        yield _bucket_rows(held)


def _bucket_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"a": rows["node"], "b": rows["node"], "bucket": rows["bucket"], "place": rows["place"]}) \
        .astype({"bucket": "Int64", "place": "Int64"})


def candidate_pairs(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a < b) of nodes that are near each other in a band's bucket, and crowded buckets.

    The second table (node, bucket) has the buckets in which not all nodes met.

    Buckets are sorted across partitions, so a bucket of any size spreads over
    many tasks.  Rows at the partitions' ends (a few per partition) meet in a
    small second step.
    """
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(signed.mapInPandas(_band_rows, "bucket long, place long, node long"), "bands")
    found = stored(rows.repartitionByRange(parts, "bucket", "place", "node")
                   .sortWithinPartitions("bucket", "place", "node")
                   .mapInPandas(_neighbours, "a long, b long, bucket long, place long"), "neighbours")
    # A partition of few rows gives them as its first and as its last ones.
    ends = (found.where("place is not null").select("bucket", "place", F.col("a").alias("node")).distinct()
            .coalesce(1).sortWithinPartitions("bucket", "place", "node")
            .mapInPandas(_neighbours, "a long, b long, bucket long, place long"))
    every = found.union(stored(ends, "ends"))
    return (every.where("bucket is null and a < b").select("a", "b").distinct(),
            every.where("bucket is not null and place is null").select(F.col("a").alias("node"), "bucket").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected edge table (a, b); root is the smallest node reached.

    Each round hangs every node and its neighbours below the smallest of them,
    first for larger neighbours, then for smaller ones, until edges only join
    nodes with their root.  Edges shrink to a star per component and stay
    distributed; a round's partial minima keep hot nodes cheap.
    """
    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        both = pairs if not larger_only else pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = both.join(least, "a")
        if larger_only:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())

    def written(df: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        summary = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
        return stored(df.observe(seen, *summary), "edges"), seen.get

    edges, before = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a > b").distinct())
    while before.get("n"):
        edges, now = written(hang(hang(edges, True), False))
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def joined_further(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after more links between them: columns root_a and root_b of ``links``.

    Only the classes that the links join take part, not their nodes.
    """
    further = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = roots.join(further.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    return stored(moved.select("node", F.coalesce("new", "root").alias("root")).union(further), "roots")


def occurrences(text: str) -> np.ndarray:
    """A text's bag as a set: one hash for each first, second, ... occurrence of a shingle.

    The Jaccard similarity of two such sets is the weighted one of the bags.
    """
    keys, counts = shingles(text)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mixed(np.repeat(keys, counts) + nth.astype(np.uint64) * _STEP).view(np.int64)


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose bags are at least SIMILAR alike."""
    side = lambda name: bags.select(F.col("node").alias(name), F.col("bag").alias(f"bag_{name}"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared >= SIMILAR * (F.size("bag_a") + F.size("bag_b") - shared)).select(*pairs.columns))


def _rarest_shared(texts: DataFrame) -> DataFrame:
    """Pairs (a, b, root_a, root_b) of different roots that can be SIMILAR alike, from ``texts`` (node, root, bag).

    With shingles in one order for all bags, two bags that are alike share one
    among the first few of each, and enough shingles are left from there on.
    This holds for any order; the rarest first gives the fewest pairs.
    """
    counted = (texts.select(F.explode("bag").alias("shingle")).groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("counter"))
               .count().toPandas())
    common = np.zeros(COUNTERS, np.int64)
    common[counted["counter"].to_numpy(np.int64)] = counted["count"]
    # Shared shingles that two bags need, as a part of both sizes together.
    needed = SIMILAR / (1 + SIMILAR)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                size = part["bag"].map(len).to_numpy(np.int64)
                first = size - np.ceil(SIMILAR * size - 1e-6).astype(np.int64) + 1
                shingle = [bag[np.lexsort((bag, common[bag % COUNTERS]))[:n]]
                           for bag, n in zip(part["bag"], first, strict=True)]
                yield pd.DataFrame({"shingle": np.concatenate(shingle), "node": np.repeat(part["node"].to_numpy(), first),
                                    "root": np.repeat(part["root"].to_numpy(), first), "size": np.repeat(size, first),
                                    "place": np.concatenate([np.arange(n) for n in first])})

    rows = stored(texts.select("node", "root", "bag")
                  .mapInPandas(rarest, "shingle long, node long, root long, size long, place long"), "rarest")
    side = lambda name: rows.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns[1:]])
    # The smaller bag of a pair needs more of its shingles shared, so fewer of its first ones can be the rarest.
    smaller = side("a").where(F.col("size_a") - F.col("place_a") >= 2 * needed * F.col("size_a") - 1e-6)
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (smaller.join(side("b"), "shingle")
            .where((F.col("root_a") != F.col("root_b"))
                   & (F.struct("size_a", "node_a") < F.struct("size_b", "node_b"))
                   & (left >= needed * (F.col("size_a") + F.col("size_b")) - 1e-6))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "root_a", "root_b").distinct())


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, node, class_id, class_size.

    ``node`` stands for the document's exact text, ``class_id`` is the smallest
    doc_id of its class and ``class_size`` the number of rows in it.  Null
    text counts as empty; documents without words are alike only if their
    texts are equal.  Classes are the connected groups of texts that are 0.8
    alike; a document like no other is a class of its own.
    """
    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("node", F.xxhash64("text"))
    signed = stored(keyed.mapInPandas(_sign, "doc_id string, node long, signature binary")
                    .withColumn("doc_id", F.col("doc_id").cast("long")), "signatures")
    texts = stored(signed.groupBy("node").agg(F.max("signature").alias("signature")).where("signature != x''"),
                   "texts")
    pairs, crowded = candidate_pairs(texts)

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, SLOTS) for s in (a, b))
        return pd.Series((x == y).mean(axis=1))

    side = lambda name: texts.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .select("a", "b", agreement("signature_a", "signature_b").alias("agreement"))
                    .where(F.col("agreement") >= LEAST_AGREEMENT), "likely")

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"node": part["node"], "bag": list(map(occurrences, part["text"]))})

    # Texts are joined by shuffle whatever the number of candidates, so the plan stays the same as data grows.
    nodes = likely.select(F.col("a").alias("node")).union(likely.select("b")).union(crowded.select("node")) \
        .distinct().hint("merge")
    # One row of each text: the one with the smallest doc_id, repeated rows folded after.
    bags = stored(keyed.join(nodes, "node", "left_semi").select("node", "text").mapInPandas(bag, "node long, bag array<long>")
                  .groupBy("node").agg(F.max("bag").alias("bag")), "bags")
    # First each text's likeliest partner; then only pairs that would still join two classes.
    best = (likely.union(likely.select("b", "a", "agreement")).groupBy("a")
            .agg(F.max_by("b", F.struct("agreement", "b")).alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = components(_verified(best, bags))
    root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    apart = (likely.select("a", "b").join(best, ["a", "b"], "left_anti")
             .join(root("a"), "a", "left").join(root("b"), "b", "left")
             .select("a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b"))
             .where("root_a != root_b"))
    roots = joined_further(roots, _verified(apart, bags))
    # Classes are whole but for texts that never met: those of crowded buckets with more than one class.
    rooted = crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unmet = rooted.join(several, "bucket", "left_semi").select("node", "root").distinct()
    more = _rarest_shared(stored(bags.join(unmet, "node"), "unmet"))
    roots = joined_further(roots, _verified(more, bags))
    classed = stored(signed.select("doc_id", "node").join(roots, "node", "left")
                     .withColumn("root", F.coalesce("root", "node")), "classes")
    sizes = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(sizes, "root").select("doc_id", "node", "class_id", "class_size")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return (near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "class_id", "class_size"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their class, all columns kept."""
    classes = near_duplicate_classes(docs)
    kept = (classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id", "class_size")
            .agg(F.min("node").alias("node")))
    key = F.struct(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    chosen = kept.select(F.struct(F.col("class_id").alias("doc_id"), "node").cast(
        "struct<doc_id:bigint,node:bigint>").alias("key"))
    return (docs.withColumn("_key", key.cast("struct<doc_id:bigint,node:bigint>"))
            .join(chosen, F.col("_key").eqNullSafe(F.col("key")), "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))
