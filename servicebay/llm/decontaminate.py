"""Benchmark decontamination with SimHash fingerprints of item-sized windows.

A window is as many words of a document as a benchmark item has.  Its SimHash
(64 bits over five-word shingles, each weighing as often as it occurs) lies
within ``RADIUS`` bits of the item's when the two are alike.  Fingerprints are
cut into five blocks; two within the radius differ by at most three bits in
some block, so the items' blocks are stored with every change of up to three
bits and joined on equality, which finds all pairs within the radius.  The
pairs are then compared exactly by their weighted shingles.

Windows start where a document shows a shingle of an item: at a similarity of
0.8 at least 8 in 9 shingles of a window occur in the item, so looking at
every fourth word finds each such window.  Only DataFrame operations run, and
only the few windows found leave their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

WORDS, SIMILAR, STRIDE = 5, 0.8, 4
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 5, 13, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Shingles of the benchmark that may be broadcast; a larger benchmark is joined by shuffle.
BROADCAST_SHINGLES = 1_000_000

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), GAP, " ")), " ")


def shingle_at(words: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)])


def shingles_of(words: Column) -> Column:
    """Hashes of all five-word shingles; one for fewer words."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))),
                       lambda i: shingle_at(words, i))


def simhash(shingles: Column) -> Column:
    """64 bits: each is set where most shingles, counted with repeats, have it set."""
    def bit(k: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, k))
        return F.when(votes * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), k)) \
            .otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, k: bits.bitwiseOR(bit(k)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays."""
    count = lambda bag, h: F.size(F.filter(bag, lambda x: x == h))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS)
                              .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits")) for i in range(BLOCKS)])


def _within(bits: Column) -> Column:
    """All block values at most BLOCK_RADIUS bits away."""
    changes = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << BLOCK_BITS) - 1).cast("long")),
                       lambda m: F.bit_count(m) <= BLOCK_RADIUS)
    return F.transform(changes, lambda m: m.bitwiseXOR(bits))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, start_word, n_words, similarity.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  One row per
    document and item, with its most similar window (the first of equals);
    clean documents give none.  Null texts count as empty and items without
    words match nothing.  Items of fewer than five words are compared as one
    shingle.  Documents that repeat an id are told apart by their text.
    """
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("words[0] != ''")
                   .select("item_id", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("shingles"))
                   .withColumn("item_print", simhash(F.col("shingles"))), "items")
    anchors = items.select("n_words", F.posexplode("shingles").alias("offset", "anchor")).distinct()
    count = anchors.count()
    anchors = F.broadcast(anchors) if count <= BROADCAST_SHINGLES else anchors
    # A short item has few shingles: look at every word then.
    short = items.where(F.size("shingles") < 2 * STRIDE).limit(1).count()
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS, F.lit(0)), F.lit(1 if short else STRIDE))
    begin = F.greatest(F.least(F.col("at") - F.col("offset"), F.size("words") - F.col("n_words")), F.lit(0))
    windows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
               .select("*", F.explode(positions).alias("at"))
               .withColumn("anchor", shingle_at(F.col("words"), F.col("at")))
               .join(anchors, "anchor")
               .select("doc_id", "text_key", "n_words", begin.alias("start_word"),
                       F.slice("words", begin + 1, F.col("n_words")).alias("window"))
               .dropDuplicates(["doc_id", "text_key", "n_words", "start_word"]))
    printed = stored(windows.withColumn("window", shingles_of(F.col("window")))
                     .withColumn("window_print", simhash(F.col("window"))), "windows")
    near = (items.select("item_id", F.explode(_blocks(F.col("item_print"))).alias("key"))
            .select("item_id", "key.block", F.explode(_within(F.col("key.bits"))).alias("bits")))
    pairs = (printed.select("doc_id", "text_key", "n_words", "start_word", "window_print",
                            F.explode(_blocks(F.col("window_print"))).alias("key"))
             .select("*", "key.block", "key.bits").drop("key").join(near, ["block", "bits"])
             .join(items.select("item_id", "item_print", F.col("n_words").alias("item_words")), "item_id")
             .where((F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                    & (F.col("n_words") == F.col("item_words")))
             .select("doc_id", "text_key", "n_words", "start_word", "item_id").distinct())
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}")) for c in ("doc_id", "text_key", "n_words", "start_word")]
    compared = (pairs.alias("p").join(printed.alias("w"), same).select("p.*", "w.window")
                .join(items.select("item_id", "shingles"), "item_id")
                .withColumn("similarity", similarity(F.col("window"), F.col("shingles")))
                .where(F.col("similarity") >= SIMILAR))
    best = F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct("similarity", -F.col("start_word")))
    return (compared.groupBy("doc_id", "text_key", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.*", "text_key"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_doc"))
                     & (F.xxhash64("text") == F.col("_text")), "left_anti")
