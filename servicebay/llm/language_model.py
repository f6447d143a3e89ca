"""Texts scored by a log-bilinear language model, trained by noise-contrastive estimation.

A token is predicted in two steps.  The model first predicts its symbol from
the symbols of the two tokens before it: the most frequent words are symbols of
their own, all others share one with the words of the same ending.  Which word
it is among those with its symbol then follows from the words' counts.  Both
steps add up to one over all words, seen or not.

Corpus counts cover all training texts.  Every Spark task trains on its own
share of them, starting from the same weights, and the tasks' weights are
averaged; this is done several times.  Training compares each token with a few
drawn from the corpus frequencies (noise), so it never needs the sum over all
symbols.  For scoring, that sum is one matrix product for all contexts, because
the two context positions contribute to it as factors.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

#: Words with a symbol of their own, and symbols shared by all others.
OWN, SHARED = 512, 512
SYMBOLS = OWN + SHARED
#: Words whose counts every task knows; a join finds those of all others.
LEXICON = 2**17
WIDTH, NOISE, BATCH, RATE, ROUNDS = 16, 32, 2048, 0.1, 2
#: A training task gets at least so many tokens where there are enough.
TASK_TOKENS = 4_000_000
#: Blocks in which the tasks' weights are averaged.
BLOCKS = 64
PIECE = 2**20
END = b""
_SPACE = re.compile(rb"[ \t-\r]")


def _tokens(text: str | None) -> Iterator[list[bytes]]:
    """Lower-cased words of a text and the end, in pieces, so that long texts need little memory."""
    data, start = (text or "").encode().lower(), 0
    while len(data) - start > PIECE:
        gap = _SPACE.search(data, start + PIECE)
        stop = gap.start() if gap else len(data)
        yield data[start:stop].split()
        start = stop
    yield [*data[start:].split(), END]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch["text"]:
            for tokens in _tokens(text):
                counts.update(tokens)
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


@dataclass
class Corpus:
    """Counts of the training texts: all words in Spark, the frequent ones here as well."""

    counts: DataFrame
    tokens: int
    words: int
    lexicon: list[bytes]
    lexicon_counts: np.ndarray
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray


def _frequent(counts: DataFrame) -> DataFrame:
    """The end and the most frequent words: all whose count lies above a limit that at most LEXICON words pass."""
    size = F.floor(8 * F.log2("n"))
    words, limit = 1, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        words += row["count"]
        if words > LEXICON:
            limit = row["size"] + 1
            break
    return counts.where((size >= limit) | (F.col("word") == END))


def count_corpus(docs: DataFrame) -> Corpus:
    """Count the words of column ``text``; the end of a text counts as a word."""
    counts = stored(docs.select("text").mapInPandas(_count, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "counts")
    lexicon = _frequent(counts).toPandas()
    lexicon["first"] = lexicon["word"] != END
    lexicon = lexicon.sort_values(["first", "n", "word"], ascending=[True, False, True])
    words = [bytes(word) for word in lexicon["word"]]
    if not words:
        words, lexicon = [END], pd.DataFrame({"n": [0]})
    ending = F.expr("substring(word, greatest(length(word) - 1, 1))")
    symbols = counts.groupBy((F.crc32(ending) % SHARED).cast("int").alias("symbol")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas()
    n = lexicon["n"].to_numpy(np.int64)
    shared = np.zeros((2, SHARED), np.int64)
    shared[:, symbols["symbol"]] = symbols[["tokens", "words"]].to_numpy(np.int64).T
    own = np.zeros((2, OWN), np.int64)
    own[:, :len(n[:OWN])] = n[:OWN], n[:OWN] > 0
    for word, times in zip(words[:OWN], n[:OWN], strict=False):
        shared[:, _shared_symbol(word) - OWN] -= (times, int(times > 0))
    symbol_tokens, symbol_words = np.hstack([own, shared])
    return Corpus(counts, int(symbol_tokens.sum()), int(symbol_words.sum()), words, n, symbol_tokens, symbol_words)


def _shared_symbol(word: bytes) -> int:
    return OWN + zlib.crc32(word[-2:]) % SHARED


def _encoder(words: list[bytes], counts: np.ndarray):
    """Function that gives a text's symbols, and what is known of its words' counts.

    ``logs`` is the sum of log10(count + 0.5) over the words of the lexicon
    without an own symbol, ``known`` their number; ``rare`` lists the others.
    """
    symbols = np.array([i if i < OWN else _shared_symbol(word) for i, word in enumerate(words)], np.uint16)
    logs = np.where(np.arange(len(words)) < OWN, 0, np.log10(counts + 0.5))

    @F.pandas_udf("symbols binary, n_tokens long, known long, logs double, rare array<binary>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place = {word: i for i, word in enumerate(words)}

        def encoded(text: str | None) -> tuple[bytes, int, int, float, list[bytes]]:
            parts, known, total, rare = [], 0, 0.0, []
            for tokens in _tokens(text):
                places = np.fromiter(map(place.get, tokens, repeat(-1)), np.int64, len(tokens))
                found = symbols[places]
                missing = np.flatnonzero(places < 0).tolist()
                others = [tokens[i] for i in missing]
                found[missing] = [_shared_symbol(word) for word in others]
                known += int((places >= OWN).sum())
                total += float(logs[places[places >= 0]].sum())
                rare += others
                parts.append(found)
            found = np.concatenate(parts)
            return found.tobytes(), len(found), known, total, rare

        for batch in texts:
            yield pd.DataFrame([encoded(text) for text in batch],
                               columns=["symbols", "n_tokens", "known", "logs", "rare"])
    return encode


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's symbol, the one before it and the one before that; SYMBOLS stands before a text."""
    before = np.full(2, SYMBOLS, np.uint16)
    joined = np.concatenate([before, *chain.from_iterable((np.frombuffer(t, np.uint16), before) for t in texts)])
    places = np.flatnonzero(joined != SYMBOLS)
    return joined[places].astype(np.int64), joined[places - 1].astype(np.int64), joined[places - 2].astype(np.int64)


def _sum_by(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows that belong to each symbol."""
    return np.stack([np.bincount(symbols, column, SYMBOLS + 1) for column in rows.T], axis=1)


def _views(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the last and the second last symbol, of the predicted one, and its bias."""
    return weights[:, :WIDTH], weights[:, WIDTH:2 * WIDTH], weights[:, 2 * WIDTH:-1], weights[:, -1]


def train_batch(weights: np.ndarray, squares: np.ndarray, frequency: np.ndarray, tokens: np.ndarray,
                last: np.ndarray, second: np.ndarray, random: np.random.Generator) -> None:
    """One step of noise-contrastive estimation; changes ``weights`` and ``squares``."""
    last_vectors, second_vectors, predicted, bias = _views(weights)
    noise = random.choice(SYMBOLS, NOISE, p=frequency)
    expected = np.log(NOISE * frequency)
    context = last_vectors[last] + second_vectors[second]
    true = np.einsum("ij,ij->i", context, predicted[tokens]) + bias[tokens] - expected[tokens]
    false = context @ predicted[noise].T + bias[noise] - expected[noise]
    pull, push = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))
    to_context = pull[:, None] * predicted[tokens] + push @ predicted[noise]
    gradient = np.hstack([_sum_by(last, to_context), _sum_by(second, to_context),
                          _sum_by(tokens, np.column_stack([pull[:, None] * context, pull]))])
    np.add.at(gradient[:, 2 * WIDTH:], noise, np.column_stack([push.T @ context, push.sum(axis=0)]))
    squares += gradient**2
    weights += RATE * gradient / np.sqrt(squares + 1e-8)


def _trainer(state: np.ndarray, frequency: np.ndarray, seed: int) -> Callable:
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random, (weights, squares), seen = np.random.default_rng(seed), state.copy(), 0
        for batch in batches:
            tokens, last, second = _contexts(list(batch["symbols"]))
            order = random.permutation(len(tokens))
            for start in range(0, len(order), BATCH):
                at = order[start:start + BATCH]
                train_batch(weights, squares, frequency, tokens[at], last[at], second[at], random)
            seen += len(tokens)
        blocks = np.array_split(np.stack([weights, squares]).ravel(), BLOCKS)
        yield pd.DataFrame({"block": range(BLOCKS), "tokens": seen, "state": blocks})
    return train


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    state = np.average(np.stack(rows["state"].to_numpy()), axis=0, weights=np.maximum(rows["tokens"], 1))
    return pd.DataFrame({"block": rows["block"][:1], "tokens": rows["tokens"].sum(), "state": [state]})


def train(encoded: DataFrame, corpus: Corpus) -> np.ndarray:
    """Weights of the model, from the column ``symbols`` of all training texts."""
    frequency = (corpus.symbol_tokens + 0.5) / (corpus.symbol_tokens + 0.5).sum()
    weights = np.random.default_rng(0).normal(0, 0.1, (SYMBOLS + 1, 3 * WIDTH + 1))
    weights[:, -1] = np.append(np.log(frequency), 0)
    state = np.stack([weights, np.zeros_like(weights)])
    schema = "block int, tokens long, state array<double>"
    shares = encoded.select("symbols").coalesce(max(1, corpus.tokens // TASK_TOKENS))
    for seed in range(ROUNDS):
        blocks = (shares.mapInPandas(_trainer(state, frequency, seed), schema)
                  .groupBy("block").applyInPandas(_mean, schema).toPandas().sort_values("block"))
        if len(blocks):
            state = np.concatenate(blocks["state"].to_numpy()).reshape(state.shape)
    return state[0]


def log_probabilities(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables (a, b, c): log10 P(symbol | last, second last) is a[last, symbol] + b[second, symbol] - c[last, second]."""
    last, second, predicted, bias = _views(weights)
    a = last @ predicted[:SYMBOLS].T
    b = second @ predicted[:SYMBOLS].T + bias[:SYMBOLS]
    top_a, top_b = a.max(axis=1, keepdims=True), b.max(axis=1, keepdims=True)
    total = np.log(np.exp(a - top_a) @ np.exp(b - top_b).T) + top_a + top_b.T
    return tuple((table / np.log(10)).astype(np.float32) for table in (a, b, total))


def _scorer(weights: np.ndarray, corpus: Corpus):
    """Function that scores symbols; ``own_logs`` is the sum of log10(count + 0.5) over own symbols."""
    a, b, total = log_probabilities(weights)
    logs, seen = np.zeros(SYMBOLS), corpus.symbol_words[:OWN] > 0
    logs[:OWN] = np.log10(corpus.symbol_tokens[:OWN] + 0.5)
    among = np.log10(corpus.symbol_tokens + 0.5 * (corpus.symbol_words + 1))
    among[:OWN] = 0

    @F.pandas_udf("symbol_score double, own_logs double, own_known long")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                tokens, last, second = _contexts([text])
                chances = a[last, tokens].astype(float) + b[second, tokens] - total[last, second] - among[tokens]
                rows.append((chances.sum(), logs[tokens].sum(), int(seen[tokens[tokens < OWN]].sum())))
            yield pd.DataFrame(rows, columns=["symbol_score", "own_logs", "own_known"])
    return score


def scored(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Score every text by a model learnt from those that are not held out.

    Tokens are runs between ASCII white space with A-Z in lower case, then one
    end.  New columns, which replace others of the same name: ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (by the model).  The text column is left out.

    A null text is empty, and a null ``held_out`` counts as false.  Repeated
    rows stay; an empty table gives no rows.
    """
    new = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", text.lower()]
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new])
    docs = docs.select(kept.alias("row"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(f"`{text}`").alias("text"))
    corpus = count_corpus(docs.where(~F.col("held_out")))
    encode = _encoder(corpus.lexicon, corpus.lexicon_counts)
    encoded = stored(docs.select("row", "held_out", encode("text").alias("e"))
                     .select("row", "held_out", "e.*").withColumn("place", F.monotonically_increasing_id()), "encoded")

    weights = train(encoded.where(~F.col("held_out")), corpus)
    rare = (encoded.select("place", F.explode("rare").alias("word")).join(corpus.counts, "word", "left")
            .groupBy("place").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                  F.count("n").alias("rare_known")))
    score = _scorer(weights, corpus)("symbols").alias("s")
    parts = encoded.select("row", "held_out", "place", "n_tokens", "known", "logs", score).join(rare, "place", "left")
    word_logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    total = float(np.log10(corpus.tokens + 0.5 * (corpus.words + 1)))
    return parts.select(
        "row.*", "held_out", "n_tokens",
        (F.col("s.own_known") + F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("s.own_logs") + word_logs - F.col("n_tokens") * total).alias("base_score"),
        (F.col("s.symbol_score") + word_logs).alias("score")).drop("_")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in five, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scored(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
