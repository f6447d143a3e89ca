"""Quality classifier trained by co-training on two views of a document.

One classifier sees the content (frequencies of neighbouring character
classes in the text), the other the page's metadata (language, source, length
and layout).  Starting from labelled documents, each labels the unlabelled
ones it is surest about for the other, over a few rounds.  Each view is then
calibrated on labelled documents kept out of training; so are the weights with
which their log-odds are added up for a document's score.

Training takes at most ``SAMPLE`` labelled documents as they are.  Pseudo-labels
come from every other document: each task adds up the ones it is sure
about, so they reach the training as a few mean documents, however many there
are.  Scoring covers all documents where they lie, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import small_batches

SAMPLE = 3000  # labelled documents
ROUNDS = 3
SURE = 4.0  # log-odds from which a view labels a document for the other one
MEANS = 16  # mean documents by label and view, one for each group of sources
TRUST = 0.5  # weight of all pseudo-labelled documents of a class against its labelled ones
KEEP_FROM = 0.1  # a document goes only when the model is nine parts in ten sure
CLASSES = 32
PAIRS = CLASSES * CLASSES
SHORT = 200  # characters
META = 8 + 16 + 16  # layout figures, language and source buckets

#: Character class of each byte: letters in groups, capitals, digits, blanks, breaks, marks, non-ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(26) % 13
_CLASS[65:91], _CLASS[48:58], _CLASS[32], _CLASS[10], _CLASS[128:] = 13, 14, 15, 16, 17
for _i, _marks in enumerate((b".", b",", b"!?", b"%", b"&", b"#", b"*", b"$", b"|", b"-_=", b"'\"", b"()[]{}<>", b"/\\@:;")):
    _CLASS[list(_marks)] = 18 + _i


def content_view(text: str) -> np.ndarray:
    """Counts of neighbouring character-class pairs, then of words said twice in a row."""
    classes = _CLASS[np.frombuffer(text.encode(), np.uint8)]
    words = text.split()
    counts = np.empty(PAIRS + 1, np.float32)
    counts[:PAIRS] = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=PAIRS)
    counts[PAIRS] = 5 * sum(map(str.__eq__, words, words[1:]))
    return counts


def shares(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Square roots of the pairs' shares; a short text counts as partly ``usual``, so little text proves little."""
    found = counts + SHORT * usual
    found /= counts[:, :PAIRS].sum(axis=1, keepdims=True) + SHORT
    return np.sqrt(found, out=found)


def metadata_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Length and layout of the page, with its language and source as hashed flags."""
    bytes_of = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, lines, words = max(1, len(text)), bytes_of[10] + 1, bytes_of[32] + bytes_of[10] + 1
    capitals = bytes_of[65:91].sum()
    letters = (capitals + bytes_of[97:123].sum() + bytes_of[192:].sum()) / n  # all but ASCII counts as letters
    view = np.zeros(META, np.float32)
    view[:8] = (np.log1p(n) / 10, np.log1p(lines) / 5, np.log1p(n / lines) / 5, n / words / 10,
                capitals / n * 5, letters, words / n, 1.0)
    view[8 + zlib.crc32((lang or "").encode()) % 16] = 0.3
    view[24 + zlib.crc32((source or "").encode()) % 16] = 0.3
    return view


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400,
                 weight: np.ndarray | None = None) -> np.ndarray:
    """Weights (intercept last) of a class-balanced logistic regression, by accelerated gradient."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.ones(len(x)) if weight is None else weight
    share = (np.where(y > 0, 0.5 / max(1e-9, weight[y > 0].sum()), 0.5 / max(1e-9, weight[y <= 0].sum()))
             * weight).astype(np.float32)
    top = np.ones(x.shape[1], np.float32)  # largest curvature by power iteration, with a margin
    for _ in range(20):
        top = x.T @ (share * (x @ top)) / np.linalg.norm(top)
    rate = 3.6 / max(1e-6, float(np.linalg.norm(top)))
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) + penalty * ahead
        moved = (ahead - rate * slope).astype(np.float32)
        w, ahead = moved, moved + step / (step + 3) * (moved - w)
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass(frozen=True)
class QualityModel:
    """The usual text, weights of both views, the calibration (slope, offset) of each and their joint weights."""

    usual: np.ndarray
    content: np.ndarray
    metadata: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]
    joint: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by content, by metadata and by both."""
        odds = [a * logits(x, w) + b for x, w, (a, b) in
                ((shares(content, self.usual), self.content, self.calibration[0]), (metadata, self.metadata, self.calibration[1]))]
        both = logits(np.stack(odds, 1), self.joint)
        return tuple(1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in (*odds, both))


#: Mean documents that one view labelled for the other: their features, labels and numbers of documents.
Taught = tuple[np.ndarray, np.ndarray, np.ndarray]


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray,
             exchange: Callable[[np.ndarray, list[np.ndarray]], list[Taught]]) -> QualityModel | None:
    """Train both views on rows labelled 0 or 1 and on what each teaches the other.

    ``exchange`` takes the usual text and the weights of both views and returns
    what each view is taught.  Every fifth row is kept out for calibration.
    Returns None unless both classes occur among the training and the
    calibration rows.
    """
    held = np.arange(len(labels)) % 5 == 0
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        return None
    good = content[~held & (labels == 1)]
    usual = (good.sum(axis=0) / max(1.0, float(good[:, :PAIRS].sum()))).astype(np.float32)
    views, own, truth = (shares(content, usual), metadata), labels[~held].astype(np.float32), labels[held].astype(np.float32)
    weights = [fit_logistic(v[~held], own) for v in views]
    for _ in range(ROUNDS):
        taught = exchange(usual, weights)
        weights = []
        for view, (means, label, n) in zip(views, taught, strict=True):
            weight = np.ones(len(own) + len(n))
            for c in (0, 1):
                weight[len(own):][label == c] = TRUST * (own == c).sum() * n[label == c] / max(1, n[label == c].sum())
            weights.append(fit_logistic(np.vstack([view[~held], means]), np.concatenate([own, label]).astype(np.float32),
                                        weight=weight))
    raw = [logits(v[held], w)[:, None].astype(np.float32) for v, w in zip(views, weights, strict=True)]
    slopes = [fit_logistic(r, truth, 1e-3) for r in raw]
    odds = np.hstack([r * a + b for r, (a, b) in zip(raw, slopes, strict=True)]).astype(np.float32)
    return QualityModel(usual, *weights, tuple(slopes), fit_logistic(odds, truth, 1e-3))


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = list(zip(batch["text"], batch["lang"], batch["source"], strict=True))
    return (np.stack([content_view(t) for t, _, _ in rows]),
            np.stack([metadata_view(t, lang, source) for t, lang, source in rows]))


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.coalesce("text", F.lit("")))


def _taught(free: DataFrame, usual: np.ndarray, weights: list[np.ndarray]) -> list[Taught]:
    """Mean documents that each view is taught by the other, over all rows of ``free``."""
    shared = free.sparkSession.sparkContext.broadcast((usual, weights))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        usual, weights = shared.value
        found: dict[tuple[int, int, int], list] = {}
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch[i:i + 1000]
                content, metadata = _views(part)
                views = (shares(content, usual), metadata)
                group = np.array([zlib.crc32((s or "").encode()) % MEANS for s in part["source"]])
                for view in (0, 1):
                    odds = logits(views[1 - view], weights[1 - view])
                    for label, sure in ((0, odds < -SURE), (1, odds > SURE)):
                        for g in np.unique(group[sure]):
                            rows = views[view][sure & (group == g)]
                            total = found.setdefault((view, label, int(g)), [0, 0.0])
                            total[0] += len(rows)
                            total[1] = total[1] + rows.sum(axis=0, dtype=np.float64)
        if found:
            yield pd.DataFrame([(*key, float(n), total / n) for key, (n, total) in found.items()],
                               columns=["view", "label", "source_group", "n", "features"])

    # At most 4 * MEANS rows a task, merged on the way; as many in all reach the driver.
    means = (free.mapInPandas(sums, "view int, label int, source_group int, n double, features array<double>")
             .groupBy("view", "label", "source_group")
             .agg(F.sum("n").alias("n"), Summarizer.mean(array_to_vector("features"), F.col("n")).alias("mean"))
             .orderBy("view", "label", "source_group").collect())
    of_view = [[r for r in means if r["view"] == view] for view in (0, 1)]
    return [(np.array([r["mean"].toArray() for r in rows], np.float32).reshape(len(rows), size),
             np.array([r["label"] for r in rows], np.int64), np.array([r["n"] for r in rows]))
            for rows, size in zip(of_view, (PAIRS + 1, META), strict=True)]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on at most ``sample`` labelled documents and on all others, which count as unlabelled.

    ``labels`` has doc_id and quality (0 or 1); rows with a null are ignored
    and a document with both labels counts as 0.
    """
    small_batches(docs.sparkSession)
    labelled = (labels.where("doc_id is not null and quality in (0, 1)")
                .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    texts = _with_text(docs).select("doc_id", "text", "lang", "source")
    chosen = (labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                content, metadata = _views(batch)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                    "content": [r.tobytes() for r in content],
                                    "metadata": [r.tobytes() for r in metadata]})

    # At most ``sample`` rows: bounded whatever the corpus.
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .mapInPandas(features, "doc_id long, label int, content binary, metadata binary").toPandas()
            .sort_values(["doc_id", "content"]).drop_duplicates("doc_id"))
    if rows.empty:
        return None
    rows = rows.iloc[np.argsort([zlib.crc32(str(i).encode()) for i in rows["doc_id"]], kind="stable")]
    labelled_as = rows["label"].to_numpy()
    # Each view leaves the table as it becomes a matrix, so the driver never holds both.
    content, metadata = (np.frombuffer(b"".join(rows.pop(c)), np.float32).reshape(len(rows), -1)
                         for c in ("content", "metadata"))
    # Only the sample's ids travel: no text is shuffled to tell the others apart.
    taken = docs.sparkSession.createDataFrame([(int(i),) for i in rows["doc_id"]], "doc_id long")
    free = texts.join(F.broadcast(taken), "doc_id", "left_anti").select("text", "lang", "source")
    return co_train(content, metadata, labelled_as, lambda usual, weights: _taught(free, usual, weights))


SCORES = ("content_score", "metadata_score", "score")


def _rated(docs: DataFrame, model: QualityModel | None) -> tuple[DataFrame, str]:
    """``docs`` with a struct of its scores, and the name of that new column."""
    name = "scores"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    if model is None:
        return docs.withColumn(name, F.struct(*[F.lit(1.0).alias(c) for c in SCORES])), name
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<content_score:double,metadata_score:double,score:double>")
    def scores(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        batch = pd.DataFrame({"text": text, "lang": lang, "source": source})
        parts = [shared.value.score(*_views(batch[i:i + 1000])) for i in range(0, len(batch), 1000)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0)] * 3
        return pd.DataFrame(dict(zip(SCORES, columns, strict=True)))

    return docs.withColumn(name, scores(F.coalesce("text", F.lit("")), "lang", "source")), name


def classify(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with content_score, metadata_score, score and keep (score >= ``keep_from``).

    Needs the columns text, lang and source.  Null text counts as empty.
    Columns of ``docs`` named like a result are replaced.  Without a model (too
    few labels) every document scores 1 and is kept.
    """
    rated, name = _rated(docs, model)
    others = [c for c in docs.columns if c.lower() not in (*SCORES, "keep")]
    return rated.select(*others, f"{name}.*", (F.col(f"{name}.score") >= keep_from).alias("keep"))


def good_documents(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that ``classify`` keeps, with all their own columns."""
    rated, name = _rated(docs, model)
    return rated.where(F.col(f"{name}.score") >= keep_from).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, trained on the folder's labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rated = classify(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return rated.select("doc_id", "content_score", "metadata_score", "score", "keep")
