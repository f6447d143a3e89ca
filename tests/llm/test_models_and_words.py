import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicebay.llm import language_model as lm
from servicebay.llm.spelling import spelling_forms, vocabulary, words_in
from servicebay.llm.whitening import whitened


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(c) for c in rng.normal(0, 0.3, 6)], "x") for i in range(60)]
    rows += [(100 + i, rows[0][1], None) for i in range(40)]  # a third of the rows are copies
    rows += [(None, rows[1][1], "no id"), (200, None, ""), (201, [math.nan] * 6, ""), (202, [None] * 6, ""),
             (203, [math.inf] * 6, ""), (204, [], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, N string")
    x = np.floor(256 * np.array([r[1] for r in rows[:101]])).astype(int)
    for weigh_copies in (False, True):
        fitted = x if weigh_copies else np.unique(x, axis=0)
        n, sums = len(fitted), fitted.sum(axis=0)
        values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
        expected = np.abs((x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
        got = whitened(df, weigh_copies=weigh_copies).collect()
        assert len(got) == 4 * 101
        for r in got:
            row = next(i for i, (vec_id, *_) in enumerate(rows) if vec_id == r.vec_id)
            assert abs(r.whitened) == pytest.approx(expected[row, r.component - 1], abs=1e-9)
            assert r.explained == pytest.approx(values[-r.component] / values.sum())
            assert (r.n, r.deviation) == (n, ((n * x[row] - sums) ** 2).sum())
            assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    got = whitened(df).collect()
    assert len(got) == 5 and {(r.n, r.deviation, r.whitened, r.explained) for r in got} == {(1, 0, None, None)}
    assert whitened(df.where("false")).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    df = spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.deviation for r in whitened(df).collect()} == {1: None, 2: None, 3: 0}


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = {"".join(w): int(rng.integers(1, 60)) for w in itertools.product("abé", repeat=5) if rng.random() < 0.3}
    words |= {w[:2] + w[1:]: n * 3 for w, n in list(words.items())[::3]} | {"lonely": 4, "": 9}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w]))
                                       for w, n in words.items()}
    assert any(form[w] and form[form[w]] for w in words)


def test_vocabulary_of_texts(spark):
    docs = spark.createDataFrame([("Émile ÉMILE émile7Words WORDS",), (None,), ("",), ("words, abcd abcd abcd",)],
                                 "text string")
    words = docs.select(F.explode(words_in(F.col("text"))).alias("word"))
    assert Counter(r.word for r in words.collect()) == {"Émile": 2, "émile": 1, "words": 3, "abcd": 3}
    assert [tuple(r) for r in vocabulary(words).collect()] == [("words", 3)]
    assert spelling_forms(vocabulary(words.where("false"))).count() == 0


#: Made-up texts: two small languages, odd blanks, copies and empty texts.
TEXTS = ["the cat and the dog and the bird saw the sun"] * 40 + ["le chat et le chien et le coq ont vu le soleil"] * 40 \
    + ["The cat\x1f the\tDOG\x0b", "", None, "É é"]


def test_scores_follow_counts_and_beat_them(spark):
    rows = [(i % 50, i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, row long, text string, Score string")
    got = {r.row: r for r in lm.scored(docs, F.col("row") % 4 == 1).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    counts = Counter(t for i, text in enumerate(tokens) if i % 4 != 1 for t in text)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(TEXTS)
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in text)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens, got[i].held_out) == (
            len(text), sum(t in counts for t in text), n, i % 4 == 1)
    held_out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_of_no_texts_and_without_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm.scored(docs.where("false"), F.lit(False)).count() == 0
    got = lm.scored(docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}
    assert all(math.isfinite(r.score) for r in got)


def test_probabilities_add_up_to_one():
    weights = np.random.default_rng(0).normal(0, 1, (lm.SYMBOLS + 1, 3 * lm.WIDTH + 1))
    a, b, total = lm.log_probabilities(weights)
    for last, second in [(0, 0), (5, lm.SYMBOLS), (lm.SYMBOLS, lm.SYMBOLS)]:
        assert (10.0 ** (a[last] + b[second] - total[last, second])).sum() == pytest.approx(1, abs=1e-4)


def test_long_texts_are_read_in_pieces():
    text = "Word\n" * 500_000 + "x" * 3_000_000 + " end"
    assert [t for piece in lm._tokens(text) for t in piece] == [*text.encode().lower().split(), lm.END]
