import numpy as np
from pyspark.sql import functions as F

from servicebay.llm.source_mix import cube_flight, draw_long, mix_sources, mixed_documents, source_targets
from servicebay.llm.topk_search import integer_vectors, top_k


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6)], "x") for i in range(400)]
    rows += [(i + 400, rows[7][1], "copy") for i in range(30)]
    rows += [(900, None, ""), (901, [], ""), (902, [float("nan")] * 6, ""), (903, [None] * 6, ""), (None, rows[1][1], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = top_k(integer_vectors(df, "vec_id", "embedding"), F.col("vec_id") % 20 == 0, 10).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows[:430]}
    expected = set()
    for q in range(0, 430, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_top_k_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    vectors = integer_vectors(df, "vec_id", "embedding")
    assert [tuple(r) for r in top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_k(vectors.where("false"), F.lit(True)).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 1000)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, 1.5, 2.0).collect()}
    assert got["a"] == 200  # at its limit of twice its size
    assert abs(sum(got.values()) - 1.5 * 3100) < 1e-6 and max(got.values()) <= 2000
    assert got["b"] < 2000 or got[None] <= 2000


def test_flight_keeps_totals():
    sizes = [float(1 + i * 7 % 90) for i in range(1000)]
    p = cube_flight(sizes, [0.3] * 1000, 1)
    assert sum(0 < x < 1 for x in p) <= 2
    assert abs(sum(p) - 300) < 1e-6
    assert abs(sum(s * x for s, x in zip(sizes, p, strict=True)) - 0.3 * sum(sizes)) < 1e-4


def test_long_documents_are_drawn_first():
    sizes = [900.0] + [float(x) for x in range(20, 120)]
    drawn = np.array([draw_long(sizes, 0.4, seed) for seed in range(4000)])
    assert set(drawn[:, 0]) == {0.0, 1.0}
    assert np.allclose(drawn @ np.array(sizes), 0.4 * sum(sizes))
    assert np.abs(drawn.mean(axis=0) - 0.4).max() < 0.03
    assert draw_long([5000.0, 1.0, 2.0], 0.4, 1) == [0.4] * 3  # the others cannot make up for it
    assert sum(draw_long([100.0, 100.0, 0.0], 0.5, 1)[:2]) == 1


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, i * 13 % 200) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_key long, source string, size long")
    first, second = mix_sources(df).collect(), mix_sources(df.repartition(5)).collect()
    assert sorted((r.row_key, r.copies) for r in first) == sorted((r.row_key, r.copies) for r in second)
    taken, target = {}, {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in taken)


def test_mixed_documents_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", None), (2, "x y z", "b")],
                                 "doc_id long, text string, source string")
    assert mixed_documents(spark, docs).columns == docs.columns
    assert mixed_documents(spark, docs.where("false")).count() == 0
