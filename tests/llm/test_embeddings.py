"""Hard negatives and whitening against plain numpy, over small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives, vectors, whitening

SCHEMA = "id long, v array<long>, label string, anchor string, whitened string"  # the last two clash with added columns


@pytest.fixture(scope="module")
def rows():
    """Close groups with ties and copies; the last rows are odd."""
    draw = np.random.default_rng(5)
    middles = draw.integers(-9, 9, (4, 6))
    made = [(i, (middles[i % 4] + draw.integers(-3, 4, 6)).tolist(), "abc"[i % 3]) for i in range(120)]
    made += [(i + 120, made[i % 10][1], "abc"[i % 3]) for i in range(60)]
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(900, None, "a"), (901, [1, None, 2, 3, 4, 5], "a")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(3)


def plain_negatives(rows, anchors, positives, negatives, low, high):
    found = set()
    for a, x, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, y, other in rows)
        near = [(i, -s) for s, i, other in scored if other == label and i != a][:positives]
        for i, score in near:
            fit = [(j, -s) for s, j, other in scored if other != label and low * score <= -100 * s <= high * score]
            found |= {(a, i, k + 1, j, score, s) for k, (j, s) in enumerate(fit[:negatives])}
    return found


@pytest.mark.parametrize("blocks", [32 << 20, 200])
def test_negatives_match_all_pairs(table, rows, blocks, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", blocks)
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    got = hard_negatives.mine(table, F.col("id") % 10 == 0, "id", "v").collect()
    want = plain_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0}, 5, 3, 50, 95)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_negatives_of_odd_rows(spark):
    """Null keys and labels, repeated rows, a short vector, a score of zero, and large numbers."""
    big = 1 << 29
    rows = [(0, [big, big], "a"), (0, [big, big], "a"), (1, [big, 1], "a"), (2, [big // 2 + 1], "b"), (3, [0, 0], "b"), (None, [1, 1], "a"), (4, [big, 3], None),
            (10, [0, 0], "c"), (11, [5, 5], "c")]
    got = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, embedding array<long>, label string"), F.col("vec_id") % 10 == 0)
    zero = [(10, 11, k + 1, i, 0, 0) for k, i in enumerate([0, 1, 2])]
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, big * big + big, big * big // 2 + big)] + zero
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id long, embedding array<long>, label string"), F.lit(True)).count() == 0


def plain_whitening(rows):
    x = np.array([r[1] for r in rows])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    spread, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - total / n) @ axes[:, ::-1] / np.sqrt(spread[::-1])
    return n, {r[0]: (int(((n * y - total) ** 2).sum()), w) for r, y, w in zip(rows, x, white)}, spread[::-1] / spread.sum()


@pytest.mark.parametrize("far", [0, 1_000_000, 1 << 40])
def test_whitening_matches_numpy(table, rows, far):
    """Also far from zero, where squares of the plain values would drown the differences."""
    got = whitening.whiten(table.withColumn("v", F.transform("v", lambda c: c + far)), "id", "v", 4).toPandas()
    n, want, explained = plain_whitening(rows)
    values = got.pivot(index="id", columns="component", values="whitened")
    plain = np.array([want[i][1][:4] for i in values.index])
    assert np.abs(values * np.sign((values * plain).sum()) - plain).max().max() < 1e-9
    assert len(got) == 4 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert {r.id: int(r.deviation) for r in got.itertuples()} == {i: d for i, (d, _) in want.items()}
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, explained[:4])


def test_whitening_of_odd_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, [3, 4]), (2, [3, 4]), (3, None)])).count() == 0
    got = whitening.whiten(frame([(None, [1, 7]), (2, [3, 7]), (2, [3, 7]), (4, [])])).collect()
    assert sorted((r.id is None, r.component, r.n) for r in got) == [(False, 1, 3)] * 3 + [(False, 2, 3)] * 3 + [(True, 1, 3), (True, 2, 3)]
    wide = whitening.whiten(frame([(1, [0, 1 << 45]), (2, [1 << 45, 0]), (3, [0, 0])])).collect()
    assert {int(r.deviation) for r in wide} == {5 << 90, 2 << 90}


def test_only_finite_vectors_count(spark):
    rows = spark.createDataFrame([(0, [0.5, -0.01]), (1, [float("nan")]), (2, [float("-inf"), 1.0]), (3, [None]), (4, None), (5, [])], "i int, v array<float>")
    got = rows.where(vectors.finite("v")).select("i", vectors.whole("v", 64, 10).alias("v")).collect()
    assert [(r.i, r.v) for r in got] == [(0, [42, 9]), (5, [])]
