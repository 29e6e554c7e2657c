import math
from fractions import Fraction

import numpy as np
import pytest

from pickwise.llm import whitening


def made_up_vectors(rng, rows, d):
    base = rng.normal(size=(rows, d)) * np.arange(1, d + 1) / d
    base[:, 1] = base[:, 0] + 0.1 * base[:, 1]
    return base


def table(spark, rows, kind="float"):
    return spark.createDataFrame(rows, f"key long, vector array<{kind}>, component string").repartition(3)


def plain(vectors):
    """Whole numbers, covariance matrix and squared distances, by exact fractions."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, d = len(x), len(x[0])
    sums = [sum(r[i] for r in x) for i in range(d)]
    centred = [[r[i] - Fraction(sums[i], n) for i in range(d)] for r in x]
    matrix = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(d)] for i in range(d)])
    return matrix, [sum((n * r[i] - sums[i]) ** 2 for i in range(d)) for r in x], np.array(centred, float)


def test_equals_exact_fractions(spark):
    vectors = made_up_vectors(np.random.default_rng(3), 150, 10)
    vectors = np.vstack([vectors, vectors[:20]])  # repeated rows count again
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 9 + [None], "x"), (903, [float("nan")] * 10, "x"), (904, [math.inf] * 10, "x"), (905, [1.0], "x")]
    got = whitening.whitened(table(spark, rows + odd), "key", "vector").collect()
    matrix, deviations, centred = plain(vectors)
    values, basis = np.linalg.eigh(matrix)
    assert sorted((r.key, r.component) for r in got) == [(i, k) for i in range(len(rows)) for k in range(1, 9)]
    assert all(int(r.deviation) == deviations[r.key] and r.n == len(rows) for r in got)
    for k in range(1, 9):
        mine = np.array([r.whitened for r in sorted(got) if r.component == k])
        want = centred @ basis[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-8
        assert all(r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9) for r in got if r.component == k)
    assert 0 <= got[0].identity_error < 1e-9


def test_large_entries_stay_exact():
    x = np.array([[2**50, 3, -7], [5 - 2**50, 2**45, 11], [1, 2, 3]])
    want = [sum(int(v) ** 2 for v in x[:, i]) for i in range(3)] + [sum((int(r[i]) + int(r[j])) ** 2 for r in x) for i, j in ((0, 1), (0, 2), (1, 2))]
    assert whitening.squares(x, np.zeros(3, np.int64)).tolist() == want


def test_without_variance_or_rows(spark):
    same = whitening.whitened(table(spark, [(i, [0.5, 0.25], "x") for i in range(5)]), "key", "vector")
    assert same.collect() == []
    line = whitening.whitened(table(spark, [(i, [float(i), 0.25], "x") for i in range(5)]), "key", "vector").collect()
    assert {r.component for r in line} == {1} and line[0].explained == 1.0
    none = whitening.whitened(table(spark, [(1, None, "x")]), "key", "vector")
    assert none.columns == same.columns and none.collect() == []
