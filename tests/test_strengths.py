"""Strengths fitted by Newton's method, and sums taken where the matches are."""

import numpy as np
import pytest

from pickwise.operators.strengths import fit_strengths
from pickwise.plans.rating_jobs import day_gains

LINE_UPS = "won double, s1 array<int>, s2 array<int>"


def test_fit_has_no_slope_left(spark):
    # made-up matches for the test; line-ups differ in size and may share a champion
    pick = np.random.default_rng(5)
    draw = lambda: sorted(pick.choice([3, 7, 8, 20, 41, 90], pick.integers(1, 5), replace=False).tolist())
    rows = [(float(pick.random() < 0.6), draw(), draw()) for _ in range(500)]
    known = np.array([3, 7, 8, 20, 41, 90])
    strengths, intercept, faced = fit_strengths(spark.createDataFrame(rows, LINE_UPS), known, 0.5)
    x = np.array([[float(c in a) - float(c in b) for c in known.tolist()] for _, a, b in rows])
    error = 1 / (1 + np.exp(-(intercept + x @ strengths))) - np.array([r[0] for r in rows])
    assert faced.all() and np.abs(np.r_[x.T @ error + strengths, error.sum()]).max() < 1e-6


def test_fit_where_one_side_always_wins(spark):
    rows = spark.createDataFrame([(1.0, [1, 2], [2, 3])] * 4, LINE_UPS)
    strengths, intercept, faced = fit_strengths(rows, np.array([1, 2, 3]), 0.5)
    assert intercept == np.inf and not strengths.any() and faced.tolist() == [True, False, True]


def test_day_gains_shuffle_no_row_per_pick(spark):
    day = spark.createDataFrame([([1, 2], [3], 1.0), ([3], [2], 0.0)], "side1 array<int>, side2 array<int>, won double")
    gains = day_gains(day, {1: 1500.0, 2: 1500.0, 3: 1500.0})
    assert "Generate" not in gains._jdf.queryExecution().executedPlan().toString()
    assert {r[0]: (r[1], r[2]) for r in gains.collect()} == {1: (pytest.approx(0.5), 1), 2: (pytest.approx(1.0), 2), 3: (pytest.approx(-1.0), 2)}
