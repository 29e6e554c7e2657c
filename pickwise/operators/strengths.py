"""Strengths of champions, fitted to the line-ups that met and to who won."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def members(line_ups: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id in an array of line-ups: the number of its line-up, and its place among the sorted known ids."""
    sizes = pc.list_value_length(line_ups).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(line_ups)), sizes), np.searchsorted(known, line_ups.flatten().to_numpy())


def margins(side1: pa.Array, side2: pa.Array, known: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Sum of the strengths on side 1 less that on side 2."""
    sums = [np.bincount(row, strengths[place], len(side1)) for row, place in (members(s, known) for s in (side1, side2))]
    return sums[0] - sums[1]


def _sums(known: np.ndarray, strengths: np.ndarray, intercept: float):
    """Job that adds up the log loss, its gradient and its second derivatives over the rows of a partition.

    They form one square matrix: the intercept follows the champions, and the last column holds the gradient and the loss.
    """
    width = len(known)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 2, width + 2))
        for batch in batches:
            won, *sides = batch.columns
            won = won.to_numpy()
            margin = intercept + margins(*sides, known, strengths)
            chance = 1 / (1 + np.exp(-margin))
            x = np.zeros((len(won), width + 1), np.float32)
            x[:, width] = 1
            for side, sign in zip(sides, (1, -1), strict=True):
                row, place = members(side, known)
                x[row, place] += sign
                total[:width, -1] += sign * np.bincount(place, (chance - won)[row], width)
            total[width, -1] += (chance - won).sum()
            total[-1, -1] += (np.logaddexp(0, margin) - won * margin).sum()
            total[:-1, :-1] += x.T @ (x * (chance * (1 - chance)).astype(np.float32)[:, None])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total.ravel()[found])], ["cell", "value"])

    return add


def fit_strengths(matches: DataFrame, known: np.ndarray, l2: float) -> tuple[np.ndarray, float, np.ndarray]:
    """Strengths of the known ids, the intercept, and which ids ever faced a side without them.

    ``matches`` holds ``won`` (1.0 if side 1 won, else 0.0) and both line-ups. Newton's method minimises the summed log
    loss plus ``l2`` times the squared strengths. Each step reads the matches once; a step that goes too far is halved.
    """
    width = len(known)
    penalty = np.r_[np.full(width, 2 * l2), 0.0]
    at, step, least = np.zeros(width + 1), np.zeros(width + 1), np.inf
    for _ in range(100):
        cells = matches.mapInArrow(_sums(known, at[:-1], float(at[-1])), "cell long, value double").groupBy("cell").agg(F.sum("value")).toPandas()
        total = np.zeros((width + 2) ** 2)
        total[cells.iloc[:, 0].to_numpy(np.int64)] = cells.iloc[:, 1]
        total = total.reshape(width + 2, width + 2)
        curve, slope, loss = total[:-1, :-1], total[:-1, -1], total[-1, -1] + penalty @ at**2 / 2
        if np.isinf(least):
            faced = curve.diagonal()[:-1] > 0
            # at the start each chance is one half: if one side won all matches, no finite intercept is best
            rows = 4 * curve[-1, -1]
            if abs(slope[-1]) >= rows / 2:
                return np.zeros(width), -np.inf * np.sign(slope[-1]) if rows else 0.0, faced
        if loss > least + 1e-9 * abs(least):
            step = step / 2
            at = at - step
            continue
        least = loss
        step = np.linalg.solve(curve + np.diag(penalty), -slope - penalty * at)
        at = at + step
        if np.abs(step).max() < 1e-6:
            break
    return at[:-1], float(at[-1]), faced


def side1_chance(known: np.ndarray, strengths: np.ndarray, intercept: float, side1: str, side2: str) -> Column:
    """Chance that side 1 wins, from the two columns with the line-ups."""

    @F.arrow_udf("double")
    def chance(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(intercept + margins(one, two, known, strengths)))))

    return chance(side1, side2)
