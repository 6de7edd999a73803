"""Isotonic calibration (Zadrozny and Elkan, 2002): a monotonic fit of event rates to scores."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_DECIMALS = 4


class _Pool(NamedTuple):
    """A block of adjacent scores that share one calibrated value."""

    lowest: float
    highest: float
    rows: int
    positives: int

    @property
    def rate(self) -> float:
        return self.positives / self.rows


class Isotonic(NamedTuple):
    """A piecewise-linear map from scores to event rates, constant outside the fitted range."""

    scores: list[float]
    rates: list[float]

    @classmethod
    def fit(cls, predictions: DataFrame) -> "Isotonic":
        """Fit by pooling adjacent violators over 0/1 ``label`` counts per rounded ``score``."""
        by_score = predictions.groupBy(F.round("score", SCORE_DECIMALS))
        pools: list[_Pool] = []
        for score, *counts in sorted(
            by_score.agg(F.count("*"), F.sum("label")).collect()
        ):
            pool = _Pool(score, score, *counts)
            while pools and pools[-1].rate >= pool.rate:
                min_score, _, num_rows, num_positives = pools.pop()
                pool = _Pool(
                    min_score,
                    score,
                    num_rows + pool.rows,
                    num_positives + pool.positives,
                )
            pools.append(pool)
        knots = [
            (bound, pool.rate)
            for pool in pools
            for bound in (pool.lowest, pool.highest)
        ]
        return cls(*map(list, zip(*knots)))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)
