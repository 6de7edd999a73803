"""Feature selection by variance and by correlation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmill.operators.correlation import compute_pairwise_moments

MIN_VARIANCE = 0.01
MAX_CORRELATION = 0.90


class FeatureDecision(NamedTuple):
    """Whether a feature is kept (``keep``) or dropped (``low_variance``, ``high_correlation``)."""

    feature: str
    feature_no: int
    variance: float | None
    max_abs_r: float | None
    decision: str


DECISION_SCHEMA = """feature string, feature_no int, variance double, max_abs_r double,
    decision string"""


def evaluate_features(
    df: DataFrame,
    features: Sequence[str],
    min_variance: float = MIN_VARIANCE,
    max_correlation: float = MAX_CORRELATION,
) -> list[FeatureDecision]:
    """Flag low-variance features and the later feature of each highly correlated pair for removal.

    A single scan produces one row per feature pair; only those rows are collected to the driver.
    """
    pairs = compute_pairwise_moments(df, features).collect()
    variances = {
        pair.column_a: pair.covariance
        for pair in pairs
        if pair.column_a == pair.column_b
    }
    candidates = {
        name
        for name, value in variances.items()
        if value is not None and value >= min_variance
    }

    def evaluate_feature(feature_no: int, feature: str) -> FeatureDecision:
        if feature not in candidates:
            return FeatureDecision(
                feature, feature_no, variances.get(feature), None, "low_variance"
            )
        earlier_pairs = (
            p
            for p in pairs
            if p.column_b == feature and p.column_a in candidates - {feature}
        )
        max_abs_r = max(
            (abs(pair.r) for pair in earlier_pairs if pair.r is not None), default=None
        )
        decision = "high_correlation" if (max_abs_r or 0) > max_correlation else "keep"
        return FeatureDecision(
            feature, feature_no, variances[feature], max_abs_r, decision
        )

    return [
        evaluate_feature(feature_no, feature)
        for feature_no, feature in enumerate(features, 1)
    ]
