"""Probability calibration: reliability bins, Platt scaling and logistic score blending."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from riskmill.functions.arrays import expit
from riskmill.functions.newton import (
    NewtonSolver,
    LossExpansion,
    minimise,
    init_weights,
)
from riskmill.functions.scalar import number, sigmoid, text
from riskmill.operators.frames import (
    with_columns,
    parameter_table,
    project,
    aggregate_by,
)
from riskmill.operators.joins import join_lookup
from riskmill.runtime import materialize

GROUPS_PER_FIT = 200


@dataclass(frozen=True)
class Platt:
    """Platt scaling (1999), which maps a raw score to a calibrated probability."""

    intercept: float
    slope: float

    def sql(self, score: str) -> str:
        """Return a SQL expression for the calibrated probability."""
        return sigmoid(f"{number(self.intercept)} + {number(self.slope)} * {score}")

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return expit(self.intercept + self.slope * scores)


def calibration_bins(
    predictions: DataFrame, keys: Sequence[str], num_bins: int = 10, count: str = "rows"
) -> DataFrame:
    """Compute the mean score and event rate per non-empty bin. Bins include their upper edge."""
    edge = f"rint(score * {num_bins})"
    binned = with_columns(
        predictions,
        bin_no=f"greatest(int({edge}) - int(score <= {edge} / {num_bins}), 0)",
    )
    aggregates = {
        count: "count(*)",
        "mean_score": "avg(score)",
        "event_rate": "avg(label)",
    }
    return aggregate_by(binned, [*keys, "bin_no"], **aggregates)


def fit_platt(predictions: DataFrame) -> Platt | None:
    """Fit Platt scaling to one model's scores, or return None if either class is missing."""
    coefficients = fit_score_blends(predictions, "'all'", ["score"])
    return Platt(*reversed(coefficients["all"])) if coefficients else None


def calibrate_by_group(
    calibration_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Fit Platt scaling per group on ``calibration_df`` and apply it to ``target_df``.

    Adds the fitted coefficients and ``calibrated_score`` as columns.
    """
    coefficients = fit_score_blends(calibration_df, key, ["score"])
    coefficients_df = parameter_table(
        calibration_df.sparkSession,
        (
            {key: name, "platt_slope": a, "platt_intercept": b}
            for name, (a, b) in coefficients.items()
        ),
        f"{key} string, platt_intercept double, platt_slope double",
    )
    joined = join_lookup(
        target_df,
        coefficients_df,
        [key],
        ", ".join(target_df.columns),
        "left",
        len(coefficients),
    )
    joined = joined.select(*target_df.columns, "platt_intercept", "platt_slope")
    return with_columns(
        joined, calibrated_score=sigmoid("platt_intercept + platt_slope * score")
    )


def fit_score_blends(
    df: DataFrame, key: str, score_columns: Sequence[str]
) -> dict[str, list[float]]:
    """Fit a logistic regression of ``label`` on a few score columns for each group.

    Returns the slopes followed by the intercept, minimising summed log loss plus an L2 penalty of
    half the squared slopes. The input is scanned once. Groups are fitted in batches, with one
    aggregation per Newton step. Single-class groups have no optimum and are skipped.
    """
    df = materialize(project(df, "label", *score_columns, blend=f"string({key})"))
    event_rates = aggregate_by(df, ["blend"], rate="avg(label)").filter(
        "rate > 0 AND rate < 1"
    )
    coefficients = {}
    for batch in batched(event_rates.collect(), GROUPS_PER_FIT):
        coefficients |= _fit_blends(df, score_columns, dict(batch))
    return coefficients


def _fit_blends(
    df: DataFrame, score_columns: Sequence[str], event_rates: dict[str, float]
) -> dict[str, list[float]]:
    terms = [*score_columns, "1D"]
    pairs = list(combinations_with_replacement(terms, 2))

    def compute_loss_expansions(
        weights: dict[str, np.ndarray],
    ) -> dict[str, LossExpansion]:
        margins = with_columns(
            df, margin=blend_margin_sql(weights, "blend", score_columns)
        )
        sums = aggregate_by(
            with_columns(margins, p=sigmoid("margin")),
            ["blend"],
            loss="sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin)",
            gradient=f"array({', '.join(f'sum((p - label) * {x})' for x in terms)})",
            hessian=f"array({', '.join(f'sum(p * (1 - p) * {x} * {y})' for x, y in pairs)})",
        )
        return {
            row.blend: LossExpansion(
                row.loss,
                np.array(row.gradient),
                _build_symmetric_matrix(row.hessian, len(terms)),
            )
            for row in sums.filter("loss IS NOT NULL").collect()
        }

    solvers = {
        group: NewtonSolver(init_weights(len(score_columns), rate), ridge=1.0)
        for group, rate in event_rates.items()
    }
    minimise(solvers, compute_loss_expansions)
    return {group: solver.weights.tolist() for group, solver in solvers.items()}


def blend_margin_sql(
    weights: dict[str, Sequence[float]], key: str, score_columns: Sequence[str]
) -> str:
    """Return SQL for a row's log-odds under its group's weights; null for unknown groups."""
    group_weights = group_weights_sql(weights, key)
    return " + ".join(
        f"{group_weights}[{i}] * {term}"
        for i, term in enumerate([*score_columns, "1D"])
    )


def group_weights_sql(weights: dict[str, Sequence[float]], key: str) -> str:
    """Return a SQL expression that looks up the weight array for a row's group."""
    entries = (
        f"{text(name)}, array({', '.join(map(number, w))})"
        for name, w in weights.items()
    )
    return (
        f"CAST(map({', '.join(entries)}) AS map<string, array<double>>)[string({key})]"
    )


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
