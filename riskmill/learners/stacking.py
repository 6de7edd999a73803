"""Stacked generalisation (Wolpert, 1992): logistic regression on base-model probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from riskmill.functions.arrays import expit
from riskmill.functions.scalar import number, sigmoid
from riskmill.learners.base import ScoringRequest, Learner, Model, Trial, score_requests
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.operators.calibration import blend_margin_sql, fit_score_blends
from riskmill.operators.frames import with_columns, project, aggregate_by
from riskmill.runtime import concurrent_map, materialize


@dataclass(frozen=True, eq=False)
class StackedModel(Model):
    """A stacked ensemble. ``blend`` holds one weight per base model, followed by the intercept."""

    bases: list[Model]
    blend: list[float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        base_scores = np.column_stack(
            [model.probability(features) for model in self.bases]
        )
        return expit(base_scores @ self.blend[:-1] + self.blend[-1])

    def in_task(self) -> "StackedModel | None":
        local_models = [model.in_task() for model in self.bases]
        return StackedModel(local_models, self.blend) if all(local_models) else None

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        columns = _base_columns(len(self.bases))
        return self.score_with_bases(df, columns, output_col).drop(*columns)

    def score_with_bases(
        self, df: DataFrame, columns: Sequence[str], output_col: str = "probability"
    ) -> DataFrame:
        """Add the base-model probabilities as ``columns`` and their blend as ``output_col``."""
        for model, column in zip(self.bases, columns, strict=True):
            df = model.score(df, column)
        return with_columns(df, **{output_col: self.blended(columns)})

    def blended(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that blends the base-model probabilities in ``columns``."""
        terms = zip(self.blend, [*columns, "1D"], strict=True)
        return sigmoid(
            " + ".join(f"{number(weight)} * {term}" for weight, term in terms)
        )

    @classmethod
    def score_many(
        cls, training: TrainingSet, requests: Sequence[ScoringRequest]
    ) -> DataFrame:
        base_indices = range(len(requests[0].model.bases))
        score_dfs = concurrent_map(
            training.spark,
            lambda i: score_requests(
                training, [ScoringRequest(m.bases[i], subset) for m, subset in requests]
            ),
            base_indices,
        )
        blends = {str(i): request.model.blend for i, request in enumerate(requests)}
        score_expr = sigmoid(
            blend_margin_sql(blends, "exam_no", _base_columns(len(base_indices)))
        )
        return project(
            _pivot_base_scores(score_dfs),
            "exam_no",
            "row_id",
            "label",
            score=score_expr,
        )


@dataclass(frozen=True)
class Stacking(Learner):
    """A stacking classifier whose meta-learner is fitted on out-of-fold base probabilities."""

    bases: tuple[Learner, ...]

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[StackedModel]:
        models = {}
        for learner in {learner for learner, _ in trials}:
            learner_trials = [trial for trial in trials if trial.learner == learner]
            models |= zip(
                learner_trials,
                learner.fit_subsets(training, [subset for _, subset in learner_trials])[
                    0
                ],
            )
        return [models[trial] for trial in trials]

    def fit_with_held_out_scores(
        self, training: TrainingSet
    ) -> tuple[StackedModel, DataFrame]:
        """Return the fitted model and each real row's blend of out-of-fold base scores."""
        (model,), out_of_fold_df = self.fit_subsets(training, [Subset()])
        score_expr = model.blended(_base_columns(len(self.bases)))
        return model, project(out_of_fold_df, "row_id", "label", score=score_expr)

    def fit_subsets(
        self, training: TrainingSet, subsets: Sequence[Subset]
    ) -> tuple[list[StackedModel], DataFrame]:
        """Fit one model per subset using its folds; return the models and out-of-fold scores."""
        cv_splits = [
            (subset_idx, subset.without(fold), subset.only(fold))
            for subset_idx, subset in enumerate(subsets)
            for fold in training.folds
            if subset.has_fold(fold)
        ]
        train_subsets = list(
            dict.fromkeys([*subsets, *(train for _, train, _ in cv_splits)])
        )

        def fit_base_learner(learner: Learner) -> tuple[dict[Subset, Model], DataFrame]:
            models = dict(
                zip(
                    train_subsets,
                    learner.fit_many(
                        training, [Trial(learner, s) for s in train_subsets]
                    ),
                )
            )
            requests = [
                ScoringRequest(models[train], held_out)
                for _, train, held_out in cv_splits
            ]
            return models, score_requests(training, requests)

        base_models, score_dfs = zip(
            *concurrent_map(training.spark, fit_base_learner, self.bases)
        )
        subset_indices_sql = ", ".join(
            str(subset_idx) for subset_idx, _, _ in cv_splits
        )
        out_of_fold_df = materialize(
            with_columns(
                _pivot_base_scores(score_dfs),
                subset_no=f"array({subset_indices_sql})[exam_no]",
            )
        )
        blends = fit_score_blends(
            out_of_fold_df, "subset_no", _base_columns(len(self.bases))
        )
        default_blend = [0.0] * (len(self.bases) + 1)
        stacked_models = [
            StackedModel(
                [models[subset] for models in base_models],
                blends.get(str(i), default_blend),
            )
            for i, subset in enumerate(subsets)
        ]
        return stacked_models, out_of_fold_df


def _base_columns(num_models: int) -> list[str]:
    return [f"base_{i}" for i in range(num_models)]


def _pivot_base_scores(score_dfs: Sequence[DataFrame]) -> DataFrame:
    """Pivot to one row per scoring request and training row, with a score column per base model."""
    long_df = reduce(
        DataFrame.unionByName,
        (with_columns(df, place=str(i)) for i, df in enumerate(score_dfs)),
    )
    columns = enumerate(_base_columns(len(score_dfs)))
    pivot_exprs = {name: f"max(IF(place = {i}, score, NULL))" for i, name in columns}
    return aggregate_by(long_df, ["exam_no", "row_id", "label"], **pivot_exprs)
