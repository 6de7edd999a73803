"""Base classes and shared helpers for learners and fitted models."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, astuple, replace
from functools import partial, reduce
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.scalar import isolate_codegen
from riskmill.learners.blocks import Block
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.operators.frames import with_columns, with_column_from_features

SCORING_REQUESTS_PER_TASK = 48
SCORE_SCHEMA = "exam_no int, row_id bigint, label int, score double"


class Trial(NamedTuple):
    """A configured learner and the subset of rows to train it on."""

    learner: "Learner"
    subset: Subset


class ScoringRequest(NamedTuple):
    """A fitted model and the subset of the training set to score with it."""

    model: "Model"
    subset: Subset


class Model:
    """A fitted classifier: a frozen dataclass that maps ``features`` to a probability."""

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a matrix, for use inside a task."""
        raise NotImplementedError(
            f"{type(self).__name__} can only score a whole DataFrame."
        )

    def in_task(self) -> "Model | None":
        """Return an equivalent model supporting ``probability``; None if only ``score`` works."""
        return self

    def storage(self) -> int | None:
        """Return an ID for a large model's backing arrays, which other models may share."""
        return None

    def sql(self) -> str | None:
        """Return the probability as SQL over ``features``; None if too large to inline."""
        return None

    def importances(self, num_features: int) -> np.ndarray | None:
        """Return normalised feature importances, or None if the model does not provide them."""
        return None

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of label 1. The result is undefined for rows with a null feature."""
        if expression := self.sql():
            return with_columns(df, **{output_col: isolate_codegen(expression)})
        return with_column_from_features(df, output_col, "double", self.probability)

    @classmethod
    def score_many(
        cls, training: TrainingSet, exams: Sequence[ScoringRequest]
    ) -> DataFrame:
        """Return ``exam_no``, ``row_id``, ``label`` and ``score`` for all scoring requests.

        Each task scores a batch of small models, or of large models that share backing arrays.
        """
        by_storage = defaultdict(list)
        for request_id, request in sorted(
            enumerate(exams), key=lambda pair: astuple(pair[1].subset)
        ):
            by_storage[request.model.storage()].append((request_id, request))
        score_dfs = (
            training.blocks.to_rows(partial(_score_block, dict(batch)), SCORE_SCHEMA)
            for group in by_storage.values()
            for batch in batched(group, SCORING_REQUESTS_PER_TASK)
        )
        return reduce(DataFrame.unionByName, score_dfs)


class Learner:
    """A classifier training algorithm, defined as a frozen dataclass of its hyperparameters."""

    def fit(self, training: TrainingSet) -> Model:
        """Fit on all rows."""
        return self.fit_many(training, [Trial(self, Subset())])[0]

    @classmethod
    def fit_many(cls, training: TrainingSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial, sharing computation between trials where possible."""
        raise NotImplementedError

    @classmethod
    def fit_and_score(
        cls,
        training: TrainingSet,
        trials: Sequence[Trial],
        eval_subsets: Sequence[Subset],
    ) -> DataFrame:
        """Fit each trial and score its evaluation subset, without retaining the models."""
        return score_requests(
            training,
            list(map(ScoringRequest, cls.fit_many(training, trials), eval_subsets)),
        )

    @property
    def is_bulky(self) -> bool:
        """Whether models are so large that a search should keep one fold in memory at a time."""
        return False

    @property
    def takes_many_passes(self) -> bool:
        """Whether a separate fit costs more than adding a few models to shared passes."""
        return False

    def grid(self, **param_grid: Sequence) -> list["Learner"]:
        """Return a copy per hyperparameter combination, with the last parameter varying fastest."""
        return [
            replace(self, **dict(zip(param_grid, values)))
            for values in product(*param_grid.values())
        ]

    def settings(self) -> dict:
        """Return the hyperparameters as a dict for reporting."""
        return asdict(self)


def fit_on_samples(
    training: TrainingSet,
    trials: Sequence[Trial],
    fit_fn: Callable[[TrainingSet, Sequence[Trial]], list[Model]],
) -> list[Model]:
    """Fit each trial on a sample limited by its learner's ``max_training_rows``."""
    models = {}
    for max_rows in {learner.max_training_rows for learner, _ in trials}:
        group = [
            trial for trial in trials if trial.learner.max_training_rows == max_rows
        ]
        models |= zip(group, fit_fn(training.sample(max_rows), group))
    return [models[trial] for trial in trials]


def score_requests(training: TrainingSet, exams: Sequence[ScoringRequest]) -> DataFrame:
    """Dispatch to the model class's ``score_many``. All models must be of the same type."""
    return type(exams[0].model).score_many(training, exams)


def build_score_batch(
    request_id: int, block: Block, mask: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Build a ``SCORE_SCHEMA`` record batch for the rows of a block selected by ``mask``."""
    return pa.record_batch(
        {
            "exam_no": np.full(len(scores), request_id, np.int32),
            "row_id": block["row_id"][mask].astype(np.int64),
            "label": block["label"][mask].astype(np.int32),
            "score": scores,
        }
    )


def _score_block(
    exams: dict[int, ScoringRequest], block: Block
) -> Iterator[pa.RecordBatch]:
    for request_id, (model, subset) in exams.items():
        mask = subset.mask(block)
        yield build_score_batch(
            request_id, block, mask, model.probability(block["features"][mask])
        )
