"""Adapter for tuning, stacking and comparing any probabilistic Spark ML classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame

from riskmill.learners.base import ScoringRequest, Learner, Model, Trial
from riskmill.learners.training_set import TrainingSet
from riskmill.operators.frames import project
from riskmill.runtime import concurrent_map


@dataclass(frozen=True, eq=False)
class SparkMlModel(Model):
    """A fitted Spark ML classifier; rows are scored inside the JVM."""

    fitted: PipelineModel

    def in_task(self) -> None:
        return None

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        scored_df = self.fitted.transform(
            df.withColumn("vector", array_to_vector("features"))
        )
        return scored_df.select(
            *df.columns, vector_to_array("class_shares")[1].alias(output_col)
        )

    def importances(self, num_features: int) -> np.ndarray | None:
        feature_importances = getattr(
            self.fitted.stages[-1], "featureImportances", None
        )
        return None if feature_importances is None else feature_importances.toArray()

    @classmethod
    def score_many(
        cls, training: TrainingSet, requests: Sequence[ScoringRequest]
    ) -> DataFrame:
        def score_request(request_id: int, request: ScoringRequest) -> DataFrame:
            scored_df = request.model.score(
                training.rows.filter(request.subset.condition()), "score"
            )
            return project(
                scored_df, "row_id", "label", "score", exam_no=str(request_id)
            )

        return reduce(
            DataFrame.unionByName, map(score_request, range(len(requests)), requests)
        )


@dataclass(frozen=True)
class SparkMl(Learner):
    """A learner that wraps a Spark ML classifier.

    Example: ``SparkMl(RandomForestClassifier()).grid(maxDepth=[5, 10])``.

    Spark ML fits each model separately, so trials run concurrently but do not share data scans.
    """

    classifier: ProbabilisticClassifier

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[SparkMlModel]:
        def fit_trial(trial: Trial) -> SparkMlModel:
            classifier = trial.learner.classifier.copy().setFeaturesCol("vector")
            classifier.setLabelCol("label").setProbabilityCol("class_shares")
            subset_df = training.shuffled.filter(trial.subset.condition())
            vectors_df = subset_df.select(
                "label", array_to_vector("features").alias("vector")
            )
            return SparkMlModel(Pipeline(stages=[classifier]).fit(vectors_df))

        return concurrent_map(training.spark, fit_trial, trials)

    def grid(self, **param_grid: Sequence) -> list["SparkMl"]:
        builder = ParamGridBuilder()
        for name, values in param_grid.items():
            builder.addGrid(self.classifier.getParam(name), values)
        return [SparkMl(self.classifier.copy(params)) for params in builder.build()]

    def settings(self) -> dict:
        explicit_params = filter(self.classifier.isSet, self.classifier.params)
        return {
            param.name: self.classifier.getOrDefault(param) for param in explicit_params
        }
