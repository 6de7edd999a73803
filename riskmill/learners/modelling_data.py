"""Cohort splitting, leakage-free preprocessing and oversampling for model selection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskmill.cohort import LABEL
from riskmill.functions.scalar import string_literals
from riskmill.learners.training_set import TrainingSet
from riskmill.operators.frames import with_columns, project
from riskmill.operators.oversampling import synthesize
from riskmill.operators.preparation import Preparation
from riskmill.operators.splitting import SPLITS, stratified_folds, stratified_split
from riskmill.runtime import run_concurrently, materialize


def as_training_rows(preparation: Preparation, patients_df: DataFrame) -> DataFrame:
    """Add the ``row_id``, ``label`` and ``features`` columns required by learners."""
    return with_columns(
        preparation.apply(patients_df), row_id="patient_id", label=LABEL
    )


@dataclass(frozen=True)
class ModellingData:
    """Preprocessed ``patients`` tagged with ``split_name``, and ``synthetic`` training rows."""

    preparation: Preparation
    patients: DataFrame
    synthetic: DataFrame

    @classmethod
    def build(cls, patients_df: DataFrame, with_folds: bool = False) -> "ModellingData":
        """Split the patients, then fit preprocessing and oversample on the train split only."""
        split_df = stratified_split(patients_df, "patient_id", LABEL)
        preparation, folds_df = run_concurrently(
            patients_df.sparkSession,
            lambda: Preparation.fit(split_df.filter("split_name = 'train'")),
            lambda: (
                _assign_folds(split_df)
                if with_folds
                else with_columns(split_df, source_folds="0L")
            ),
        )
        prepared_df = materialize(as_training_rows(preparation, folds_df))
        synthetic_df = synthesize(
            prepared_df.filter("split_name = 'train'"), marks="source_folds"
        )
        return cls(preparation, prepared_df, materialize(synthetic_df))

    def rows(self, *splits: str) -> DataFrame:
        """Return the preprocessed rows of the given splits. Train includes the synthetic rows."""
        common_cols = ("label", "features")
        real_df = project(
            self.patients,
            *common_cols,
            "split_name",
            "row_id",
            "source_folds",
            is_synthetic="false",
        )
        synthetic_df = project(
            self.synthetic,
            *common_cols,
            split_name="'train'",
            row_id="synthetic_no",
            source_folds="marks",
            is_synthetic="true",
        )
        return real_df.unionByName(synthetic_df).filter(
            f"split_name IN ({string_literals(splits)})"
        )

    def training_set(self, *splits: str) -> TrainingSet:
        """Build a ``TrainingSet`` from the given splits."""
        return TrainingSet(self.rows(*splits), self.preparation.features)


def _assign_folds(split_df: DataFrame) -> DataFrame:
    """Assign folds within each split and class so they are stratified for any set of splits."""
    stratum_expr = (
        f"2 * array_position(array({string_literals(SPLITS)}), split_name) + {LABEL}"
    )
    folds_df = stratified_folds(split_df, "patient_id", stratum_expr)
    return with_columns(folds_df, source_folds="shiftleft(1L, fold_no)")
