"""Preprocess raw inputs into feature vectors: impute, derive, winsorize, select and standardize."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import MEDIAN_IMPUTED_INPUTS, MODE_IMPUTED_INPUTS
from riskmill.functions.clinical import (
    DUMMY_FEATURES,
    FEATURES,
    feature_formula,
    feature_sources,
)
from riskmill.functions.scalar import clip, isolate_codegen, text
from riskmill.operators.frames import parameter_table, project
from riskmill.operators.selection import evaluate_features
from riskmill.operators.transforms import (
    Imputer,
    Standardizer,
    Winsorizer,
    fit_winsorizer_and_standardizer,
)
from riskmill.runtime import run_concurrently

PREPARATION_SCHEMA = """feature string, fill_value double, lower_fence double, upper_fence double,
    kept boolean, center double, spread double"""


def derive_features(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``keep_cols`` and all features, derived row-wise from the input columns."""
    return project(df, *keep_cols, **{name: feature_formula(name) for name in FEATURES})


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters. The standardizer defines the selected features."""

    imputer: Imputer
    winsorizer: Winsorizer
    standardizer: Standardizer

    @classmethod
    def fit(
        cls, train_df: DataFrame, unfenced: Sequence[str] = DUMMY_FEATURES
    ) -> "Preparation":
        """Fit on training data only, using one scan for imputation and then two concurrent scans.

        IQR fences and feature selection both use unclipped values. A binary feature set in fewer
        than a quarter of the rows is therefore selected but clipped to a constant, unless it is
        listed in ``unfenced``.
        """
        imputer = Imputer.fit(train_df, MEDIAN_IMPUTED_INPUTS, MODE_IMPUTED_INPUTS)
        features_df = derive_features(imputer.apply(train_df))
        (winsorizer, standardizer), decisions = run_concurrently(
            train_df.sparkSession,
            lambda: fit_winsorizer_and_standardizer(features_df, FEATURES, unfenced),
            lambda: evaluate_features(features_df, FEATURES),
        )
        selected_features = [
            result.feature for result in decisions if result.decision == "keep"
        ]
        scales = {name: standardizer.scales[name] for name in selected_features}
        return cls(imputer, winsorizer, Standardizer(scales))

    @property
    def features(self) -> list[str]:
        """The selected feature names in vector order."""
        return list(self.standardizer.scales)

    def apply(self, df: DataFrame, absent_inputs: str | None = None) -> DataFrame:
        """Add the ``features`` array; an element is null if an input it requires is still null.

        ``absent_inputs`` names an array column listing the inputs that a row's data source does not
        provide. Features derived from those inputs are set to 0 before scaling.
        """
        imputed_exprs = self.imputer.filled()
        derived_exprs = {
            f"derived_{name}": feature_formula(name, imputed_exprs)
            for name in self.features
        }

        def build_feature_sql(name: str) -> str:
            value = clip(f"derived_{name}", *self.winsorizer.limits(name))
            if absent_inputs:
                absent_conditions = (
                    f"array_contains({absent_inputs}, {text(s)})"
                    for s in feature_sources(name)
                )
                value = f"IF({' OR '.join(absent_conditions)}, 0D, {value})"
            return self.standardizer.scaled(name, value)

        vector_sql = f"CAST(array({', '.join(map(build_feature_sql, self.features))}) AS array<double>)"
        derived_df = project(df, "*", **derived_exprs)
        return project(derived_df, *df.columns, features=isolate_codegen(vector_sql))

    def feature_columns(self, array_col: str = "features") -> dict[str, str]:
        """Map each feature to SQL that reads it from ``array_col``, or to null if not selected."""
        element_exprs = {
            name: f"{array_col}[{index}]" for index, name in enumerate(self.features)
        }
        return {name: element_exprs.get(name, "double(NULL)") for name in FEATURES}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per feature."""
        rows = (
            {
                "feature": name,
                "fill_value": self.imputer.fill_values.get(name),
                "kept": name in self.features,
                **dict(
                    zip(("lower_fence", "upper_fence"), self.winsorizer.limits(name))
                ),
                **dict(
                    zip(("center", "spread"), self.standardizer.scales.get(name, ()))
                ),
            }
            for name in FEATURES
        )
        return parameter_table(spark, rows, PREPARATION_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Preparation":
        """Load the fitted parameters from a DataFrame produced by ``to_table``."""
        rows = sorted(table.collect(), key=lambda row: FEATURES.index(row.feature))
        winsorizer_rows = [row for row in rows if row.lower_fence is not None]
        return cls(
            Imputer(
                {
                    row.feature: row.fill_value
                    for row in rows
                    if row.fill_value is not None
                }
            ),
            Winsorizer(
                {
                    row.feature: (row.lower_fence, row.upper_fence)
                    for row in winsorizer_rows
                }
            ),
            Standardizer(
                {row.feature: (row.center, row.spread) for row in rows if row.kept}
            ),
        )
