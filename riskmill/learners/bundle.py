"""A model bundled with the preprocessing, calibration and threshold needed to score raw records."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskmill.functions.scalar import has_null, number, round_half_even, string_literals
from riskmill.learners.base import Model
from riskmill.operators.calibration import Platt
from riskmill.operators.frames import project
from riskmill.operators.metrics import DEFAULT_THRESHOLD
from riskmill.operators.preparation import Preparation

RISK_LABELS = ("Low Risk", "High Risk")
RISK_COLUMNS = ("chd_probability", "chd_prediction", "risk_label")
RISK_SCHEMA = "chd_probability double, chd_prediction int, risk_label string"
REPORTED_DECIMALS = 4


@dataclass(frozen=True)
class Bundle:
    """A scoring pipeline that uses only stored parameters, so scores do not depend on the batch."""

    model_name: str
    preparation: Preparation
    model: Model
    platt: Platt | None = None
    threshold: float = DEFAULT_THRESHOLD
    bundle_id: int | None = None

    def with_threshold(self, threshold: float | None) -> "Bundle":
        """Return a copy with the given decision threshold, or this bundle if it is None."""
        return self if threshold is None else replace(self, threshold=threshold)

    def score(
        self,
        df: DataFrame,
        output_col: str = "probability",
        absent_inputs: str | None = None,
    ) -> DataFrame:
        """Add the calibrated, unrounded probability; null where a feature cannot be computed."""
        scored_df = self.model.score(
            self.preparation.apply(df, absent_inputs), "raw_probability"
        )
        calibrated_expr = (
            self.platt.sql("raw_probability") if self.platt else "raw_probability"
        )
        probability_expr = f"IF({has_null('features')}, NULL, {calibrated_expr})"
        return project(scored_df, *df.columns, **{output_col: probability_expr})

    def is_high_risk(self, probability_col: str = "probability") -> str:
        """Return a SQL predicate for whether the unrounded probability meets the threshold."""
        return f"({probability_col} >= {number(self.threshold)})"

    def assess(
        self, df: DataFrame, condition: str = "true", absent_inputs: str | None = None
    ) -> DataFrame:
        """Add ``RISK_COLUMNS``; they are null if a row fails ``condition`` or cannot be scored."""
        scored_df = self.score(df, absent_inputs=absent_inputs)
        masked_df = project(
            scored_df, *df.columns, probability=f"IF({condition}, probability, NULL)"
        )
        return project(
            masked_df,
            *df.columns,
            chd_probability=round_half_even("probability", REPORTED_DECIMALS),
            chd_prediction=f"int{self.is_high_risk()}",
            risk_label=f"elt(int{self.is_high_risk()} + 1, {string_literals(RISK_LABELS)})",
        )
