"""Data drift detection, measured as the shift of a column's mean in baseline standard deviations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskmill.functions.scalar import number, sample_variance
from riskmill.operators.frames import with_columns, aggregate_columns, aggregate_values

MAX_SHIFT = 0.2


@dataclass(frozen=True)
class DriftBaseline:
    """The mean and sample standard deviation of each monitored column in the training data."""

    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "DriftBaseline":
        """Compute the baseline statistics in a single pass."""
        moments = {"mean": "avg(value)", "std": f"sqrt({sample_variance('value')})"}
        rows = aggregate_values(df, columns, **moments).collect()
        stats_by_column = {name: (mean, std) for name, mean, std in rows}
        return cls({name: stats_by_column.get(name, (None, None)) for name in columns})

    def compare(
        self,
        df: DataFrame,
        name_column: str,
        keys: Sequence[str] = (),
        max_shift: float = MAX_SHIFT,
    ) -> DataFrame:
        """Return drift metrics per group and monitored column of a batch or streaming DataFrame.

        ``shift`` is null and ``drifted`` is false if a mean is undefined or the baseline has zero
        variance.
        """

        def build_aggregates(column: str) -> dict[str, str]:
            mean, std = map(number, self.moments[column])
            return {
                "ref_mean": mean,
                "ref_std": std,
                "new_count": f"count({column})",
                "new_mean": f"avg({column})",
            }

        monitored_columns = [column for column in self.moments if column in df.columns]
        shift = "try_divide(abs(new_mean - ref_mean), ref_std)"
        return with_columns(
            aggregate_columns(
                df, monitored_columns, build_aggregates, name_column, keys
            ),
            shift=shift,
            drifted=f"coalesce({shift} > {number(max_shift)}, false)",
        )
