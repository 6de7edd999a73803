"""Two-sample hypothesis tests. Multiple tests are computed in a single aggregation pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskmill.functions.distributions import normal_upper_tail, student_two_sided_tail
from riskmill.functions.scalar import sample_variance
from riskmill.operators.frames import (
    with_columns,
    project,
    aggregate_by,
    aggregate_columns,
)

SIGNIFICANCE_LEVEL = 0.05


def run_welch_tests(
    df: DataFrame, tests: Mapping[str, tuple[str, str]], name: str
) -> DataFrame:
    """Run Welch's two-sided t-tests for equal means and return one row per test.

    ``tests`` maps each test name to its value column and its 0/1 group column. The statistics are
    null if a group has fewer than two values or both groups have zero variance.
    """

    def build_aggregates(test: str) -> dict[str, str]:
        value_col, group_col = tests[test]
        samples = {
            group: f"IF({group_col} = {group}, double({value_col}), NULL)"
            for group in (1, 0)
        }
        return {
            **{f"n_{group}": f"count({sample})" for group, sample in samples.items()},
            **{f"mean_{group}": f"avg({sample})" for group, sample in samples.items()},
            **{
                f"error_{group}": f"try_divide({sample_variance(sample)}, count({sample}))"
                for group, sample in samples.items()
            },
        }

    group_stats = aggregate_columns(df, list(tests), build_aggregates, name=name)
    test_stats = with_columns(
        group_stats,
        t_stat="try_divide(mean_1 - mean_0, sqrt(error_1 + error_0))",
        degrees_of_freedom="""try_divide(power(error_1 + error_0, 2),
            try_divide(error_1 * error_1, n_1 - 1) + try_divide(error_0 * error_0, n_0 - 1))""",
    ).drop("error_1", "error_0")
    return with_columns(
        test_stats, p_value=student_two_sided_tail("t_stat", "degrees_of_freedom")
    )


def run_proportion_test(
    df: DataFrame, label: str, groups: Mapping[str, str]
) -> DataFrame:
    """Run a one-sided pooled z-test that label 1 is more frequent in the first of two groups.

    ``groups`` maps each group name to the SQL condition that selects its rows.
    """
    first, second = groups
    in_either_group = " OR ".join(f"({condition})" for condition in groups.values())
    group_stats = aggregate_by(
        df,
        **{f"n_{name}": f"count_if({condition})" for name, condition in groups.items()},
        **{
            f"rate_{name}": f"avg(IF({condition}, {label}, NULL))"
            for name, condition in groups.items()
        },
        pooled=f"avg(IF({in_either_group}, {label}, NULL))",
    )
    variance = f"pooled * (1 - pooled) * (try_divide(1, n_{first}) + try_divide(1, n_{second}))"
    test_stats = project(
        group_stats,
        "* EXCEPT (pooled)",
        z_stat=f"try_divide(rate_{first} - rate_{second}, sqrt({variance}))",
    )
    return with_columns(test_stats, p_value=normal_upper_tail("z_stat"))
