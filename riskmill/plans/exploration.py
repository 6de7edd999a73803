"""Exploratory cohort analysis: profiling, distributions, correlations and group differences."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import (
    CATEGORICAL_INPUTS,
    BINARY_INPUTS,
    IS_LABELLED,
    LABEL,
    CONTINUOUS_INPUTS,
    NUMERIC_INPUTS,
    RECORD_COLUMNS,
)
from riskmill.functions import clinical
from riskmill.functions.scalar import finite_or_null, text
from riskmill.operators import correlation, hypotheses, normality, profiling, shapes
from riskmill.operators.frames import (
    with_columns,
    explode_rows,
    add_missing_report_rows,
    unpivot_numeric,
    project,
    report_rank_sql,
    aggregate_by,
    with_column_names,
)
from riskmill.plans.quality import class_balance
from riskmill.runtime import resolve_output_dir
from riskmill.sources import tables
from riskmill.sources.sinks import write_tables

HISTOGRAM_BINS = 30


def profile_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort profile and return a per-column summary of types, nulls and duplicates."""
    patients = tables.patients(spark, data_dir)
    reports = {
        "summary": lambda: profiling.column_summary(patients, RECORD_COLUMNS),
        "class_distribution": lambda: class_balance(spark, data_dir),
        "missing_patterns": lambda: missing_patterns(spark, data_dir),
        "histograms": lambda: class_histograms(spark, data_dir),
        "density_curves": lambda: class_density_curves(spark, data_dir),
        "correlations": lambda: correlation_matrix(spark, data_dir),
    }
    return write_tables(
        spark, resolve_output_dir(spark, "profile", output_dir), reports
    )["summary"]


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by their combination of missing columns."""
    patients = tables.patients(spark, data_dir)
    return profiling.missing_patterns(patients, RECORD_COLUMNS, "patient_count")


def first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five patients with the lowest ids and the five with the highest."""
    return profiling.first_and_last(tables.patients(spark, data_dir), "patient_id")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each cohort column."""
    return profiling.describe(tables.patients(spark, data_dir), RECORD_COLUMNS)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's inferred role (categorical or continuous) with its configured role."""
    configured_roles = {
        **dict.fromkeys(CONTINUOUS_INPUTS, "continuous"),
        **dict.fromkeys(CATEGORICAL_INPUTS, "categorical"),
        LABEL: "target",
    }
    return profiling.column_roles(tables.patients(spark, data_dir), configured_roles)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the raw screenings."""
    raw_df = tables.read_raw_screenings(spark, data_dir)
    return profiling.estimate_distinct(raw_df, raw_df.columns)


def approx_clinic_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier fences per clinic to help detect unit changes."""
    screenings = tables.read_screenings(
        spark, data_dir, ["clinic_id", *CONTINUOUS_INPUTS]
    )
    return shapes.sketched_quartiles(screenings, ["clinic_id"], CONTINUOUS_INPUTS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among numeric inputs and the label, treating invalid labels as null."""
    label_override = {LABEL: f"IF({IS_LABELLED}, {LABEL}, NULL)"}
    patients = with_columns(tables.patients(spark, data_dir), **label_override)
    return correlation.compute_correlation_matrix(patients, [*NUMERIC_INPUTS, LABEL])


def target_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line of the label against each numeric input and pulse pressure."""
    patients = _with_pulse_pressure(tables.read_labelled_patients(spark, data_dir))
    return correlation.fit_trend_lines(
        patients, [*NUMERIC_INPUTS, "pulse_pressure"], LABEL
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the continuous inputs by outlier count."""
    return shapes.outlier_report(tables.patients(spark, data_dir), CONTINUOUS_INPUTS)


def category_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical input and ``cigs_per_day`` against the label."""
    patients = tables.read_labelled_patients(spark, data_dir)
    return profiling.label_crosstabs(
        patients, [*CATEGORICAL_INPUTS, "cigs_per_day"], LABEL
    )


def age_by_two_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age distribution by sex and label, and by sex and stroke history."""
    ages_df = explode_rows(
        tables.patients(spark, data_dir).filter("age IS NOT NULL AND sex IS NOT NULL"),
        ["sex", "double(age) AS value"],
        (
            {"flag_name": text(flag), "flag_value": flag}
            for flag in (LABEL, "prevalent_stroke")
        ),
    ).filter("flag_value IN (0, 1)")
    return shapes.group_distributions(
        ages_df, ["flag_name", "flag_value", "sex"], "patient_count"
    )


def subgroup_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-year event rates and mean pulse pressure by age band, sex and smoking status."""
    subgroup_exprs = {
        "age_band": clinical.age_band("age"),
        "sex_m": f"int({clinical.feature_formula('sex_m')})",
        "is_smoking_yes": f"int({clinical.feature_formula('is_smoking_yes')})",
    }
    patients = with_columns(
        tables.read_labelled_patients(spark, data_dir), **subgroup_exprs
    )
    return aggregate_by(
        patients.filter("age_band IS NOT NULL"),
        list(subgroup_exprs),
        patient_count="count(*)",
        event_count=f"count_if({LABEL} = 1)",
        event_rate=f"avg({LABEL})",
        mean_pulse_pressure=f"avg({clinical.PULSE_PRESSURE})",
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density histogram and mean of each continuous input by class."""
    values_df = _load_measures_by_class(spark, data_dir)
    histograms_df = shapes.histograms(
        values_df, ["place", LABEL], HISTOGRAM_BINS, "patient_count"
    )
    return with_column_names(
        histograms_df, CONTINUOUS_INPUTS, "measure"
    ).withColumnRenamed("group_mean", "class_mean")


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each continuous input by class."""
    curves_df = shapes.density_curves(
        _load_measures_by_class(spark, data_dir), ["place", LABEL]
    )
    return with_column_names(curves_df, CONTINUOUS_INPUTS, "measure")


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each continuous input by class."""
    stats_df = shapes.box_statistics(
        _load_measures_by_class(spark, data_dir), ["place", LABEL]
    )
    return with_column_names(stats_df, CONTINUOUS_INPUTS, "measure")


def pair_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of continuous inputs by class."""
    patients = tables.read_labelled_patients(spark, data_dir)
    return shapes.pair_grids(
        patients, CONTINUOUS_INPUTS, LABEL, HISTOGRAM_BINS, "patient_count"
    )


def normal_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal Q-Q plot of pulse pressure, with one point per patient."""
    patients = _with_pulse_pressure(tables.patients(spark, data_dir))
    return normality.compute_qq_points(patients, "pulse_pressure", "patient_id")


def transform_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate pulse pressure transforms by their normal Q-Q correlation."""
    transforms = {
        "identity": "pulse_pressure",
        **clinical.power_transforms("pulse_pressure"),
    }
    patients = _with_pulse_pressure(tables.patients(spark, data_dir))
    values_df = unpivot_numeric(patients, list(transforms.values()))
    name_col = "transform_name"
    qq_lines_df = with_column_names(
        normality.fit_qq_lines(values_df, ["place"]), transforms, name_col
    )
    return project(
        add_missing_report_rows(qq_lines_df, name_col, transforms).fillna(
            {"value_count": 0}
        ),
        name_col,
        "value_count",
        "slope",
        "intercept",
        "r",
        fit_rank=report_rank_sql(f"r DESC NULLS LAST, {name_col}"),
    )


def welch_flag_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the event rates of patients with and without each medical flag."""
    test_specs = {flag: (LABEL, flag) for flag in BINARY_INPUTS}
    results_df = hypotheses.run_welch_tests(
        tables.read_labelled_patients(spark, data_dir), test_specs, "flag_name"
    )
    return with_columns(
        results_df, reject_null=f"p_value <= {hypotheses.SIGNIFICANCE_LEVEL}"
    )


def welch_measure_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each continuous input between patients with and without an event."""
    test_specs = {measure: (measure, LABEL) for measure in CONTINUOUS_INPUTS}
    results_df = hypotheses.run_welch_tests(
        tables.read_labelled_patients(spark, data_dir), test_specs, "measure"
    )
    return with_columns(
        results_df, reject_null=f"p_value < {hypotheses.SIGNIFICANCE_LEVEL}"
    )


def age_proportion_test(
    spark: SparkSession, data_dir: str, older_than: int = 50
) -> DataFrame:
    """Test whether older patients have a higher event rate than younger patients."""
    group_filters = {"older": f"age > {older_than}", "younger": f"age <= {older_than}"}
    result_df = hypotheses.run_proportion_test(
        tables.read_labelled_patients(spark, data_dir), LABEL, group_filters
    )
    return with_columns(
        result_df, reject_null=f"p_value < {hypotheses.SIGNIFICANCE_LEVEL}"
    )


def _with_pulse_pressure(patients: DataFrame) -> DataFrame:
    return with_columns(
        patients, pulse_pressure=finite_or_null(clinical.PULSE_PRESSURE)
    )


def _load_measures_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_numeric(
        tables.read_labelled_patients(spark, data_dir), CONTINUOUS_INPUTS, keep=[LABEL]
    )
