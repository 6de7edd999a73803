"""Jobs that fit individual learners, then inspect the fitted models or score screenings."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import IS_COMPLETE
from riskmill.functions.scalar import number, text
from riskmill.learners.adaboost import AdaBoost, fit_stumps
from riskmill.learners.base import Learner, Model, Trial
from riskmill.learners.bayes import NaiveBayes
from riskmill.learners.catalog import (
    GRADIENT_BOOSTING,
    REGULARIZED_BOOSTING,
    UNTUNED,
    UNTUNED_STACK,
)
from riskmill.learners.forest import RandomForest
from riskmill.learners.knn import NearestNeighbours
from riskmill.learners.linear import Logistic
from riskmill.learners.modelling_data import as_training_rows
from riskmill.learners.svm import SupportVector
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.operators.frames import (
    with_columns,
    parameter_table,
    project,
    report_rank_sql,
    aggregate_by,
)
from riskmill.operators.metrics import compute_train_test_gap
from riskmill.operators.neighbours import APPROX_PROBE_SHARES
from riskmill.operators.preparation import Preparation
from riskmill.operators.splitting import holdout_split, stratified_folds
from riskmill.plans.sampling import nearest_patients, prepare_cohort
from riskmill.runtime import concurrent_map, materialize
from riskmill.sources import tables

Scorer = Callable[[DataFrame], DataFrame]

LASSO_STRENGTHS = (0.01, 0.1, 1.0, 10.0)


@contextmanager
def cohort_training_set(
    spark: SparkSession, data_dir: str, with_folds: bool = False
) -> Iterator[tuple[Preparation, TrainingSet]]:
    """Yield the fitted ``Preparation`` and the full training set, without oversampling."""
    preparation, prepared_df = prepare_cohort(spark, data_dir)
    if with_folds:
        prepared_df = stratified_folds(prepared_df, "row_id", "label")
    with TrainingSet(prepared_df, preparation.features) as training_set:
        yield preparation, training_set


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with L2-regularised logistic regression."""
    return _score_screenings(
        spark,
        data_dir,
        lambda train: Logistic().fit(train).score,
        needs_both_classes=True,
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with Gaussian naive Bayes."""
    return _score_screenings(
        spark,
        data_dir,
        lambda train: NaiveBayes().fit(train).score,
        needs_both_classes=True,
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with a random forest of 100 trees of depth 10."""
    return _score_screenings(
        spark, data_dir, lambda train: RandomForest().fit(train).score
    )


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with 100 gradient-boosted trees of depth 3."""
    return _score_screenings(
        spark, data_dir, lambda train: GRADIENT_BOOSTING.fit(train).score
    )


def regularized_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with 100 subsampled, regularised boosted trees of depth 5."""
    return _score_screenings(
        spark, data_dir, lambda train: REGULARIZED_BOOSTING.fit(train).score
    )


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screening's margin and probability from a linear SVM."""
    return _score_with_svm(spark, data_dir, SupportVector(kernel="linear"))


def kernel_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screening's margin and probability from an RBF-kernel SVM."""
    return _score_with_svm(spark, data_dir, SupportVector(kernel="rbf"))


def stacking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each screening with three base models and their stacked ensemble."""
    base_cols = [
        "logistic_probability",
        "naive_bayes_probability",
        "adaboost_probability",
    ]
    return _score_screenings(
        spark,
        data_dir,
        lambda train: partial(
            UNTUNED_STACK.fit(train).score_with_bases, columns=base_cols
        ),
        [*base_cols, "probability"],
        with_folds=True,
    )


def knn_scores(
    spark: SparkSession,
    data_dir: str,
    probe_share: float = APPROX_PROBE_SHARES["euclidean"],
) -> DataFrame:
    """Score each screening by uniform and distance-weighted votes of its five nearest patients.

    The search is approximate, with high recall. Set ``probe_share`` to 1 for an exact search.
    """
    uniform_knn, weighted_knn = NearestNeighbours().grid(
        weights=["uniform", "distance"]
    )
    votes_df = aggregate_by(
        nearest_patients(
            spark, data_dir, uniform_knn.k, uniform_knn.metric, probe_share
        ),
        ["query_id"],
        probability=uniform_knn.vote(),
        weighted_probability=weighted_knn.vote(),
    )
    return votes_df.withColumnRenamed("query_id", "screening_id")


def sparse_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L1 logistic regression weights at four strengths, showing the selected features."""
    trials = [Trial(Logistic(c_value, "l1"), Subset()) for c_value in LASSO_STRENGTHS]
    with cohort_training_set(spark, data_dir) as (preparation, training_set):
        models = (
            Logistic.fit_many(training_set, trials)
            if training_set.has_both_classes
            else []
        )
    terms = [*preparation.features, "intercept"]
    rows = (
        {
            "c_value": c_value,
            "term": term,
            "weight": weight,
            "objective": model.objective,
        }
        for c_value, model in zip(LASSO_STRENGTHS, models)
        for term, weight in zip(terms, [*model.weights, model.intercept])
    )
    schema = "c_value double, term string, weight double, objective double"
    return parameter_table(spark, rows, schema)


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AdaBoost round's decision stump, weighted error and vote weight."""
    with cohort_training_set(spark, data_dir) as (preparation, training_set):
        (stumps,) = fit_stumps(training_set, [Trial(AdaBoost(), Subset())])
    rows = (
        stump._asdict()
        | {"round_no": round_no, "feature": preparation.features[stump.feature]}
        for round_no, stump in enumerate(stumps, 1)
    )
    schema = """round_no int, feature string, cut double, left_class int, right_class int,
        weighted_error double, vote_weight double"""
    return parameter_table(spark, rows, schema)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by normalised impurity decrease in a random forest."""
    with cohort_training_set(spark, data_dir) as (_, training_set):
        return build_importance_table(training_set, RandomForest().fit(training_set))


def boosting_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by normalised total split gain in regularised boosted trees."""
    with cohort_training_set(spark, data_dir) as (_, training_set):
        return build_importance_table(
            training_set, REGULARIZED_BOOSTING.fit(training_set)
        )


def holdout_metrics(
    spark: SparkSession, data_dir: str, learners: Mapping[str, Learner] = UNTUNED
) -> DataFrame:
    """Compute each learner's train and test metrics on an 80/20 split, as an untuned baseline."""
    split_df = holdout_split(
        tables.read_training_patients(spark, data_dir), "patient_id"
    )
    preparation = Preparation.fit(split_df.filter("split_name = 'train'"))
    prepared_df = as_training_rows(preparation, split_df)
    features_df = materialize(
        prepared_df.select("row_id", "split_name", "label", "features")
    )
    with TrainingSet(
        features_df.filter("split_name = 'train'"), preparation.features
    ) as training_set:

        def fit_and_score(name: str) -> DataFrame:
            scored_df = learners[name].fit(training_set).score(features_df, "score")
            return project(
                scored_df, "split_name", "label", "score", model_name=text(name)
            )

        scores_df = reduce(
            DataFrame.unionByName, concurrent_map(spark, fit_and_score, learners)
        )
    return compute_train_test_gap(scores_df, ["model_name"])


def build_importance_table(training_set: TrainingSet, model: Model) -> DataFrame:
    """Rank features by ``importance``, returning no rows if the model has no importances."""
    importances = model.importances(len(training_set.feature_names))
    feature_importances = zip(
        training_set.feature_names, () if importances is None else importances
    )
    rows = (
        {"feature": name, "importance": importance}
        for name, importance in feature_importances
    )
    importance_df = parameter_table(
        training_set.spark, rows, "feature string, importance double"
    )
    return with_columns(
        importance_df, importance_rank=report_rank_sql("importance DESC, feature")
    )


def _score_screenings(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[TrainingSet], Scorer],
    outputs: Sequence[str] = ("probability",),
    with_folds: bool = False,
    needs_both_classes: bool = False,
) -> DataFrame:
    """Fit a model and return one scored row per complete screening.

    A single-class cohort always predicts that class, or returns no rows if ``needs_both_classes``.
    Deduplication runs after scoring, when rows contain only the ID and output columns.
    """
    screenings_df = tables.read_raw_screenings(spark, data_dir).filter(IS_COMPLETE)
    with cohort_training_set(spark, data_dir, with_folds) as (
        preparation,
        training_set,
    ):
        if needs_both_classes and not training_set.has_both_classes:
            return project(
                screenings_df.limit(0), "screening_id", **dict.fromkeys(outputs, "0D")
            )
        if training_set.size and not training_set.has_both_classes:
            label = training_set.positives / training_set.size
            constant_scores = {
                name: number(2 * label - 1 if name == "margin" else label)
                for name in outputs
            }
            return project(screenings_df, "screening_id", **constant_scores).distinct()
        scorer = fit(training_set)
    scored_df = scorer(preparation.apply(screenings_df))
    return scored_df.select("screening_id", *outputs).dropDuplicates(["screening_id"])


def _score_with_svm(
    spark: SparkSession, data_dir: str, learner: SupportVector
) -> DataFrame:
    return _score_screenings(
        spark,
        data_dir,
        lambda train: learner.fit(train).score_with_margin,
        ["margin", "probability"],
    )
