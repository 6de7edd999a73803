"""Personal data (PII) detection using weak supervision and only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. No manual
labels are needed: expectation-maximisation estimates each labeler's reliability, and the resulting
soft labels train a logistic classifier, which also uses features that the labelers do not.

Span features are boolean, so the whole corpus aggregates to at most 2 ** 9 rows of counts per PII
kind. The models are fitted on those counts and applied as a single Spark expression.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.expressions import any_word_regex, find_regex_spans
from riskmill.llm.label_model import LabelModel, fit_classifier, fit_label_model
from riskmill.llm.personal_data_kinds import PII_KINDS, PiiKind

LABELERS = ("regex", "gazetteer", "context")
TECHNICAL_WORDS = (
    "version build order invoice isbn sku serial part model ticket example chapter"
)
PERSONAL_WORDS = "my me his her their customer patient employee private personal"


class SpanFeatures(NamedTuple):
    """Boolean features of a span, as Spark columns or NumPy arrays."""

    passes_check: Column | np.ndarray
    has_shape: Column | np.ndarray
    is_listed: Column | np.ndarray
    is_introduced: Column | np.ndarray
    is_technical: Column | np.ndarray
    is_glued: Column | np.ndarray
    is_personal: Column | np.ndarray
    follows_colon: Column | np.ndarray
    is_repetitive: Column | np.ndarray


class SpanModel(NamedTuple):
    """Fitted label model and classifier weights for one PII kind."""

    labelers: LabelModel
    weights: np.ndarray


def find_personal_data(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per PII span: doc_id, kind, start, end, value, probability and is_certain.

    Offsets are in code points, with ``end`` exclusive. Spans flagged ``is_certain`` are reported
    regardless of probability. Spans of different kinds may overlap. Null and empty texts produce no
    spans, and spans from duplicate rows are reported once.
    """
    spans = corpus.stored(find_candidate_spans(docs, kinds))
    margins = {
        kind: _margin(model) for kind, model in fit_span_models(spans, kinds).items()
    }
    probability = 1 / (1 + F.exp(-_select_by_kind(margins).cast("double")))
    is_certain = F.col("kind").isin(
        [kind.pattern.kind for kind in kinds if kind.certain]
    )
    scored = spans.filter("passes_check").withColumns(
        {"probability": probability, "is_certain": is_certain}
    )
    detections = scored.filter(
        F.col("is_certain") | (F.col("probability") >= min_probability)
    )
    return detections.drop(*SpanFeatures._fields)


def find_candidate_spans(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Return all pattern matches for each PII kind, with their feature columns."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    preceding_words = F.substring_index(F.rtrim(before), " ", -3)
    kinds_by_name = {kind.pattern.kind: kind for kind in kinds}
    features = SpanFeatures(
        passes_check=_select_by_kind(
            {name: kind.check(value) for name, kind in kinds_by_name.items()}
        ),
        has_shape=_select_by_kind(
            {name: value.rlike(kind.shape) for name, kind in kinds_by_name.items()}
        ),
        is_listed=_select_by_kind(
            {name: value.rlike(kind.listed) for name, kind in kinds_by_name.items()}
        ),
        is_introduced=_select_by_kind(
            {
                name: preceding_words.rlike(any_word_regex(kind.introduced_by))
                for name, kind in kinds_by_name.items()
            }
        ),
        is_technical=preceding_words.rlike(any_word_regex(TECHNICAL_WORDS)),
        is_glued=before.rlike(r"[\p{L}\p{N}_/]\z") | after.rlike(r"^[\p{L}\p{N}_/]"),
        is_personal=F.concat_ws(" ", before, after).rlike(
            any_word_regex(PERSONAL_WORDS)
        ),
        follows_colon=before.rlike(r": ?\z"),
        is_repetitive=value.rlike(r"(.)\1{3}|^(\S+) \2$"),
    )
    spans = find_regex_spans(corpus.texts(docs), (kind.pattern for kind in kinds))
    return spans.withColumns(features._asdict()).drop("before", "after")


def fit_span_models(
    spans: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> dict[str, SpanModel]:
    """Fit a model per kind on the full ``find_candidate_spans`` output, skipping absent kinds."""
    feature_counts = sorted(
        spans.groupBy("kind", *SpanFeatures._fields).count().collect()
    )
    models = {}
    for kind in kinds:
        rows = np.array(
            [row[1:] for row in feature_counts if row.kind == kind.pattern.kind]
        )
        if len(rows):
            features = rows[:, :-1].astype(bool)
            counts = rows[:, -1]
            votes = _apply_labelers(SpanFeatures(*features.T), kind)
            label_model = fit_label_model(
                votes, counts, assumed_share=0.5 if kind.certain else 0.3
            )
            weights = fit_classifier(features, counts, label_model.posterior(votes))
            models[kind.pattern.kind] = SpanModel(label_model, weights)
    return models


def _apply_labelers(features: SpanFeatures, kind: PiiKind) -> np.ndarray:
    """Return the ``LABELERS`` votes. A missing context keyword votes -1 unless ``kind.certain``."""
    regex = np.where(
        features.passes_check & features.has_shape & ~features.is_glued, 1, -1
    )
    gazetteer = np.where(features.is_listed, 1, 0 if kind.partial else -1)
    context = np.select(
        [features.is_introduced, features.is_technical],
        [1, -1],
        0 if kind.certain else -1,
    )
    return np.column_stack([regex, gazetteer, context])


def _margin(model: SpanModel) -> Column:
    intercept, *weights = model.weights.tolist()
    return sum(
        (
            F.col(feature).cast("int") * w
            for feature, w in zip(SpanFeatures._fields, weights)
        ),
        intercept,
    )


def _select_by_kind(values_by_kind: dict[str, Column]) -> Column:
    cases = (
        F.when(F.col("kind") == kind, value) for kind, value in values_by_kind.items()
    )
    return F.coalesce(*cases, F.lit(None))
