"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The static word lists cover only English, so an additional lexicon of words and stems is learned from
the labels. All learned components are cross-fitted: a training text's features come from a lexicon,
and its calibration score from trees, fitted on the other folds. This prevents target leakage from a
lexicon that has memorised the trees' training texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions.arrays import to_vectors
from riskmill.learners.base import ScoringRequest, Model, Trial, score_requests
from riskmill.learners.boosting import Boosting
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.llm import corpus
from riskmill.llm.batches import slice_by_bytes
from riskmill.llm.isotonic import Isotonic
from riskmill.llm.scanning import CHUNK_BYTES, HashTable
from riskmill.llm.toxicity_features import FEATURES, NormalisedTexts
from riskmill.operators.splitting import sample_rows

# Several density features are highly correlated; feature subsampling avoids over-reliance on one.
BOOSTING = Boosting(
    trees=40, depth=2, learning_rate=0.15, feature_share=0.5, leaf_penalty=1.0
)
FOLDS = 8

# Toxic texts are rare, so many quantile bins are needed to find a split that separates them.
BINS_PER_FEATURE = 256

# Assume that an offensive term multiplies a text's odds of being toxic by MARKER_ODDS, and that one
# in MARKER_RARITY terms is offensive. A term's weight is its posterior probability of being offensive.
MARKER_ODDS = 100
MARKER_RARITY = 2_000
MIN_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, per-fold boosted trees and their calibration, with a constant score as fallback."""

    constant: float
    lexicon: HashTable | None = None
    boosters: tuple[Model, ...] = ()
    calibration: Isotonic | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        learner: Boosting = BOOSTING,
        max_training_rows: int = 20_000,
        max_lexicon_terms: int = 50_000,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

        Samples at most ``max_training_rows`` documents by doc_id hash and deduplicates their texts.
        Other label values are ignored, and conflicting labels resolve to 1. If the sample lacks
        either class or covers fewer than two folds, the model predicts the positive rate for every
        text, or 0 if there are no labels.
        """
        corpus.prepare_workers(docs.sparkSession)
        sample_df = _sample_training_docs(docs, labels, max_training_rows, seed)
        positive_rate, folds = sample_df.agg(
            F.avg("label"), F.sort_array(F.collect_set("fold_no"))
        ).first()
        if not positive_rate or positive_rate == 1 or len(folds) < 2:
            return cls(positive_rate or 0.0)
        lexicon, *fold_lexicons = _learn_lexicons(sample_df, max_lexicon_terms)
        training_df = corpus.stored(_build_training_rows(sample_df, fold_lexicons))
        with TrainingSet(
            training_df, FEATURES, FOLDS, BINS_PER_FEATURE
        ) as training_set:
            boosters = learner.fit_many(
                training_set, [Trial(learner, Subset().without(k)) for k in folds]
            )
            holdout_requests = [
                ScoringRequest(booster, Subset().only(k))
                for booster, k in zip(boosters, folds)
            ]
            return cls(
                positive_rate,
                lexicon,
                tuple(boosters),
                Isotonic.fit(score_requests(training_set, holdout_requests)),
            )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each row's toxicity probability, computed from its text alone without a shuffle.

        Null texts are scored as empty strings. An existing ``output_col`` column is overwritten.
        """
        if not self.boosters:
            return docs.withColumn(output_col, F.lit(self.constant))
        corpus.prepare_workers(docs.sparkSession)

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, self.lexicon)
            probability_sum = sum(
                booster.probability(features) for booster in self.boosters
            )
            return pa.array(self.calibration(probability_sum / len(self.boosters)))

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
        return docs.withColumn(
            output_col, predict_toxicity.asNondeterministic()(corpus.text_or_empty())
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score below ``threshold``. Rows are scored independently and need no id."""
    score_col = corpus.unique_column_name(docs, "score")
    return (
        model.score(docs, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return doc_id, text, label and fold_no for one sampled document per near-duplicate group and label."""
    texts_df = corpus.texts(docs)
    label = F.col("toxic").cast("double")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    matched_labels_df = corpus.stored(
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
    )
    sample_df = sample_rows(matched_labels_df, "doc_id", max_rows, seed)
    signature_udf = _make_chunked_udf(
        "long", lambda normalised: pa.array(normalised.signatures())
    )
    signatures_df = texts_df.join(F.broadcast(sample_df), "doc_id").withColumn(
        "signature", signature_udf("text")
    )
    deduplicated_df = signatures_df.groupBy("signature", "label").agg(
        F.min(F.struct("doc_id", "text")).alias("doc")
    )
    fold = F.pmod(F.xxhash64("signature"), FOLDS).cast("int").alias("fold_no")
    return corpus.stored(deduplicated_df.select("doc.*", "label", fold))


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[HashTable]:
    """Return the full-sample lexicon, followed by one out-of-fold lexicon per fold."""
    terms_udf = _make_chunked_udf(
        "array<long>", lambda normalised: pa.array(normalised.terms())
    )
    # Rare terms are more likely to occur in long texts, so weight the base rate by text length.
    text_length = F.length("text") + 1
    base_rate = sample.agg(
        F.sum(text_length * F.col("label")) / F.sum(text_length)
    ).first()[0]
    rate_given_marker = (
        MARKER_ODDS * base_rate / (MARKER_ODDS * base_rate + 1 - base_rate)
    )
    toxic_llr = math.log(rate_given_marker / base_rate)
    clean_llr = math.log((1 - rate_given_marker) / (1 - base_rate))

    # Store log-likelihood ratios (LLRs) as integer thousandths so that sums are order-independent.
    scaled_llr = F.when(F.col("label") == 1, round(1000 * toxic_llr)).otherwise(
        round(1000 * clean_llr)
    )
    occurrences_df = sample.select(
        "fold_no",
        scaled_llr.alias("said"),
        F.explode_outer(terms_udf("text")).alias("term"),
    )
    fold_sums = [F.expr(f"sum(IF(fold_no = {fold}, said, 0))") for fold in range(FOLDS)]
    evidence_df = occurrences_df.groupBy("term").agg(
        F.sum("said").alias("all"), F.array(F.lit(0), *fold_sums).alias("left_out")
    )
    weights_col = F.transform(
        "left_out",
        lambda holdout_llr: 1
        / (1 + MARKER_RARITY * F.exp((holdout_llr - F.col("all")) / 1000)),
    )
    weighted_df = evidence_df.select(
        "term", "all", weights_col.alias("weights")
    ).dropna()
    candidates_df = weighted_df.filter(F.array_max("weights") >= MIN_WEIGHT)
    top_terms = candidates_df.orderBy(F.desc("all"), "term").limit(max_terms).collect()
    hashes = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    weight_matrix = (
        np.array([row.weights for row in top_terms], np.float32)
        .reshape(-1, FOLDS + 1)
        .T
    )
    return [
        HashTable(hashes[weights >= MIN_WEIGHT], weights[weights >= MIN_WEIGHT])
        for weights in weight_matrix
    ]


def _make_chunked_udf(
    result_type: str, compute: Callable[[NormalisedTexts], pa.Array]
) -> Callable[[str], Column]:
    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in slice_by_bytes(texts, CHUNK_BYTES)
        )
        return pa.concat_arrays([compute(NormalisedTexts(chunk)) for chunk in chunks])

    return apply_in_chunks


def _build_training_rows(sample: DataFrame, lexicons: list[HashTable]) -> DataFrame:
    """Build training rows, computing each text's ``features`` with its out-of-fold lexicon."""

    @F.arrow_udf("array<double>")
    def extract_out_of_fold_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        folds = folds.to_numpy()
        features = np.empty((len(texts), len(FEATURES)))
        for fold in np.unique(folds):
            features[folds == fold] = _extract_features(
                texts.filter(folds == fold), lexicons[fold]
            )
        return to_vectors(features)

    features = extract_out_of_fold_features("text", "fold_no").alias("features")
    return sample.select(F.col("doc_id").alias("row_id"), "label", "fold_no", features)


def _extract_features(texts: pa.Array, lexicon: HashTable) -> np.ndarray:
    chunks = (
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, CHUNK_BYTES)
    )
    chunk_features = [NormalisedTexts(chunk).features(lexicon) for chunk in chunks]
    return np.column_stack(
        [
            np.concatenate([features[name] for features in chunk_features])
            for name in FEATURES
        ]
    )
