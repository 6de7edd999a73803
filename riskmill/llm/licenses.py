"""Detect licence notices by diagonal voting, using only built-in Spark functions.

Each word n-gram is hashed and joined to an index of template n-grams. A hit at text position p and
template position q votes for the diagonal p - q. All hits of a verbatim notice fall on one
diagonal, and each inserted or deleted word shifts subsequent hits to an adjacent one.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.expressions import ascii_lower, explode_ngrams
from riskmill.llm.license_templates import TEMPLATES, LicenseTemplate
from riskmill.operators.frames import parameter_table
from riskmill.operators.joins import join_lookup

WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIXED_CASE_WORD_REGEX = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TEMPLATE_COLUMNS = ["template_no", "label", "exact", "template_words", "tolerance"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per verified span: doc_id, label, exact, first_word, end_word and score.

    Word positions are zero-based and ``end_word`` is exclusive. The score is the number of matched
    template words divided by the template or span length, whichever is greater. A span must score
    at least ``min_score``, or 1 for an exact template. Spans of different templates may overlap,
    and all are reported. Null and empty texts produce no spans, and duplicate rows count once.
    """
    ngrams = _build_template_ngrams(templates, ngram_size, min_score)
    hits = _match_ngrams(corpus.texts(docs), ngrams)
    spans = _merge_nearby_diagonals(_aggregate_by_diagonal(hits))
    length = F.greatest("template_words", F.col("end_word") - F.col("first_word"))
    scored = spans.withColumn("score", F.col("covered_words") / length)
    verified = scored.filter(
        F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(min_score)
    )
    return verified.select(
        "doc_id", "label", "exact", "first_word", "end_word", "score"
    )


def word_count(text: Column) -> Column:
    """Count words using the same tokenisation as ``find_licenses``."""
    return F.regexp_count(text, F.lit(MIXED_CASE_WORD_REGEX)).cast("long")


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate], ngram_size: int, min_score: float
) -> list[dict]:
    ngrams = []
    for index, template in enumerate(templates):
        words = re.findall(WORD_REGEX, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"A template of {template.label} has no words.")
        width = min(ngram_size, len(words))
        tolerance = 0 if template.exact else int(len(words) * (1 - min_score))
        metadata = dict(
            zip(
                _TEMPLATE_COLUMNS,
                (index, template.label, template.exact, len(words), tolerance),
            )
        )
        ngrams += [
            metadata
            | {"template_position": start, "gram": words[start : start + width]}
            for start in range(len(words) - width + 1)
        ]
    return ngrams


def _build_ngram_index(spark: SparkSession, ngrams: list[dict]) -> DataFrame:
    schema = """template_no int, label string, exact boolean, template_words int, tolerance int,
        template_position int, gram array<string>"""
    return parameter_table(spark, ngrams, schema).withColumn(
        "gram_hash", F.xxhash64("gram")
    )


def _match_ngrams(texts: DataFrame, ngrams: list[dict]) -> DataFrame:
    """Join text and template n-grams on their hash, then compare words to rule out collisions."""
    widths = sorted({len(ngram["gram"]) for ngram in ngrams}) or [1]
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_REGEX), 0)
    exploded = explode_ngrams(
        texts.select("doc_id", words.alias("words")), ["doc_id"], widths[-1]
    )
    word_cols = [F.col(f"w{offset}") for offset in range(widths[-1])]
    hashes = F.array(*(F.xxhash64(*word_cols[:width]) for width in widths))
    hashed = exploded.withColumn("gram_hash", F.explode(hashes))
    index = _build_ngram_index(texts.sparkSession, ngrams)
    joined = join_lookup(
        hashed, index, ["gram_hash"], salt_by="doc_id", lookup_rows=len(ngrams)
    )
    words_match = F.slice(F.array(*word_cols), 1, F.size("gram")) == F.col("gram")
    width = F.size("gram").alias("width")
    return joined.filter(words_match).select(
        "doc_id", *_TEMPLATE_COLUMNS, "position", "template_position", width
    )


def _aggregate_by_diagonal(hits: DataFrame) -> DataFrame:
    """Aggregate hits into a text span and the covered template positions for each diagonal."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    covered = F.sequence(
        "template_position", F.col("template_position") + F.col("width") - 1
    )
    return hits.groupBy("doc_id", *_TEMPLATE_COLUMNS, diagonal).agg(
        F.min("position").cast("long").alias("first_word"),
        F.max(F.col("position") + F.col("width")).cast("long").alias("end_word"),
        F.flatten(F.collect_set(covered)).alias("covered"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into bands when their gap is within the template's tolerance."""
    window = Window.partitionBy("doc_id", "template_no").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "tolerance"
    )
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    return banded.groupBy("doc_id", *_TEMPLATE_COLUMNS, "band").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias(
            "covered_words"
        ),
    )
