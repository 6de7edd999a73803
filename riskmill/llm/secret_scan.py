"""Detect leaked credentials with a broad regex, then filter false positives with a random forest.

The forest is trained with Spark ML and compiled to nested SQL conditionals, so a scan uses only
built-in Spark functions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.expressions import Pattern, any_word_regex, find_regex_spans
from riskmill.llm.word_lists import IDENTIFIER_WORDS
from riskmill.operators.splitting import sample_rows

SECRET_WORDS = """password passwd pwd secret token key apikey auth authorization bearer credential
    credentials"""
BENIGN_WORDS = """commit sha md5 hash checksum digest integrity etag uuid id revision version class
    file path url image order trace"""
EXAMPLE_WORDS = "example sample dummy fake placeholder test todo"

_FINDING_COLUMNS = ("value", "path", "before", "after")
_OPAQUE_STRING_REGEX = r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
_ASSIGNED_SECRET_REGEX = (
    r"""(?<=[:= "'])(?=[!#-&(-~]{8})"""
    r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']? {0,3}[:=] {0,3}["']?)[!#-&(-~]++"""
)
CANDIDATE_PATTERN = Pattern(
    "secret", f"{_ASSIGNED_SECRET_REGEX}|{_OPAQUE_STRING_REGEX}", needs="[0-9:=]"
)


def find_candidates(docs: DataFrame, path_col: Column | str = "path") -> DataFrame:
    """Find long opaque strings and values assigned to secret-like names.

    Returns doc_id, path, start, end, value, before and after. Null and empty texts yield no
    candidates, a null path is treated as empty, and candidates from duplicate rows are deduplicated.
    """
    files_df = corpus.texts(docs, F.coalesce(path_col, F.lit("")).alias("path"))
    return find_regex_spans(files_df, [CANDIDATE_PATTERN]).drop("kind")


def features() -> dict[str, Column]:
    """Build the feature expressions from a finding's value, path, before and after columns."""
    value, path, before, after = (
        F.coalesce(name, F.lit("")) for name in _FINDING_COLUMNS
    )
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_regex = "|".join(sorted(IDENTIFIER_WORDS.split(), key=len, reverse=True))
    unmatched_chars = F.regexp_replace(F.lower(value), dictionary_regex, "")
    words_before = F.trim(
        F.regexp_replace(before, "[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])", " ")
    )
    last_two_words = F.substring_index(words_before, " ", -2)

    def match_rate(regex: str) -> Column:
        return F.regexp_count(value, F.lit(regex)) / length

    feature_cols = {
        "length": length,
        "class_transitions": match_rate(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[_/.-]"),
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        "test_path": path.rlike(
            any_word_regex("test tests spec fixture fixtures mock example examples")
        ),
        "lock_path": path.rlike(any_word_regex("lock sum manifest vendor min")),
        "config_path": path.rlike(
            any_word_regex("env config settings secrets credentials deploy ini")
        ),
        "secret_word": last_two_words.rlike(any_word_regex(SECRET_WORDS)),
        "benign_word": last_two_words.rlike(any_word_regex(BENIGN_WORDS)),
        "example_word": F.concat_ws(" ", before, after).rlike(
            any_word_regex(EXAMPLE_WORDS)
        ),
        "assigned": before.rlike(r"""[:=] *["']?\z"""),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}


@dataclass(frozen=True)
class SecretForest:
    """Random forest with one SQL expression over ``features`` per tree, returning leaf probabilities."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        trees: int = 24,
        depth: int = 7,
        max_training_rows: int = 20_000,
        seed: int = 42,
    ) -> "SecretForest":
        """Train on ``find_candidates`` output labelled with a boolean ``is_secret`` column.

        Samples at most ``max_training_rows`` rows by hash, so training is reproducible. Unlabelled
        findings are ignored, null fields are treated as empty, and duplicates are dropped. If there
        are no labels, the model classifies every candidate as a secret.
        """
        feature_cols = features()
        labelled_df = findings.filter(F.col("is_secret").isNotNull()).select(
            *_FINDING_COLUMNS, "is_secret"
        )
        labelled_df = corpus.stored(labelled_df.distinct())
        sample_df = sample_rows(
            labelled_df, ", ".join(labelled_df.columns), max_training_rows, seed
        )
        label = F.col("is_secret").cast("double").alias("label")
        training_df = corpus.stored(
            sample_df.select(
                label, *(col.alias(name) for name, col in feature_cols.items())
            )
        )
        if training_df.isEmpty():
            return cls(("1D",))
        # For binary labels, variance is equivalent to Gini impurity and a leaf's mean is its positive rate.
        regressor = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed
        )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_df)
        tree_dumps = (
            tree.toDebugString.splitlines()[1:]
            for tree in regressor.fit(assembled_df).trees
        )
        return cls(
            tuple(
                _debug_string_to_sql(iter(lines), list(feature_cols))
                for lines in tree_dumps
            )
        )

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a column with the ``probability`` that each finding is a real secret."""
        feature_cols = (feature.alias(name) for name, feature in features().items())
        features_df = findings.select(F.struct("*").alias("finding"), *feature_cols)
        probability = F.expr(" + ".join(self.trees)) / len(self.trees)
        scored_finding = (
            F.col("finding").withField("probability", probability).alias("finding")
        )
        return features_df.select(scored_finding).select("finding.*")


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: Column | str = "path",
    min_probability: float = 0.5,
) -> DataFrame:
    """Score all candidates and set ``is_secret`` where ``probability >= min_probability``."""
    scored_df = forest.score(find_candidates(docs, path_col))
    return scored_df.withColumn("is_secret", F.col("probability") >= min_probability)


def _debug_string_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert a subtree's If, Else and Predict lines from a Spark ML debug string to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])!r}D"
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (.+)\)", line
    ).groups()
    left_sql = _debug_string_to_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(feature_idx)]} <= {float(threshold)!r}D, {left_sql}, {_debug_string_to_sql(lines, feature_names)})"
