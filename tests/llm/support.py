"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"score words position kind start label features row fingerprint lines".split(),
    *"unwanted_id owner_id Repeated rest shard prediction a.b".split(),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate space-separated lower-case words, deterministically for a given seed."""
    randrange = random.Random(seed).randrange
    base = len(SYLLABLES)
    word_ids = (randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(SYLLABLES[n // base**i % base] for i in range(3)) for n in word_ids
    )


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs.

    The result has several partitions and includes the ``CONFLICTING_COLUMNS``.
    """
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(output_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that a filter preserved the other columns, and return its (doc_id, text) rows."""
    rows = output_df.collect()
    assert output_df.dtypes == input_df.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def make_data_dir(tmp_path, **tables: DataFrame) -> str:
    """Write the given tables as Parquet and return the data directory path."""
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def runs_python(frame: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
