"""Text processing primitives implemented with built-in Spark functions."""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
_MARK, _MARK_STAND_IN = "\x01", "\x02"


class Pattern(NamedTuple):
    """A Java regular expression that never matches the empty string or a control character.

    ``needs`` is an optional, cheaper prefilter that must match every text that ``regex`` matches.
    """

    kind: str
    regex: str
    needs: str | None = None


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def any_word_regex(words: str) -> str:
    """Build a case-insensitive, whole-word regex matching any of the space-separated words."""
    return f"(?i)(?<![a-z])(?:{'|'.join(words.split())})(?![a-z])"


def explode_ngrams(df: DataFrame, cols: Sequence[Column | str], n: int) -> DataFrame:
    """Explode ``words`` into one n-gram per row: ``cols``, ``position``, ``w0``, ``w1``, ...

    Trailing n-grams are padded with nulls. An empty array produces one row with a null position.
    """
    names = [f"w{offset}" for offset in range(n)]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(names)
    )
    ngrams = df.select(
        *cols, F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run")
    )
    return ngrams.withColumns({name: F.col("run")[name] for name in names}).drop("run")


def find_regex_spans(texts: DataFrame, patterns: Iterable[Pattern]) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern in the ``text`` column.

    Each match keeps the other input columns and adds ``kind``, ``start`` and ``end`` in code
    points, ``value``, and the context ``before`` and ``after`` it. Duplicate rows count once.

    Spark does not expose match offsets, so they are derived by wrapping matches in a control
    character, splitting on it and taking a running sum of the segment lengths. Only matches are
    shuffled.
    """
    keys = [name for name in texts.columns if name != "text"]
    sanitised = texts.select(
        *keys,
        F.xxhash64("text").alias("version"),
        F.replace("text", F.lit(_MARK), F.lit(_MARK_STAND_IN)).alias("text"),
    )
    by_kind = F.array(*(_split_by_pattern(pattern) for pattern in patterns))
    split = sanitised.select(*keys, "version", F.inline_outer(by_kind)).filter(
        F.size("pieces") > 1
    )

    def get_match(index: Column) -> Column:
        *preceding, gap, value = (
            F.get("pieces", index + offset) for offset in range(-3, 1)
        )
        following = (F.get("pieces", index + offset) for offset in range(1, 4))
        return F.struct(
            index.alias("place"),
            (F.length(gap) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.right(F.concat_ws("", *preceding, gap), F.lit(CONTEXT_CHARS)).alias(
                "before"
            ),
            F.left(F.concat_ws("", *following), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    indices = F.sequence(F.lit(1), F.size("pieces") - 2, F.lit(2))
    hits = split.select(
        *keys, "version", "kind", F.inline_outer(F.transform(indices, get_match))
    )
    end = F.sum("advance").over(
        Window.partitionBy(*keys, "version", "kind").orderBy("place")
    )
    spans = hits.distinct().withColumn("end", end)
    start = (F.col("end") - F.length("value")).alias("start")
    return spans.select(*keys, "kind", start, "end", "value", "before", "after")


def _split_by_pattern(pattern: Pattern) -> Column:
    segments = F.split(
        F.regexp_replace("text", pattern.regex, f"{_MARK}$0{_MARK}"), _MARK
    )
    if pattern.needs:
        segments = F.when(F.col("text").rlike(pattern.needs), segments)
    return F.struct(F.lit(pattern.kind).alias("kind"), segments.alias("pieces"))
