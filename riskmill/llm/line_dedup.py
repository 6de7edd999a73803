"""Line deduplication using an exact set-similarity join and only built-in Spark functions.

Each line is treated as a set of lower-cased, space-separated tokens. A line is removed if its
Jaccard similarity with any earlier line (ordered by doc_id, then line number) meets the threshold.

The join follows Xiao et al. (2008). Tokens are sorted by ascending frequency so that similar lines
share a token in their short prefixes, and length and positional filters prune most false positives.
A bitmap filter (Sandes et al., 2020) prunes nearly all the rest. The filters produce no false
negatives, and full token sets are fetched and compared only for lines that pass all of them.
"""

import math
import zlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from riskmill.llm import corpus
from riskmill.operators.joins import salted_join

NUM_HASH_BUCKETS = 1 << 20
HOT_TOKEN_THRESHOLD = 100_000
LONG_LINE_TOKENS = 80
BANDED_FROM = 100
FIRST_TOKEN_BELOW = 1_000

_LINE_KEY = ["doc_id", "line_no"]
# A token's join key combines its frequency class (so rare tokens sort first) with part of its hash.
_HASH_BITS = 25
_MAX_FREQUENCY_CLASS = 63
_LANE_BITS = 4
_SKETCH_COLUMNS = ["size", "all_bits", "half_bits"]
_ENTRY_COLUMNS = [*_LINE_KEY, *_SKETCH_COLUMNS, "position"]


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from the documents and update ``n_chars`` if present.

    A document is dropped if all its non-blank lines are removed; otherwise blank lines are kept.
    Documents without duplicates, including those with null or empty text, are returned unchanged.
    """
    marked, removed_col = _with_repeated_lines(docs, threshold)
    remaining_col = corpus.unique_column_name(marked, "rest")
    deduped = marked.withColumn(remaining_col, _remove_lines(F.col(removed_col)))
    new_values = {"text": F.col(remaining_col), "n_chars": F.length(remaining_col)}
    updates = {
        name: F.coalesce(new_values[name].cast(dtype), name)
        for name, dtype in docs.dtypes
        if name in new_values
    }
    has_content = F.regexp_count("text", F.lit(r"[^ \t\r\n][^\n]*")) > F.size(
        removed_col
    )
    return (
        deduped.filter(F.col(removed_col).isNull() | has_content)
        .withColumns(updates)
        .drop(removed_col, remaining_col)
    )


def build_line_report(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return doc_id, n_lines, removed_lines (zero-based) and the remaining text for each row."""
    marked, removed_col = _with_repeated_lines(corpus.texts(docs), threshold)
    return marked.select(
        "doc_id",
        F.size(F.split("text", "\n")).alias("n_lines"),
        F.coalesce(removed_col, F.array()).alias("removed_lines"),
        F.coalesce(_remove_lines(F.col(removed_col)), "text").alias("text"),
    )


def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Return the doc_id and line_no of lines that match an earlier line. Output rows may repeat.

    Blank lines never match. Rows sharing a doc_id are treated as one document, so their lines with
    the same line number do not match each other. ``hot_token_threshold`` is the occurrence count at
    which a token is treated as a hot key. It affects the query plan but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    jaccard = Fraction(threshold).limit_denominator(10_000) or Fraction(1, 1 << 31)
    texts = corpus.texts(docs)
    lines = corpus.stored(
        _compute_signatures(texts, _compute_frequency_classes(texts), jaccard)
    )
    # Spark would otherwise infer this filter on only one join branch and shuffle the lines twice.
    signatures = lines.filter("size IS NOT NULL")
    first_occurrences = _get_earliest_lines(
        signatures, "digest", *_SKETCH_COLUMNS
    ).select(*_LINE_KEY)
    exact_duplicates = lines.select(*_LINE_KEY).join(
        first_occurrences.hint("shuffle_hash"), _LINE_KEY, "left_anti"
    )

    # These columns are never null. Marking them non-nullable avoids per-pair null checks in the join.
    non_null_cols = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in [*_LINE_KEY, *_SKETCH_COLUMNS]
    )
    entries = (
        _get_earliest_lines(signatures, "digest", *_SKETCH_COLUMNS, "prefix")
        .select(
            *non_null_cols, "prefix", F.posexplode("prefix").alias("position", "token")
        )
        .selectExpr(
            *_ENTRY_COLUMNS,
            "token",
            "coalesce(get(prefix, position - 1), -1) AS previous",
        )
    )
    candidates = corpus.stored(
        _find_candidate_entries(entries, jaccard, hot_token_threshold)
    )
    return exact_duplicates.unionByName(
        _verify_candidates(
            candidates, _get_candidate_tokens(candidates, texts), jaccard
        )
    )


def _get_earliest_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Return each group's keys with the doc_id and line_no of its earliest line.

    The two are encoded as one decimal to avoid the sort that taking a struct's minimum requires.
    """
    sort_key = F.expr("doc_id + line_no * 1E-10BD")
    earliest = lines.groupBy(*keys).agg(F.min(sort_key).alias("place"))
    return earliest.withColumn("doc_id", F.floor("place").cast("long")).selectExpr(
        *keys, "doc_id", "int((place - doc_id) * 1E10BD) AS line_no"
    )


def _normalise_text(text: Column) -> Column:
    lower = F.lower(text)
    tab = F.lit("\t")
    carriage_return = F.lit("\r")
    space = F.lit(" ")
    normalised = F.replace(F.replace(lower, tab, space), carriage_return, space)
    return F.when(
        text.contains(tab) | text.contains(carriage_return), normalised
    ).otherwise(lower)


def _distinct_tokens(line: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(line, " ")), "")


def _frequency_class(count: Column) -> Column:
    return F.least(F.floor(2 * F.log2(count)), F.lit(_MAX_FREQUENCY_CLASS)).cast("int")


def _compute_frequency_classes(texts: DataFrame) -> Column:
    """Build a lookup table of log-scale corpus token frequencies, with one byte per hash bucket.

    The number of buckets is fixed, so the table size is independent of the corpus and each line's
    tokens can be sorted without a shuffle. Collisions can only overestimate a token's frequency.
    Adjacent buckets share a row to reduce the number of rows each task holds and shuffles.

    The table is returned as a scalar subquery. A literal would add megabytes to every query plan
    description, and the session retains those after the job finishes.
    """
    # CRC32 converts a byte to a number without decoding it as text, so encode each class as a byte
    # whose checksum has that class in its high bits. The low bits only scramble the token's hash.
    byte_by_class = {
        zlib.crc32(bytes([byte])) >> _HASH_BITS: byte for byte in range(256)
    }
    codes = F.lit(
        bytes(byte_by_class[class_id] for class_id in range(_MAX_FREQUENCY_CLASS + 1))
    )
    num_lanes = 1 << _LANE_BITS
    flattened_text = F.replace(_normalise_text(F.col("text")), F.lit("\n"), F.lit(" "))
    tokens = texts.select(F.explode_outer(F.split(flattened_text, " ")).alias("token"))
    buckets = tokens.selectExpr(
        f"int(xxhash64(token) & {NUM_HASH_BUCKETS - 1}) AS counter"
    )
    flags = buckets.selectExpr(
        f"counter >> {_LANE_BITS} AS block", f"1 << (counter & {num_lanes - 1}) AS flag"
    )
    counts = (F.expr(f"sum(double(flag >> {lane} & 1))") for lane in range(num_lanes))
    classes = (_frequency_class(F.greatest(count, F.lit(1))) for count in counts)
    encoded_classes = F.concat(
        *(F.substring(codes, class_id + 1, 1) for class_id in classes)
    )
    blocks = flags.groupBy("block").agg(encoded_classes.alias("cells"))
    return F.coalesce(_build_byte_table(blocks, num_lanes).scalar(), F.lit(b""))


def _build_byte_table(blocks: DataFrame, block_size: int) -> DataFrame:
    """Write each ``block``'s ``cells`` at its offset in ``NUM_HASH_BUCKETS`` zero-filled bytes."""
    sorted_blocks = blocks.selectExpr(
        "sort_array(collect_list(struct(block, cells))) AS found"
    )
    step_expr = "own.block - coalesce(get(found, no - 1).block, -1)"
    padded_expr = f"transform(found, (own, no) -> hex(lpad(own.cells, ({step_expr}) * {block_size})))"
    return sorted_blocks.selectExpr(
        f"rpad(unhex(array_join({padded_expr}, '')), {NUM_HASH_BUCKETS}) AS cells"
    )


def _compute_signatures(
    texts: DataFrame, frequency_classes: Column, jaccard: Fraction
) -> DataFrame:
    """Compute the text digest, token count, bitmaps and token prefix of each non-blank line.

    Each token toggles one bit of ``all_bits``. One bitmap is not selective enough for long lines,
    so half of their tokens also toggle ``half_bits``. Tokens are deduplicated by 64-bit hash and
    still count separately when the shorter hashes used as join keys collide.
    """

    def encode_token(token_hash: Column) -> Column:
        # A negative position indexes from the end of the table, which selects the hash's bucket.
        code = F.substring(
            "classes", token_hash.bitwiseOR(-NUM_HASH_BUCKETS).cast("int"), 1
        )
        return F.crc32(code).bitwiseXOR(
            F.shiftrightunsigned(token_hash, 64 - _HASH_BITS)
        )

    lines = texts.select(
        "doc_id",
        F.posexplode_outer(F.split(_normalise_text(F.col("text")), "\n")).alias(
            "line_no", "line"
        ),
    ).filter(F.trim("line") != "")
    hashes = F.array_distinct(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    word_hashes = F.array_remove(hashes, F.xxhash64(F.lit("")))
    tokenized = lines.withColumns({"digest": F.xxhash64("line"), "words": word_hashes})
    tokens = F.sort_array(
        F.transform("words", encode_token).cast(ArrayType(IntegerType(), False))
    )
    # Lambdas cannot contain subqueries, so pass the table as a column. Because it is added in a later
    # projection than ``words`` and used once, Spark inlines it instead of copying it into every row.
    with_classes = tokenized.withColumns(
        {"size": F.size("words").cast("long"), "classes": frequency_classes}
    )
    with_tokens = with_classes.select(
        *_LINE_KEY, "digest", "size", tokens.alias("tokens")
    )
    all_bits, half_bits = (
        f"aggregate({tokens_expr}, 0L, (bits, token) -> bits ^ shiftleft(1L, token))"
        for tokens_expr in (
            "tokens",
            "filter(tokens, token -> shiftleft(token, 25) < 0)",
        )
    )
    max_distance = 1 - jaccard
    return with_tokens.selectExpr(
        *_LINE_KEY,
        "digest",
        "size",
        f"{all_bits} AS all_bits",
        f"if(size > {LONG_LINE_TOKENS}, {half_bits}, 0L) AS half_bits",
        f"slice(tokens, 1, int(size * {max_distance.numerator} DIV {max_distance.denominator}) + 1) AS prefix",
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, jaccard: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (jaccard.denominator + jaccard.numerator)
        >= total_size * jaccard.numerator
    )


def _passes_filters(jaccard: Fraction) -> Column:
    """Check whether entries ``own`` and ``other`` pass the length, positional and bitmap filters.

    A pair of lines only needs to pass for its first shared token.
    """
    size = F.col("own.size")
    other_size = F.col("other.size")
    length_bound = F.least(size, other_size)
    position_bound = F.least(
        size - F.col("own.position"), other_size - F.col("other.position")
    )
    all_xor = F.expr("own.all_bits ^ other.all_bits")
    half_xor = F.expr("own.half_bits ^ other.half_bits")
    are_long = F.least(size, other_size) > LONG_LINE_TOKENS
    split_distance = F.bit_count(half_xor) + F.bit_count(all_xor.bitwiseXOR(half_xor))
    hamming_distance = F.when(are_long, split_distance).otherwise(F.bit_count(all_xor))
    bitmap_bound = F.shiftright(size + other_size - hamming_distance, 1)
    length_filter, position_filter, bitmap_filter = (
        _meets_jaccard_threshold(max_overlap, size + other_size, jaccard)
        for max_overlap in (length_bound, position_bound, bitmap_bound)
    )
    # This check is implied by the other filters but is much cheaper and rejects nearly every pair.
    prefilter = F.bit_count(all_xor) <= size * float(1 / jaccard - 1) + 0.5
    return prefilter & position_filter & length_filter & bitmap_filter


def _band_by_line_length(entries: DataFrame, jaccard: Fraction) -> DataFrame:
    """Split the join keys of frequent tokens into line-length bands to reduce candidate pairs.

    For both lines in a pair, the required overlap is at least the threshold times the line's size
    and at most the number of tokens from the entry onward. Each entry is emitted for the one or two
    bands covering that range, so any two entries that pass the filters share a band.
    """
    band_width = math.log(max(1 / jaccard, 1.1))
    min_overlap = F.expr(
        f"size - size * {(1 - jaccard).numerator} DIV {(1 - jaccard).denominator}"
    )
    max_overlap = F.col("size") - F.col("position")
    bands = F.sequence(
        *(
            (F.log(overlap) / band_width).cast("int")
            for overlap in (min_overlap, max_overlap)
        )
    )
    band = F.explode(
        F.when(_has_min_frequency(BANDED_FROM), bands).otherwise(F.array(F.lit(0)))
    )
    return (
        entries.withColumn("band", band)
        .withColumn("token", F.expr("token ^ band"))
        .drop("band")
    )


def _has_min_frequency(min_count: int) -> Column:
    """Check whether the frequency class of ``token`` is at least that of ``min_count``."""
    return F.shiftright("token", _HASH_BITS) >= _frequency_class(F.lit(min_count))


def _find_candidate_entries(
    entries: DataFrame, jaccard: Fraction, hot_token_threshold: int
) -> DataFrame:
    """Return prefix entries that pass the filters with another line, without materialising pairs.

    Only a pair's first shared token is needed, so entries with the same preceding token do not
    match. Frequent tokens are exempt so that the semi join can short-circuit in large groups.
    Hot tokens would skew the join onto one task, so their entries all become candidates instead.
    """
    is_hot_token = _has_min_frequency(hot_token_threshold)
    previous = F.when(_has_min_frequency(FIRST_TOKEN_BELOW), -1).otherwise(
        F.col("previous")
    )
    banded = _band_by_line_length(
        entries.filter(~is_hot_token).withColumn("previous", previous), jaccard
    )
    join_condition = F.expr(
        "own.token = other.token AND (own.doc_id != other.doc_id OR own.line_no != other.line_no)"
        " AND (own.previous != other.previous OR own.previous = -1)"
    )
    left = banded.alias("own")
    right = banded.alias("other")
    matched = left.join(right, _passes_filters(jaccard) & join_condition, "left_semi")
    return matched.unionByName(entries.filter(is_hot_token)).drop("previous")


def _get_candidate_tokens(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate line's distinct tokens, joined by spaces, and their count."""
    candidate_docs = texts.join(
        _collect_line_numbers(candidates, "doc_id", "wanted"), "doc_id"
    )
    lines = candidate_docs.select(
        "doc_id", "wanted", F.split("text", "\n").alias("lines")
    )
    candidate_lines = lines.selectExpr(
        "doc_id",
        "inline(transform(wanted, no -> struct(no AS line_no, get(lines, no) AS line)))",
    )
    tokenized = candidate_lines.withColumn(
        "words", _distinct_tokens(_normalise_text(F.col("line")))
    )
    token_sets = tokenized.selectExpr(
        *_LINE_KEY, "array_join(words, ' ') AS line", "size(words) AS size"
    )
    return corpus.stored(token_sets.distinct())


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, jaccard: Fraction
) -> DataFrame:
    """Return the candidate lines that meet the Jaccard threshold with an earlier line.

    One match is sufficient, so each line is first compared with the earliest line sharing its token
    and the earliest sharing its token, position and size. This resolves large clusters of near
    duplicates in linear time. Only unmatched lines are then compared with all their candidates.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_later = F.expr(
            "array(own.doc_id, own.line_no) > array(other.doc_id, other.line_no)"
        )
        candidate_pairs = pairs.filter(_passes_filters(jaccard) & is_later).selectExpr(
            "own.doc_id",
            "own.line_no",
            "other.doc_id AS other_id",
            "other.line_no AS other_no",
        )
        other_lines = lines.toDF("other_id", "other_no", "other_line", "other_size")
        candidate_pairs = corpus.stored(candidate_pairs.distinct())
        joined = salted_join(
            candidate_pairs, other_lines, ["other_id", "other_no"], "doc_id, line_no"
        )
        joined = joined.join(lines, _LINE_KEY)
        words = F.split("line", " ")
        other_words = F.split("other_line", " ")
        overlap = F.size(F.array_intersect(words, other_words)).cast("long")
        total_size = F.col("size").cast("long") + F.col("other_size")
        return joined.filter(
            _meets_jaccard_threshold(overlap, total_size, jaccard)
        ).select(*_LINE_KEY)

    entry = F.struct(*_ENTRY_COLUMNS)
    group_keys = F.array(F.xxhash64("token"), F.xxhash64("token", "position", "size"))
    keyed_entries = candidates.select(
        entry.alias("own"), F.explode(group_keys).alias("group")
    )
    earliest_entries = keyed_entries.groupBy("group").agg(F.min("own").alias("other"))
    matched = corpus.stored(
        verify_pairs(salted_join(keyed_entries, earliest_entries, ["group"], "own"))
    )
    unmatched = candidates.join(matched, _LINE_KEY, "left_anti").select(
        "token", entry.alias("own")
    )
    remaining_pairs = salted_join(
        candidates.select("token", entry.alias("other")), unmatched, ["token"], "other"
    )
    return matched.unionByName(verify_pairs(remaining_pairs))


def _collect_line_numbers(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Aggregate line numbers into a sorted array per document, ready to join to the texts."""
    line_numbers = (
        lines.groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")))
        .toDF(key, name)
    )
    return corpus.prepare_lookup_join(line_numbers, 4 * F.size(name))


def _with_repeated_lines(docs: DataFrame, threshold: float) -> tuple[DataFrame, str]:
    """Return the documents with a column of duplicate line numbers (null if none), and its name."""
    join_key = corpus.unique_column_name(docs, "owner_id")
    repeated_col = corpus.unique_column_name(docs, "repeated")
    line_numbers = _collect_line_numbers(
        find_repeated_lines(docs, threshold), join_key, repeated_col
    )
    return (
        docs.join(line_numbers, F.col("doc_id") == F.col(join_key), "left").drop(
            join_key
        ),
        repeated_col,
    )


def _remove_lines(numbers: Column) -> Column:
    """Return the text without the lines listed in ``numbers``, or null if ``numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_no: lines[line_no]), "\n"
        )

    # Binding the lines to a lambda variable splits the text once rather than once per line.
    return F.when(
        numbers.isNotNull(),
        F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0],
    )
