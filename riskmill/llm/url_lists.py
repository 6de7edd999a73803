"""Point-in-time URL filtering against blocklists and allowlists that change over time.

A list is a changelog of timestamped entries. Each entry is valid until it expires or is superseded
by the next one for the same list and pattern, which defines a validity interval. A capture is
matched against the intervals that contain its fetch time, so only entries active then apply.

A pattern is a domain, optionally followed by a path. It matches the domain's subdomains and
everything below the path. Scheme, user, port, query, fragment and the case of the host are ignored.

The as-of join is an equi-join on the pattern and a time bucket (grid cell). Each interval is
assigned to one or two cells of the finest grid whose cells are at least as long as the interval,
and each capture probes one cell per grid in use. This bounds the number of candidate intervals per
capture, regardless of the length of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.operators.joins import join_lookup

# Supported entry actions, in ascending order of precedence.
ACTIONS = ["remove", "allow", "block"]

# Times are in microseconds. Cell width grows by a factor of 2 ** GRID_STEP at each grid level.
GRID_STEP = 5
_END_OF_TIME_MICROS = 1 << 58

_URL_REGEX = r"^\s*(?:(?:[A-Za-z][\w+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
_CAPTURE_KEY = ["page_id", "url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals from list_name, pattern, action, effective_at and expires_at.

    The expires_at column is optional. ``valid_from`` is inclusive, ``valid_to`` is exclusive, and a
    null bound is open-ended. Entries with the same list, pattern and timestamp are deduplicated by
    action precedence, then latest expiry. Entries without a host or a known action are dropped.
    """
    labels, segments = _split_url(F.col("pattern"))
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    parsed = entries.select(
        "list_name",
        _build_lookup_key(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(ACTIONS), F.col("action")).alias("strength"),
            expires_at.isNull().alias("is_permanent"),
            expires_at.cast("timestamp").alias("expires_at"),
            "action",
        ).alias("entry"),
    ).filter("labels > 0 AND entry.strength > 0")
    entry_keys = ["list_name", "pattern", "labels", "segments"]
    deduplicated = parsed.groupBy(*entry_keys, "valid_from").agg(
        F.max("entry").alias("entry")
    )
    valid_to = F.least("superseded_at", "entry.expires_at").alias("valid_to")
    intervals = _with_superseded_at(deduplicated, entry_keys).select(
        *entry_keys, "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_from < valid_to) IS NOT FALSE"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each distinct (page_id, url, fetched_at) as blocked or not.

    ``is_blocked`` is set by the most specific active entry, by host labels and then path segments.
    Ties go to "block", then to the list name that sorts last. The output includes that entry's
    list_name, pattern, action, valid_from and valid_to (null if nothing matches) and the number of
    ``active_entries``. A null or empty URL matches nothing. A capture with a null fetch time is
    matched against the open-ended intervals.
    """
    intervals = corpus.stored(_explode_grid_cells(build_validity_intervals(entries)))
    row_count, max_labels, max_segments, grids = intervals.agg(
        F.count("*"), F.max("labels"), F.max("segments"), F.collect_set("grid")
    ).first()
    captures = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp"))
    probes = (
        _with_lookup_keys(captures, max_labels or 0, max_segments or 0)
        .withColumn("instant", _to_micros("fetched_at", _END_OF_TIME_MICROS - 1))
        .withColumn("grid", F.explode(F.lit(grids).cast("array<int>")))
        .withColumn("cell", F.expr("instant >> grid"))
    )
    candidates = join_lookup(
        probes,
        intervals,
        ["pattern", "grid", "cell"],
        "page_id, url",
        lookup_rows=row_count,
    )
    active = candidates.filter("instant BETWEEN first_instant AND last_instant")
    entry_columns = ["action", "list_name", "pattern", "valid_from", "valid_to"]
    matches = active.select(
        *_CAPTURE_KEY, F.struct("labels", "segments", *entry_columns).alias("entry")
    )
    entries_by_capture = (
        matches.unionByName(captures, allowMissingColumns=True)
        .groupBy(*_CAPTURE_KEY)
        .agg(F.collect_set("entry").alias("entries"))
    )
    best_match = F.array_max("entries")
    return entries_by_capture.select(
        *_CAPTURE_KEY,
        best_match["action"].eqNullSafe("block").alias("is_blocked"),
        F.size("entries").alias("active_entries"),
        *(best_match[name].alias(name) for name in entry_columns),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving all input columns."""
    blocked = (
        classify_captures(captures, entries).filter("is_blocked").select(*_CAPTURE_KEY)
    )
    blocked = corpus.prepare_lookup_join(blocked, F.octet_length("url"))
    return captures.join(
        blocked, [captures[c].eqNullSafe(blocked[c]) for c in _CAPTURE_KEY], "left_anti"
    )


def _with_superseded_at(entries: DataFrame, entry_keys: list[str]) -> DataFrame:
    """Add ``superseded_at``, the timestamp of the next entry with the same keys.

    Windows run within each hour, then across one summary row per hour, so that no single task has
    to sort a key's full history.
    """
    hourly = entries.withColumn("hour", F.floor(F.unix_seconds("valid_from") / 3600))
    next_in_hour = F.lead("valid_from").over(
        Window.partitionBy(*entry_keys, "hour").orderBy("valid_from")
    )
    superseded_in_hour = hourly.withColumn("superseded_at", next_in_hour).filter(
        "superseded_at IS NOT NULL"
    )
    hour_bounds = hourly.groupBy(*entry_keys, "hour").agg(
        F.min("valid_from").alias("first"),
        F.max(F.struct("valid_from", "entry")).alias("last"),
    )
    next_after_hour = F.lead("first").over(
        Window.partitionBy(*entry_keys).orderBy("hour")
    )
    return superseded_in_hour.unionByName(
        hour_bounds.select(
            *entry_keys, "hour", "last.*", next_after_hour.alias("superseded_at")
        )
    )


def _to_micros(timestamp: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(timestamp), F.lit(default))


def _explode_grid_cells(intervals: DataFrame) -> DataFrame:
    """Assign each interval a ``grid`` and explode it into one row per overlapping ``cell``."""
    first = _to_micros("valid_from", -_END_OF_TIME_MICROS)
    last = _to_micros("valid_to", _END_OF_TIME_MICROS) - 1
    grid = (F.ceil(F.length(F.bin(last - first)) / GRID_STEP) * GRID_STEP).cast("int")
    with_grid = intervals.withColumns(
        {"first_instant": first, "last_instant": last, "grid": grid}
    )
    cells = F.expr("sequence(first_instant >> grid, last_instant >> grid)")
    return with_grid.withColumn("cell", F.explode(cells))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_REGEX, group)
        for group in (1, 2)
    )
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_lookup_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _with_lookup_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per candidate pattern, up to the given depths."""
    labels, segments = _split_url(F.col("url"))
    parsed = captures.select(F.struct(*_CAPTURE_KEY).alias("capture"), labels, segments)
    parsed = parsed.toDF("capture", "host", "path")
    suffix_lengths = F.sequence(
        F.lit(1), F.greatest(F.least(F.size("host"), F.lit(max_labels)), F.lit(1))
    )
    prefix_lengths = F.sequence(F.lit(0), F.least(F.size("path"), F.lit(max_segments)))

    def build_domain_keys(label_count: Column) -> Column:
        domain = F.slice("host", -label_count, label_count)
        return F.transform(
            prefix_lengths,
            lambda depth: _build_lookup_key(domain, F.slice("path", 1, depth)),
        )

    keys = F.explode_outer(
        F.flatten(F.transform(suffix_lengths, build_domain_keys))
    ).alias("pattern")
    return parsed.select("capture.*", keys)
