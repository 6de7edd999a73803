"""Tests for URL allowlists and blocklists. All hosts and list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from riskmill.llm import url_lists

ENTRIES_SCHEMA = """list_name string, pattern string, action string, effective_at timestamp,
    expires_at timestamp"""
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day_to_timestamp(day):
    return None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day)


def make_input_frames(spark, captures, entries):
    return (
        spark.createDataFrame(
            [(page_id, url, day_to_timestamp(day)) for page_id, url, day in captures],
            CAPTURES_SCHEMA,
        ),
        spark.createDataFrame(
            [
                (*row[:3], day_to_timestamp(row[3]), day_to_timestamp(row[4]))
                for row in entries
            ],
            ENTRIES_SCHEMA,
        ),
    )


def test_classification_matches_reference_with_and_without_broadcast(
    spark, monkeypatch
):
    rng = random.Random(1)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (rng.choice("st"), rng.choice(hosts) + rng.choice(paths), action, start, end)
        for start in rng.choices(range(20), k=90)
        for action, end in [
            (rng.choice(url_lists.ACTIONS), rng.choice([None, start + 3]))
        ]
    ]
    cases = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(25)) for _ in range(300)
    ]

    def replay_entries(host, path, day):
        state = {}
        sorted_entries = sorted(
            entries, key=lambda e: (e[3], url_lists.ACTIONS.index(e[2]), e[4] is None)
        )
        for list_name, pattern, action, start, end in sorted_entries:
            if start <= day:
                state[list_name, pattern] = (
                    action if end is None or day < end else "remove"
                )
        active = [
            (domain.count("."), pattern.count("/"), action)
            for (_, pattern), action in state.items()
            for domain, slash, path_prefix in [pattern.partition("/")]
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{path_prefix}/")
        ]
        return bool(active) and max(active)[2] == "block", len(active)

    captures = [
        (i, f"https://{host}{path}?x=1", day)
        for i, (host, path, day) in enumerate(cases)
    ]
    for broadcast_rows in (1000, 0):
        monkeypatch.setattr("riskmill.operators.joins.BROADCAST_ROWS", broadcast_rows)
        results = sorted(
            url_lists.classify_captures(
                *make_input_frames(spark, captures, entries)
            ).collect()
        )
        assert [(row.is_blocked, row.active_entries) for row in results] == [
            replay_entries(*case) for case in cases
        ]


def test_handles_interval_boundaries_url_variants_and_malformed_rows(spark):
    entries = [
        *[("spam", "Bad.test", "block", 10, None)] * 2,
        ("spam", "bad.test", "remove", 20, None),
        (None, "https://old.test/x/", "block", None, None),
        ("tie", "tie.test", "allow", 0, None),
        ("tie", "tie.test", "block", 0, None),
        ("odd", None, "block", 0, None),
        ("odd", "", "block", 0, None),
        ("odd", "good.test", None, 0, None),
    ]
    cases = [
        ("http://bad.test", 9, False),
        ("HTTP://user@WWW.BAD.test.:8080/a#b", 10, True),
        ("bad.test/a", 19, True),
        ("http://bad.test", 20, False),
        ("http://bad.test", None, False),
        ("http://notbad.test/bad.test", 15, False),
        ("http://" + "a." * 20_000 + "old.test/x" + "/y" * 20_000, None, True),
        ("http://old.test/xy", 5, False),
        ("http://tie.test", 5, True),
        ("http://good.test", 5, False),
        (None, 15, False),
        ("", 15, False),
    ]
    rows = [(i, url, day) for i, (url, day, _) in enumerate(cases)]
    captures_df, entries_df = make_input_frames(
        spark, [*rows, rows[2], (None, "bad.test", 15)], entries
    )
    captures_df = captures_df.selectExpr(
        "*", "1 AS pattern", "2 AS action", "3 AS host"
    )
    results = url_lists.classify_captures(captures_df, entries_df).collect()
    expected = {i: case[2] for i, case in enumerate(cases)} | {None: True}
    assert {row.page_id: row.is_blocked for row in results} == expected
    assert len(results) == len(expected)
    allowed_df = url_lists.drop_blocked(captures_df, entries_df)
    assert allowed_df.columns == captures_df.columns
    assert {row.page_id for row in allowed_df.collect()} == {
        i for i in expected if not expected[i]
    }


def test_handles_pattern_updated_every_minute(spark):
    minute = 1 / 1440
    entries = [
        ("spam", "a.test", ["block", "remove"][i % 2], i * minute, None)
        for i in range(3000)
    ]
    captures = [(i, "a.test", (i + i % 3 / 3) * minute) for i in range(3000)]
    results = sorted(
        url_lists.classify_captures(
            *make_input_frames(spark, captures, entries)
        ).collect()
    )
    assert [row.active_entries for row in results] == [1, 0] * 1500


def test_empty_tables(spark):
    captures_df, entries_df = make_input_frames(
        spark, [(1, "a.test", 1)], [("spam", "a.test", "block", 0, None)]
    )
    assert url_lists.classify_captures(captures_df.limit(0), entries_df).collect() == []
    assert (
        not url_lists.classify_captures(
            captures_df, entries_df.limit(0).drop("expires_at")
        )
        .first()
        .is_blocked
    )
