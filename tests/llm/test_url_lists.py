"""Test point-in-time URL list matching against hand-written cases and a change log replay for each capture."""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa

from hazeline.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

TEXT = pa.string()


def timestamp_after_days(days: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=days)


def day(days: int) -> date:
    return timestamp_after_days(days).date()


def captures_df(spark, rows):
    return create_dataframe(
        spark, rows, page_id=pa.int64(), url=TEXT, fetched_at=pa.timestamp("us", "UTC")
    )


def changes(spark, rows):
    return create_dataframe(
        spark,
        rows,
        list_name=TEXT,
        action=TEXT,
        entry=TEXT,
        day=pa.date32(),
        listed=pa.bool_(),
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (6, False),
        (6, True),
    ]
    rows = [
        *(
            ("spam", "block", "*.Example.org/", day(days), listed)
            for days, listed in history * 2
        ),
        ("spam", "block", "old.example", None, True),
        *(
            ("spam", "block", None, day(0), True),
            ("spam", None, "a.b", day(0), True),
            ("spam", "block", "a.b", day(0), None),
        ),
    ]
    assert_same_rows(
        build_validity_intervals(with_conflicting_columns(changes(spark, rows))).select(
            "entry", "valid_from", "valid_to"
        ),
        [
            ("example.org", day(1), day(3)),
            ("example.org", day(6), None),
            ("old.example", date.min, None),
        ],
    )


def test_handles_url_variants_interval_boundaries_and_edge_case_rows(either_session):
    history = [
        ("spam", "block", "bad.example", day(1), True),
        ("spam", "block", "bad.example", day(3), False),
        (None, "block", "ok.example/a b/c", day(0), True),
    ]
    cases = [
        ("HTTPS://user:x@WWW.Bad.Example.:8080/p?q#f", 1, "blocked"),
        (" bad.example ", 2.999, "blocked"),
        ("http://bad.example", 0.999, "unlisted"),
        ("http://bad.example", 3, "unlisted"),
        ("http://bad.example", None, "unlisted"),
        ("http://notbad.example/bad.example?to=x@bad.example", 2, "unlisted"),
        ("http://bad.example@ok.example/", 2, "unlisted"),
        ("http://ok.example//x/../A%20b/./c/" + "d/" * 50_000, None, "blocked"),
        ("http://ok.example/a b/cd%zz", 2, "unlisted"),
        ("http://[2001:db8::1]/", 2, "unlisted"),
        *((url, 2, "invalid") for url in (None, "", "http://", "no such url")),
    ]
    rows = [
        (page_id, url, None if days is None else timestamp_after_days(days))
        for page_id, (url, days, _) in enumerate(cases)
    ]
    input_df = with_conflicting_columns(
        captures_df(either_session, [*rows, rows[0], (None, *rows[0][1:])])
    )
    expected = [
        (page_id, verdict, verdict == "unlisted")
        for page_id, (*_, verdict) in enumerate(cases)
    ]
    result_df = apply_url_lists(input_df, changes(either_session, history))
    assert_same_rows(
        result_df.select("page_id", "verdict", "kept"),
        [*expected, (None, "blocked", False)],
    )


def test_verdicts_match_change_log_replay(either_session):
    rng = random.Random(27)

    def generate_host_path() -> str:
        host = ".".join([*rng.choices("ab", k=rng.randint(1, 3)), "org"])
        return "/".join([host, *rng.choices("xy", k=rng.randint(0, 2))])

    list_actions = [("one", "block"), ("two", "block"), ("three", "allow")]
    history = [
        (
            *rng.choice(list_actions),
            generate_host_path(),
            day(rng.randrange(10)),
            rng.random() < 0.4,
        )
        for _ in range(150)
    ]
    captures = [
        (
            page_id,
            f"http://{generate_host_path()}",
            timestamp_after_days(rng.uniform(-1, 11)),
        )
        for page_id in range(400)
    ]
    expected = []
    for page_id, url, fetched_at in captures:
        host, *path = url.removeprefix("http://").split("/")
        state = {
            row[:3]: row[4]
            for row in sorted(history, key=lambda row: row[3:])
            if row[3] <= fetched_at.date()
        }
        matches = []
        for (name, action, entry), listed in state.items():
            domain, *prefix = entry.split("/")
            if (
                listed
                and f".{host}".endswith(f".{domain}")
                and path[: len(prefix)] == prefix
            ):
                matches.append((-len(domain), -len(prefix), f"{action}ed", name, entry))
        expected.append(
            (page_id, *min(matches, default=(0, 0, "unlisted", None, None))[2:])
        )
    result_df = apply_url_lists(
        captures_df(either_session, captures), changes(either_session, history)
    )
    assert_same_rows(
        result_df.select("page_id", "verdict", "list_name", "entry"), expected
    )


def test_plan_uses_equi_join_without_python_udfs(spark, capsys):
    changes_df = changes(spark, [("spam", "block", "bad.example", day(1), True)])
    apply_url_lists(
        captures_df(spark, [(1, "http://bad.example", timestamp_after_days(2))]),
        changes_df,
    ).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_empty_tables(spark):
    single_capture_df = captures_df(
        spark, [(1, "http://example.org", timestamp_after_days(0))]
    )
    assert_same_rows(
        apply_url_lists(single_capture_df, changes(spark, [])).select("verdict"),
        [("unlisted",)],
    )
    assert apply_url_lists(
        captures_df(spark, []), changes(spark, [("a", "block", "b.org", day(0), True)])
    ).isEmpty()
