from datetime import timedelta

import pytest

from millrace.monitoring import audit, commits
from tests.support import LOAD_TIME, to_multiset

AUDIT_SCHEMA = """table_name string, data_time timestamp, action_type string, source_records_count bigint,
    insert_record_count bigint, update_record_count bigint"""
COMMIT_SCHEMA = """table_name string, commit_version bigint, committed_at timestamp, operation_name string,
    operation_metrics map<string,string>"""


def before_load_time(**offset):
    return LOAD_TIME - timedelta(**offset)


def test_health_counts_duplicates_once_and_sums_only_complete_rows(frame):
    unbalanced_row = ("t", before_load_time(days=2), "Merge", 10, 4, 8)
    rows = [
        unbalanced_row,
        unbalanced_row,
        ("t", None, "Merge", 0, 0, 0),
        ("t", before_load_time(days=1), "Merge", 99, None, 1),
    ]
    assert to_multiset(
        audit.health(frame([*rows, ("u", None, "append", None, 1, 1)], AUDIT_SCHEMA))
    ) == to_multiset(
        [
            (
                "t",
                "Merge",
                3,
                1,
                before_load_time(days=2),
                before_load_time(days=1),
                10,
                4,
                8,
                1,
                1.2,
            ),
            ("u", "append", 1, 0, None, None, 0, 0, 0, 0, 1),
        ]
    )


def test_target_is_stale_only_after_seven_days(frame):
    load_times = {
        "edge": before_load_time(days=7),
        "old": before_load_time(days=7, seconds=1),
        "future": before_load_time(seconds=-1),
    }
    audit_df = frame(
        [(table, time, "append", 0, 0, 0) for table, time in load_times.items()],
        AUDIT_SCHEMA,
    )
    entities_df = frame(
        enumerate([*load_times, None]), "job_id int, target_table_name string"
    )
    assert to_multiset(
        audit.freshness(entities_df, audit_df, LOAD_TIME).select(
            "job_id", "last_nonempty_load", "freshness"
        )
    ) == to_multiset(
        [(0, None, "fresh"), (1, None, "stale"), (2, None, "never"), (3, None, "never")]
    )


def test_forecast_predicts_held_out_load(frame):
    history = [
        (
            "growing",
            before_load_time(days=days),
            "append",
            5_000 - 30 * days + (-1) ** days * 10,
            0,
            0,
        )
        for days in range(60)
    ]
    same_timestamp_rows = [
        ("one time", LOAD_TIME, "append", size, 0, 0) for size in range(1, 20)
    ]
    duplicate_rows = [("short", *row[1:]) for row in history[:9]] * 2
    (forecast,) = audit.forecast_volume(
        frame([*history[20:], *same_timestamp_rows, *duplicate_rows], AUDIT_SCHEMA),
        LOAD_TIME,
    ).collect()
    assert forecast == (
        "growing",
        40,
        pytest.approx(30, abs=0.1),
        pytest.approx(history[0][3], rel=0.01),
    )


def test_latest_write_uses_highest_version_even_without_metrics(frame):
    history = [
        ("t", 1, before_load_time(days=1), "WRITE", {"numOutputRows": "5"}),
        ("t", 2, before_load_time(days=2), "WRITE", None),
        ("t", 3, LOAD_TIME, "OPTIMIZE", {"numOutputRows": "9"}),
    ]
    assert to_multiset(
        commits.get_latest_writes(frame(history, COMMIT_SCHEMA))
    ) == to_multiset([("t", "WRITE", 2, before_load_time(days=2), None)])


def test_audit_rows_match_highest_commit_version_as_of_audit_time(frame, as_if_large):
    history = [
        ("t", 2, before_load_time(days=5), "WRITE", {"numOutputRows": "20"}),
        ("t", 1, before_load_time(days=4), "WRITE", {"numOutputRows": "10"}),
        ("t", 3, before_load_time(days=2), "WRITE", {"numOutputRows": "n/a"}),
        (
            "t",
            4,
            before_load_time(days=2),
            "MERGE",
            {"numOutputRows": "99", "numTargetRowsInserted": "7"},
        ),
    ]
    expected = [
        (before_load_time(days=6), "append", 20, None, None, "no_commit"),
        (before_load_time(days=5), "append", 20, 2, 20, "match"),
        (before_load_time(days=5), "append", 20, 2, 20, "match"),
        (before_load_time(days=3), "append", 10, 2, 20, "mismatch"),
        (LOAD_TIME, "append", 1, 3, None, "no_count"),
        (LOAD_TIME, "Merge", 7, 4, 7, "match"),
        (LOAD_TIME, "MERGE", 7, None, None, "no_commit"),
        (None, "append", 20, None, None, "no_commit"),
    ]
    audit_df = frame(
        [
            ("t", time, action, 0, inserted, 0)
            for time, action, inserted, *_ in expected
        ],
        AUDIT_SCHEMA,
    )
    assert to_multiset(
        commits.reconcile_audit_with_commits(
            audit_df, frame(history, COMMIT_SCHEMA)
        ).drop("table_name")
    ) == to_multiset(expected)
