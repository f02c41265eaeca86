from millrace.operators import reconcile
from tests.support import to_multiset, get_physical_plan, utc

SCHEMA = "id int, note string, added timestamp, changed timestamp"
MAY = utc("2024-05-01 12:00")
JUNE = utc("2024-06-10 12:00")


def test_reports_first_applicable_discrepancy_per_key(frame):
    source_rows = [
        (1, None, MAY, None),
        (2, "", MAY, None),
        (3, "c", MAY, JUNE),
        (4, "d", MAY, None),
    ]
    target_rows = [
        *source_rows[:1],
        (2, None, MAY, None),
        (2, "", JUNE, None),
        *source_rows[2:3] * 3,
        (5, "gone", MAY, None),
    ]
    assert to_multiset(
        reconcile.find_discrepancies(
            frame(source_rows, SCHEMA), frame(target_rows, SCHEMA), ["id"]
        )
    ) == to_multiset(
        [
            (2, "changed", 2, ["added", "note"]),
            (3, "repeated", 3, []),
            (4, "missing", 0, []),
            (5, "deleted", 1, []),
        ]
    )


def test_compare_by_key_uses_one_shuffle_and_only_counts_null_keys(frame):
    source_df = frame([(None, "a", MAY, None), (1, None, MAY, None)], SCHEMA)
    target_df = frame(
        [(None, "b", MAY, None), (1, None, MAY, JUNE), *[(1, None, MAY, None)] * 999],
        SCHEMA,
    )
    comparison_df = reconcile.compare_by_key(source_df, target_df, ["id"])
    assert get_physical_plan(comparison_df).count(") Exchange") == 1
    assert to_multiset(comparison_df) == to_multiset(
        [(None, True, 1, []), (1, True, 1000, ["changed"])]
    )


def test_only_mismatched_rows_before_watermark_are_reported_as_missed(frame):
    target_rows = [
        (1, "old", MAY, None),
        (2, "old", MAY, None),
        (3, "same", MAY, None),
        (4, "x", JUNE, None),
    ]
    target_df = frame(target_rows, SCHEMA)
    source_rows = [
        (1, "new", MAY, None),
        (2, "new", MAY, utc("2024-06-08")),
        (3, "same", MAY, None),
        (5, "late", MAY, utc("2024-06-07 23:59:59")),
        (6, "undated", None, None),
    ]
    args = ["id"], ["added", "changed"], 2
    assert to_multiset(
        reconcile.find_rows_missed_by_watermark(
            frame(source_rows, SCHEMA), target_df, *args
        )
    ) == to_multiset(
        [
            (1, "silent_change", MAY, 40),
            (5, "late", utc("2024-06-07 23:59:59"), 3),
            (6, "late", None, None),
        ]
    )
    assert reconcile.find_rows_missed_by_watermark(
        frame(source_rows, SCHEMA), target_df.limit(0), *args
    ).isEmpty()


def test_drop_reloaded_rows_keeps_duplicates_from_first_load(frame):
    expected = [
        (1, None, "05", MAY),
        (1, None, "05", MAY),
        (1, "", "05", JUNE),
        (2, "b", None, JUNE),
    ]
    target_df = frame(
        [*expected, (1, None, "05", JUNE), (1, None, None, JUNE)],
        "id int, note string, year_month_code string, delta_insert_timestamp timestamp",
    )
    cleaned_df = reconcile.drop_reloaded_rows(target_df)
    assert (
        to_multiset(cleaned_df)
        == to_multiset(expected)
        == to_multiset(reconcile.drop_reloaded_rows(cleaned_df))
    )
