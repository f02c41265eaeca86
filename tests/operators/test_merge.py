from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.errors import AmbiguousMergeError
from millrace.operators import merge
from tests.support import to_multiset, get_physical_plan

COLUMNS = "a int, b string, value int, month string"
KEY = ["a", "b"]
TARGET_ROWS = [
    (1, "x", 0, "01"),
    (1, "x", 0, "01"),
    (1, "x", 5, None),
    (2, "x", 0, "02"),
    (3, "x", 0, "03"),
    (4, "x", 0, "04"),
    (None, "x", 0, "04"),
]
SOURCE_ROWS = [
    (1, "x", None, "01"),
    (2, "x", 9, "04"),
    (2, "X", 9, "05"),
    (None, "x", 9, "04"),
    (None, "x", 9, "04"),
]

ROW_STRATEGY = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["x", ""]),
    st.integers(0, 9),
    st.sampled_from(["01", "02", None]),
)


def reference_merge(target, source):
    source_by_key = {row[:2]: row for row in source if None not in row[:2]}
    matched_keys = source_by_key.keys() & {row[:2] for row in target}
    return [source_by_key.get(row[:2], row) for row in target] + [
        row for row in source if row[:2] not in matched_keys
    ]


def prepare(store, frame, target, source, partition):
    store.stage("t", frame(target, COLUMNS), partition)
    source_df = frame(source, COLUMNS)
    store.stage("matches", merge.match_keys(source_df, store.read("t"), KEY, partition))
    matches_df = store.read("matches")
    return (
        source_df,
        matches_df,
        merge.compute_merge_effects(source_df, matches_df, partition, F.lit(1))[1],
    )


@pytest.mark.parametrize("partition", [None, "month"])
@given(
    target=st.lists(ROW_STRATEGY, min_size=4),
    source=st.lists(ROW_STRATEGY, min_size=2, unique_by=lambda row: row[:2]),
)
@example(target=TARGET_ROWS, source=SOURCE_ROWS)
@example(target=[], source=SOURCE_ROWS)
def test_merge_matches_reference_implementation(
    store, frame, as_if_large, partition, target, source
):
    source_df, matches_df, effect = prepare(store, frame, target, source, partition)
    rows_added = merge.apply_merge(store, "t", source_df, matches_df, KEY, effect)
    expected = reference_merge(target, source)
    assert to_multiset(store.read("t")) == to_multiset(expected)
    assert len(source) - effect.matched == len(expected) - len(target) == rows_added
    assert effect.updated == sum(
        row[0] is not None and row[:2] in {s[:2] for s in source} for row in target
    )


def test_merge_rewrites_only_affected_partitions(store, frame):
    source_df, matches_df, effect = prepare(
        store, frame, TARGET_ROWS, SOURCE_ROWS, "month"
    )
    files_before = set(store.read("t").inputFiles())
    merge.apply_merge(store, "t", source_df, matches_df, KEY, effect)
    assert set(effect.partitions) == {"01", "02", "04", "05", None}
    assert files_before & set(store.read("t").inputFiles()) == {
        path for path in files_before if "month=03" in path
    }


def test_duplicate_source_keys_are_rejected_for_updates_but_not_inserts(store, frame):
    with pytest.raises(AmbiguousMergeError):
        prepare(store, frame, TARGET_ROWS, [(3, "x", 1, "03"), (3, "x", 2, "03")], None)
    _, _, effect = prepare(
        store, frame, TARGET_ROWS, [(8, "x", 1, "03"), (8, "x", 2, "03")], None
    )
    assert (effect.matched, effect.updated) == (0, 0)


@pytest.mark.parametrize(
    "source_rows", [merge.MAX_BROADCAST_KEYS, merge.MAX_BROADCAST_KEYS + 1]
)
def test_matching_reads_only_keys_and_broadcasts_only_small_source(
    store, frame, source_rows
):
    store.stage("t", frame(TARGET_ROWS, COLUMNS), "month")
    source_df = frame(SOURCE_ROWS, COLUMNS)
    target_df = store.read("t")
    matches_df = merge.match_keys(
        source_df,
        merge.filter_merge_candidates(target_df, source_df, KEY, source_rows),
        KEY,
        "month",
    )
    plan = get_physical_plan(matches_df)
    assert "ReadSchema: struct<a:int,b:string>" in plan
    assert "GreaterThanOrEqual(a,1), LessThanOrEqual(a,2)" in plan
    assert ("Join" in plan) == (source_rows <= merge.MAX_BROADCAST_KEYS)
    assert to_multiset(matches_df.drop("_homes")) == to_multiset(
        [(1, "x", 1, 3), (2, "x", 1, 1)]
    )


def test_partition_changes_reconcile_with_merged_row_counts(frame):
    changes = merge.count_partition_changes(
        frame(SOURCE_ROWS, COLUMNS), frame(TARGET_ROWS, COLUMNS), KEY, "month"
    ).collect()
    counts_after = Counter(
        {
            row.month: row.rows_before + row.inserted + row.moved_in - row.moved_out
            for row in changes
        }
    )
    assert counts_after == Counter(
        row[3] for row in reference_merge(TARGET_ROWS, SOURCE_ROWS)
    )
    assert ("01", 2, 0, 2, 1, 0) in changes
    assert (None, 1, 0, 0, 0, 1) in changes


def test_upsert_never_overwrites_newer_version(store, frame):
    store.stage(
        "t",
        frame([(1, "x", 5, "new"), (2, "x", 1, "old"), (3, "x", 1, "kept")], COLUMNS),
    )
    changes_df = frame(
        [
            (1, "x", 4, "late"),
            (2, "x", 2, None),
            (2, "x", 2, None),
            (4, "x", 1, "added"),
        ],
        COLUMNS,
    )
    for _ in range(2):
        merge.upsert_latest(store, "t", changes_df, KEY, ["value"])
    assert to_multiset(store.read("t").select("a", "month")) == to_multiset(
        [(1, "new"), (2, None), (3, "kept"), (4, "added")]
    )


def test_deduplication_keeps_all_rows_with_null_keys(frame):
    rows = [
        (1, "x", 1, "old"),
        (1, "x", 2, "new"),
        (1, "x", 2, "new"),
        (1, None, 3, "a"),
        (1, None, 3, "a"),
    ]
    assert to_multiset(
        merge.deduplicate_merge_source(frame(rows, COLUMNS), KEY, ["value"])
    ) == to_multiset(rows[2:])


def test_key_conflicts_distinguish_duplicates_from_conflicting_changes(frame):
    rows = [
        (1, "s", 1),
        (1, "s", 1),
        (2, "s", 2),
        (2, "s", 3),
        (2, "S", 4),
        (2, None, 5),
        (2, None, 6),
    ]
    changes_df = frame(rows, "delivery int, serial string, change int")
    conflicts_df = merge.find_key_conflicts(
        changes_df, ["serial"], "delivery", "change"
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [(1, "s", 2, 1, 1, False), (2, "s", 2, 2, 3, True)]
    )
