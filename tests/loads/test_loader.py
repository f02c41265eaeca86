from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from millrace.errors import AmbiguousMergeError, SchemaMismatchError, ConfigurationError
from millrace.functions.crypto import decrypt, token
from millrace.loads.loader import LoadResult
from millrace.loads.log import LoadStep
from millrace.loads.spec import IncrementalSpec, LoadSpec
from millrace.operators.columns import MONTH_COLUMN, add_load_metadata
from millrace.operators.vault import attach_tokens
from millrace.tables.store import TableStore
from tests.support import KEYS, LOAD_TIME, to_multiset, list_table_names, utc

JAN = utc("2024-01-15")
FEB = utc("2024-02-15 12:00")
MARCH = utc("2024-03-15")
EXISTING_ROWS = [(1, "old", JAN), (1, "old", JAN), (2, "old", FEB)]
NEW_ROWS = [(1, None, MARCH), (3, "", None)]
MERGE_SPEC = LoadSpec("t", "merge", key=("id",), month_from="insert_dt")


@pytest.fixture
def target(store, source):
    store.stage(
        "t",
        add_load_metadata(source(EXISTING_ROWS).read(), FEB, "insert_dt"),
        MONTH_COLUMN,
    )


@pytest.mark.parametrize(
    "mode, rows, audit",
    [
        ("overwrite", NEW_ROWS, ("Overwrite", 2, 2, 0)),
        ("append", EXISTING_ROWS + NEW_ROWS, ("append", 2, 2, 0)),
        ("merge", [NEW_ROWS[0], EXISTING_ROWS[2], *NEW_ROWS], ("Merge", 2, 1, 2)),
    ],
)
def test_each_write_mode_is_idempotent_and_audited_once(
    target, store, new_loader, source, loaded, audited, mode, rows, audit
):
    for _ in range(2):
        assert new_loader().load(
            "a", source(NEW_ROWS), replace(MERGE_SPEC, mode=mode)
        ) == LoadResult(*audit[1:])
    assert to_multiset(loaded()) == to_multiset(rows)
    assert audited() == [(1, *audit)]
    assert list_table_names(store) == {"t"}


@pytest.mark.parametrize("mode, rows", [("overwrite", []), ("merge", EXISTING_ROWS)])
def test_empty_source_is_loaded_and_audited(
    target, new_loader, source, loaded, audited, mode, rows
):
    new_loader().load(
        "a",
        source([]),
        replace(MERGE_SPEC, mode=mode, batch_order=("id",), batch_from_rows=0),
    )
    assert to_multiset(loaded()) == to_multiset(rows)
    assert [row[2:] for row in audited()] == [(0, 0, 0)]


def test_health_is_a_ratio_only_for_merges():
    steps = [
        LoadStep(1, "merge", 4, 1, 5),
        LoadStep(1, "append", 4, 4),
        LoadStep(1, "overwrite", 0, 0),
    ]
    assert [step.health for step in steps] == [1.5, 0, 1]


def test_initial_merge_is_a_full_load_and_is_not_audited(
    store, new_loader, source, loaded, audited
):
    new_loader().load(
        "a",
        source(NEW_ROWS),
        MERGE_SPEC,
        IncrementalSpec("insert_dt", "insert_dt >= {}"),
    )
    assert to_multiset(loaded()) == to_multiset(NEW_ROWS)
    assert store.partition_column("t") == MONTH_COLUMN
    assert audited() == []


def test_incremental_load_starts_at_midnight_of_watermark_minus_lookback(
    target, new_loader, source, loaded
):
    rows = [
        (7, "just in", utc("2024-02-13")),
        (8, "just out", utc("2024-02-12 23:59:59")),
        (9, "undated", None),
    ]
    new_loader().load(
        "a",
        source(rows),
        MERGE_SPEC,
        IncrementalSpec("insert_dt", "insert_dt >= {}", lookback_days=2),
    )
    assert to_multiset(loaded()) == to_multiset([*EXISTING_ROWS, rows[0]])


@pytest.mark.parametrize(
    "size, steps",
    [(4, [("Overwrite", 4)]), (5, [("Overwrite", 2), ("append", 2), ("append", 1)])],
)
def test_batching_starts_at_row_threshold(
    target, store, new_loader, source, loaded, audited, size, steps
):
    rows = [(n, "new", JAN if n else None) for n in range(size)]
    spec = replace(
        MERGE_SPEC,
        mode="overwrite",
        batch_order=("insert_dt",),
        batch_from_rows=5,
        batch_count=3,
    )
    new_loader().load("a", source(rows), spec)
    assert to_multiset(loaded()) == to_multiset(rows)
    assert [row[1:3] for row in audited()] == steps
    assert set(store.read("t").columns) == {
        "id",
        "note",
        "insert_dt",
        MONTH_COLUMN,
        "delta_insert_timestamp",
    }


def test_tokenizes_column_before_encrypting(store, new_loader, source):
    spec = replace(
        MERGE_SPEC,
        latest_by=("insert_dt",),
        tokenize={"note": "text"},
        encrypt=("note",),
    )
    new_loader().load("a", source([(1, "outdated", JAN), (1, "private", FEB)]), spec)
    has_expected_token = F.col("note_tokenized") == token(
        F.lit("private"), "text", KEYS.token
    )
    result_df = store.read("t").select(
        decrypt(F.col("note"), KEYS.column),
        has_expected_token,
        "delta_insert_timestamp",
    )
    assert to_multiset(result_df) == to_multiset([("private", True, LOAD_TIME)])


def test_batched_load_looks_up_tokens_in_vault(store, new_loader, source, frame):
    vault_df = frame(
        [("T1", "text", "old")],
        "token_value string, data_class string, clear_value string",
    )
    spec = LoadSpec(
        "t",
        "append",
        tokenize={"note": "text"},
        batch_order=("id",),
        batch_from_rows=0,
        batch_count=2,
    )
    new_loader(tokenizer=partial(attach_tokens, vault=vault_df)).load(
        "a", source(EXISTING_ROWS + NEW_ROWS), spec
    )
    assert to_multiset(store.read("t").select("note_tokenized")) == to_multiset(
        [("T1",)] * 3 + [(None,)] * 2
    )


@pytest.mark.parametrize(
    "rows, changes, increment, refusal",
    [
        ([NEW_ROWS[0], NEW_ROWS[0]], {}, None, AmbiguousMergeError),
        (NEW_ROWS, {"tokenize": {"note": "text"}}, None, SchemaMismatchError),
        (
            NEW_ROWS,
            {"mode": "overwrite", "encrypt": ("notes",)},
            None,
            ConfigurationError,
        ),
        (NEW_ROWS, {"key": ("serial",)}, None, ConfigurationError),
        (
            NEW_ROWS,
            {},
            IncrementalSpec("insert_dt", "changed >= {}"),
            ConfigurationError,
        ),
        (
            NEW_ROWS,
            {},
            IncrementalSpec("insert_dt", "insert_dt >="),
            ConfigurationError,
        ),
        (
            NEW_ROWS,
            {},
            IncrementalSpec("insert_dt", "insert_dt >= {}", lookback_days=None),
            ConfigurationError,
        ),
    ],
)
def test_rejected_load_has_no_side_effects(
    target, lake, new_loader, source, loaded, rows, changes, increment, refusal
):
    with pytest.raises(refusal):
        new_loader().load("a", source(rows), replace(MERGE_SPEC, **changes), increment)
    assert to_multiset(loaded()) == to_multiset(EXISTING_ROWS)
    assert (list_table_names(lake.raw), list_table_names(lake.control)) == (
        {"t"},
        set(),
    )


@pytest.mark.parametrize(
    "changes", [{"mode": "upsert"}, {"key": ()}, {"target": None}, {"encrypt": ("id",)}]
)
def test_invalid_load_spec_raises_configuration_error(changes):
    with pytest.raises(ConfigurationError):
        replace(MERGE_SPEC, **changes)


def test_batched_initial_merge_is_not_audited(new_loader, source, loaded, audited):
    spec = replace(MERGE_SPEC, batch_order=("id",), batch_from_rows=0, batch_count=2)
    for _ in range(2):
        assert new_loader().load("a", source(EXISTING_ROWS), spec) == LoadResult(
            3, 3, 0
        )
    assert (to_multiset(loaded()), audited()) == (to_multiset(EXISTING_ROWS), [])


def test_merge_without_month_partitioning_rewrites_only_affected_buckets(
    store, new_loader, source, loaded
):
    rows = [(n, "old", None) for n in range(200)]
    spec = replace(MERGE_SPEC, month_from=None)
    new_loader().load("a", source(rows), spec)
    files_before = set(store.read("t").inputFiles())
    new_loader().load("b", source([(0, "new", None)]), spec)
    assert to_multiset(loaded()) == to_multiset([(0, "new", None), *rows[1:]])
    assert len(files_before & set(store.read("t").inputFiles())) == spec.key_buckets - 1


def test_audit_counts_reflect_row_dropped_during_append(
    store, new_loader, source, audited
):
    class RowDroppingStore(TableStore):
        def append(self, name, df, **options):
            return super().append(
                name, df.filter("id = 1") if name == "t" else df, **options
            )

    new_loader(targets=RowDroppingStore(store.spark, store.database)).load(
        "a", source(EXISTING_ROWS), replace(MERGE_SPEC, mode="append")
    )
    assert audited() == [(1, "append", 3, 2, 0)]


def test_audit_counts_reflect_row_dropped_during_merge(
    store, target, new_loader, source, audited
):
    class RowDroppingStore(TableStore):
        def replace_partitions(self, name, df, **options):
            return super().replace_partitions(name, df.filter("id != 3"), **options)

    new_loader(targets=RowDroppingStore(store.spark, store.database)).load(
        "a", source(NEW_ROWS), MERGE_SPEC
    )
    assert audited() == [(1, "Merge", 2, 0, 2)]
