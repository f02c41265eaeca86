"""A load restarted after a crash at any write produces the same result as an uninterrupted load."""

import shutil
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.jobs.drills import SimulatedCrash, StoppingStore
from millrace.loads.log import AUDIT_TABLE, JOURNAL_TABLE
from millrace.loads.spec import IncrementalSpec, LoadSpec
from millrace.operators.columns import MONTH_COLUMN, add_load_metadata
from millrace.sources.tables import FrameSource
from millrace.tables.scratch import new_scratch_path
from millrace.tables.store import TableStore
from tests.support import to_multiset, list_table_names, utc

JAN = utc("2024-01-15")
FEB = utc("2024-02-15")
MARCH = utc("2024-03-15")
EXISTING_ROWS = [(1, "old", JAN), (1, "old", JAN), (2, "old", FEB), (None, "old", FEB)]
NEW_ROWS = [
    (2, "new", FEB),
    (None, "new", FEB),
    (None, "new", FEB),
    (1, "moved", MARCH),
    (3, "new", MARCH),
]
MERGED_ROWS = [*NEW_ROWS, NEW_ROWS[3], EXISTING_ROWS[3]]
MERGE_SPEC = LoadSpec("t", "merge", key=("id",), month_from="insert_dt")
APPEND_SPEC = LoadSpec("t", "append", month_from="insert_dt")
INCREMENTAL_SPEC = IncrementalSpec("insert_dt", "insert_dt >= {}")


@dataclass
class PartialMergeStore(TableStore):
    """Simulates a crash after a merge has replaced only one of its month partitions."""

    month: str

    def replace_partitions(self, name, rows, outdated=(), **options):
        super().replace_partitions(
            name, rows.filter(F.col(MONTH_COLUMN) == self.month), **options
        )
        raise SimulatedCrash


@dataclass
class UncommittedAppendStore(TableStore):
    """Simulates a killed application by writing an append's files to ``folder`` without updating the catalog."""

    table: str
    folder: Path

    def append(self, name, rows, **options):
        if name != self.table:
            return super().append(name, rows, **options)
        scratch_path = Path(new_scratch_path(self.spark, "killed"))
        rows.write.partitionBy(self.partition_column(name)).parquet(str(scratch_path))
        shutil.copytree(scratch_path, self.folder, dirs_exist_ok=True)
        raise SimulatedCrash


@pytest.fixture(
    params=["_temporary/0/task_202406302045_0001_m_000000", ""],
    ids=["before commit", "after commit"],
)
def killed(request, lake):
    def make_store(layer, table):
        folder = Path(lake.folder.removeprefix("file:"), layer, table, request.param)
        return UncommittedAppendStore(
            lake.spark, getattr(lake, layer).database, table, folder
        )

    return make_store


@pytest.fixture
def target(store, source):
    store.stage(
        "t",
        add_load_metadata(source(EXISTING_ROWS).read(), FEB, "insert_dt"),
        MONTH_COLUMN,
    )


@pytest.mark.parametrize("partition", [None, MONTH_COLUMN])
@pytest.mark.parametrize("table", [JOURNAL_TABLE, AUDIT_TABLE])
def test_merge_recovers_from_crash_before_log_write(
    lake, new_loader, source, loaded, audited, table, partition
):
    lake.raw.stage(
        "t",
        add_load_metadata(source(EXISTING_ROWS).read(), FEB, "insert_dt"),
        partition,
    )
    with pytest.raises(SimulatedCrash):
        new_loader(control=StoppingStore.over(lake.control, table, 0)).load(
            "a", source(NEW_ROWS), MERGE_SPEC, INCREMENTAL_SPEC
        )
    new_loader().load("a", source(NEW_ROWS), MERGE_SPEC, INCREMENTAL_SPEC)
    assert to_multiset(loaded()) == to_multiset(MERGED_ROWS)
    assert audited() == [(1, "Merge", 5, 3, 3)]
    assert list_table_names(lake.raw) == {"t"}


@pytest.mark.parametrize("month", ["202402", "202403"])
def test_merge_recovers_from_crash_between_partitions(
    target, store, new_loader, source, loaded, audited, month
):
    with pytest.raises(SimulatedCrash):
        new_loader(targets=PartialMergeStore(store.spark, store.database, month)).load(
            "a", source(NEW_ROWS), MERGE_SPEC
        )
    new_loader().load("a", source([(9, "the source has moved on", MARCH)]), MERGE_SPEC)
    assert to_multiset(loaded()) == to_multiset(MERGED_ROWS)
    assert audited() == [(1, "Merge", 5, 3, 3)]


@pytest.mark.parametrize(
    "mode, order, writes, rows",
    [
        ("overwrite", ("insert_dt",), 3, NEW_ROWS),
        ("append", ("insert_dt",), 3, EXISTING_ROWS + NEW_ROWS),
        ("merge", ("id",), 3, MERGED_ROWS),
        # With this sort order, the first two batches both rewrite the February partition.
        ("merge", ("note", "id"), 3, MERGED_ROWS),
    ],
)
def test_load_recovers_from_crash_before_each_batch_audit(
    target, lake, new_loader, source, loaded, audited, mode, order, writes, rows
):
    spec = replace(
        MERGE_SPEC, mode=mode, batch_order=order, batch_from_rows=0, batch_count=3
    )
    for attempt in count():
        with suppress(SimulatedCrash):
            control = StoppingStore.over(
                lake.control, AUDIT_TABLE, after_appends=min(attempt, 1)
            )
            new_loader(control=control).load("a", source(NEW_ROWS), spec)
            break
    assert attempt == writes
    assert to_multiset(loaded()) == to_multiset(rows)
    assert [(step, rows_read) for step, _, rows_read, *_ in audited()] == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert list_table_names(lake.raw) == {"t"}


def test_partial_append_recovers_with_duplicates_across_batches(
    store, new_loader, source, loaded
):
    rows = [(1, "copy", None)] * 5 + [(2, "other", None)] * 4
    spec = replace(
        APPEND_SPEC, batch_order=("insert_dt",), batch_from_rows=0, batch_count=3
    )
    with pytest.raises(SimulatedCrash):
        new_loader(
            targets=StoppingStore.over(store, "t", 1, torn=F.col("id") == 1)
        ).load("a", source(rows), spec)
    new_loader().load("a", source(rows), spec)
    assert to_multiset(loaded()) == to_multiset(rows)


@pytest.mark.parametrize("spec", [APPEND_SPEC, MERGE_SPEC])
def test_recovery_ignores_identical_rows_from_earlier_load(
    store, new_loader, source, loaded, spec
):
    rows = [(None, "a", JAN), (None, "b", FEB)]
    new_loader().load("first", source(rows), spec)
    crashing_store = StoppingStore.over(store, "t", 0, torn=F.col("note") == "a")
    with pytest.raises(SimulatedCrash):
        new_loader(targets=crashing_store).load("second", source(rows), spec)
    new_loader().load("second", source(rows), spec)
    assert to_multiset(loaded()) == to_multiset(rows * 2)
    assert list_table_names(store) == {"t"}


def test_overwrite_recovers_from_crash_after_table_swap(
    target, lake, new_loader, source, loaded, audited
):
    spec = LoadSpec("t", "overwrite")
    with pytest.raises(SimulatedCrash):
        new_loader(control=StoppingStore.over(lake.control, AUDIT_TABLE, 0)).load(
            "a", source(NEW_ROWS), spec
        )
    new_loader().load("a", source([]), spec)
    assert to_multiset(loaded()) == to_multiset(NEW_ROWS)
    assert audited() == [(1, "Overwrite", 5, 5, 0)]


def test_crashed_load_leaves_no_plaintext(lake, new_loader, source):
    crashing_loader = new_loader(
        control=StoppingStore.over(lake.control, AUDIT_TABLE, 0)
    )
    with pytest.raises(SimulatedCrash):
        crashing_loader.load(
            "a", source([(1, "private", JAN)]), replace(APPEND_SPEC, encrypt=("note",))
        )
    stored_rows = [
        layer.read(table).collect()
        for layer in (lake.raw, lake.control)
        for table in list_table_names(layer)
    ]
    assert len(list_table_names(lake.raw)) == 2
    assert "private" not in str(stored_rows)


def test_killed_audit_write_is_not_duplicated_on_restart(
    killed, new_loader, source, audited
):
    with pytest.raises(SimulatedCrash):
        new_loader(control=killed("control", AUDIT_TABLE)).load(
            "a", source(NEW_ROWS), APPEND_SPEC
        )
    new_loader().load("a", source(NEW_ROWS), APPEND_SPEC)
    assert audited() == [(1, "append", 5, 5, 0)]


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(
    new_loader, source, loaded, audited
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    df = source(NEW_ROWS).read()
    new_loader().load(
        "a", FrameSource(df.mapInArrow(fail_once, df.schema)), APPEND_SPEC
    )
    assert to_multiset(loaded()) == to_multiset(NEW_ROWS)
    assert audited() == [(1, "append", 5, 5, 0)]


def test_partial_append_is_completed_by_later_load(
    store, new_loader, source, loaded, audited
):
    rows = [(1, "a", JAN), (2, "b", FEB), (3, "c", MARCH)]
    crashing_loader = new_loader(
        targets=StoppingStore.over(store, "t", 0, torn=F.col("id") == 3)
    )
    with pytest.raises(SimulatedCrash):
        crashing_loader.load("a", source(rows), APPEND_SPEC, INCREMENTAL_SPEC)
    new_loader(utc("2024-07-02")).load("a", source(rows), APPEND_SPEC, INCREMENTAL_SPEC)
    assert to_multiset(loaded()) == to_multiset([*rows, rows[2]])
    assert audited() == [(1, "append", 1, 1, 0), (1, "append", 3, 3, 0)]
    assert list_table_names(store) == {"t"}
