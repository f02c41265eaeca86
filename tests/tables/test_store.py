from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.errors import CorruptTableError, MissingTableError, SchemaMismatchError
from millrace.session import preferring
from millrace.tables.store import (
    DRAFT_SUFFIX,
    RETIRED_SUFFIX,
    TableStore,
    build_partition_filter,
)
from tests.support import to_multiset, get_physical_plan, list_table_names

SCHEMA = "id int, note string, month string"
ROWS = [(1, "a", "01"), (1, "a", "01"), (2, "", "02"), (3, None, None)]


@pytest.fixture(params=[None, "month"])
def filled(request, store, frame):
    assert store.overwrite("t", frame(ROWS, SCHEMA), request.param) == len(ROWS)
    return store


def test_table_is_resolved_by_unqualified_name(filled):
    assert to_multiset(filled.read("lake.raw.t")) == to_multiset(ROWS)
    assert "note STRING" in filled.definition("t")
    with pytest.raises(MissingTableError):
        filled.read("t.other")


def test_append_matches_columns_by_name_and_fills_missing_with_null(filled, frame):
    assert filled.append("t", frame([("03", 4)], "month string, id int")) == 1
    assert to_multiset(filled.read("t")) == to_multiset([*ROWS, (4, None, "03")])


@pytest.mark.parametrize(
    "columns, offender", [("id int, extra int", "extra"), ("note int, id int", "note")]
)
def test_append_rejects_new_column_or_type_change(store, frame, columns, offender):
    store.stage("t", frame(ROWS, SCHEMA))
    with pytest.raises(SchemaMismatchError) as exc_info:
        store.append("t", frame([(8, 9)], columns))
    assert exc_info.value.columns == (offender,)
    assert to_multiset(store.read("t")) == to_multiset(ROWS)


def test_overwrite_can_read_from_target_table(filled):
    filled.overwrite("t", filled.read("t").filter("id > 1").drop("note"))
    assert to_multiset(filled.read("t")) == to_multiset([(2, "02"), (3, None)])
    assert list_table_names(filled) == {"t"}


def test_failed_overwrite_preserves_existing_rows(filled, spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        filled.overwrite("t", spark.range(4).selectExpr("1 / (id - 3) AS id"))
    assert to_multiset(filled.read("t")) == to_multiset(ROWS)
    assert list_table_names(filled) == {"t"}


def test_interrupted_table_swap_is_rolled_back(filled, spark):
    spark.sql(
        f"ALTER TABLE {filled.qualified('t')} RENAME TO {filled.qualified('t' + RETIRED_SUFFIX)}"
    )
    assert to_multiset(filled.read("t")) == to_multiset(ROWS)


@pytest.mark.parametrize(
    "table, new_name", [("t", "t" + RETIRED_SUFFIX), ("t" + DRAFT_SUFFIX, "t")]
)
def test_rename_interrupted_after_directory_move_is_rolled_back(
    spark, store, frame, table, new_name
):
    store.stage(table, frame(ROWS, SCHEMA))
    table_dir = Path(store.read(table).inputFiles()[0].removeprefix("file://")).parent
    table_dir.rename(table_dir.with_name(new_name))
    assert to_multiset(
        TableStore.at(spark, store.database, str(table_dir.parent)).read(table)
    ) == to_multiset(ROWS)


def test_delete_keeps_rows_where_predicate_is_null(filled):
    filled.delete_where("t", F.col("note") == "a")
    assert to_multiset(filled.read("t")) == to_multiset(ROWS[2:])
    filled.delete_where("t", F.col("month").isNull())
    assert to_multiset(filled.read("t")) == to_multiset(ROWS[2:3])


def test_truncate_preserves_schema(filled, frame):
    filled.truncate("t")
    assert filled.read("t").isEmpty()
    filled.append("t", frame(ROWS[:1], SCHEMA))
    assert to_multiset(filled.read("t")) == to_multiset(ROWS[:1])


def test_replace_partitions_drops_emptied_partitions_and_leaves_others_untouched(
    store, frame
):
    store.stage("t", frame(ROWS, SCHEMA), "month")
    untouched_files = [
        path for path in store.read("t").inputFiles() if "month=02" in path
    ]
    store.replace_partitions(
        "t", frame([(7, "x", "01"), (8, "y", "03")], SCHEMA), outdated=["01", None]
    )
    assert to_multiset(store.read("t")) == to_multiset(
        [(7, "x", "01"), (2, "", "02"), (8, "y", "03")]
    )
    assert untouched_files and set(untouched_files) <= set(store.read("t").inputFiles())


def test_partition_lost_by_interrupted_write_is_reported(store, frame):
    store.stage("t", frame(ROWS, SCHEMA), "month")
    store.settle("t")
    assert to_multiset(store.read("t")) == to_multiset(ROWS)
    table_dir = Path(store.read("t").inputFiles()[0].removeprefix("file://")).parents[1]
    (table_dir / "month=02").rename(table_dir / ".spark-staging-1")
    with pytest.raises(CorruptTableError, match="month=02"):
        store.settle("t")


def test_interrupted_partition_swap_is_completed(store, frame):
    store.stage("t", frame(ROWS, SCHEMA), "month")
    table_dir = Path(store.read("t").inputFiles()[0].removeprefix("file://")).parents[1]
    (table_dir / ".spark-staging-1").mkdir()
    (table_dir / "month=02").rename(table_dir / ".spark-staging-1/month=02")
    store.settle("t")
    assert to_multiset(store.read("t")) == to_multiset(ROWS)


def test_empty_string_partition_is_distinct_from_null_partition(store, frame):
    store.stage("t", frame([*ROWS, (4, "d", "")], SCHEMA), "month")
    assert to_multiset(
        store.read("t").filter(build_partition_filter("month", {""}))
    ) == to_multiset([(4, "d", "")])
    store.delete_where("t", F.col("id") == 4)
    assert to_multiset(store.read("t")) == to_multiset(ROWS)


def test_partition_filter_enables_partition_pruning(store, frame):
    store.stage("t", frame(ROWS, SCHEMA), "month")
    filtered_df = store.read("t").filter(build_partition_filter("month", {"02", None}))
    assert to_multiset(filtered_df) == to_multiset(ROWS[2:])
    assert "PartitionFilters" in get_physical_plan(filtered_df)


def test_skewed_partition_is_written_by_multiple_tasks(store, spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "sha2(string(id), 256) note", "if(id < 9, 'few', 'many') month"
    )
    with preferring(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        store.stage("t", skewed_df, "month")
    partition_dirs = [Path(path).parent.name for path in store.read("t").inputFiles()]
    assert partition_dirs.count("month=few") == 1
    assert partition_dirs.count("month=many") > 1
