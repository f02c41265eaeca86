import pytest
from pyspark.sql import functions as F

from millrace.operators import skew
from tests.support import to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    key_expr = "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 8 THEN NULL ELSE string(id) END AS key"
    return spark.range(0, 20_000, 1, 16).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(lopsided, frame, how):
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("9", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    assert to_multiset(
        skew.salted_lookup_join(lopsided, lookup_df, ["key"], how)
    ) == to_multiset(lopsided.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_hot_key_rows_across_tasks(lopsided, frame):
    hot_key_df = lopsided.filter("key = 'hot'").select("key")
    lookup_df = frame([("hot", 1)], "key string, value int")
    assert largest_task_share(hot_key_df.join(lookup_df, "key")) == 1
    assert (
        largest_task_share(
            skew.salted_lookup_join(hot_key_df, lookup_df, ["key"], "inner")
        )
        < 0.8
    )


def test_frequent_but_evenly_distributed_keys_are_not_salted(spark):
    uniform_df = spark.range(100_000).selectExpr("id % 100 AS key")
    assert "_salt" not in get_physical_plan(
        skew.salted_lookup_join(uniform_df, uniform_df.distinct(), ["key"])
    )


def test_salted_join_samples_probe_instead_of_input(lopsided):
    failing_df = lopsided.filter("assert_true(id < 0) IS NULL")
    assert "_salt" in get_physical_plan(
        skew.salted_lookup_join(
            failing_df, lopsided.select("key").distinct(), ["key"], probe=lopsided
        )
    )


def test_repeat_rows_spreads_large_counts_across_tasks(frame):
    repeat_count = 4 * skew.COPIES_PER_BLOCK + 1
    repeated_df = skew.repeat_rows(
        frame(
            [("many", repeat_count), ("one", 1), ("none", 0), ("less", -2)],
            "name string, n int",
        ),
        "n",
    )
    assert to_multiset(repeated_df.groupBy("name").count()) == to_multiset(
        [("many", repeat_count), ("one", 1)]
    )
    assert largest_task_share(repeated_df) < 0.6


def test_except_all_counts_duplicates_and_treats_nulls_as_equal(frame):
    left_df = frame(
        [(1, None), (1, None), (1, None), (2, ""), (3, "c")], "id int, note string"
    )
    right_df = frame([(1, None), (3, "c"), (3, "c"), (4, "d")], "id int, note string")
    assert to_multiset(skew.skew_safe_except_all(left_df, right_df)) == to_multiset(
        left_df.exceptAll(right_df)
    )


def test_latest_per_key_takes_all_columns_from_latest_row(frame):
    df = frame(
        [("k", 1, 9, "old"), ("k", 2, 1, "newer"), ("k", 2, 2, None)],
        "key string, a int, b int, note string",
    )
    assert to_multiset(skew.get_latest_per_key(df, ["key"], ["a", "b"])) == to_multiset(
        [("k", 2, 2, None)]
    )
