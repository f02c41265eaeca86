import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import ordering
from tests.support import to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("size", [0, 1, 7, 10, 1_003])
def test_batch_numbers_match_ntile(spark, size):
    df = spark.range(size).selectExpr("nullif(pmod(hash(id), 5), 3) AS time", "id")
    expected_df = df.withColumn(
        "batch_no", F.ntile(10).over(Window.orderBy("time", "id"))
    )
    assert to_multiset(
        ordering.with_batch_numbers(df, ["time", "id"], 10)
    ) == to_multiset(expected_df)


def test_identical_rows_are_batched_evenly_and_sorted_in_parallel(spark):
    df = spark.range(0, 1_000, 1, 8).selectExpr("'same' AS time")
    batched_df = ordering.with_batch_numbers(df, ["time"], 10)
    assert to_multiset(batched_df.groupBy("batch_no").count()) == to_multiset(
        (batch_no, 100) for batch_no in range(1, 11)
    )
    assert len(batched_df.inputFiles()) > 1
    assert "SinglePartition" not in get_physical_plan(
        ordering.sort_with_position(df, ["time"])
    )


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregate_matches_window_when_key_spans_partitions(spark, combine):
    df = spark.range(500).selectExpr(
        "if(id % 3 > 0, 'hot', nullif(string(id % 7), '0')) AS key",
        "id",
        "nullif(bigint(hash(id) % 9), 0) AS value",
    )
    expected_df = df.withColumn(
        "value", combine("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_multiset(
        ordering.with_running_aggregate(df, ["key"], ["id"], "value", combine)
    ) == to_multiset(expected_df)
