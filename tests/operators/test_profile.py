import pytest

from millrace.operators import profile
from tests.support import to_multiset


def test_count_and_range_handles_empty_input_and_nulls(frame):
    assert profile.compute_count_and_range(frame([], "time int"), "time").first() == (
        0,
        0,
        None,
        None,
    )
    assert profile.compute_count_and_range(
        frame([(3,), (None,), (1,), (1,)], "time int"), "time"
    ).first() == (4, 1, 1, 3)


def test_column_completeness_counts_non_null_values(frame):
    df = frame([(1, ""), (2, None)], "id int, note string")
    assert to_multiset(profile.profile_column_completeness(df)) == to_multiset(
        [(1, "id", "int", 2, 2), (2, "note", "string", 1, 2)]
    )


def test_approx_quantiles_are_within_tolerance(spark):
    df = spark.range(-500, 100_000).selectExpr("if(id < 0, NULL, id) AS value")
    quantiles = profile.compute_approx_quantiles(df, "value", 10).collect()
    assert [(row.cut_no, row.dated_rows) for row in quantiles] == [
        (number, 100_000) for number in range(1, 10)
    ]
    assert all(abs(row.boundary - row.cut_no * 10_000) <= 20 for row in quantiles)
    assert profile.compute_approx_quantiles(
        df.filter("value IS NULL"), "value", 10
    ).isEmpty()


def test_distinct_estimates_count_shared_values_once_and_include_empty_strings(
    spark, frame
):
    column_dfs = {
        "low": spark.range(60_000),
        "high": spark.range(30_000, 90_000),
        "blank": frame([("",), ("",), (None,)], "value string"),
        "none": frame([], "value string"),
    }
    estimates = {
        row[0]: row[1:]
        for row in profile.estimate_distinct_counts(
            column_dfs, {"both": ["low", "high"]}
        ).collect()
    }
    assert estimates["both"] == (120_000, pytest.approx(90_000, rel=0.02))
    assert (estimates["blank"], estimates["none"]) == ((2, 1), (0, 0))
