import pytest
from pyspark.sql import functions as F

from millrace.functions import times
from tests.support import to_multiset, utc

pytestmark = pytest.mark.usefixtures("far_time_zone")


def test_year_month_code_uses_utc(frame):
    expected = [
        (utc("2024-03-01 00:00"), "202403"),
        (utc("2024-02-29 23:59:59.999999"), "202402"),
        (utc("1969-12-31 23:59:59"), "196912"),
        (utc("9999-12-31 00:00"), "999912"),
        (None, None),
    ]
    df = frame(expected, "time timestamp, code string")
    assert to_multiset(
        df.select("time", times.to_year_month_code(F.col("time")))
    ) == to_multiset(expected)


def test_add_months_clamps_day_and_preserves_time(frame):
    start = F.lit(utc("2024-01-31 02:30:00.5"))
    dates_by_offset = {1: "2024-02-29", 2: "2024-03-31", 13: "2025-02-28"}
    expected = [
        (months, utc(f"{date} 02:30:00.5")) for months, date in dates_by_offset.items()
    ]
    df = frame(expected, "months int, time timestamp")
    assert to_multiset(
        df.select("months", times.add_months_utc(start, F.col("months")))
    ) == to_multiset(expected)


def test_whole_months_since_accounts_for_time_of_day(frame):
    expected = [
        (utc("2024-02-29 08:14:59"), 0),
        (utc("2024-02-29 08:15"), 1),
        (utc("2024-03-30 23:00"), 1),
    ]
    months = times.whole_months_since(utc("2024-01-31 08:15"), F.col("time"))
    assert to_multiset(
        frame(expected, "time timestamp, months int").select("time", months)
    ) == to_multiset(expected)


def test_wall_time_in_dst_gap_is_interpreted_as_utc(spark):
    wall_time = F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'")
    assert to_multiset(
        spark.range(1).select(times.wall_time_as_utc(wall_time))
    ) == to_multiset([(utc("2024-03-10 02:30:00.000001"),)])
