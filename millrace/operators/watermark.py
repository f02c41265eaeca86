"""Watermarks: the timestamp from which an incremental load reads its source."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.functions.times import from_micros, to_utc_date, utc_midnight
from millrace.tables.schema import require_columns


def watermark(
    target_df: DataFrame,
    column: str,
    lookback_days: int,
    recent: datetime | None = None,
) -> datetime | None:
    """Return midnight UTC, ``lookback_days`` before the column's latest timestamp; None means a full load.

    Rows at or after ``recent`` are searched first, which lets the scan skip older data.
    """
    require_columns(target_df, [column], "to take the watermark from")
    watermark_micros = F.unix_micros(
        utc_midnight(_watermark_day(F.max(named(column)), F.lit(lookback_days)))
    )
    if recent and (
        recent_watermark := from_micros(
            target_df.filter(named(column) >= recent).agg(watermark_micros).first()[0]
        )
    ):
        return recent_watermark
    return from_micros(target_df.agg(watermark_micros).first()[0])


def compute_watermarks(target_df: DataFrame, lookbacks: Mapping[str, int]) -> DataFrame:
    """Return one row per column in ``lookbacks`` with its latest timestamp and watermark, in a single scan.

    ``watermark_text`` is the date formatted for database queries, such as '05-MAR-24'.
    """
    require_columns(target_df, lookbacks, "to take the watermark from")
    max_value_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(days).alias("lookback_days"),
            F.max(named(column)).alias("max_value"),
        )
        for column, days in lookbacks.items()
    ]
    watermark_date = _watermark_day(F.col("max_value"), F.col("lookback_days"))
    return (
        target_df.agg(F.array(*max_value_structs).alias("newest"))
        .select(F.inline("newest"))
        .withColumns(
            {
                "watermark": utc_midnight(watermark_date),
                "watermark_text": F.upper(F.date_format(watermark_date, "dd-MMM-yy")),
            }
        )
    )


def _watermark_day(max_timestamp: Column, lookback_days: Column) -> Column:
    return F.date_sub(to_utc_date(max_timestamp), lookback_days)
