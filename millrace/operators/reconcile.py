"""Reconcile a target table with its source and remove duplicates caused by overlapping loads."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, only
from millrace.functions.times import to_utc_date
from millrace.operators.columns import LOAD_TIME_COLUMN, MONTH_COLUMN
from millrace.operators.merge import has_non_null_key
from millrace.operators.skew import salted_lookup_join
from millrace.operators.watermark import watermark


def compare_by_key(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compare source and target, returning one row per key on either side. Source keys must be unique.

    Each row has an ``in_source`` flag, the ``target_rows`` count, the sorted ``changed_columns`` in which
    any target row differs from the source, and the ``carry`` columns passed through from the source.
    Rows with a null in their key are counted but not compared.

    A column has changed if and only if it has more than one distinct value for the key across both sides.
    An aggregation can therefore replace the join, so hot keys are partially aggregated before the shuffle.
    """
    in_source = F.bool_or("_in_source")
    target_count = F.count_if(~F.col("_in_source"))

    def has_multiple_values(column: Column) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    is_matched = in_source & (target_count > 0) & has_non_null_key(key_columns)
    changed_columns = [
        F.when(is_matched & has_multiple_values(named(column)), column)
        for column in sorted(set(source_df.columns) - set(key_columns))
    ]
    return (
        only(source_df, source_df.columns, "true AS _in_source")
        .union(only(target_df, source_df.columns, "false"))
        .groupBy(*map(named, key_columns))
        .agg(
            in_source.alias("in_source"),
            target_count.alias("target_rows"),
            F.array_compact(F.array(*changed_columns).cast("array<string>")).alias(
                "changed_columns"
            ),
            *[
                F.max(F.when(F.col("_in_source"), named(column))).alias(column)
                for column in carry
            ],
        )
    )


def find_discrepancies(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return keys that are 'missing' from the target, 'deleted' from the source, 'changed' or 'repeated'."""
    discrepancy_type = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(~F.col("in_source"), "deleted")
        .when(F.size("changed_columns") > 0, "changed")
        .when(F.col("target_rows") > 1, "repeated")
    )
    return (
        compare_by_key(source_df, target_df, key_columns)
        .select(
            *map(named, key_columns),
            discrepancy_type.alias("finding"),
            "target_rows",
            "changed_columns",
        )
        .filter(F.col("finding").isNotNull())
    )


def find_rows_missed_by_watermark(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    change_times: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Find source rows that are missing or stale in the target and that the next incremental load will skip.

    The watermark is computed from the first column in ``change_times``; the load reads a row if any of
    those columns is at or after it. ``lookback_days_needed`` is the lookback required to include the row.
    """
    cutoff = watermark(target_df, change_times[0], lookback_days)
    last_change = F.array_max(F.array(*map(named, change_times)))
    if cutoff is None:
        is_skipped, latest_date = F.lit(False), None
    else:
        is_skipped = last_change.isNull() | (last_change < cutoff)
        latest_date = cutoff.date() + timedelta(lookback_days)
    cause = F.when(F.col("target_rows") == 0, "late").when(
        F.size("changed_columns") > 0, "silent_change"
    )
    return (
        compare_by_key(
            source_df.filter(is_skipped), target_df, key_columns, carry=change_times
        )
        .filter(cause.isNotNull())
        .select(
            *map(named, key_columns),
            cause.alias("cause"),
            last_change.alias("last_change_dt"),
            F.datediff(F.lit(latest_date), to_utc_date(last_change)).alias(
                "lookback_days_needed"
            ),
        )
    )


def drop_reloaded_rows(target_df: DataFrame) -> DataFrame:
    """Remove duplicates that later loads re-ingested into an append-mode target.

    Duplicates within a row's first load come from the source and are preserved. The lookup contains
    only rows that appear in multiple loads, which are a small fraction of the table.
    """
    source_columns = [
        named(column)
        for column in target_df.columns
        if column not in (MONTH_COLUMN, LOAD_TIME_COLUMN)
    ]
    keyed_df = target_df.withColumn("_row", F.struct(*source_columns))
    reloaded_df = (
        target_df.groupBy(*source_columns)
        .agg(
            F.min(LOAD_TIME_COLUMN).alias("_first_load"),
            F.max(LOAD_TIME_COLUMN).alias("_last_load"),
        )
        .filter("_first_load < _last_load")
        .select(F.struct(*source_columns).alias("_row"), "_first_load")
    )
    metadata_columns = [
        column
        for column in (MONTH_COLUMN, LOAD_TIME_COLUMN)
        if column in target_df.columns
    ]
    return (
        salted_lookup_join(
            keyed_df.select("_row", *metadata_columns), reloaded_df, ["_row"]
        )
        .filter(
            F.col("_first_load").isNull()
            | (F.col(LOAD_TIME_COLUMN) == F.col("_first_load"))
        )
        .select("_row.*", *metadata_columns)
    )
