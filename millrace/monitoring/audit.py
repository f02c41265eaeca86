"""Health, freshness and volume growth metrics for target tables, derived from the audit table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_DAY, to_utc, to_utc_date
from millrace.operators.skew import salted_lookup_join

# Maps each output total column to the audit count column it sums.
TOTAL_COLUMNS = {
    "source_total": "source_records_count",
    "inserted_total": "insert_record_count",
    "updated_total": "update_record_count",
}


def health(audit_df: DataFrame) -> DataFrame:
    """Summarise volumes, empty loads and read/write count mismatches per target and write mode.

    Audit rows are deduplicated, and only rows with all three counts are included in the totals.
    """
    source_count, insert_count, update_count = map(F.col, TOTAL_COLUMNS.values())
    has_all_counts = (
        source_count.isNotNull() & insert_count.isNotNull() & update_count.isNotNull()
    )
    affected_ratio = F.try_divide(
        F.col("inserted_total") + F.col("updated_total"), F.col("source_total")
    )
    return (
        audit_df.distinct()
        .groupBy("table_name", "action_type")
        .agg(
            F.count("*").alias("load_count"),
            F.count_if(source_count == 0).alias("empty_loads"),
            F.min("data_time").alias("first_load"),
            F.max("data_time").alias("last_load"),
            *[
                F.sum(F.when(has_all_counts, F.col(column)).otherwise(0)).alias(total)
                for total, column in TOTAL_COLUMNS.items()
            ],
            F.count_if(insert_count + update_count != source_count).alias(
                "unbalanced_loads"
            ),
        )
        .withColumn("affected_ratio", F.coalesce(affected_ratio, F.lit(1.0)))
    )


def compute_daily_totals(audit_df: DataFrame) -> DataFrame:
    """Aggregate load and row counts per UTC day and write mode, for batch or streaming input."""
    return (
        audit_df.filter(F.col("data_time").isNotNull())
        .groupBy(to_utc_date(F.col("data_time")).alias("load_day"), "action_type")
        .agg(
            F.count("*").alias("load_count"),
            F.count_if(F.col("source_records_count") == 0).alias("empty_loads"),
            *[
                F.sum(F.coalesce(column, F.lit(0))).alias(total)
                for total, column in TOTAL_COLUMNS.items()
            ],
        )
    )


def freshness(
    entities_df: DataFrame,
    audit_df: DataFrame,
    as_of: datetime,
    stale_after: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Return the last load, last non-empty load and freshness status of each entity's target at ``as_of``."""
    as_of_utc = to_utc(as_of)
    load_time = F.col("data_time")
    latest_loads_df = (
        audit_df.filter(load_time <= as_of_utc)
        .groupBy(F.col("table_name").alias("target_table_name"))
        .agg(
            F.max(load_time).alias("last_load"),
            F.max(F.when(F.col("source_records_count") > 0, load_time)).alias(
                "last_nonempty_load"
            ),
        )
    )
    last_load = F.col("last_load")
    status = (
        F.when(last_load.isNull(), "never")
        .when(last_load < as_of_utc - stale_after, "stale")
        .otherwise("fresh")
    )
    return salted_lookup_join(
        entities_df, latest_loads_df, ["target_table_name"]
    ).select(
        "job_id",
        "target_table_name",
        "last_load",
        "last_nonempty_load",
        status.alias("freshness"),
    )


def forecast_volume(
    audit_df: DataFrame, horizon: datetime, min_loads: int = 10
) -> DataFrame:
    """Predict each target's load size at ``horizon`` by linear regression on its non-empty loads."""
    row_count = F.col("source_records_count")
    load_time = F.col("data_time")
    # Measure days relative to the horizon so that the intercept is the prediction.
    day_offset = (
        F.unix_micros(load_time) - F.unix_micros(F.lit(to_utc(horizon)))
    ) / MICROS_PER_DAY
    return (
        audit_df.filter(load_time.isNotNull() & (row_count > 0))
        .distinct()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("training_rows"),
            F.regr_slope(row_count, day_offset).alias("rows_per_day"),
            F.regr_intercept(row_count, day_offset).alias("predicted_rows"),
            (F.min(load_time) < F.max(load_time)).alias("times_differ"),
        )
        .filter((F.col("training_rows") >= min_loads) & F.col("times_differ"))
        .drop("times_differ")
    )
