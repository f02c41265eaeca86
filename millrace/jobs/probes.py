"""Jobs that profile sources and targets to plan incremental reads, batching and backfills."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.protection import SENSITIVE_COLUMNS
from millrace.loads.spec import BATCH_COUNT, BATCHING_THRESHOLD_ROWS
from millrace.operators import profile
from millrace.operators.chunks import MONTHS_PER_CHUNK, compare_chunkings
from millrace.operators.ordering import with_batch_numbers
from millrace.operators.watermark import compute_watermarks
from millrace.sources.tables import FrameSource, ParquetFolder

# Lookback days per watermark column of each target, and the split column of each source.
LOOKBACK_DAYS = {
    "raw_order_lines": {"insert_dt": 2, "update_dt": 0},
    "raw_payments": {"insert_dt": 1},
}
SPLIT_COLUMNS = {
    "src_customers": "insert_dt",
    "src_order_lines": "insert_dt",
    "src_payments": "insert_dt",
    "serial_extracts": "update_dt",
}


def build_chunked_cte(table: str, recurrence: str) -> str:
    """Build the ``chunked`` CTE, which left joins ``insert_dt`` chunks to their rows so empty chunks are kept."""
    step_months = MONTHS_PER_CHUNK[recurrence]
    chunk_count_sql = (
        "year(hi) - year(lo)"
        if recurrence == "yearly"
        else f"date_diff('month', lo, hi) // {step_months}"
    )
    return f"""bounds AS (
    SELECT min(insert_dt AT TIME ZONE 'UTC') AS lo, max(insert_dt AT TIME ZONE 'UTC') AS hi, greatest({chunk_count_sql}, 1) AS n
    FROM {table} HAVING lo IS NOT NULL),
chunks AS (
    SELECT i::INT AS chunk_no, (lo + to_months(i::INT * {step_months})) AT TIME ZONE 'UTC' AS chunk_start,
           lead(chunk_start) OVER (ORDER BY i) AS chunk_end
    FROM (SELECT lo, unnest(range(n)) AS i FROM bounds)),
chunked AS (
    SELECT * FROM chunks LEFT JOIN {table}
    ON insert_dt >= chunk_start AND insert_dt < coalesce(chunk_end, 'infinity'))"""


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's next incremental watermark from its latest timestamp and lookback days.

    A null watermark means that the next load is a full load.
    """
    tables = ParquetFolder(spark, data_dir)
    watermark_dfs = [
        compute_watermarks(tables.read(table), lookbacks).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, lookbacks in LOOKBACK_DAYS.items()
    ]
    return reduce(DataFrame.unionByName, watermark_dfs)


LOAD_WATERMARKS_SQL = """
WITH newest(table_name, column_name, lookback_days, max_value) AS (
    SELECT 'raw_order_lines', 'insert_dt', 2, max(insert_dt) FROM raw_order_lines
    UNION ALL SELECT 'raw_order_lines', 'update_dt', 0, max(update_dt) FROM raw_order_lines
    UNION ALL SELECT 'raw_payments', 'insert_dt', 1, max(insert_dt) FROM raw_payments)
SELECT * EXCLUDE (first_day), first_day::TIMESTAMP AT TIME ZONE 'UTC' AS watermark,
       upper(strftime(first_day, '%d-%b-%y')) AS watermark_text
FROM (SELECT *, (max_value AT TIME ZONE 'UTC')::DATE - lookback_days AS first_day FROM newest)"""


def source_size_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's row count and time range, and whether its load would be batched.

    ``undated_rows`` counts rows with a null split column, which a backfill would skip.
    """
    tables = ParquetFolder(spark, data_dir)
    profile_dfs = [
        profile.compute_count_and_range(tables.read(table), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("split_column"), "*"
        )
        for table, column in SPLIT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, profile_dfs).withColumn(
        "batched", F.col("row_count") >= BATCHING_THRESHOLD_ROWS
    )


SOURCE_SIZE_PROBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS split_column, count(*) AS row_count,
       count(*) - count({column}) AS undated_rows, min({column}) AS min_value, max({column}) AS max_value,
       count(*) >= 1000000 AS batched FROM {table}"""
    for table, column in SPLIT_COLUMNS.items()
)


def backfill_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the monthly, quarterly and yearly backfill chunks of the order lines, with row counts.

    Use this to choose a recurrence before loading. The last chunk is open-ended, so it can span up to two intervals.
    """
    lines_df = ParquetFolder(spark, data_dir).read("src_order_lines")
    chunks_df = compare_chunkings(
        lines_df, "insert_dt", *FrameSource(lines_df).time_range("insert_dt")
    )
    return chunks_df.select(
        "recurrence", "chunk_no", "chunk_start", "chunk_end", "row_count"
    )


BACKFILL_CHUNK_PLAN_SQL = "\nUNION ALL\n".join(
    f"""(WITH {build_chunked_cte("src_order_lines", recurrence)}
SELECT '{recurrence}' AS recurrence, chunk_no, chunk_start, chunk_end, count(insert_dt) AS row_count
FROM chunked GROUP BY ALL)""" for recurrence in MONTHS_PER_CHUNK
)


def batch_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line to one of ten equal-sized batches, ordered by insert time and key.

    Equivalent to ``ntile(10)``, but avoids shuffling all rows into a single partition.
    """
    lines_df = (
        ParquetFolder(spark, data_dir)
        .read("src_order_lines")
        .select("order_id", "line_no", "insert_dt")
    )
    return with_batch_numbers(
        lines_df, ["insert_dt", "order_id", "line_no"], BATCH_COUNT
    )


BATCH_NUMBERS_SQL = """
SELECT order_id, line_no, insert_dt,
       ntile(10) OVER (ORDER BY insert_dt NULLS FIRST, order_id, line_no)::INT AS batch_no
FROM src_order_lines"""


def approx_batch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine approximate deciles of the order lines' ``insert_dt`` without a global sort.

    Each boundary is a timestamp present in the data, with a relative rank error of at most 0.0001. Null
    timestamps are ignored.
    """
    return profile.compute_approx_quantiles(
        ParquetFolder(spark, data_dir).read("src_order_lines"), "insert_dt", BATCH_COUNT
    )


def approx_token_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each sensitive column, to size the token service's workload.

    'all_emails' deduplicates addresses across all tables, as the service would.
    """
    tables = ParquetFolder(spark, data_dir)
    column_dfs = {}
    email_columns = []
    for table, data_classes in SENSITIVE_COLUMNS.items():
        df = tables.read(table)
        column_dfs |= {
            f"{table}.{column}": df.select(column) for column in data_classes
        }
        email_columns += [
            f"{table}.{column}"
            for column, data_class in data_classes.items()
            if data_class == "email"
        ]
    return profile.estimate_distinct_counts(
        column_dfs, unions={"all_emails": email_columns}
    )
