"""Monitoring jobs that report on load history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.control import FLOWS_CTE, read_configuration
from millrace.jobs.workspace import NIGHT_RUN_TIME
from millrace.loads.spec import BATCHING_THRESHOLD_ROWS
from millrace.monitoring import audit, commits
from millrace.plans.entities import is_active, join_flow_settings
from millrace.plans.flows import RAW
from millrace.sources.tables import ParquetFolder

FORECAST_HORIZON = datetime(2024, 7, 31, tzinfo=UTC)


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row volumes, empty loads and unbalanced loads per target and write mode.

    A load is unbalanced if its inserted and updated rows do not add up to the rows read. The ratio is
    recomputed because the stored health value is 0 for every valid overwrite and append.
    """
    return audit.health(ParquetFolder(spark, data_dir).read("load_stats"))


LOAD_HEALTH_REPORT_SQL = """
WITH loads AS (SELECT DISTINCT *, insert_record_count + update_record_count - source_records_count AS gap
               FROM load_stats)
SELECT table_name, action_type, count(*) AS load_count, count(*) FILTER (source_records_count = 0) AS empty_loads,
       min(data_time) AS first_load, max(data_time) AS last_load,
       sum(if(gap IS NULL, 0, source_records_count))::BIGINT AS source_total,
       sum(if(gap IS NULL, 0, insert_record_count))::BIGINT AS inserted_total,
       sum(if(gap IS NULL, 0, update_record_count))::BIGINT AS updated_total,
       count(*) FILTER (gap <> 0) AS unbalanced_loads,
       if(source_total = 0, 1, (inserted_total + updated_total) / source_total) AS affected_ratio
FROM loads GROUP BY table_name, action_type"""


def target_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = NIGHT_RUN_TIME
) -> DataFrame:
    """Report the last load, last non-empty load and freshness of each active raw entity's target.

    A target is stale after a week without a load. A fresh target with no recent non-empty load suggests
    that the source has stopped producing data.
    """
    flows_df, entities_df = read_configuration(spark, data_dir)
    raw_entities_df = join_flow_settings(
        entities_df.filter(is_active()), flows_df.filter(F.col("target_layer") == RAW)
    )
    return audit.freshness(
        raw_entities_df, ParquetFolder(spark, data_dir).read("load_stats"), as_of
    )


TARGET_FRESHNESS_SQL = f"""
WITH {FLOWS_CTE}
SELECT job_id, target_table_name, max(data_time) AS last_load,
       max(data_time) FILTER (source_records_count > 0) AS last_nonempty_load,
       CASE WHEN last_load IS NULL THEN 'never' WHEN last_load < TIMESTAMPTZ '2024-06-23 20:45:00+00' THEN 'stale'
            ELSE 'fresh' END AS freshness
FROM load_entities e JOIN flows ON data_flow_fk = flow_key
     LEFT JOIN load_stats ON table_name = target_table_name AND data_time <= TIMESTAMPTZ '2024-06-30 20:45:00+00'
WHERE e.is_active = 'Y' AND target_layer = 'Raw' GROUP BY job_id, target_table_name"""


def load_volume_forecast(
    spark: SparkSession, data_dir: str, horizon: datetime = FORECAST_HORIZON
) -> DataFrame:
    """Forecast each target's load volume and flag whether it will need batching by ``horizon``.

    The forecast is a least-squares linear regression over the non-empty loads. Targets with fewer than
    ten such loads are excluded.
    """
    forecast_df = audit.forecast_volume(
        ParquetFolder(spark, data_dir).read("load_stats"), horizon
    )
    return forecast_df.withColumn(
        "needs_batches", F.col("predicted_rows") >= BATCHING_THRESHOLD_ROWS
    )


LOAD_VOLUME_FORECAST_SQL = """
WITH training AS (
    SELECT DISTINCT *, (epoch_us(data_time) - epoch_us(TIMESTAMP '2024-01-01')) / 86400e6 AS x
    FROM load_stats WHERE data_time IS NOT NULL AND source_records_count > 0)
SELECT table_name, count(*) AS training_rows, regr_slope(source_records_count, x) AS rows_per_day,
       regr_intercept(source_records_count, x) + 212 * rows_per_day AS predicted_rows,
       predicted_rows >= 1000000 AS needs_batches
FROM training GROUP BY table_name HAVING count(*) >= 10 AND count(DISTINCT data_time) > 1"""


def latest_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output row counts of each table's latest overwrite and latest append.

    The latest commit is the one with the highest version. If it has no valid row count, the result is
    null, with no fallback to an older commit.
    """
    return commits.get_latest_writes(
        ParquetFolder(spark, data_dir).read("table_commits")
    )


LATEST_COMMIT_ROWS_SQL = """
SELECT table_name, operation_name, commit_version, committed_at,
       CASE WHEN regexp_full_match(operation_metrics['numOutputRows'], '[0-9]{1,18}')
            THEN operation_metrics['numOutputRows']::BIGINT END AS output_rows
FROM table_commits WHERE operation_name IN ('CREATE OR REPLACE TABLE AS SELECT', 'WRITE')
QUALIFY row_number() OVER (PARTITION BY table_name, operation_name ORDER BY commit_version DESC) = 1"""


def audit_commit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each audit row with its table's latest matching commit as of the audit timestamp.

    Audit rows come from the loader and commit history comes from the table, so a mismatch means that one
    of them recorded the load incorrectly.
    """
    tables = ParquetFolder(spark, data_dir)
    return commits.reconcile_audit_with_commits(
        tables.read("load_stats"), tables.read("table_commits")
    )


AUDIT_COMMIT_RECONCILIATION_SQL = """
WITH versioned AS (
    SELECT table_name, data_time, action_type, insert_record_count,
           (SELECT max(commit_version) FROM table_commits c
            WHERE c.table_name = s.table_name AND committed_at <= data_time AND operation_name = CASE action_type
                WHEN 'Overwrite' THEN 'CREATE OR REPLACE TABLE AS SELECT' WHEN 'append' THEN 'WRITE'
                WHEN 'Merge' THEN 'MERGE' END) AS commit_version
    FROM load_stats s),
measured AS (
    SELECT v.*, operation_metrics[if(action_type = 'Merge', 'numTargetRowsInserted', 'numOutputRows')] AS metric
    FROM versioned v LEFT JOIN table_commits USING (table_name, commit_version))
SELECT * EXCLUDE (metric), CASE WHEN regexp_full_match(metric, '[0-9]{1,18}') THEN metric::BIGINT END AS committed_rows,
       CASE WHEN commit_version IS NULL THEN 'no_commit'
            WHEN committed_rows IS NULL OR insert_record_count IS NULL THEN 'no_count'
            WHEN committed_rows = insert_record_count THEN 'match' ELSE 'mismatch' END AS verdict
FROM measured"""
