"""Data quality jobs that reconcile targets with their sources and clean up duplicates left by loads."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.loads import (
    ORDER_LINES_INCREMENT,
    ORDER_LINES_SPEC,
    ORDER_WATERMARK_CTE,
    PAYMENTS_SPEC,
)
from millrace.jobs.workspace import Workspace
from millrace.operators import reconcile
from millrace.operators.merge import find_key_conflicts
from millrace.sources.tables import ParquetFolder

SOURCE_TARGET_COMPARISON_CTE = """pairs AS (
    SELECT order_id, line_no, s.order_id IS NOT NULL AS in_source, t.order_id IS NOT NULL AS in_target,
           [if(s.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
            if(s.product_code IS DISTINCT FROM t.product_code, 'product_code', NULL),
            if(s.quantity IS DISTINCT FROM t.quantity, 'quantity', NULL),
            if(s.net_amount IS DISTINCT FROM t.net_amount, 'net_amount', NULL),
            if(s.currency_code IS DISTINCT FROM t.currency_code, 'currency_code', NULL),
            if(s.line_status IS DISTINCT FROM t.line_status, 'line_status', NULL),
            if(s.ship_to_email IS DISTINCT FROM t.ship_to_email, 'ship_to_email', NULL),
            if(s.remarks IS DISTINCT FROM t.remarks, 'remarks', NULL),
            if(s.insert_dt IS DISTINCT FROM t.insert_dt, 'insert_dt', NULL),
            if(s.update_dt IS DISTINCT FROM t.update_dt, 'update_dt', NULL)] AS differing
    FROM src_order_lines s FULL JOIN raw_order_lines t USING (order_id, line_no)),
compared AS (
    SELECT order_id, line_no, in_source, count(*) FILTER (in_target) AS target_rows,
           list_sort(list_distinct(flatten(list(if(in_source AND in_target, differing, []))))) AS changed_columns
    FROM pairs GROUP BY order_id, line_no, in_source)"""


def source_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line keys that are missing or duplicated in the target, or deleted or changed in the source.

    Incremental loads miss deletes and updates that do not change a timestamp. This full comparison reports
    which rows and columns have drifted.
    """
    tables = ParquetFolder(spark, data_dir)
    return reconcile.find_discrepancies(
        tables.read("src_order_lines"),
        tables.read(ORDER_LINES_SPEC.target),
        ORDER_LINES_SPEC.key,
    )


SOURCE_TARGET_RECONCILIATION_SQL = f"""
WITH {SOURCE_TARGET_COMPARISON_CTE}
SELECT order_id, line_no,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'deleted'
            WHEN len(changed_columns) > 0 THEN 'changed' WHEN target_rows > 1 THEN 'repeated' END AS finding,
       target_rows, changed_columns
FROM compared WHERE finding IS NOT NULL"""


def rows_missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and silently updated order lines that the next incremental load will miss.

    Each row reports the lookback needed to capture it; the maximum is enough for a single catch-up load.
    Rows with no timestamp require a full load.
    """
    tables = ParquetFolder(spark, data_dir)
    return reconcile.find_rows_missed_by_watermark(
        tables.read("src_order_lines"),
        tables.read(ORDER_LINES_SPEC.target),
        ORDER_LINES_SPEC.key,
        change_times=["insert_dt", "update_dt"],
        lookback_days=ORDER_LINES_INCREMENT.lookback_days,
    )


ROWS_MISSED_BY_WATERMARK_SQL = f"""
WITH {SOURCE_TARGET_COMPARISON_CTE}, {ORDER_WATERMARK_CTE}
SELECT order_id, line_no, if(target_rows = 0, 'late', 'silent_change') AS cause,
       greatest(insert_dt, update_dt) AS last_change_dt,
       (newest_day - (last_change_dt AT TIME ZONE 'UTC')::DATE)::INT AS lookback_days_needed
FROM src_order_lines JOIN compared USING (order_id, line_no), mark
WHERE start IS NOT NULL AND (insert_dt >= start OR update_dt >= start) IS NOT TRUE
  AND (target_rows = 0 OR len(changed_columns) > 0)"""


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers that are duplicated within an extract, which makes its merge ambiguous.

    Returns one row per extract and serial number, distinguishing duplicates of one change from conflicting
    changes and showing whether the key would already exist in the target.
    """
    extracts_df = ParquetFolder(spark, data_dir).read("serial_extracts")
    return find_key_conflicts(
        extracts_df, ["serial_no"], delivery="extract_no", change="change_id"
    )


MERGE_KEY_CONFLICTS_SQL = """
SELECT extract_no, serial_no, count(*) AS row_count, count(DISTINCT change_id) AS change_count,
       max(change_id) AS latest_change_id,
       EXISTS (FROM serial_extracts e WHERE e.serial_no = s.serial_no AND e.extract_no < s.extract_no) AS in_target
FROM serial_extracts s WHERE serial_no IS NOT NULL GROUP BY extract_no, serial_no HAVING count(*) > 1"""


def append_overlap_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw payments without the duplicates introduced by overlapping incremental appends.

    Duplicates within one load come from the source and are kept; rows re-ingested by a later load are dropped.
    Returns the cleaned table.
    """
    workspace = Workspace(spark, data_dir)
    workspace.raw.overwrite(
        PAYMENTS_SPEC.target,
        reconcile.drop_reloaded_rows(workspace.inputs.read(PAYMENTS_SPEC.target)),
    )
    return workspace.raw.read(PAYMENTS_SPEC.target)


APPEND_OVERLAP_CLEANUP_SQL = """
SELECT * FROM raw_payments
QUALIFY delta_insert_timestamp = min(delta_insert_timestamp) OVER (PARTITION BY
    payment_id, order_id, customer_id, amount, currency_code, pay_method, payer_account, payer_email, insert_dt)"""
