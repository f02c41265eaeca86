"""Jobs that load a large source in parts: backfills chunked by period, and ten-batch loads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.crypto import SecretKeys, decrypt
from millrace.jobs.loads import ORDER_LINES_SPEC, PAYMENTS_SPEC
from millrace.jobs.probes import BATCH_NUMBERS_SQL, build_chunked_cte
from millrace.jobs.workspace import SAMPLE_KEYS, LOAD_METADATA_COLUMNS_SQL, Workspace
from millrace.loads.backfill import backfill
from millrace.loads.log import LoadStep
from millrace.loads.spec import LoadSpec, BackfillSpec
from millrace.operators.columns import MONTH_COLUMN, restore_column_order
from millrace.plans.entities import APPEND, MERGE, OVERWRITE
from millrace.sources.tables import FrameSource
from millrace.tables.literal import literal_rows

BATCHED_ORDER_LINES_SPEC = replace(
    ORDER_LINES_SPEC,
    batch_order=("insert_dt", *ORDER_LINES_SPEC.key),
    batch_from_rows=0,
)


def backfill_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order-line history into the truncated target in monthly chunks.

    Returns one row per chunk with its time range and the target's row count and net amount for that range.
    Lines with a null insert time belong to no chunk and are excluded.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(ORDER_LINES_SPEC, mode=APPEND)
    workspace.copy_target(spec.target)
    result = backfill(
        workspace.loader(),
        "history",
        workspace.source("src_order_lines"),
        spec,
        BackfillSpec("insert_dt", "monthly"),
    )
    totals_df = result.chunks.totals(
        workspace.raw.read(spec.target),
        "insert_dt",
        F.sum("net_amount").alias("net_total"),
    )
    return totals_df.withColumnRenamed("row_count", "rows_loaded")


BACKFILL_MONTHLY_LOAD_SQL = f"""
WITH {build_chunked_cte("src_order_lines", "monthly")}
SELECT chunk_no, chunk_start, chunk_end, count(insert_dt) AS rows_loaded, sum(net_amount)::DECIMAL(24, 2) AS net_total
FROM chunked GROUP BY ALL"""


def backfill_quarterly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer history in quarterly chunks, upserting by key and adding each customer's domain.

    Returns each loaded customer with its chunk number, month code and domain.
    """
    workspace = Workspace(spark, data_dir)
    loader = workspace.loader()
    source = workspace.source("src_customers")
    spec = LoadSpec(
        "raw_customers",
        MERGE,
        key=("customer_id",),
        month_from="insert_dt",
        enrichment="add_domain_field",
    )
    workspace.raw.create(
        spec.target, loader.prepare(source.layout(), spec).schema, spec.partition
    )
    result = backfill(
        loader, "history", source, spec, BackfillSpec("insert_dt", "quarterly")
    )
    chunk_no = result.chunks.number_of(F.col("insert_dt")).alias("chunk_no")
    return workspace.raw.read(spec.target).select(
        "customer_id", "cust_name", "insert_dt", chunk_no, MONTH_COLUMN, "domain"
    )


BACKFILL_QUARTERLY_MERGE_SQL = f"""
WITH {build_chunked_cte("src_customers", "quarterly")}
SELECT customer_id, cust_name, insert_dt, chunk_no, strftime(insert_dt AT TIME ZONE 'UTC', '%Y%m') AS year_month_code,
       string_split(cust_hier5_name, '@')[-1] AS domain
FROM chunked WHERE insert_dt IS NOT NULL"""


def backfill_yearly_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the payment history in yearly chunks in overwrite mode, keeping every year's rows.

    Only the first chunk overwrites the target; otherwise each year would replace the previous one.
    Returns the target with each row's chunk number.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(PAYMENTS_SPEC, mode=OVERWRITE)
    workspace.copy_target(spec.target, by_month=False)
    result = backfill(
        workspace.loader(),
        "history",
        workspace.source("src_payments"),
        spec,
        BackfillSpec("insert_dt", "yearly"),
    )
    return restore_column_order(workspace.raw.read(spec.target)).withColumn(
        "chunk_no", result.chunks.number_of(F.col("insert_dt"))
    )


BACKFILL_YEARLY_OVERWRITE_SQL = f"""
WITH {build_chunked_cte("src_payments", "yearly")}
SELECT * EXCLUDE (chunk_no, chunk_start, chunk_end), {LOAD_METADATA_COLUMNS_SQL}, chunk_no FROM chunked WHERE insert_dt IS NOT NULL"""


def batched_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the order-line target in ten ordered batches: the first overwrites, the others append.

    Batching limits the work lost on failure. Returns one row per batch with its write mode, row count and
    time range, and the target row count after the write.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(BATCHED_ORDER_LINES_SPEC, mode=OVERWRITE)
    workspace.copy_target(spec.target, by_month=False)
    batch_metrics_df = _load_with_batch_metrics(workspace, spec).withColumnRenamed(
        "insert_record_count", "rows_written"
    )
    return batch_metrics_df.select(
        "batch_no",
        "action_type",
        "rows_written",
        "first_insert_dt",
        "last_insert_dt",
        "target_rows",
    )


BATCHED_OVERWRITE_LOAD_SQL = f"""
SELECT batch_no, if(batch_no = 1, 'Overwrite', 'append') AS action_type, count(*) AS rows_written,
       min(insert_dt) AS first_insert_dt, max(insert_dt) AS last_insert_dt,
       (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS target_rows
FROM ({BATCH_NUMBERS_SQL}) GROUP BY batch_no"""


def batched_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all order lines into their target in ten ordered batches, returning one audit row per batch.

    The final target is the same as after a single merge. ``overall_health`` exceeds 1 when a batch updates
    keys that are duplicated in the target.
    """
    workspace = Workspace(spark, data_dir)
    workspace.copy_target(BATCHED_ORDER_LINES_SPEC.target)
    count_columns = [
        "source_records_count",
        "insert_record_count",
        "update_record_count",
    ]
    return _load_with_batch_metrics(workspace, BATCHED_ORDER_LINES_SPEC).select(
        "batch_no", *count_columns, "overall_health", "target_rows"
    )


BATCHED_MERGE_LOAD_SQL = f"""
WITH stored AS (SELECT order_id, line_no, count(*) AS copies FROM raw_order_lines GROUP BY ALL),
batches AS (
    SELECT batch_no, count(*) AS source_records_count, count(*) - count(copies) AS insert_record_count,
           coalesce(sum(copies), 0)::BIGINT AS update_record_count
    FROM ({BATCH_NUMBERS_SQL}) LEFT JOIN stored USING (order_id, line_no) GROUP BY batch_no)
SELECT *, (insert_record_count + update_record_count) / source_records_count AS overall_health,
       ((SELECT count(*) FROM raw_order_lines)
        + sum(insert_record_count) OVER (ORDER BY batch_no))::BIGINT AS target_rows
FROM batches"""


def batched_protected_load(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Load the order lines in ten batches, tokenizing the email and encrypting the remarks.

    Tokenization is deterministic, so tokens are consistent across batches. Returns each stored line with
    an added decrypted remarks column.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(
        BATCHED_ORDER_LINES_SPEC,
        mode=APPEND,
        tokenize={"ship_to_email": "email"},
        encrypt=("remarks",),
    )
    workspace.loader(keys).load(
        "order lines", workspace.source("src_order_lines"), spec
    )
    return workspace.raw.read(spec.target).select(
        "order_id",
        "line_no",
        "insert_dt",
        "ship_to_email",
        "ship_to_email_tokenized",
        "remarks",
        decrypt(F.col("remarks"), keys.column).alias("remarks_decrypted"),
    )


def _load_with_batch_metrics(workspace: Workspace, spec: LoadSpec) -> DataFrame:
    """Load the order lines and return each batch's audit row with its time range and post-write target row count."""
    batch_metrics = []

    def record_batch_metrics(step: LoadStep, batch_df: DataFrame) -> None:
        batch_metrics.append(
            (
                step.number,
                *FrameSource(batch_df).time_range("insert_dt"),
                workspace.raw.read(spec.target).count(),
            )
        )

    loader = workspace.loader(after_write=record_batch_metrics)
    loader.load("order lines", workspace.source("src_order_lines"), spec)
    schema = "batch_no int, first_insert_dt timestamp, last_insert_dt timestamp, target_rows bigint"
    audit_df = (
        loader.log.audit_rows()
        .filter("source_records_count > 0")
        .withColumnRenamed("step_no", "batch_no")
    )
    return audit_df.join(
        literal_rows(workspace.spark, batch_metrics, schema), "batch_no"
    )
