"""Single-table load jobs: full refreshes, incremental loads, and merges of successive extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.crypto import SecretKeys, decrypt
from millrace.jobs.workspace import (
    NIGHT_RUN_TIME,
    SAMPLE_KEYS,
    LOAD_METADATA_COLUMNS_SQL,
    Workspace,
)
from millrace.loads.bronze import publish_table
from millrace.loads.loader import Loader
from millrace.loads.spec import IncrementalSpec, LoadSpec
from millrace.operators.columns import MONTH_COLUMN, restore_column_order
from millrace.operators.merge import count_partition_changes
from millrace.plans.entities import APPEND, MERGE, OVERWRITE
from millrace.sources.tables import FrameSource
from millrace.tables.literal import literal_rows
from millrace.tables.scratch import pin

# Load specs for the dataset's target tables.
ORDER_LINES_SPEC = LoadSpec(
    "raw_order_lines", MERGE, key=("order_id", "line_no"), month_from="insert_dt"
)
ORDER_LINES_INCREMENT = IncrementalSpec(
    "insert_dt", "insert_dt >= {} or update_dt >= {}", lookback_days=2
)
PAYMENTS_SPEC = LoadSpec("raw_payments", APPEND, month_from="insert_dt")
PAYMENTS_INCREMENT = IncrementalSpec("insert_dt", "insert_dt >= {}", lookback_days=1)
SERIALS_SPEC = LoadSpec(
    "raw_serials", MERGE, key=("serial_no",), latest_by=("change_id",)
)

ORDER_WATERMARK_CTE = """mark AS (
    SELECT (max(insert_dt) AT TIME ZONE 'UTC')::DATE AS newest_day,
           (newest_day - 2)::TIMESTAMP AT TIME ZONE 'UTC' AS start FROM raw_order_lines)"""

MERGED_ORDER_LINES_CTE = f"""{ORDER_WATERMARK_CTE},
changes AS (SELECT s.*, {LOAD_METADATA_COLUMNS_SQL} FROM src_order_lines s, mark
            WHERE start IS NULL OR insert_dt >= start OR update_dt >= start),
merged AS (SELECT c.* FROM changes c LEFT JOIN raw_order_lines t USING (order_id, line_no)
           UNION ALL SELECT * FROM raw_order_lines ANTI JOIN changes USING (order_id, line_no))"""


def full_refresh_load(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Fully refresh the customers: add the domain, tokenize, encrypt, overwrite the target and audit the load.

    Email and phone keep their values and get additional token columns; tax ID and credit limit are stored
    only as ciphertext. Returns the target.
    """
    workspace = Workspace(spark, data_dir)
    spec = LoadSpec(
        "raw_customers",
        OVERWRITE,
        enrichment="add_domain_field",
        tokenize={"cust_hier5_name": "email", "phone": "phone"},
        encrypt=("tax_id", "credit_limit"),
    )
    workspace.loader(keys).load("customers", workspace.source("src_customers"), spec)
    return workspace.raw.read(spec.target)


def incremental_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order lines that are new or changed since the target's watermark.

    A two-day lookback captures late-arriving rows. A line whose insert time changed moves to its new
    month partition, and source deletes are not propagated. Returns the target.
    """
    workspace = Workspace(spark, data_dir)
    workspace.copy_target(ORDER_LINES_SPEC.target)
    workspace.loader().load(
        "order lines",
        workspace.source("src_order_lines"),
        ORDER_LINES_SPEC,
        ORDER_LINES_INCREMENT,
    )
    return restore_column_order(workspace.raw.read(ORDER_LINES_SPEC.target))


INCREMENTAL_MERGE_LOAD_SQL = f"WITH {MERGED_ORDER_LINES_CTE} SELECT * FROM merged"


def incremental_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payments since the target's watermark, adding the month code and load timestamp.

    Payments have no key, so rows within the one-day lookback window are appended again;
    ``append_overlap_cleanup`` removes these duplicates. Returns the target.
    """
    workspace = Workspace(spark, data_dir)
    workspace.copy_target(PAYMENTS_SPEC.target)
    workspace.loader().load(
        "payments", workspace.source("src_payments"), PAYMENTS_SPEC, PAYMENTS_INCREMENT
    )
    return restore_column_order(workspace.raw.read(PAYMENTS_SPEC.target))


INCREMENTAL_APPEND_LOAD_SQL = f"""
WITH mark AS (SELECT ((max(insert_dt) AT TIME ZONE 'UTC')::DATE - 1)::TIMESTAMP AT TIME ZONE 'UTC' AS start
              FROM raw_payments)
SELECT * FROM raw_payments
UNION ALL SELECT s.*, {LOAD_METADATA_COLUMNS_SQL} FROM src_payments s, mark WHERE start IS NULL OR insert_dt >= start"""


def first_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same merge load twice: the first run creates the target and the second is incremental.

    A new entity needs no separate initial load. Returns one row per run with its load counts and the
    resulting row counts of the target and audit tables.
    """
    workspace = Workspace(spark, data_dir)
    run_metrics = []
    loader = workspace.loader()
    source = workspace.source("src_order_lines")
    spec = replace(ORDER_LINES_SPEC, batch_order=("insert_dt", *ORDER_LINES_SPEC.key))
    for run_no in (1, 2):
        result = loader.load(f"run {run_no}", source, spec, ORDER_LINES_INCREMENT)
        row_counts = (
            workspace.raw.read(ORDER_LINES_SPEC.target).count(),
            loader.log.audit_rows().count(),
        )
        run_metrics.append(
            (run_no, result.rows_read, result.inserted, result.updated, *row_counts)
        )
    schema = "run_no int, rows_read bigint, inserted bigint, updated bigint, target_rows bigint, audit_rows bigint"
    return literal_rows(spark, run_metrics, schema)


FIRST_MERGE_LOAD_SQL = """
WITH mark AS (SELECT ((max(insert_dt) AT TIME ZONE 'UTC')::DATE - 2)::TIMESTAMP AT TIME ZONE 'UTC' AS start
              FROM src_order_lines),
counts AS (SELECT count(*) AS total,
                  count(*) FILTER (start IS NULL OR insert_dt >= start OR update_dt >= start) AS again
           FROM src_order_lines, mark)
SELECT 1 AS run_no, total AS rows_read, total AS inserted, 0 AS updated, total AS target_rows,
       0::BIGINT AS audit_rows FROM counts
UNION ALL SELECT 2, again, 0, again, total, 1 FROM counts"""


def extract_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successive serial-number extracts into one table, which has no month code column.

    A later extract takes precedence even if it contains an older change. Rows with a null serial number
    never match and are all inserted. Returns the target.
    """
    workspace = Workspace(spark, data_dir)
    return _merge_extracts(
        workspace.loader(), workspace.inputs.read("serial_extracts"), SERIALS_SPEC
    )


EXTRACT_MERGE_LOAD_SQL = """
SELECT *, TIMESTAMPTZ '2024-06-30 20:45:00+00' AS delta_insert_timestamp FROM serial_extracts
QUALIFY serial_no IS NULL OR row_number() OVER (PARTITION BY serial_no ORDER BY extract_no DESC, change_id DESC) = 1"""


def protected_merge_load(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Merge successive extracts, tokenizing and encrypting the owner's email before any write.

    Tokens are stable across extracts, so owners can be linked without storing plaintext addresses.
    Returns one row per serial number with an added decrypted email column.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(
        SERIALS_SPEC, tokenize={"owner_email": "email"}, encrypt=("owner_email",)
    )
    changes_df = workspace.inputs.read("serial_extracts").filter(
        F.col("serial_no").isNotNull()
    )
    return _merge_extracts(workspace.loader(keys), changes_df, spec).select(
        "serial_no",
        "change_id",
        "extract_no",
        "unit_status",
        "owner_email",
        "owner_email_tokenized",
        decrypt(F.col("owner_email"), keys.column).alias("email_decrypted"),
    )


def merge_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an increment into a target partitioned by month, and report the changes per partition.

    The metrics show which partitions the merge has to rewrite, and why. For every month,
    ``rows_after = rows_before + inserted + moved_in - moved_out``.
    """
    workspace = Workspace(spark, data_dir)
    spec = ORDER_LINES_SPEC
    workspace.copy_target(spec.target)
    loader = workspace.loader()
    target_df = workspace.raw.read(spec.target)
    incremental_source = ORDER_LINES_INCREMENT.narrow(
        workspace.source("src_order_lines"), target_df, NIGHT_RUN_TIME
    )
    change_counts_df = pin(
        count_partition_changes(
            loader.prepare(incremental_source.read(), spec),
            target_df,
            spec.key,
            MONTH_COLUMN,
        )
    )
    loader.load("order lines", incremental_source, spec)
    final_counts_df = (
        workspace.raw.read(spec.target)
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias("rows_after"))
    )
    metrics_df = change_counts_df.unionByName(final_counts_df, allowMissingColumns=True)
    return metrics_df.groupBy(MONTH_COLUMN).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in metrics_df.columns[1:]]
    )


MERGE_MONTH_CHANGES_SQL = f"""
WITH {MERGED_ORDER_LINES_CTE},
pairs AS (SELECT c.year_month_code AS new, t.year_month_code AS old, t.order_id IS NOT NULL AS matched
          FROM changes c LEFT JOIN raw_order_lines t ON c.order_id = t.order_id AND c.line_no = t.line_no),
facts(year_month_code, fact) AS (
    SELECT year_month_code, 'before' FROM raw_order_lines
    UNION ALL SELECT year_month_code, 'after' FROM merged
    UNION ALL SELECT new, if(matched, if(old IS DISTINCT FROM new, 'in', 'stays'), 'new') FROM pairs
    UNION ALL SELECT old, 'out' FROM pairs WHERE matched AND old IS DISTINCT FROM new)
SELECT year_month_code, count(*) FILTER (fact = 'before') AS rows_before, count(*) FILTER (fact = 'new') AS inserted,
       count(*) FILTER (fact = 'stays') AS updated_in_place, count(*) FILTER (fact = 'in') AS moved_in,
       count(*) FILTER (fact = 'out') AS moved_out, count(*) FILTER (fact = 'after') AS rows_after
FROM facts GROUP BY 1"""


def table_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw payments as a bronze table, then refresh it by overwriting its contents.

    The table is an exact copy, with no added columns, filtering, tokenization or encryption. Returns the bronze table.
    """
    workspace = Workspace(spark, data_dir)
    for _ in ("publish", "refresh"):
        publish_table(
            workspace.inputs.read, "raw_payments", workspace.bronze, "payments"
        )
    return workspace.bronze.read("payments")


TABLE_TO_BRONZE_SQL = "SELECT * FROM raw_payments"


def _merge_extracts(loader: Loader, changes_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Merge the extracts in delivery order, keeping the latest change per serial number within each extract."""
    for (extract_no,) in sorted(changes_df.select("extract_no").distinct().collect()):
        loader.load(
            f"extract {extract_no}",
            FrameSource(changes_df.filter(F.col("extract_no") == extract_no)),
            spec,
        )
    loader.targets.create(spec.target, loader.prepare(changes_df, spec).schema)
    return restore_column_order(loader.targets.read(spec.target))
