"""Extract write metrics from target commit histories and reconcile them with the audit table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import as_count
from millrace.operators.ordering import with_running_aggregate
from millrace.operators.skew import get_latest_per_key

# Maps each audit action type to the operation name recorded in the commit history.
OPERATION_BY_ACTION = {
    "Overwrite": "CREATE OR REPLACE TABLE AS SELECT",
    "append": "WRITE",
    "Merge": "MERGE",
}
HISTORY_KEY_COLUMNS = ["table_name", "operation_name"]


def rows_added() -> Column:
    """Return a commit's output row count (inserted rows for a merge), or null if missing or malformed."""
    metric_key = F.when(
        F.col("operation_name") == OPERATION_BY_ACTION["Merge"], "numTargetRowsInserted"
    ).otherwise("numOutputRows")
    return as_count(F.try_element_at("operation_metrics", metric_key))


def get_latest_writes(commits_df: DataFrame) -> DataFrame:
    """Return each table's latest overwrite and latest append by version, with their output row counts."""
    writes_df = commits_df.filter(
        F.col("operation_name").isin(
            OPERATION_BY_ACTION["Overwrite"], OPERATION_BY_ACTION["append"]
        )
    )
    write_counts_df = writes_df.select(
        *HISTORY_KEY_COLUMNS,
        "commit_version",
        "committed_at",
        rows_added().alias("output_rows"),
    )
    return get_latest_per_key(write_counts_df, HISTORY_KEY_COLUMNS, ["commit_version"])


def reconcile_audit_with_commits(
    audit_df: DataFrame, commits_df: DataFrame
) -> DataFrame:
    """Match each audit row to the highest version committed at or before its time, and add a ``verdict``.

    This is an as-of join on table and operation, implemented as a union and a running maximum of the
    version, so a table with a long history needs only a sort instead of a many-to-many join.
    """
    operation = F.coalesce(
        *[
            F.when(F.col("action_type") == action, name)
            for action, name in OPERATION_BY_ACTION.items()
        ]
    )
    audit_columns = ["table_name", "data_time", "action_type", "insert_record_count"]
    audit_events_df = audit_df.select(
        *audit_columns, operation.alias("operation_name"), F.lit(True).alias("is_audit")
    )
    commit_events_df = commits_df.filter(
        F.col("operation_name").isin(*OPERATION_BY_ACTION.values())
    ).select(
        *HISTORY_KEY_COLUMNS,
        F.col("committed_at").alias("data_time"),
        F.lit(False).alias("is_audit"),
        F.struct("commit_version", rows_added().alias("committed_rows")).alias(
            "commit"
        ),
    )
    events_df = audit_events_df.unionByName(commit_events_df, allowMissingColumns=True)
    counts_match = F.col("commit.committed_rows") == F.col("insert_record_count")
    verdict = (
        F.when(F.col("commit").isNull(), "no_commit")
        .when(counts_match.isNull(), "no_count")
        .when(counts_match, "match")
        .otherwise("mismatch")
    )
    return (
        with_running_aggregate(
            events_df, HISTORY_KEY_COLUMNS, ["data_time", "is_audit"], "commit", F.max
        )
        .filter("is_audit")
        .select(*audit_columns, "commit.*", verdict.alias("verdict"))
    )
