"""Structured Streaming jobs that read from append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.crypto import SecretKeys, decrypt
from millrace.jobs.workspace import SAMPLE_KEYS, Workspace
from millrace.streaming.tables import maintain_daily_totals, load_protected


def stream_table_protect(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Stream the payments into a bronze table with a month code, vault token and encrypted account.

    Emails missing from the vault get a null token. Returns the table with the decrypted account as an
    extra column.
    """
    workspace = Workspace(spark, data_dir)
    sink = workspace.sink("payments")
    load_protected(
        workspace.inputs.stream("src_payments"),
        sink,
        month_from="insert_dt",
        tokenize={"payer_email": "email"},
        vault=workspace.inputs.read("token_vault"),
        encrypt=["payer_account"],
        column_key=keys.column,
    )
    return sink.read().withColumn(
        "account_decrypted", decrypt(F.col("payer_account"), keys.column)
    )


def stream_load_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily load totals per write mode from a stream of audit rows, including late arrivals.

    Rows with a null timestamp are excluded. Returns the stored totals.
    """
    workspace = Workspace(spark, data_dir)
    sink = workspace.sink("daily_load_totals")
    maintain_daily_totals(workspace.inputs.stream("load_stats"), sink)
    return sink.read()


STREAM_LOAD_STATS_DAILY_SQL = """
SELECT (data_time AT TIME ZONE 'UTC')::DATE AS load_day, action_type, count(*) AS load_count,
       count(*) FILTER (source_records_count = 0) AS empty_loads,
       coalesce(sum(source_records_count), 0)::BIGINT AS source_total,
       coalesce(sum(insert_record_count), 0)::BIGINT AS inserted_total,
       coalesce(sum(update_record_count), 0)::BIGINT AS updated_total
FROM load_stats WHERE data_time IS NOT NULL GROUP BY ALL"""
