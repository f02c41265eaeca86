"""Stream table rows into tokenized and encrypted copies, current-state tables and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.monitoring.audit import compute_daily_totals
from millrace.operators.columns import (
    KEY_BUCKET_COLUMN,
    NUM_KEY_BUCKETS,
    with_key_bucket,
    with_month_code,
)
from millrace.operators.merge import has_non_null_key, upsert_latest
from millrace.operators.protection import encrypt_columns
from millrace.operators.vault import attach_tokens
from millrace.session import preferring
from millrace.streaming.sinks import StreamSink
from millrace.tables.literal import literal_rows
from millrace.tables.scratch import pin


def load_protected(
    stream_df: DataFrame,
    sink: StreamSink,
    *,
    month_from: str,
    tokenize: Mapping[str, str],
    vault: DataFrame,
    encrypt: Sequence[str],
    column_key: bytes | None,
) -> None:
    """Append a stream's new rows, adding a month code and vault tokens and encrypting the ``encrypt`` columns.

    The vault is joined per micro-batch, where a skewed join key can be spread across tasks.
    """

    def protect(df: DataFrame) -> DataFrame:
        return encrypt_columns(
            attach_tokens(with_month_code(df, month_from), tokenize, vault),
            encrypt,
            column_key,
        )

    sink.create_for_batches(
        protect(literal_rows(sink.store.spark, [], stream_df.schema.toDDL())).schema
    )
    sink.process_available(
        stream_df,
        lambda batch_df, batch_id: sink.put_batch(protect(batch_df), batch_id),
    )


def upsert_changes(
    changes_df: DataFrame,
    sink: StreamSink,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
    num_buckets: int = NUM_KEY_BUCKETS,
) -> None:
    """Upsert the latest version of each key, tolerating duplicate and out-of-order changes.

    Each micro-batch rewrites only the affected key buckets. ``num_buckets`` must not change once the table exists.
    """
    null_key_sink = get_null_key_sink(sink)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_key_sink.put_batch(
            batch_df.filter(~has_non_null_key(key_columns)), batch_id
        )
        upsert_latest(
            sink.store,
            sink.table,
            with_key_bucket(
                batch_df.filter(has_non_null_key(key_columns)), key_columns, num_buckets
            ),
            key_columns,
            version_columns,
        )

    sink.store.create(
        sink.table, with_key_bucket(changes_df, key_columns).schema, KEY_BUCKET_COLUMN
    )
    null_key_sink.create_for_batches(changes_df.schema)
    sink.process_available(changes_df, upsert_batch)


def get_null_key_sink(sink: StreamSink) -> StreamSink:
    """Return the sink for changes that ``upsert_changes`` quarantines because their key is null."""
    return sink.beside("keyless")


def maintain_daily_totals(audit_df: DataFrame, sink: StreamSink) -> None:
    """Incrementally update a table of load totals per day and write mode.

    No watermark is used because late audit rows must always be counted; the state is one row per
    day and mode. ``load_count`` increases monotonically, so it serves as the version column.
    """
    totals_df = compute_daily_totals(audit_df)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest(
            sink.store,
            sink.table,
            pin(batch_df),
            ["load_day", "action_type"],
            ["load_count"],
        )

    sink.store.create(sink.table, totals_df.schema)
    # Each shuffle partition writes state files on every micro-batch, so use few partitions for this small state.
    with preferring(sink.store.spark, {"spark.sql.shuffle.partitions": "4"}):
        sink.process_available(totals_df, upsert_batch, mode="update")
