from datetime import date

import pytest
from pyspark.sql import functions as F

from millrace.functions.crypto import decrypt
from millrace.streaming.tables import (
    upsert_changes,
    maintain_daily_totals,
    get_null_key_sink,
    load_protected,
)
from tests.support import KEYS, to_multiset, utc


@pytest.fixture
def grown(spark, frame, tmp_path):
    """Return a helper that appends rows to a Parquet table and returns the table as a streaming DataFrame."""

    def append_and_read_stream(rows, schema):
        frame(rows, schema).write.mode("append").parquet(str(tmp_path / "table"))
        return spark.readStream.schema(schema).parquet(str(tmp_path / "table"))

    return append_and_read_stream


def test_upsert_keeps_latest_version_after_late_and_replayed_changes(
    sink, grown, stop_before_commit
):
    def load(rows):
        upsert_changes(
            grown(rows, "serial string, change int, state string"),
            sink,
            ["serial"],
            ["change"],
        )

    stop_before_commit(
        lambda: load([("a", 5, "newest"), ("b", 1, "old"), (None, 2, "no key")])
    )
    load([("a", 4, "late"), ("b", 3, None), ("b", 3, None), ("A", 6, "other")])
    assert to_multiset(sink.read()) == to_multiset(
        [("a", 5, "newest"), ("b", 3, None), ("A", 6, "other")]
    )
    assert to_multiset(get_null_key_sink(sink).read()) == to_multiset(
        [(None, 2, "no key")]
    )


def test_daily_totals_include_late_rows_without_double_counting(
    sink, grown, stop_before_commit
):
    def load(rows):
        count_columns_ddl = "source_records_count bigint, insert_record_count bigint, update_record_count bigint"
        maintain_daily_totals(
            grown(
                rows, f"data_time timestamp, action_type string, {count_columns_ddl}"
            ),
            sink,
        )

    january_row = (utc("2024-01-01 23:59"), "Merge", 5, 3, None)
    load(
        [january_row, (utc("2024-06-01"), "append", 0, 0, 0), (None, "Merge", 9, 9, 9)]
    )
    stop_before_commit(lambda: load([january_row]))
    load([january_row])
    assert to_multiset(sink.read()) == to_multiset(
        [
            (date(2024, 1, 1), "Merge", 3, 0, 15, 9, 0),
            (date(2024, 6, 1), "append", 1, 1, 0, 0, 0),
        ]
    )


def test_protected_load_writes_each_row_exactly_once(
    sink, grown, frame, stop_before_commit
):
    vault_rows = [("T", "email", "a"), ("P", "phone", "b")]

    def load(rows):
        load_protected(
            grown(rows, "email string, account string, at timestamp"),
            sink,
            month_from="at",
            tokenize={"email": "email"},
            vault=frame(
                vault_rows, "token_value string, data_class string, clear_value string"
            ),
            encrypt=["account"],
            column_key=KEYS.column,
        )

    stop_before_commit(lambda: load([("a", "one", utc("2024-02-01"))] * 2))
    load([("b", None, None)])
    result_df = sink.read().select(
        "email_tokenized", "year_month_code", decrypt(F.col("account"), KEYS.column)
    )
    assert to_multiset(result_df) == to_multiset(
        [("T", "202402", "one"), ("T", "202402", "one"), (None, None, None)]
    )
