"""Shared test helpers."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from millrace.functions.crypto import SecretKeys
from millrace.jobs import Job
from millrace.tables.store import TableStore

# Dummy keys for tests only.
KEYS = SecretKeys(
    token=b"test-token-key",
    column=b"test-column-key!",
    file=b"test-file-key-24-bytes!!",
)
LOAD_TIME = datetime(2024, 6, 30, 20, 45, tzinfo=UTC)


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison that counts duplicates.

    Timezone-aware timestamps are converted to UTC, and floats are rounded to nine significant digits.
    """
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_normalize_value(row) for row in rows)


def list_table_names(store: TableStore) -> set[str]:
    """Return the names of all tables in the store, including intermediate tables."""
    return {
        row.tableName
        for row in store.spark.sql(f"SHOW TABLES IN {store.database}").collect()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain('formatted')``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def zipped(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive. Member names ending in '/' become directory entries."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert to_multiset(df) == to_multiset(expected)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, jobs: Mapping[str, Job], *args
) -> Iterator[dict[str, Future]]:
    """Submit the jobs named by the ``job`` parameter of the module's selected tests and yield their futures.

    The jobs run concurrently because a single job leaves most cores idle.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    job_names = [item.callspec.params["job"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(jobs[name], *args) for name in job_names}


def _normalize_value(value):
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return float(f"{value:.9g}") if isinstance(value, float) else value
