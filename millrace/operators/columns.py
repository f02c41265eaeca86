"""Derived columns added during a load: enrichments, month code and load timestamp."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import ConfigurationError
from millrace.functions.names import named
from millrace.functions.text import substring_after_last
from millrace.functions.times import to_utc, to_year_month_code
from millrace.tables.schema import require_columns

MONTH_COLUMN = "year_month_code"
LOAD_TIME_COLUMN = "delta_insert_timestamp"
# Partition column for keyed tables without a month code, so that a merge rewrites only the affected buckets.
KEY_BUCKET_COLUMN = "key_bucket"
NUM_KEY_BUCKETS = 16

Enrichments = Mapping[str, Callable[[DataFrame], DataFrame]]


def add_email_domain(rows: DataFrame, email: str = "cust_hier5_name") -> DataFrame:
    """Add ``domain``, the part of the email address after the last '@', without trimming or validation."""
    require_columns(rows, [email], "to take the domain from")
    return rows.withColumn("domain", substring_after_last(named(email), "@"))


# Registry of enrichments that an entity's additional_configuration can reference.
ENRICHMENTS: Enrichments = {"add_domain_field": add_email_domain}


def apply_enrichment(
    rows: DataFrame, name: str | None, enrichments: Enrichments = ENRICHMENTS
) -> DataFrame:
    """Apply the named enrichment, if any. Raises ``ConfigurationError`` for an unknown name."""
    if not name:
        return rows
    if name not in enrichments:
        raise ConfigurationError(
            f"unknown enrichment {name!r}; known are {sorted(enrichments)}"
        )
    return enrichments[name](rows)


def with_month_code(rows: DataFrame, time_column: str) -> DataFrame:
    """Add the month code column used to partition target tables."""
    require_columns(rows, [time_column], "to take the month from")
    return rows.withColumn(MONTH_COLUMN, to_year_month_code(named(time_column)))


def with_key_bucket(
    rows: DataFrame, key_columns: Sequence[str], num_buckets: int = NUM_KEY_BUCKETS
) -> DataFrame:
    """Add the hash bucket of each row's key."""
    return rows.withColumn(
        KEY_BUCKET_COLUMN,
        F.pmod(F.xxhash64(*map(named, key_columns)), F.lit(num_buckets)).cast("int"),
    )


def add_load_metadata(
    rows: DataFrame, load_time: datetime, month_from: str | None = None
) -> DataFrame:
    """Add a constant load timestamp and, if ``month_from`` is given, the month code derived from it."""
    if month_from:
        rows = with_month_code(rows, month_from)
    return rows.withColumn(LOAD_TIME_COLUMN, F.lit(to_utc(load_time)))


def restore_column_order(target_df: DataFrame) -> DataFrame:
    """Drop the key bucket and restore the column order at load time; the catalog lists the month code last."""
    return target_df.select(
        *map(
            named,
            sorted(
                target_df.drop(KEY_BUCKET_COLUMN).columns, key=LOAD_TIME_COLUMN.__eq__
            ),
        )
    )
