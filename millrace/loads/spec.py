"""Specifications for loads, incremental reads and backfills."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millrace.errors import ConfigurationError
from millrace.operators.chunks import MONTHS_PER_CHUNK
from millrace.operators.columns import KEY_BUCKET_COLUMN, NUM_KEY_BUCKETS, MONTH_COLUMN
from millrace.operators.watermark import watermark
from millrace.plans.entities import MERGE, WRITE_MODES
from millrace.sources.tables import Source

# Loads with at least BATCHING_THRESHOLD_ROWS rows are written in BATCH_COUNT batches.
BATCHING_THRESHOLD_ROWS = 1_000_000
BATCH_COUNT = 10
# Maximum expected age of the latest rows in a target that is loaded at least monthly.
DEFAULT_MAX_AGE = timedelta(days=45)


@dataclass(frozen=True)
class LoadSpec:
    """Settings that control how rows are prepared and written.

    Attributes:
        target: Target table name, recorded verbatim in audit rows.
        mode: 'overwrite', 'append' or 'merge'.
        key: Merge key columns.
        latest_by: Ordering columns for deduplicating a merge source; the greatest value per key is kept.
        month_from: Time column used to derive the month code, which partitions a new target.
        enrichment: Name of an enrichment to apply before tokenization and encryption.
        tokenize: Columns to tokenize, mapped to their data classes.
        encrypt: Columns to encrypt in place, after tokenization.
        batch_order: Sort columns for splitting a large load into batches; empty disables batching.
        batch_from_rows: Minimum row count for batching; 0 forces batching.
        batch_count: Number of batches.
        key_buckets: Partition count for a new merge target without month partitions. Can be changed later.
    """

    target: str
    mode: str
    key: tuple[str, ...] = ()
    latest_by: tuple[str, ...] = ()
    month_from: str | None = None
    enrichment: str | None = None
    tokenize: Mapping[str, str] = field(default_factory=dict)
    encrypt: tuple[str, ...] = ()
    batch_order: tuple[str, ...] = ()
    batch_from_rows: int = BATCHING_THRESHOLD_ROWS
    batch_count: int = BATCH_COUNT
    key_buckets: int = NUM_KEY_BUCKETS

    def __post_init__(self):
        if not self.target:
            raise ConfigurationError("a load needs a target table")
        if self.mode not in WRITE_MODES:
            raise ConfigurationError(
                f"the write mode is {self.mode!r}, not one of {WRITE_MODES}"
            )
        if (self.mode == MERGE or self.latest_by) and not self.key:
            raise ConfigurationError("a merge needs key columns")
        self.require_clear(*self.key, *self.batch_order, self.month_from)

    @property
    def partition(self) -> str | None:
        """The partition column to use if this load creates the target."""
        if self.month_from:
            return MONTH_COLUMN
        return KEY_BUCKET_COLUMN if self.mode == MERGE else None

    def require_clear(self, *columns: str | None) -> None:
        """Raise if a key, sort or time column is encrypted, since ciphertext is non-deterministic."""
        encrypted_columns = [column for column in columns if column in self.encrypt]
        if encrypted_columns:
            raise ConfigurationError(
                f"columns that steer the load cannot be encrypted: {encrypted_columns}"
            )


@dataclass(frozen=True)
class IncrementalSpec:
    """Watermark settings that select the source rows for an incremental load.

    The watermark is the target's maximum ``column`` value minus ``lookback_days``, truncated to
    midnight UTC. It replaces each ``{}`` placeholder in the SQL ``condition``.
    """

    column: str | None
    condition: str | None
    lookback_days: int | None = 0

    def narrow(
        self, source: Source, target_df: DataFrame, load_time: datetime
    ) -> Source:
        """Filter the source by the target's watermark, or return it unfiltered if there is no watermark yet."""
        if not self.column or not self.condition or self.lookback_days is None:
            if target_df.isEmpty():
                return source
            raise ConfigurationError(
                f"an incremental load needs a column, a condition and a look-back: {self}"
            )
        start_time = watermark(
            target_df,
            self.column,
            self.lookback_days,
            recent=load_time - DEFAULT_MAX_AGE,
        )
        return (
            source
            if start_time is None
            else source.changed_since(self.condition, start_time)
        )


@dataclass(frozen=True)
class BackfillSpec:
    """Chunking settings for a backfill: the time column, chunk interval and number of months per write.

    An interruption loses at most one write. Each write contains at least one chunk.
    """

    column: str
    recurrence: str
    months_per_write: int = 12

    def __post_init__(self):
        if not self.column or self.recurrence not in MONTHS_PER_CHUNK:
            raise ConfigurationError(
                f"a backfill needs a column and a recurrence of {tuple(MONTHS_PER_CHUNK)}: {self}"
            )

    @property
    def chunks_per_write(self) -> int:
        """The number of chunks in one write."""
        return max(self.months_per_write // MONTHS_PER_CHUNK[self.recurrence], 1)
