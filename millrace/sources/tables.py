"""The source interface used by loads, and the sources that Spark reads natively."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import MissingTableError, ConfigurationError
from millrace.functions.names import named
from millrace.functions.times import from_micros
from millrace.tables.files import HadoopPath
from millrace.tables.schema import require_columns
from millrace.tables.store import get_short_name

WATERMARK_PLACEHOLDER = "{}"
GLOB_CHARACTERS = "\\*?[]{},^"


class Source(Protocol):
    """A source table that supports filter and aggregate pushdown before any rows are fetched."""

    def read(self) -> DataFrame:
        """Return the source rows."""

    def held(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that provides the rows for repeated scans."""

    def layout(self) -> DataFrame:
        """Return an empty DataFrame with the source schema."""

    def count(self) -> int:
        """Return the row count."""

    def time_range(self, column: str) -> tuple[datetime | None, datetime | None]:
        """Return the minimum and maximum timestamps of a column, in UTC."""

    def changed_since(self, condition: str, watermark: datetime) -> "Source":
        """Filter by a SQL condition, substituting the watermark for each ``{}``."""

    def between(
        self,
        column: str,
        start: datetime,
        end: datetime | None,
        split_points: Sequence[datetime] = (),
    ) -> "Source":
        """Filter to timestamps in ``[start, end)``, with no upper bound if ``end`` is None.

        Database sources run a separate query for each interval delimited by ``split_points``.
        """


@dataclass(frozen=True)
class FrameSource:
    """A ``Source`` backed by any DataFrame; Catalyst pushes its filters down to the scan."""

    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows

    def held(self) -> AbstractContextManager[DataFrame]:
        return nullcontext(self.rows)

    def layout(self) -> DataFrame:
        return self.rows.filter(F.lit(False))

    def count(self) -> int:
        return self.rows.count()

    def time_range(self, column: str) -> tuple[datetime | None, datetime | None]:
        require_columns(self.rows, [column], "to split by")
        micros = F.unix_micros(named(column).cast("timestamp"))
        min_micros, max_micros = self.rows.agg(F.min(micros), F.max(micros)).first()
        return from_micros(min_micros), from_micros(max_micros)

    def changed_since(self, condition: str, watermark: datetime) -> "FrameSource":
        watermark_literal = f"TIMESTAMP '{watermark.isoformat()}'"
        try:
            return FrameSource(
                self.rows.filter(
                    condition.replace(WATERMARK_PLACEHOLDER, watermark_literal)
                )
            )
        except AnalysisException as error:
            raise ConfigurationError(
                f"unusable change condition {condition!r}"
            ) from error

    def between(
        self,
        column: str,
        start: datetime,
        end: datetime | None,
        split_points: Sequence[datetime] = (),
    ) -> Source:
        df = self.rows.filter(named(column) >= start)
        return FrameSource(df if end is None else df.filter(named(column) < end))


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read a table, resolved by the last component of its qualified name."""
        if not HadoopPath(self.spark, self._location(table)).exists():
            raise MissingTableError(f"there is no table {table!r} in {self.path}")
        return self.spark.read.parquet(self._location(table))

    def stream(self, table: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into multiple micro-batches."""
        reader = self.spark.readStream.schema(self.read(table).schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(exact_glob(self._location(table)))

    def _location(self, table: str) -> str:
        return f"{self.path}/{get_short_name(table)}.parquet"


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that ``text`` matches literally."""
    return "".join(
        f"\\{character}" if character in GLOB_CHARACTERS else character
        for character in text
    )


def exact_glob(path: str) -> str:
    """Return a glob matching only this path, so a stream accepts a single file or a directory that doesn't exist yet."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
