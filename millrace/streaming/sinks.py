"""Write a stream to a table with exactly-once semantics."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from millrace.operators.columns import KEY_BUCKET_COLUMN
from millrace.session import preferring
from millrace.tables.store import TableStore, get_short_name

BATCH_ID_COLUMN = "ingest_batch"

ProcessBatch = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamSink:
    """The target table of a stream. The table and its checkpoint state must be kept or deleted together.

    Streams that take turns writing to the same table each need a unique ``stream`` name.
    """

    store: TableStore
    table: str
    progress_root: str
    stream: str = "main"

    @property
    def progress(self) -> str:
        """The directory that holds this stream's checkpoint state."""
        return (
            f"{self.progress_root}/{get_short_name(self.table).lower()}/{self.stream}"
        )

    def batch_name(self, batch_id: int | str) -> str:
        """Return the partition value for one of this stream's micro-batches."""
        return f"{self.stream}-{batch_id}"

    def beside(self, suffix: str) -> "StreamSink":
        """Return a sink for an auxiliary table written by the same stream, such as its quarantine table."""
        return replace(self, table=f"{self.table}_{suffix}")

    def read(self) -> DataFrame:
        """Return the rows loaded so far."""
        return self.store.read(self.table).drop(BATCH_ID_COLUMN, KEY_BUCKET_COLUMN)

    def append_available(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to each new micro-batch and append the result exactly once."""
        self.create_for_batches(transform(stream).schema)
        self.process_available(
            stream,
            lambda batch_df, batch_id: self.put_batch(transform(batch_df), batch_id),
        )

    def process_available(
        self, stream: DataFrame, process_batch: ProcessBatch, mode: str = "append"
    ) -> None:
        """Call ``process_batch`` on each new micro-batch. The last batch may be replayed after a restart."""
        with self._tuned_for_small_files():
            self._writer(stream).outputMode(mode).foreachBatch(
                process_batch
            ).start().awaitTermination()

    def create_for_batches(self, schema: StructType) -> None:
        """Create the target table for ``put_batch``, partitioned by batch."""
        self.store.create(
            self.table,
            StructType([*schema, StructField(BATCH_ID_COLUMN, StringType())]),
            partition_by=BATCH_ID_COLUMN,
        )

    def put_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch by overwriting its own partition, so that replays are idempotent."""
        batch_df = df.withColumn(BATCH_ID_COLUMN, F.lit(self.batch_name(batch_id)))
        self.store.replace_partitions(self.table, batch_df, clustered=True)

    def _tuned_for_small_files(self) -> AbstractContextManager[None]:
        """Override Spark's defaults, which use a listing task per file, and a task and output file per 32 files."""
        spark = self.store.spark
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "256k",
        }
        return preferring(spark, settings)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.progress}/checkpoint"
        ).trigger(availableNow=True)
