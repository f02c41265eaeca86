"""Read plain files on the executors, given a DataFrame of ``file_path``, ``location`` and ``size``.

Files deleted after they were listed produce no rows.
"""

from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from millrace.session import shuffle_width
from millrace.sources.delimited import BLOCK_BYTES, iter_block_batches
from millrace.tables.files import open_in_task, get_task_file_system

BLOCK_SCHEMA = pa.schema({"file_path": pa.string(), "block": pa.binary()})


def read_line_blocks(files_df: DataFrame) -> DataFrame:
    """Read files as blocks of complete lines. Large files are split; a line belongs to the split it starts in."""
    spark = files_df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def read_split(file_path: str, location: str, start: int) -> Iterator[dict]:
        with suppress(FileNotFoundError), open_in_task(location) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            while block := file.read(
                min(max(start + split_bytes - file.tell(), 0), BLOCK_BYTES)
            ):
                yield {
                    "file_path": file_path,
                    "block": (
                        block if block.endswith(b"\n") else block + file.readline()
                    ),
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        return iter_block_batches(
            (row for split in splits for row in read_split(**split)), BLOCK_SCHEMA
        )

    start_offsets = F.expr(
        f"explode(sequence(0, greatest(size - 1, 0), {split_bytes})) AS start"
    )
    total_bytes = (
        0
        if files_df.isStreaming
        else files_df.agg(F.zeroifnull(F.sum("size"))).first()[0]
    )
    num_partitions = max(shuffle_width(spark), total_bytes // split_bytes + 1)
    splits_df = files_df.select("file_path", "location", start_offsets).repartition(
        num_partitions
    )
    return splits_df.mapInArrow(read_partition, from_arrow_schema(BLOCK_SCHEMA))


def read_columnar_files(
    files_df: DataFrame, file_format: str, schema: StructType
) -> DataFrame:
    """Read Parquet or ORC files, adding the source ``file_path`` to each row."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            fs, path = get_task_file_system(file["location"])
            with suppress(FileNotFoundError):
                for record_batch in ds.dataset(
                    [path], arrow_schema, file_format, fs
                ).to_batches():
                    yield record_batch.add_column(
                        0, "file_path", pa.repeat(file["file_path"], len(record_batch))
                    )

    output_schema = StructType(
        [StructField("file_path", StringType()), *schema.toNullable()]
    )
    return (
        files_df.where("size > 0")
        .repartition(shuffle_width(files_df.sparkSession), "file_path")
        .mapInArrow(read_partition, output_schema)
    )
