"""Discover new files in a landing directory and stream their paths.

Spark's built-in file source ignores empty files and names that start with '.' or '_'. Instead, a
task lists the directory, new files are appended to a manifest, and the stream reads the manifest.
The stream carries only paths; each file is opened by the tasks that need it.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import escape_glob, exact_glob
from millrace.tables.files import HadoopPath, get_task_file_system

MANIFEST_SCHEMA = "file_path string, location string, size bigint"
# By default, Spark skips manifest files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def stream_new_files(
    spark: SparkSession,
    root: str,
    folder: str,
    file_filter: Column,
    manifest_path: str,
    *,
    subfolders: bool,
    per_batch: int,
) -> DataFrame:
    """Append new files in ``root`` + ``folder`` that match ``file_filter`` to the manifest, and return it as a stream.

    Each row has the ``file_path`` (starting at ``folder``) that identifies the file, its fully qualified
    ``location`` and its ``size``. A micro-batch contains at most ``per_batch`` files.
    """
    files_df = _list_files(
        spark, HadoopPath(spark, root + folder).qualified(), folder, subfolders
    ).filter(file_filter)
    if HadoopPath(spark, manifest_path).exists():
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            escape_glob(manifest_path), recursiveFileLookup=True
        )
        files_df = files_df.join(manifest_df, "file_path", "left_anti")
    # Write each listing to its own directory so it never commits partial output from a killed run.
    # A partitioned write produces no file when there are no new rows, which avoids an empty micro-batch.
    writer = (
        files_df.withColumn("new", F.lit(True))
        .coalesce(1)
        .write.option("maxRecordsPerFile", per_batch)
    )
    writer.partitionBy("new").parquet(f"{manifest_path}/{uuid.uuid4().hex}")
    reader = spark.readStream.schema(MANIFEST_SCHEMA).options(
        maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(exact_glob(manifest_path), recursiveFileLookup=True)


def _list_files(
    spark: SparkSession, location: str, folder: str, subfolders: bool
) -> DataFrame:
    def list_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_task_file_system(location)
        entries = fs.get_file_info(
            FileSelector(base_path, allow_not_found=True, recursive=subfolders)
        )
        size_by_path = {
            entry.path[len(base_path.rstrip("/")) :]: entry.size
            for entry in entries
            if entry.is_file
        }
        columns = {
            "file_path": [
                folder.rstrip("/") + relative_path for relative_path in size_by_path
            ],
            "location": [
                location.rstrip("/") + relative_path for relative_path in size_by_path
            ],
            "size": list(size_by_path.values()),
        }
        yield from pa.table(columns).to_batches(10_000) if size_by_path else ()

    return spark.range(1, numPartitions=1).mapInArrow(list_directory, MANIFEST_SCHEMA)
