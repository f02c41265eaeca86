"""Scratch files in the cluster's shared directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from millrace.errors import ConfigurationError

# Each process writes all of its scratch files under its own directory.
_PROCESS_FOLDER = f"millrace_{uuid.uuid4().hex}"
# Maps each DataFrame returned by ``pin`` to its backing directory.
_pinned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tracked_pins: ContextVar[list[DataFrame]] = ContextVar("noted_pins")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a folder, not yet used, under ``spark.checkpoint.dir``."""
    return f"{_get_process_root(spark)}/{prefix}_{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back, truncating the lineage.

    Unlike a checkpoint, Parquet files give the optimizer accurate size statistics and allow
    column pruning in later scans.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "pinned")
    rows.write.parquet(path)
    pinned_df = spark.read.schema(rows.schema).parquet(path)
    _pinned_folders[pinned_df] = path
    _tracked_pins.get([]).append(pinned_df)
    return pinned_df


def unpin(*dfs: DataFrame) -> None:
    """Delete the backing files of pinned DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _pinned_folders.pop(df, None):
            _delete_folder(df.sparkSession, path)


@contextmanager
def noting_pins() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread pins within the block, excluding nested ``noting_pins`` blocks."""
    pinned_dfs = []
    token = _tracked_pins.set(pinned_dfs)
    try:
        yield pinned_dfs
    finally:
        _tracked_pins.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def cleanup_scratch_files(spark: SparkSession) -> None:
    """Delete this process's scratch files. Call only when no DataFrame still depends on them."""
    _delete_folder(spark, _get_process_root(spark))


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_process_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _get_local_root()).rstrip('/')}/{_PROCESS_FOLDER}"


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{Path(temp_dir).as_posix()}"
