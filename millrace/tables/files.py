"""File system operations that Spark's API does not provide."""

import io
import posixpath
from urllib.parse import quote, urlsplit

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def child_names(self) -> set[str]:
        """Return the names of the directory's immediate children."""
        return {
            status.getPath().getName() for status in self._system.listStatus(self._path)
        }

    def rename_child(self, old_name: str, new_name: str) -> None:
        """Rename a file or directory, given paths relative to this directory."""
        if not self._system.rename(
            self._path.suffix(f"/{old_name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(
                f"cannot rename {old_name} to {new_name} in {self.qualified()}"
            )

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._path).toString()


class StorageError(Exception):
    """A file system I/O failure, which does not imply that the file is corrupt."""


class _ArrowFileWrapper(io.RawIOBase):
    """Wrap an Arrow file to distinguish its read errors from decompression errors, as both are ``OSError``."""

    def __init__(self, file):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.close = file.close
        self.readable = file.readable
        self.seekable = file.seekable

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error


def get_task_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to an Arrow file system and a path within it, for use in a Python task."""
    if urlsplit(location).scheme in ("", "file"):
        return LocalFileSystem(), posixpath.normpath(location.removeprefix("file:"))
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1).rstrip("/"), safe="/:@")
    )


def open_in_task(location: str) -> io.BufferedReader:
    """Open a file as a seekable stream, so it does not have to fit in memory.

    Raises ``FileNotFoundError`` if it is missing, and ``StorageError`` for possibly transient failures such as timeouts.
    """
    try:
        fs, path = get_task_file_system(location)
        file = fs.open_input_file(path)
    except FileNotFoundError:
        raise
    except (OSError, ArrowException) as error:
        raise StorageError(str(error)) from error
    return io.BufferedReader(_ArrowFileWrapper(file), 1 << 18)
