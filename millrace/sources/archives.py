"""Decrypt and extract zip archives on the executors.

Each archive is a row with ``file_path`` and either ``file_bytes`` (null if decryption failed) or
a ``location`` for a task to open. Members are decompressed one block at a time, so an uncompressed
member never has to fit in memory.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.functions.crypto import try_decrypt_file
from millrace.sources.delimited import BLOCK_BYTES, iter_block_batches
from millrace.tables.files import open_in_task

# An encrypted archive is authenticated as a single Spark value; archives over this limit are recorded as oversize.
MAX_ENCRYPTED_BYTES = 1 << 30
UNREADABLE = ("undecryptable", "corrupt", "oversize", "missing")

MEMBERS = pa.schema(
    {
        "file_path": pa.string(),
        "archive_state": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "unpacked_bytes": pa.int64(),
        "record_count": pa.int64(),
    }
)
BLOCKS = pa.schema(
    {"member_name": pa.string(), "block_no": pa.int32(), "block": pa.binary()}
)

# Exceptions that zipfile and its decompressors raise for corrupt, password-protected or unsupported archives.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class Packaging:
    """How incoming files are compressed and encrypted. ``decrypt`` replaces ``file_bytes`` with the decrypted archive."""

    suffix: str
    zipped: bool = False
    decrypt: Callable[[DataFrame], DataFrame] | None = None


PLAIN = Packaging(".dat")
ZIP = Packaging(".zip", zipped=True)
AES_ZIP_SUFFIX = ".zip.aes"


def aes_zip_packaging(key: bytes | None) -> Packaging:
    """Return the packaging for AES-GCM encrypted zip archives. Files with another suffix pass through unchanged."""
    content = F.col("file_bytes")
    payload = F.when(
        F.col("file_path").endswith(AES_ZIP_SUFFIX), try_decrypt_file(content, key)
    ).otherwise(content)
    return Packaging(
        AES_ZIP_SUFFIX,
        zipped=True,
        decrypt=lambda files: files.withColumn("file_bytes", payload),
    )


def prepare_archives(files: DataFrame, packaging: Packaging) -> DataFrame:
    """Read each file's ``location`` and decrypt it into ``file_bytes``; a no-op for unencrypted packaging."""
    if not packaging.decrypt:
        return files

    def read_file(location: str) -> bytes | None:
        with suppress(FileNotFoundError), open_in_task(location) as file:
            return file.read()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                {**row, "block": read_file(row["location"]) or b""}
                for row in batch.to_pylist()
            )
            yield from iter_block_batches(
                rows, batch.schema.append(pa.field("block", pa.binary()))
            )

    encrypted_df = files.mapInArrow(
        read_batches, files.schema.toNullable().add("block", "binary")
    )
    return packaging.decrypt(encrypted_df.withColumnRenamed("block", "file_bytes"))


def list_members(archives_df: DataFrame, count_records: bool = True) -> DataFrame:
    """Return one row per member of each fully readable archive, and one row per empty or unreadable archive."""

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(MEMBERS.names, (path.as_py(), *member)))
                for path, content in zip(*batch.columns)
                for member in _inspect_archive(content.as_py(), count_records)
            ]
            yield pa.RecordBatch.from_pylist(rows, MEMBERS)

    return archives_df.select("file_path", _get_content_column(archives_df)).mapInArrow(
        inspect_batches, from_arrow_schema(MEMBERS)
    )


def summarize_archives(archives_df: DataFrame) -> DataFrame:
    """Return each archive's state and its member, byte and non-empty line counts; counts are null if it is unreadable."""
    is_readable = ~F.col("archive_state").isin(*UNREADABLE)
    aggregates = {
        "member_count": F.count("member_no"),
        "unpacked_bytes": F.zeroifnull(F.sum("unpacked_bytes")),
        "record_count": F.zeroifnull(F.sum("record_count")),
    }
    by_archive = list_members(archives_df).groupBy("file_path", "archive_state")
    return by_archive.agg(
        *[
            F.when(is_readable, aggregate).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )


def read_member_blocks(archives_df: DataFrame) -> DataFrame:
    """Read the members listed in ``member_nos`` as blocks of complete lines. The archives must be readable."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (pair for batch in batches for pair in zip(*batch.columns))
        return iter_block_batches(
            (
                row
                for content, member_nos in requests
                for row in _extract_members(content.as_py(), member_nos.as_py())
            ),
            BLOCKS,
        )

    return archives_df.select(
        _get_content_column(archives_df), "member_nos"
    ).mapInArrow(extract_batches, from_arrow_schema(BLOCKS))


def _get_content_column(archives_df: DataFrame) -> str:
    return "file_bytes" if "file_bytes" in archives_df.columns else "location"


def _open_content(content: bytes | str) -> BinaryIO:
    return io.BytesIO(content) if isinstance(content, bytes) else open_in_task(content)


def _inspect_archive(content: bytes | str | None, count_records: bool) -> list[tuple]:
    if content is None:
        return [("undecryptable",)]
    try:
        with _open_content(content) as file, zipfile.ZipFile(file) as archive:
            members = [
                (
                    "ok",
                    member_no,
                    entry.filename,
                    *_measure_member(archive, entry, count_records),
                )
                for member_no, entry in enumerate(archive.infolist())
                if not entry.is_dir()
            ]
    except FileNotFoundError:
        return [("missing",)]
    except DAMAGE:
        return [("corrupt",)]
    return members or [("empty",)]


def _measure_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, count_records: bool
) -> tuple[int, int | None]:
    if not count_records:
        return sum(map(len, _iter_member_blocks(archive, entry))), None
    size_bytes = record_count = 0
    for block in _iter_member_blocks(archive, entry):
        lines = block.replace(b"\r\n", b"\n").split(b"\n")
        size_bytes = size_bytes + len(block)
        record_count = record_count + len(lines) - lines.count(b"")
    return size_bytes, record_count


def _extract_members(content: bytes | str, member_nos: list[int]) -> Iterator[dict]:
    with _open_content(content) as file, zipfile.ZipFile(file) as archive:
        entries = archive.infolist()
        for member_no in member_nos:
            for block_no, block in enumerate(
                _iter_member_blocks(archive, entries[member_no])
            ):
                yield {
                    "member_name": entries[member_no].filename,
                    "block_no": block_no,
                    "block": block,
                }


def _iter_member_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(entry) as member:
        while block := member.read(BLOCK_BYTES):
            yield block + member.readline()
