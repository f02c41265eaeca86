"""Plain Python reference implementation for reading a dataset's landing zone one file at a time."""

import io
import re
import zipfile
import zlib
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.jobs.workspace import SAMPLE_KEYS


class Delivery(NamedTuple):
    path: str
    micros: int
    payload: bytes | None

    def is_claim(self, suffix: str) -> bool:
        directory, _, file_name = self.path.rpartition("/")
        return (
            directory == "/landing/claims"
            and "CLAIM" in file_name
            and file_name.endswith(suffix)
        )

    def members(self) -> dict[str, bytes] | None:
        try:
            with zipfile.ZipFile(io.BytesIO(self.payload or b"")) as archive:
                return {
                    name: archive.read(name)
                    for name in archive.namelist()
                    if not name.endswith("/")
                }
        except (zipfile.BadZipFile, zlib.error):
            return None


def read_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Read all landing files. Decryption uses Spark because the Python standard library has no AES support."""
    decrypted = F.try_aes_decrypt("file_bytes", F.lit(SAMPLE_KEYS.file))
    payload = F.when(F.col("file_path").endswith(".aes"), decrypted).otherwise(
        F.col("file_bytes")
    )
    files_df = spark.read.parquet(f"{data_dir}/landing_files.parquet")
    return [
        Delivery(*row)
        for row in files_df.select(
            "file_path", F.unix_micros("modified_at"), payload
        ).collect()
    ]


def records(content: bytes) -> list[list[str | None]]:
    """Parse each non-empty line into seven fields."""
    lines = filter(None, re.split("\r?\n", content.decode()))
    return [
        [field or None for field in (line.split("\x1c") + [""] * 7)[:7]]
        for line in lines
    ]


def claims(files: list[Delivery], suffix: str) -> list[tuple]:
    """Return the claim records from files ending in ``suffix``, each with its file path or archive member name."""
    contents = {}
    for file in files:
        if file.is_claim(suffix):
            contents |= (
                {file.path: file.payload} if suffix == ".dat" else file.members() or {}
            )
    return [
        (name, *record)
        for name, content in contents.items()
        for record in records(content)
    ]
