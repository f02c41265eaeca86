"""Landing zone operations: match files to entities, detect duplicate files and write files.

Each file is a row with ``file_path``, ``modified_at`` and ``file_bytes``.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import substring_after_last, substring_before_last, is_yes
from millrace.operators.skew import salted_lookup_join
from millrace.sources.archives import AES_ZIP_SUFFIX, PLAIN, ZIP
from millrace.tables.files import get_task_file_system
from millrace.tables.scratch import pin

SUFFIX_BY_HANDLING = {
    "decrypt": AES_ZIP_SUFFIX,
    "unzip": ZIP.suffix,
    "plain": PLAIN.suffix,
}


def in_folder(folder: str) -> Column:
    """Return whether a file is directly in ``folder``."""
    return F.col("file_path").startswith(f"{folder}/") & (
        substring_before_last(F.col("file_path"), "/") == folder
    )


def matches_file_filter(folder: str, pattern: str, suffix: str) -> Column:
    """Return whether a file is directly in ``folder`` and its name contains ``pattern`` and ends with ``suffix``."""
    file_name = substring_after_last(F.col("file_path"), "/")
    return in_folder(folder) & file_name.contains(pattern) & file_name.endswith(suffix)


def handling() -> Column:
    """Return the handling mode for a file's suffix; null for marker files, partial uploads and the like."""
    path = F.col("file_path")
    return F.coalesce(
        *[
            F.when(path.endswith(suffix), mode)
            for mode, suffix in SUFFIX_BY_HANDLING.items()
        ]
    )


def match_files_to_entities(entities_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per file-based entity and landing file that it matches.

    Testing every pattern of a folder against every file in it would be quadratic. Instead, each file name is
    exploded into n-grams, for each pattern length in its folder, and the n-grams are equi-joined to the patterns.
    """
    volume_details = F.col("volume_details")
    join_keys = ["folder", "handling"]
    expected_handling = F.when(is_yes(volume_details["is_encrypted"]), "decrypt").when(
        is_yes(volume_details["is_zipped"]), "unzip"
    )
    rules_df = entities_df.select(
        "job_id",
        volume_details["working_dir"].alias("folder"),
        expected_handling.otherwise("plain").alias("handling"),
        volume_details["file_pattern"].alias("pattern"),
    ).dropna()
    pattern_lengths_df = rules_df.select(
        *join_keys, F.length("pattern").alias("width")
    ).distinct()
    candidates_df = files_df.select(
        "file_path",
        substring_before_last(F.col("file_path"), "/").alias("folder"),
        handling().alias("handling"),
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        substring_after_last(F.col("file_path"), "/").alias("name"),
    ).filter(F.col("handling").isNotNull())
    file_name = F.col("name")
    pattern_length = F.col("width")
    ngrams = F.transform(
        F.sequence(F.lit(1), F.length(file_name) - pattern_length + 1),
        lambda start: F.substr(file_name, start, pattern_length),
    )
    ngrams_df = pin(
        salted_lookup_join(candidates_df, pattern_lengths_df, join_keys, "inner")
        .filter(pattern_length <= F.length(file_name))
        .select(
            "file_path",
            *join_keys,
            "size_bytes",
            F.explode(F.array_distinct(ngrams)).alias("pattern"),
        )
    )
    return salted_lookup_join(
        ngrams_df, rules_df, [*join_keys, "pattern"], "inner"
    ).select("job_id", "file_path", "handling", "size_bytes")


def find_duplicate_files(payloads_df: DataFrame) -> DataFrame:
    """Return the files whose (decrypted) content duplicates an earlier file, each with the original's path.

    The content is read once; only its SHA-256 digest is shuffled.
    """
    digest = F.when(
        F.octet_length("file_bytes") > 0, F.unhex(F.sha2("file_bytes", 256))
    )
    digests_df = pin(
        payloads_df.select("file_path", "modified_at", digest.alias("digest"))
    ).dropna(subset="digest")
    duplicate_groups_df = (
        digests_df.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "file_path")).alias("original"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        salted_lookup_join(digests_df, duplicate_groups_df, ["digest"], "inner")
        .filter("file_path != original.file_path")
        .select(
            "file_path",
            F.col("original.file_path").alias("original_path"),
            F.expr(
                "(unix_micros(modified_at) - unix_micros(original.modified_at)) div 1000000"
            ).alias("delay_seconds"),
            "group_size",
        )
    )


def write_landing_files(files_df: DataFrame, root: str) -> int:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``root`` and return the number of files written.

    Writes run on the executors. Each file is written under a temporary name with no suffix and then
    renamed, so neither a streaming reader nor a retried task ever sees a partial file.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = get_task_file_system(root)
        for batch in batches:
            for path, content in zip(*batch.columns):
                # Normalize as an absolute path so that '..' cannot escape the root (path traversal).
                target_path = base_path + posixpath.normpath(
                    "/" + path.as_py().lstrip("/")
                )
                folder = posixpath.dirname(target_path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_py())
                file_system.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files_df.select("file_path", "file_bytes").mapInArrow(
        write_batches, "files bigint"
    )
    return counts_df.agg(F.zeroifnull(F.sum("files"))).first()[0]
