import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import ConfigurationError
from millrace.functions.crypto import decrypt
from millrace.session import preferring
from millrace.sources import archives
from millrace.sources.archives import ZIP, Packaging, aes_zip_packaging
from millrace.sources.delimited import extract_numbered_lines, find_rejected_lines
from millrace.streaming import files
from millrace.streaming.files import (
    FileFeed,
    load_validated_files,
    load_files,
    quarantine,
    get_unreadable_archives,
)
from tests.support import KEYS, to_multiset, utc, zipped


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(
        str(tmp_path), "/in [1]", "A*", StructType.fromDDL("id int, note string")
    )


@pytest.fixture
def arrive(tmp_path):
    def write_file(name, content):
        path = tmp_path / "in [1]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return path

    return write_file


def test_loads_only_matching_files_exactly_once(feed, sink, arrive):
    load_files(feed, sink)
    assert sink.read().isEmpty()

    arrive("x A* 50%+é.dat", "1\x1c a \r\n\r\n2\x1cb\rc\n2\x1cb\rc")
    for unmatched_name in ("AB.dat", "A*.DAT", "A*.dat.tmp", "below/A*.dat"):
        arrive(unmatched_name, "9\x1cnot for this feed")
    arrive("A* empty.dat", "")
    load_files(feed, sink)
    os.utime(arrive("A* late.dat", "3"), (0, 0))
    load_files(feed, sink)
    load_files(feed, sink)

    first_path = "/in [1]/x A* 50%+é.dat"
    assert to_multiset(sink.read()) == to_multiset(
        [
            (first_path, 1, " a "),
            *[(first_path, 2, "b\rc")] * 2,
            ("/in [1]/A* late.dat", 3, None),
        ]
    )


def test_large_file_is_read_by_multiple_tasks(spark, feed, sink, arrive):
    arrive("A*.dat", "".join(f"{n}\x1cé\r\n" for n in range(5_000)))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        load_files(feed, sink)
    assert to_multiset(sink.read().drop("file_path")) == to_multiset(
        (n, "é") for n in range(5_000)
    )
    assert len(sink.read().inputFiles()) > 4


@pytest.mark.parametrize("files_per_batch", [2, 100])
def test_archive_members_are_deduplicated_by_name_regardless_of_batch_size(
    feed, sink, arrive, stop_before_commit, files_per_batch
):
    feed = replace(feed, packaging=ZIP, files_per_batch=files_per_batch)
    arrive("A*1.zip", zipped({"m": "1\n1\n", "folder/m": "2"}))
    # This archive is deliberately truncated.
    arrive("A*2.zip", zipped({"resent": "3"})[:-9])
    arrive("A*3.zip", zipped({"m": "1\n1\n"}))
    stop_before_commit(lambda: load_files(feed, sink))
    load_files(feed, sink)
    arrive("A*4.zip", zipped({"m": "1\n1\n", "resent": "3"}))
    load_files(feed, sink)
    assert to_multiset(sink.read().drop("note")) == to_multiset(
        [("m", 1), ("m", 1), ("folder/m", 2), ("resent", 3)]
    )
    assert to_multiset(get_unreadable_archives(sink)) == to_multiset(
        [("/in [1]/A*2.zip", "corrupt")]
    )


def test_large_archive_is_parsed_by_multiple_tasks(feed, sink, arrive, monkeypatch):
    monkeypatch.setattr(files, "LARGE_ARCHIVE_BYTES", 10)
    arrive("A*.zip", zipped({f"m{n}": f'{{"id": {n}}}' for n in range(20)}))
    load_files(replace(feed, packaging=ZIP, file_format="json"), sink)
    assert to_multiset(sink.read()) == to_multiset(
        (f"m{n}", n, None) for n in range(20)
    )
    assert len(sink.read().inputFiles()) > 1


def test_restart_does_not_duplicate_valid_or_quarantined_lines(
    feed, sink, arrive, stop_before_commit
):
    def load():
        load_validated_files(replace(feed, encrypt=("note",)), sink, KEYS.column)

    arrive("A*.dat", "1\x1cprivate\nx\x1cprivate\nprivate\n")
    stop_before_commit(load)
    load()
    assert to_multiset(
        sink.read().select("id", decrypt(F.col("note"), KEYS.column))
    ) == to_multiset([(1, "private")])
    rejected_df = (
        quarantine(sink)
        .read()
        .select("reason", decrypt(F.col("line_text"), KEYS.column))
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("id", "x\x1cprivate"), ("field_count", "private")]
    )


@pytest.mark.parametrize("file_format", ["json", "parquet", "orc"])
def test_non_delimited_formats_preserve_declared_types(
    frame, sink, tmp_path, file_format
):
    rows = [
        (2**63 - 1, " É ", utc("2024-01-01 00:00:00.000001")),
        (None, "", None),
        (None, None, None),
    ]
    source_df = frame(rows, "id bigint, note string, at timestamp")
    source_df.write.save(
        str(tmp_path / "in"),
        file_format,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    load_files(
        FileFeed(
            str(tmp_path),
            "/in",
            "",
            source_df.schema,
            file_format,
            Packaging(f".{file_format}"),
        ),
        sink,
    )
    assert to_multiset(sink.read().drop("file_path")) == to_multiset(rows)


def test_file_pattern_can_overlap_suffix(feed, sink, arrive):
    for row_id, name in enumerate(["a1.dat", "1.d.dat", "a2.dat"]):
        arrive(name, str(row_id))
    load_files(replace(feed, pattern="1.d"), sink)
    assert to_multiset(sink.read().select("id")) == to_multiset([(0,), (1,)])


def test_unsupported_file_format_is_rejected(feed):
    with pytest.raises(ConfigurationError):
        replace(feed, file_format="xlsx")


@pytest.mark.parametrize("suffix", [".dat", ".zip"])
def test_files_hidden_from_spark_load_exactly_once_across_restart(
    feed, sink, arrive, stop_before_commit, suffix
):
    feed = replace(feed, packaging=Packaging(suffix, zipped=suffix == ".zip"))
    for row_id, name in enumerate(["_A*", ".A*", "A*: 12:00"]):
        arrive(
            name + suffix,
            zipped({name: str(row_id)}) if suffix == ".zip" else str(row_id),
        )
    stop_before_commit(lambda: load_files(feed, sink))
    load_files(feed, sink)
    assert to_multiset(sink.read().select("id")) == to_multiset([(0,), (1,), (2,)])


def test_records_zero_byte_archive_and_loads_archive_over_binary_file_limit(
    spark, feed, sink, arrive
):
    arrive("A*1.zip", b"")
    arrive("A*2.zip", zipped({"m": "1"}))
    with preferring(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        load_files(replace(feed, packaging=ZIP), sink)
    assert to_multiset(sink.read()) == to_multiset([("m", 1, None)])
    assert to_multiset(get_unreadable_archives(sink)) == to_multiset(
        [("/in [1]/A*1.zip", "corrupt")]
    )


def test_oversized_encrypted_archive_is_recorded_as_unreadable(
    feed, sink, arrive, monkeypatch
):
    monkeypatch.setattr(archives, "MAX_ENCRYPTED_BYTES", 10)
    arrive("A*.zip.aes", bytes(11))
    load_files(replace(feed, packaging=aes_zip_packaging(KEYS.file)), sink)
    assert to_multiset(get_unreadable_archives(sink)) == to_multiset(
        [("/in [1]/A*.zip.aes", "oversize")]
    )


def test_streaming_load_and_batch_report_reject_same_lines(feed, sink, arrive, frame):
    content = "\ufeff1\x1ca\n2\x1cb\r\n3\x1cc\r".encode()
    arrive("A*.dat", content)
    load_validated_files(feed, sink)
    files_df = frame([("", content)], "file_path string, file_bytes binary")
    rejected_df = find_rejected_lines(extract_numbered_lines(files_df), feed.schema)
    assert to_multiset(sink.read().drop("file_path")) == to_multiset(
        [(2, "b"), (3, "c\r")]
    )
    assert to_multiset(quarantine(sink).read().drop("file_path")) == to_multiset(
        rejected_df.drop("file_path", "line_no")
    )


def test_streams_writing_to_same_table_use_separate_checkpoints(feed, sink, arrive):
    arrive("A*.zip", zipped({"m": "1"}))
    for stream_name in ("first", "second", "first"):
        load_files(replace(feed, packaging=ZIP), replace(sink, stream=stream_name))
    assert to_multiset(sink.read()) == to_multiset([("m", 1, None)] * 2)


def test_schema_evolution_adds_columns_for_new_fields(
    feed, sink, arrive, stop_before_commit
):
    feed = replace(feed, schema=StructType(), file_format="json")
    arrive("A*1.dat", '{"id": 1, "old": ""}')
    files.load_files_with_schema_evolution(feed, sink)
    arrive("A*2.dat", '{"id": 2, "new": "x"}')
    stop_before_commit(lambda: files.load_files_with_schema_evolution(feed, sink))
    files.load_files_with_schema_evolution(feed, sink)
    assert to_multiset(sink.read().select("id", "old", "new")) == to_multiset(
        [("1", "", None), ("2", None, "x")]
    )
