"""Stream files from a landing directory into a bronze table.

Files are read in place and never copied. Decrypted content is persisted only as table rows, with
column encryption applied.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.errors import SchemaMismatchError, ConfigurationError
from millrace.functions.text import substring_after_last
from millrace.operators.protection import encrypt_columns
from millrace.session import shuffle_width
from millrace.sources import archives
from millrace.sources.archives import (
    PLAIN,
    UNREADABLE,
    Packaging,
    list_members,
    read_member_blocks,
    prepare_archives,
)
from millrace.sources.delimited import (
    LINE_COLUMN,
    split_blocks_into_lines,
    parse_lines,
    find_rejected_lines,
    parse_valid_lines,
)
from millrace.sources.plain_files import read_columnar_files, read_line_blocks
from millrace.streaming.arrivals import stream_new_files
from millrace.streaming.sinks import BATCH_ID_COLUMN, StreamSink

DELIMITED = "csv"
LINE_FORMATS = (DELIMITED, "json")
FILE_FORMATS = (*LINE_FORMATS, "parquet", "orc")

# Limit on inferred columns. Exceeding it suggests that data values are being read as field names.
MAX_LEARNT_COLUMNS = 2_000
# Archives whose uncompressed size exceeds this are repartitioned so their lines are parsed in parallel.
LARGE_ARCHIVE_BYTES = 128 << 20


@dataclass(frozen=True)
class FileFeed:
    """A feed of files in ``root`` + ``folder`` whose names contain ``pattern`` and end with the packaging suffix.

    Every matching file is read, so producers must upload under a different suffix and then rename.
    ``subfolders`` enables recursive listing, ``encrypt`` lists the columns to store encrypted, and
    ``files_per_batch`` limits the work lost when a run is interrupted.
    """

    root: str
    folder: str
    pattern: str
    schema: StructType
    file_format: str = DELIMITED
    packaging: Packaging = PLAIN
    encrypt: tuple[str, ...] = ()
    subfolders: bool = False
    files_per_batch: int = 100_000

    def __post_init__(self):
        supported_formats = LINE_FORMATS if self.packaging.zipped else FILE_FORMATS
        if self.file_format not in supported_formats:
            raise ConfigurationError(
                f"the file format is {self.file_format!r}, not one of {supported_formats}"
            )


def load_files(
    feed: FileFeed,
    sink: StreamSink,
    column_key: bytes | None = None,
    labels: Mapping[str, Column] | None = None,
) -> None:
    """Append the records from a feed's new files, each with its ``file_path`` or ``member_name``.

    ``labels`` are extra columns to add to every row.
    """

    def encrypt_and_label(df: DataFrame) -> DataFrame:
        return encrypt_columns(df, feed.encrypt, column_key).withColumns(
            dict(labels or {})
        )

    def read_records(files: DataFrame) -> DataFrame:
        if feed.file_format in LINE_FORMATS:
            return encrypt_and_label(_parse_feed_lines(_read_lines(files), feed))
        return encrypt_and_label(
            read_columnar_files(files, feed.file_format, feed.schema)
        )

    if feed.packaging.zipped:
        _load_archives(feed, sink, encrypt_and_label)
    else:
        sink.append_available(_stream_feed_files(feed, sink), read_records)


def load_validated_files(
    feed: FileFeed, sink: StreamSink, column_key: bytes | None = None
) -> None:
    """Load plain delimited files, sending lines that fail schema validation to the ``quarantine`` table."""
    if feed.packaging.zipped or feed.file_format != DELIMITED:
        raise ConfigurationError(
            "only plain delimited files can be checked line by line"
        )
    files_df = _stream_feed_files(feed, sink)
    quarantine_sink = quarantine(sink)

    def get_valid_records(lines_df: DataFrame) -> DataFrame:
        return encrypt_columns(
            parse_valid_lines(lines_df, feed.schema), feed.encrypt, column_key
        )

    def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
        # A sensitive field could be anywhere in a malformed line, so encrypt the whole line.
        return encrypt_columns(
            find_rejected_lines(lines_df, feed.schema),
            [LINE_COLUMN] if feed.encrypt else [],
            column_key,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the files twice instead of caching, to keep plaintext lines off executor disks.
        sink.put_batch(get_valid_records(_read_lines(batch_df)), batch_id)
        quarantine_sink.put_batch(get_rejected_lines(_read_lines(batch_df)), batch_id)

    sink.create_for_batches(get_valid_records(_read_lines(files_df)).schema)
    quarantine_sink.create_for_batches(get_rejected_lines(_read_lines(files_df)).schema)
    sink.process_available(files_df, write_batch)


def load_files_with_schema_evolution(
    feed: FileFeed,
    sink: StreamSink,
    column_key: bytes | None = None,
    labels: Mapping[str, Column] | None = None,
) -> None:
    """Load plain JSON Lines files, evolving the table schema as new fields appear.

    Each new field is added as a string column and is null in rows that lack it. The table's schema tracks
    the known columns, so the feed's schema only needs to declare those to encrypt. ``labels`` are
    extra columns to add to every row.
    """
    if feed.packaging.zipped or feed.file_format != "json":
        raise ConfigurationError("only plain JSON lines name their own fields")
    files_df, labels = _stream_feed_files(feed, sink), dict(labels or {})

    def parse_records(lines_df: DataFrame, column_names: list[str]) -> DataFrame:
        string_feed = replace(
            feed,
            schema=StructType(
                [StructField(name, StringType()) for name in column_names]
            ),
        )
        return encrypt_columns(
            _parse_feed_lines(lines_df, string_feed), feed.encrypt, column_key
        ).withColumns(labels)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = _read_lines(batch_df)
        existing_columns = sink.read().drop("file_path", *labels).columns
        fields_df = (
            lines_df.select(F.explode(F.json_object_keys(LINE_COLUMN)))
            .distinct()
            .limit(MAX_LEARNT_COLUMNS + 1)
        )
        new_columns = sorted(
            {name for (name,) in fields_df.collect()} - set(existing_columns)
        )
        lowercase_names = [
            name.lower()
            for name in (*sink.store.read(sink.table).columns, *new_columns)
        ]
        if len(existing_columns + new_columns) > MAX_LEARNT_COLUMNS or len(
            set(lowercase_names)
        ) < len(lowercase_names):
            raise SchemaMismatchError(
                new_columns,
                "the new fields are too many, or one has the name of another column",
            )
        sink.store.add_text_columns(sink.table, new_columns)
        batch_df.sparkSession.catalog.refreshTable(sink.store.qualified(sink.table))
        sink.put_batch(
            parse_records(lines_df, existing_columns + new_columns), batch_id
        )

    sink.create_for_batches(
        parse_records(_read_lines(files_df), feed.schema.names).schema
    )
    sink.process_available(files_df, write_batch)


def quarantine(sink: StreamSink) -> StreamSink:
    """Return the sink for lines rejected by ``load_validated_files``."""
    return sink.beside("quarantine")


def get_unreadable_archives(sink: StreamSink) -> DataFrame:
    """Return the archives that could not be loaded: undecryptable, corrupt, oversized, or deleted before processing."""
    return (
        _get_ledger_sink(sink)
        .read()
        .filter(F.col("archive_state").isin(*UNREADABLE))
        .select("file_path", "archive_state")
    )


def _load_archives(
    feed: FileFeed, sink: StreamSink, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """For each micro-batch, validate the archives, record their members in a ledger, then extract the new members."""
    files_df = _stream_feed_files(feed, sink)
    ledger = _get_ledger_sink(sink)
    num_partitions = shuffle_width(sink.store.spark)
    is_oversize = (F.col("size") > archives.MAX_ENCRYPTED_BYTES) & F.lit(
        bool(feed.packaging.decrypt)
    )

    def parse_records(blocks_df: DataFrame) -> DataFrame:
        return transform(
            _parse_feed_lines(split_blocks_into_lines(blocks_df, "member_name"), feed)
        )

    def repartition_and_prepare(paths_df: DataFrame) -> DataFrame:
        return prepare_archives(
            paths_df.repartition(num_partitions, "location"), feed.packaging
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        members_df = list_members(
            repartition_and_prepare(batch_df.filter(~is_oversize)), count_records=False
        )
        oversize_df = batch_df.filter(is_oversize).selectExpr(
            "file_path", "'oversize' AS archive_state"
        )
        ledger.put_batch(
            members_df.unionByName(oversize_df, allowMissingColumns=True), batch_id
        )
        new_members_df = _find_new_members(ledger, batch_id)
        blocks_df = read_member_blocks(
            repartition_and_prepare(batch_df.join(new_members_df, "file_path"))
        )
        if not new_members_df.filter(
            F.col("unpacked_bytes") > LARGE_ARCHIVE_BYTES
        ).isEmpty():
            blocks_df = blocks_df.repartition(num_partitions, "member_name", "block_no")
        sink.put_batch(parse_records(blocks_df), batch_id)

    sink.create_for_batches(
        parse_records(
            files_df.selectExpr("file_path AS member_name", "X'' AS block")
        ).schema
    )
    ledger.create_for_batches(list_members(files_df).schema)
    sink.process_available(files_df, write_batch)


def _get_ledger_sink(sink: StreamSink) -> StreamSink:
    return sink.beside(f"{sink.stream}_archives")


def _find_new_members(ledger: StreamSink, batch_id: int) -> DataFrame:
    """Return a batch's members grouped by archive, deduplicated by name within the batch and against other batches."""
    members_df = ledger.store.read(ledger.table).filter(
        F.col("member_name").isNotNull()
    )
    in_batch = F.col(BATCH_ID_COLUMN) == ledger.batch_name(batch_id)
    return (
        members_df.filter(in_batch)
        .groupBy("member_name")
        .agg(F.min(F.struct("file_path", "member_no", "unpacked_bytes")).alias("first"))
        .join(members_df.filter(~in_batch), "member_name", "left_anti")
        .select("first.*")
        .groupBy("file_path")
        .agg(
            F.collect_list("member_no").alias("member_nos"),
            F.sum("unpacked_bytes").alias("unpacked_bytes"),
        )
    )


def _parse_feed_lines(lines_df: DataFrame, feed: FileFeed) -> DataFrame:
    if feed.file_format == DELIMITED:
        return parse_lines(lines_df, feed.schema)
    parsed_columns = (
        [F.inline(F.array(F.from_json(LINE_COLUMN, feed.schema)))]
        if feed.schema.names
        else []
    )
    return lines_df.select(*lines_df.drop(LINE_COLUMN).columns, *parsed_columns)


def _read_lines(files: DataFrame) -> DataFrame:
    return split_blocks_into_lines(read_line_blocks(files), "file_path")


def _stream_feed_files(feed: FileFeed, sink: StreamSink) -> DataFrame:
    file_name = substring_after_last(F.col("file_path"), "/")
    manifest_path = f"{sink.progress}/manifest"
    file_filter = file_name.contains(feed.pattern) & file_name.endswith(
        feed.packaging.suffix
    )
    options = {"subfolders": feed.subfolders, "per_batch": feed.files_per_batch}
    return stream_new_files(
        sink.store.spark, feed.root, feed.folder, file_filter, manifest_path, **options
    )
