"""Parse delimited records: UTF-8 lines with no header or quoting. Fields are never trimmed."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.names import named
from millrace.functions.text import matches_fully

FIELD_SEPARATOR = "\x1c"
LINE_COLUMN = "line_text"
BLOCK_BYTES = 4 << 20

# Expected date and time formats: yyyy-MM-dd and HH:mm:ss.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def split_lines(content: Column) -> Column:
    """Split binary content into lines on LF or CRLF, keeping empty lines."""
    return F.split(F.make_valid_utf8(content.cast("string")), "\r?\n")


def iter_block_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows that have a binary ``block`` into record batches of about ``BLOCK_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["block"])
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def split_blocks_into_lines(blocks_df: DataFrame, source_column: str) -> DataFrame:
    """Explode each ``block`` of complete lines into its non-empty lines, keeping ``source_column``."""
    return blocks_df.select(
        source_column, F.explode(split_lines(F.col("block"))).alias(LINE_COLUMN)
    ).filter(F.col(LINE_COLUMN) != "")


def extract_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Return the non-empty lines of ``file_bytes``; ``line_no`` is 1-based and also counts empty lines."""
    lines_df = files_df.select(
        "file_path",
        F.posexplode(split_lines(F.col("file_bytes"))).alias("line_no", LINE_COLUMN),
    )
    return lines_df.filter(F.col(LINE_COLUMN) != "").withColumn(
        "line_no", F.col("line_no").cast("bigint") + 1
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the schema's columns. Empty and missing fields are null; extra fields are dropped."""
    passthrough_columns = [
        named(column) for column in lines_df.columns if column != LINE_COLUMN
    ]
    return _with_fields(lines_df).select(*passthrough_columns, *_cast_fields(schema))


def parse_valid_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``parse_lines``, but skip the lines that ``find_rejected_lines`` returns."""
    passthrough_columns = [
        named(column) for column in lines_df.columns if column != LINE_COLUMN
    ]
    return (
        _with_fields(lines_df)
        .filter(_rejection_reason(schema).isNull())
        .select(*passthrough_columns, *_cast_fields(schema))
    )


def find_rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that fail schema validation. ``reason`` is 'field_count' or the first invalid field's name.

    A field must match the ``pattern`` in its metadata, or else the default format for its type, and
    may be empty only if it is nullable.
    """
    validated_df = _with_fields(lines_df).select(
        *map(named, lines_df.columns), _rejection_reason(schema).alias("reason")
    )
    return validated_df.filter(F.col("reason").isNotNull())


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Exploding a single-element array stops the optimizer from re-evaluating the split for each check.
    return lines_df.withColumn(
        "_fields", F.explode(F.array(F.split(LINE_COLUMN, FIELD_SEPARATOR)))
    )


def _field_text(index: int) -> Column:
    return F.nullif(F.get("_fields", index), F.lit(""))


def _cast_field(index: int, field: StructField) -> Column:
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (
        F.concat(_field_text(index), F.lit("Z")) if is_timestamp else _field_text(index)
    ).try_cast(field.dataType)


def _cast_fields(schema: StructType) -> list[Column]:
    return [
        _cast_field(index, field).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _get_field_pattern(field: StructField) -> str | None:
    if "pattern" in field.metadata:
        return field.metadata["pattern"]
    match field.dataType:
        case IntegralType() | DecimalType(scale=0):
            return "-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}(\.[0-9]{{1,{scale}}})?"
        case DateType():
            return DATE_PATTERN
        case TimestampType():
            return f"{DATE_PATTERN} {TIME_PATTERN}"
    return None


def _rejection_reason(schema: StructType) -> Column:
    reason = F.when(F.size("_fields") != len(schema), "field_count")
    for index, field in enumerate(schema):
        text = _field_text(index)
        pattern = _get_field_pattern(field)
        if not field.nullable:
            reason = reason.when(text.isNull(), field.name)
        if pattern:
            reason = reason.when(
                text.isNotNull() & ~matches_fully(text, pattern), field.name
            )
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                text.isNotNull() & _cast_field(index, field).isNull(), field.name
            )
    return reason
