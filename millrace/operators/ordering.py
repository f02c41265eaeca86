"""Operators that need a total ordering, implemented without a global or whole-key window.

Rows are range-partitioned into *slices* and sorted within each. A row's *position* encodes its
slice id in the high bits and its offset within the slice in the low bits. Slice boundaries vary
between evaluations, so positions are stable only once the DataFrame is materialised.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.tables.scratch import pin

POSITION_COLUMN = "_position"
# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class Batch:
    """A contiguous range of rows, with its row count and first and last positions."""

    number: int
    rows: int
    first: int
    last: int


def sort_with_position(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Sort by ``order_by``, nulls first, and add a position column; Spark chooses ``num_slices`` if omitted.

    Ties are broken by input partition id, which lets a heavily skewed value span multiple slices.
    """
    sort_key = [*map(named, order_by), F.col("_origin")]
    df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = (
        df.repartitionByRange(num_slices, *sort_key)
        if num_slices
        else df.repartitionByRange(*sort_key)
    )
    return (
        partitioned_df.sortWithinPartitions(*sort_key)
        .withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
        .drop("_origin")
    )


def split_into_batches(sorted_df: DataFrame, num_batches: int) -> list[Batch]:
    """Split materialised ``sort_with_position`` output as ``ntile`` would, collecting only one count per slice."""
    slice_counts = sorted(sorted_df.groupBy(_slice()).count().collect())
    offsets = [0, *accumulate(size for _, size in slice_counts)]

    def rank_to_position(rank: int) -> int:
        index = bisect_right(offsets, rank) - 1
        return (slice_counts[index][0] << ROW_OFFSET_BITS) + rank - offsets[index]

    base_size, remainder = divmod(offsets[-1], num_batches)
    batch_sizes = [
        base_size + (index < remainder)
        for index in range(min(num_batches, offsets[-1]))
    ]
    return [
        Batch(
            number,
            row_count,
            rank_to_position(end - row_count),
            rank_to_position(end - 1),
        )
        for number, (row_count, end) in enumerate(
            zip(batch_sizes, accumulate(batch_sizes)), start=1
        )
    ]


def batch_number(batches: Sequence[Batch]) -> Column:
    """Return an expression that maps a materialised row's position to its batch number."""
    return F.expr(
        " + ".join(
            [
                "1",
                *(f"int({POSITION_COLUMN} >= {batch.first})" for batch in batches[1:]),
            ]
        )
    )


def with_batch_numbers(
    df: DataFrame, order_by: Sequence[str], num_batches: int
) -> DataFrame:
    """Add ``batch_no``, equivalent to ``ntile(num_batches)`` ordered by ``order_by``."""
    sorted_df = pin(sort_with_position(df, order_by))
    return sorted_df.withColumn(
        "batch_no", batch_number(split_into_batches(sorted_df, num_batches))
    ).drop(POSITION_COLUMN)


def with_running_aggregate(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    column: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Replace ``column`` with its running sum, minimum or maximum per key, ordered by ``order_by``.

    Each slice is scanned independently, starting from a seed row holding the key's aggregate over
    the preceding slices. No window is larger than a slice, even for hot keys.
    """
    sorted_df = pin(sort_with_position(df, [*key_columns, *order_by])).withColumn(
        "_slice", _slice()
    )
    key_exprs = [named(name) for name in key_columns]
    value = named(column)
    preceding_slices_window = (
        Window.partitionBy(*key_exprs)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        sorted_df.groupBy(*key_exprs, "_slice")
        .agg(agg_func(value).alias(column))
        .withColumn(column, agg_func(value).over(preceding_slices_window))
        .filter(value.isNotNull())
    )
    running_window = (
        Window.partitionBy(*key_exprs, "_slice")
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(column, agg_func(value).over(running_window))
        .filter(F.col(POSITION_COLUMN).isNotNull())
        .drop(POSITION_COLUMN, "_slice")
    )


def _slice() -> Column:
    return F.shiftright(POSITION_COLUMN, ROW_OFFSET_BITS)
