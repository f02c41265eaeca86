"""Key-based upserts with SQL MERGE semantics.

Every target row whose key is in the source is updated with all of the source row's values; the
remaining source rows are inserted. A key containing a null never matches.

``match_keys`` reads only the key and partition columns to find the source keys present in the target.
``compute_merge_effects`` aggregates the result, so merge counts are known before any write.
``apply_merge`` then rewrites only the affected partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from millrace.errors import AmbiguousMergeError
from millrace.functions.names import named, only, quoted
from millrace.operators.skew import get_latest_per_key, repeat_rows
from millrace.tables.store import (
    TRANSACTIONAL_FORMATS,
    TableStore,
    build_partition_filter,
)

# Maximum source row count for broadcasting key hashes (eight bytes each).
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class MergeEffect:
    """The expected effect of merging a set of source rows into their target.

    Attributes:
        matched: Number of source rows whose key exists in the target; the rest are inserted.
        updated: Number of target rows replaced by the matched source rows.
        most_copies: Maximum number of target rows for any matched key.
        partitions: The partitions that gain or lose rows.
    """

    matched: int
    updated: int
    most_copies: int
    partitions: list


def has_non_null_key(key_columns: Sequence[str]) -> Column:
    """Return a condition that all key columns are non-null, which a row needs in order to match."""
    return F.expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in key_columns)
    )


def filter_merge_candidates(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    source_count: int,
) -> DataFrame:
    """Apply cheap filters to prune target rows that cannot match any source row.

    A range filter on a numeric leading key lets the scan skip row groups. For a small source, a
    broadcast semi join on key hashes then removes nearly all other non-matching rows before the shuffle.
    """
    if isinstance(
        source_df.schema[key_columns[0]].dataType, IntegralType | DecimalType
    ):
        leading_key = named(key_columns[0])
        target_df = target_df.filter(
            leading_key.between(
                *source_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )
    if source_count > MAX_BROADCAST_KEYS:
        return target_df
    key_hash = F.xxhash64(*map(named, key_columns))
    return target_df.join(
        F.broadcast(source_df.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def match_keys(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    partition_column: str | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key present in both the source and the target.

    Each row has the key's row count on each side, the target partitions containing it, and the
    ``carry`` columns passed through from the source. Aggregating a union instead of joining lets
    hot keys be partially aggregated before the shuffle.
    """
    partition_expr = quoted(partition_column) if partition_column else "NULL"
    target_keys_df = only(
        target_df, key_columns, f"{partition_expr} AS _home", "true AS _is_stored"
    )
    source_keys_df = only(source_df, [*key_columns, *carry], "false AS _is_stored")
    partitions_agg = (
        "flatten(collect_set(array(_home)) FILTER (WHERE _is_stored))"
        if partition_column
        else "array(string(NULL))"
    )
    return (
        target_keys_df.unionByName(source_keys_df, allowMissingColumns=True)
        .filter(has_non_null_key(key_columns))
        .groupBy(*map(named, key_columns))
        .agg(
            F.expr("count_if(NOT _is_stored) AS _source_rows"),
            F.expr("count_if(_is_stored) AS _target_rows"),
            F.expr(f"{partitions_agg} AS _homes"),
            *[F.min(named(column)).alias(column) for column in carry],
        )
        .filter("_source_rows > 0 AND _target_rows > 0")
    )


def compute_merge_effects(
    source_df: DataFrame,
    matches_df: DataFrame,
    partition_column: str | None,
    batch_id: Column,
) -> dict[int, MergeEffect]:
    """Compute the merge effect for each ``batch_id`` of a source, given its ``match_keys`` result.

    Raises ``AmbiguousMergeError`` if multiple source rows would update the same target row.
    """
    incoming_df = source_df.select(
        batch_id.alias("part"),
        (named(partition_column) if partition_column else F.lit(None)).alias("home"),
    )
    replaced_df = matches_df.select(
        batch_id.alias("part"),
        "_source_rows",
        "_target_rows",
        F.expr("posexplode(_homes) AS (nth, home)"),
    )
    batch_stats = (
        replaced_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("part")
        .agg(
            F.expr("max(coalesce(_source_rows, 1)) AS rivals"),
            F.expr("count_if(nth = 0) AS matched"),
            F.expr("sum(if(nth = 0, _target_rows, 0)) AS updated"),
            F.expr("max(coalesce(_target_rows, 0)) AS most_copies"),
            F.expr("flatten(collect_set(array(home))) AS partitions"),
        )
        .collect()
    )
    max_rows_per_key = max((row.rivals for row in batch_stats), default=1)
    if max_rows_per_key > 1:
        raise AmbiguousMergeError(
            f"{max_rows_per_key} source rows share a key that the target holds"
        )
    return {
        row.part: MergeEffect(row.matched, row.updated, row.most_copies, row.partitions)
        for row in batch_stats
    }


def apply_merge(
    store: TableStore,
    table: str,
    source_df: DataFrame,
    matches_df: DataFrame,
    key_columns: Sequence[str],
    effect: MergeEffect,
) -> int:
    """Upsert ``source_df`` into a table and return the observed change in its row count.

    ``matches_df`` must be materialised before the table is modified. Writing matched rows is then
    idempotent, whichever partitions an interrupted attempt has already replaced. Transactional
    formats use their native MERGE, in a single commit.
    """
    target_df = store.read(table)
    if store.table_format(table) in TRANSACTIONAL_FORMATS:
        merge_condition = " AND ".join(
            f"stored.{quoted(column)} = offered.{quoted(column)}"
            for column in key_columns
        )
        actions = "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        statement = f"MERGE INTO {store.qualified(table)} stored USING {{source}} offered ON {merge_condition} {actions}"
        count_before = target_df.count()
        source_df.sparkSession.sql(statement, source=source_df)
        return store.read(table).count() - count_before
    partition_column = store.partition_column(table)
    affected_df = (
        target_df.filter(build_partition_filter(partition_column, effect.partitions))
        if partition_column
        else target_df
    )
    # Keep null keys out of the join: they never match and would all be shuffled to one task.
    unmatched_df = affected_df.filter(has_non_null_key(key_columns)).join(
        only(matches_df, key_columns), list(key_columns), "left_anti"
    )
    merged_df = source_df.unionByName(unmatched_df).unionByName(
        affected_df.filter(~has_non_null_key(key_columns))
    )
    if effect.most_copies > 1:
        duplicate_keys_df = only(
            matches_df.filter("_target_rows > 1"),
            key_columns,
            "_target_rows - 1 AS _more",
        )
        merged_df = merged_df.unionByName(
            repeat_rows(
                source_df.join(duplicate_keys_df, list(key_columns)),
                "_more",
                effect.most_copies,
            )
        )
    count_before = affected_df.count()
    if partition_column:
        return (
            store.replace_partitions(table, merged_df, outdated=effect.partitions)
            - count_before
        )
    return store.overwrite(table, only(merged_df, target_df.columns)) - count_before


def count_partition_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    partition_column: str,
) -> DataFrame:
    """Count each partition's existing rows and the rows a merge would insert, update in place or move."""
    target_counts_df = target_df.groupBy(
        *map(named, key_columns), named(partition_column).alias("_home")
    ).agg(F.count("*").alias("_rows"))
    joined_df = only(
        source_df, key_columns, f"{quoted(partition_column)} AS _new"
    ).join(target_counts_df, list(key_columns), "left")
    is_new = F.col("_rows").isNull()
    is_moved = ~is_new & ~F.col("_home").eqNullSafe(F.col("_new"))
    change_type = (
        F.when(is_new, "inserted")
        .when(is_moved, "moved_in")
        .otherwise("updated_in_place")
    )
    partition_changes = F.array(
        F.struct(F.col("_new").alias(partition_column), change_type.alias("figure")),
        F.struct(
            F.col("_home").alias(partition_column),
            F.when(is_moved, "moved_out").alias("figure"),
        ),
    )
    totals = [
        F.sum(F.when(F.col("figure") == metric, F.col("_rows")).otherwise(0)).alias(
            metric
        )
        for metric in (
            "rows_before",
            "inserted",
            "updated_in_place",
            "moved_in",
            "moved_out",
        )
    ]
    return (
        joined_df.select(
            F.inline(partition_changes), F.coalesce("_rows", F.lit(1)).alias("_rows")
        )
        .filter("figure IS NOT NULL")
        .unionByName(
            only(target_df, [partition_column], "'rows_before' AS figure", "1 AS _rows")
        )
        .groupBy(named(partition_column))
        .agg(*totals)
    )


def upsert_latest(
    store: TableStore,
    table: str,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
) -> None:
    """Upsert into a table, keeping the row with the highest version for each (non-null) key.

    An older row never replaces a newer one, so out-of-order and replayed updates are safe.
    If the table is partitioned (by a function of the key), only the partitions in ``updates_df`` are rewritten.
    """
    target_df = store.read(table)
    partition_column = store.partition_column(table)
    updated_keys_df = only(updates_df, key_columns).distinct()
    if partition_column:
        affected_partitions = {
            value
            for (value,) in only(updates_df, [partition_column]).distinct().collect()
        }
        target_df = target_df.filter(
            build_partition_filter(partition_column, affected_partitions)
        )
    candidates_df = updates_df.unionByName(
        target_df.join(updated_keys_df, list(key_columns), "left_semi")
    )
    unchanged_df = target_df.join(updated_keys_df, list(key_columns), "left_anti")
    write_func = store.replace_partitions if partition_column else store.overwrite
    write_func(
        table,
        get_latest_per_key(candidates_df, key_columns, version_columns).unionByName(
            unchanged_df
        ),
    )


def deduplicate_merge_source(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate a merge source, keeping the latest row per key and all rows with a null key."""
    return get_latest_per_key(
        df.filter(has_non_null_key(key_columns)), key_columns, version_columns
    ).unionByName(df.filter(~has_non_null_key(key_columns)))


def find_key_conflicts(
    changes_df: DataFrame, key_columns: Sequence[str], delivery: str, change: str
) -> DataFrame:
    """Find keys that are duplicated within a single ``delivery`` in a series of merge sources.

    ``in_target`` is true if an earlier delivery contained the key, in which case the merge would
    fail as ambiguous; otherwise the rows would be inserted as duplicates.
    """
    key_exprs = [named(column) for column in key_columns]
    per_delivery_df = (
        changes_df.filter(has_non_null_key(key_columns))
        .groupBy(named(delivery), *key_exprs)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(named(change)).alias("change_count"),
            F.max(named(change)).alias(f"latest_{change}"),
        )
    )
    # The aggregation leaves one row per key and delivery, so the window stays small even for hot keys.
    first_delivery = F.min(named(delivery)).over(Window.partitionBy(*key_exprs))
    return per_delivery_df.withColumn(
        "in_target", first_delivery < named(delivery)
    ).filter("row_count > 1")
