"""Skew-resistant operators that stay parallel when a hot key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, only, quoted
from millrace.session import shuffle_width

PROBE_FRACTION = 0.05
MIN_PROBE_HITS = 20
MAX_SALTED_KEYS = 256
COPIES_PER_BLOCK = 50_000

_SALT_COLUMN = "_salt"


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size, salting hot keys to spread them across tasks.

    Sampling detects keys, including null, that would fill at least half an average shuffle partition.
    Their rows are salted and their lookup rows replicated once per salt. The sample affects only data
    distribution, never the result. If ``df`` is expensive to compute, pass a cheaper DataFrame with the
    same keys as ``probe`` to sample instead. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    hot_key_hashes = _find_hot_keys(df if probe is None else probe, key_hash)
    if not hot_key_hashes:
        return df.join(lookup_df, list(on), how)
    num_salts_expr = f"if({key_hash} IN ({', '.join(map(str, hot_key_hashes))}), {shuffle_width(df.sparkSession)}, 1)"
    # Salting by input partition id also spreads exact duplicates, and is deterministic across task retries.
    salted_df = df.selectExpr(
        "*", f"pmod(spark_partition_id(), {num_salts_expr}) AS {_SALT_COLUMN}"
    )
    salted_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS {_SALT_COLUMN}"
    )
    return salted_df.join(salted_lookup_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return one row with the highest version per key, using partial aggregation before the shuffle."""
    latest_row = F.max_by(F.struct("*"), F.struct(*map(named, version_columns)))
    return (
        df.groupBy(*map(named, key_columns))
        .agg(latest_row.alias("_winner"))
        .select("_winner.*")
    )


def repeat_rows(
    df: DataFrame, count_column: str, max_count: int | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Copies are generated in blocks, which are first repartitioned across the cluster unless
    ``max_count`` shows that the counts are small.
    """
    count_expr = quoted(count_column)
    block_starts_expr = (
        f"explode(sequence(1, {count_expr}, {COPIES_PER_BLOCK})) AS _start"
    )
    blocks_df = df.filter(f"{count_expr} > 0").selectExpr("*", block_starts_expr)
    if max_count is None or max_count > COPIES_PER_BLOCK:
        blocks_df = blocks_df.repartition(shuffle_width(df.sparkSession))
    copies_expr = f"explode(sequence(_start, least(_start + {COPIES_PER_BLOCK - 1}, {count_expr}))) AS _copy"
    return blocks_df.selectExpr("*", copies_expr).drop(count_column, "_start", "_copy")


def skew_safe_except_all(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Compute ``left_df.exceptAll(right_df)`` without generating all of a row's duplicates in one task."""
    columns = left_df.columns
    signed_counts_df = only(left_df, columns, "1 AS _lacking").union(
        only(right_df, columns, "-1 AS _lacking")
    )
    return repeat_rows(
        signed_counts_df.groupBy(*map(named, columns)).agg(
            F.sum("_lacking").alias("_lacking")
        ),
        "_lacking",
    )


def _find_hot_keys(df: DataFrame, key_expr: str) -> list[int]:
    counts_df = (
        df.selectExpr(f"{key_expr} AS value")
        .sample(PROBE_FRACTION, seed=0)
        .rollup("value")
        .count()
    )
    top_keys_df = (
        counts_df.filter(f"count >= {MIN_PROBE_HITS}")
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS + 1)
    )
    key_counts = dict(top_keys_df.collect())
    skew_threshold = key_counts.pop(None, 0) / shuffle_width(df.sparkSession) / 2
    return [value for value, count in key_counts.items() if count >= skew_threshold]
