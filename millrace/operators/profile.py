"""Profile a source before loading it. Each metric takes a single scan and keeps only small sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# 2^16 HyperLogLog registers give a standard error of 0.4 percent.
HLL_LG_CONFIG_K = 16


def compute_count_and_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the total row count and the null count, minimum and maximum of ``column``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(named(column).isNull()).alias("undated_rows"),
        F.min(named(column)).alias("min_value"),
        F.max(named(column)).alias("max_value"),
    )


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and non-null count, with the total row count."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(named(name)).alias("filled_rows"),
            F.count("*").alias("table_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compute_approx_quantiles(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Return the boundaries that split the non-null values of ``column`` into buckets of roughly equal size."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    summary_df = df.agg(
        F.percentile_approx(named(column), probabilities, QUANTILE_ACCURACY).alias(
            "boundaries"
        ),
        F.count(named(column)).alias("dated_rows"),
    )
    boundaries_df = summary_df.select(
        F.posexplode("boundaries").alias("cut_no", "boundary"), "dated_rows"
    )
    return boundaries_df.withColumn("cut_no", F.col("cut_no") + 1)


def estimate_distinct_counts(
    column_dfs: Mapping[str, DataFrame], unions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` for each named single-column DataFrame.

    ``unions`` defines named groups of those columns to report together. Their sketches are merged,
    so no column is scanned twice.
    """

    def build_sketch(name: str, df: DataFrame) -> DataFrame:
        value = named(df.columns[0]).cast("string")
        output_names = [
            name,
            *(union_name for union_name, members in unions.items() if name in members),
        ]
        # Hash the values first because the sketch ignores empty strings.
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
        )
        summary_df = df.agg(
            F.count(value).alias("value_count"), hll_sketch.alias("sketch")
        )
        return summary_df.withColumn("column_name", F.explode(F.lit(output_names)))

    sketches_df = reduce(
        DataFrame.unionByName,
        (build_sketch(name, df) for name, df in column_dfs.items()),
    )
    return sketches_df.groupBy("column_name").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
