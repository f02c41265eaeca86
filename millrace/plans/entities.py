"""Queries over entities (the tables to load) and their flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import (
    substring_after_last,
    substring_before_last,
    comma_items,
    is_yes,
)
from millrace.operators import graph
from millrace.operators.ordering import with_running_aggregate
from millrace.operators.skew import salted_lookup_join
from millrace.plans.flows import flow_key

# Statuses and write modes used in the entities table.
RUNNING, COMPLETED = "Running", "Completed"
OVERWRITE, APPEND, MERGE = WRITE_MODES = ("overwrite", "append", "merge")


def is_active() -> Column:
    """Return whether an entity is active."""
    return is_yes(F.col("is_active"))


def table_size() -> Column:
    """Return an entity's declared size class; valid values are 'small' and 'huge'."""
    return F.col("table_properties")["tablesize"]


def join_flow_settings(
    entities_df: DataFrame, flows_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entities to their flow's group, layer, source format and connection settings."""
    setting_columns = [
        "data_flow_group",
        "target_layer",
        "source_format",
        "source_connection_details",
    ]
    return salted_lookup_join(
        entities_df,
        flows_df.select(flow_key().alias("data_flow_fk"), *setting_columns),
        ["data_flow_fk"],
        how,
    )


def resolve_entities(entities_df: DataFrame, flows_df: DataFrame) -> DataFrame:
    """Return each entity that has a flow, with its load position, source table, target schema and merge key."""
    resolved_df = join_flow_settings(entities_df, flows_df).select(
        "job_id",
        "data_flow_fk",
        "target_layer",
        "source_format",
        is_active().cast("int").alias("load_position"),
        substring_after_last(F.col("source_table_name"), ".").alias("source_table"),
        substring_before_last(F.col("target_table_name"), ".").alias("target_schema"),
        comma_items(F.col("primary_key")).alias("key_columns"),
        F.get("partition_columns", 0).alias("partition_column"),
        table_size().alias("table_size"),
        "is_active",
    )
    numbered_df = with_running_aggregate(
        resolved_df, ["data_flow_fk"], ["job_id"], "load_position", F.sum
    )
    load_position = F.when(is_active(), F.col("load_position").cast("int"))
    return numbered_df.withColumn("load_position", load_position).drop("is_active")


def build_lineage(entities_df: DataFrame) -> DataFrame:
    """Return each target table with its upstream source tables and landing folders, and the minimum hop count."""
    edges_df = entities_df.select(
        F.col("target_table_name").alias("node"),
        F.coalesce("source_table_name", F.col("volume_details")["working_dir"]).alias(
            "parent"
        ),
    ).dropna()
    parents_df = edges_df.select(F.col("parent").alias("node")).distinct()
    roots_df = parents_df.join(edges_df.select("node").distinct(), "node", "left_anti")
    return (
        graph.compute_distances(roots_df, edges_df)
        .filter("distance > 0")
        .withColumnsRenamed(
            {"node": "table_name", "origin": "origin_name", "distance": "hops"}
        )
    )
