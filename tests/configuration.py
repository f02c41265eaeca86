"""Builders for small configuration tables used in tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.tables.literal import literal_rows

MAP_TYPE = "map<string,string>"
FLOW_SCHEMA = f"""data_group_id string, data_flow_group string, data_flow_id string, source_format string,
    target_layer string, job_schedule {MAP_TYPE}, source_connection_details {MAP_TYPE}, is_active string,
    data_flow_status string"""
ENTITY_SCHEMA = f"""job_id bigint, data_flow_fk string, source_table_name string, target_table_name string,
    table_schema string, load_dependency string, primary_key string, table_properties {MAP_TYPE},
    partition_columns array<string>, load_type string, cdc_logic string, cdc_configuration {MAP_TYPE},
    additional_configuration string, tokenization_flag string, tokenization_details {MAP_TYPE},
    native_encryption_flag string, native_encryption_columns string, split_load string,
    split_load_configurations {MAP_TYPE}, volume_details {MAP_TYPE}, encrypted_col string, is_active string, status string"""


def make_flow(key: str, **settings) -> dict:
    """Build a raw-layer database flow that is due at ``LOAD_TIME``. ``settings`` override the defaults."""
    ids = dict(
        zip(
            ("data_group_id", "data_flow_group", "data_flow_id"),
            key.split("-"),
            strict=True,
        )
    )
    defaults = {
        "source_format": "Oracle DB",
        "target_layer": "Raw",
        "job_schedule": {"Load_Start_Time": "2"},
    }
    return {**ids, **defaults, "is_active": "Y", **settings}


def make_entity(job_id: int, **settings) -> dict:
    """Build a valid, small full-refresh entity in flow 'G-SALES-1'. ``settings`` override the defaults."""
    return {
        "job_id": job_id,
        "data_flow_fk": "G-SALES-1",
        "source_table_name": "erp.items",
        "target_table_name": f"lake.raw.t{job_id}",
        "table_properties": {"tablesize": "small"},
        "load_type": "Full Refresh",
        "cdc_logic": "overwrite",
        "encrypted_col": "NA",
        "is_active": "Y",
        "status": "Completed",
        **settings,
    }


def tables(
    spark: SparkSession, flows: list[dict], entities: list[dict]
) -> tuple[DataFrame, DataFrame]:
    """Build the control and entities tables, filling missing settings with null."""

    def create_df(rows: list[dict], schema: str) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return literal_rows(
            spark, [[row.get(column) for column in columns] for row in rows], schema
        )

    return create_df(flows, FLOW_SCHEMA), create_df(entities, ENTITY_SCHEMA)
