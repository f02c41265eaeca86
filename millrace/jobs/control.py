"""Jobs on the configuration tables: lookups, run plans, validation and status updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.workspace import MORNING_RUN_TIME, Workspace
from millrace.loads.configuration import ENTITIES_TABLE, FLOWS_TABLE
from millrace.operators.profile import profile_column_completeness
from millrace.plans import runs, validation
from millrace.plans.entities import (
    COMPLETED,
    is_active,
    resolve_entities,
    join_flow_settings,
)
from millrace.plans.flows import (
    FLOW_ID_COLUMNS,
    due,
    flow_key,
    build_flow_filter,
    get_ready_flows,
)
from millrace.sources.tables import ParquetFolder

FLOWS_CTE = """flows AS (
    SELECT *, data_group_id || '-' || data_flow_group || '-' || data_flow_id AS flow_key,
           coalesce(target_layer = 'Raw' AND job_schedule['Load_Start_Time'] = '6', false) AS is_due,
           coalesce(target_layer = 'Bronze' AND data_flow_status = 'Ready for DLT', false) AS is_ready
    FROM load_control)"""

ITEMS_CTE = """items AS (
    SELECT DISTINCT job_id, trim(item, ' ') AS item
    FROM (SELECT job_id, unnest(string_split(load_dependency, ',')) AS item FROM load_entities)
    WHERE trim(item, ' ') <> '')"""


def read_configuration(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the flows and entities tables from a data directory."""
    tables = ParquetFolder(spark, data_dir)
    return tables.read(FLOWS_TABLE), tables.read(ENTITIES_TABLE)


def due_flows(
    spark: SparkSession, data_dir: str, run_time: datetime = MORNING_RUN_TIME
) -> DataFrame:
    """List the raw flows that are due at the run time, with their flow key and connection settings.

    The scheduled hour is matched as an exact string, so a flow with '06' or '6:00' never runs. Inactive
    flows are included because a run does not skip them.
    """
    connection = F.col("source_connection_details")
    return due(ParquetFolder(spark, data_dir).read(FLOWS_TABLE), run_time).select(
        *FLOW_ID_COLUMNS,
        flow_key().alias("flow_key"),
        "source_format",
        "is_active",
        connection["db"].alias("db_name"),
        connection["jdbcDriver"].alias("driver_name"),
        connection["aws_secret_name"].alias("secret_name"),
    )


DUE_FLOWS_SQL = f"""
WITH {FLOWS_CTE}
SELECT data_group_id, data_flow_group, data_flow_id, flow_key, source_format, is_active,
       source_connection_details['db'] AS db_name,
       source_connection_details['jdbcDriver'] AS driver_name,
       source_connection_details['aws_secret_name'] AS secret_name
FROM flows WHERE is_due"""


def control_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five flow lookups in a single scan, each with optional id and active-only filters.

    Returns one row per flow and matching lookup.
    """
    lookups = {
        "active": build_flow_filter(active_only=True),
        "active_group": build_flow_filter("CORE", active_only=True),
        "all": build_flow_filter(),
        "flow_group": build_flow_filter(data_flow_group="BILLING"),
        "one_flow": build_flow_filter("CORE", "BILLING", "C21"),
    }
    matched_lookups = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in lookups.items()])
    )
    output_columns = [
        "source_format",
        "source_details",
        "target_layer",
        "is_active",
        "data_flow_status",
    ]
    flows = ParquetFolder(spark, data_dir).read(FLOWS_TABLE)
    return flows.select(
        F.explode(matched_lookups).alias("lookup_name"),
        *FLOW_ID_COLUMNS,
        *output_columns,
    )


CONTROL_LOOKUP_SQL = """
WITH f AS (SELECT data_group_id, data_flow_group, data_flow_id, source_format, source_details,
                  target_layer, is_active, data_flow_status FROM load_control)
SELECT 'active' AS lookup_name, * FROM f WHERE is_active = 'Y'
UNION ALL SELECT 'active_group', * FROM f WHERE is_active = 'Y' AND data_group_id = 'CORE'
UNION ALL SELECT 'all', * FROM f
UNION ALL SELECT 'flow_group', * FROM f WHERE data_flow_group = 'BILLING'
UNION ALL SELECT 'one_flow', * FROM f
          WHERE data_group_id = 'CORE' AND data_flow_group = 'BILLING' AND data_flow_id = 'C21'"""


def config_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and populated row count of every column in the two configuration tables.

    The tables are maintained manually, so this shows which settings are in use and which are often
    omitted.
    """
    flows_profile, entities_profile = (
        profile_column_completeness(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(
            (FLOWS_TABLE, ENTITIES_TABLE), read_configuration(spark, data_dir)
        )
    )
    return flows_profile.unionByName(entities_profile)


def flow_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity with its flow, position in the flow's load order, table names and key columns.

    Only active entities have a load position. Entities with no matching flow are excluded;
    ``entity_config_validation`` reports them.
    """
    flows, entities = read_configuration(spark, data_dir)
    return resolve_entities(entities, flows)


FLOW_ENTITIES_SQL = f"""
WITH {FLOWS_CTE}
SELECT job_id, data_flow_fk, target_layer, source_format,
       CASE WHEN e.is_active = 'Y' THEN
            row_number() OVER (PARTITION BY data_flow_fk, e.is_active ORDER BY job_id) END::INT AS load_position,
       string_split(source_table_name, '.')[-1] AS source_table,
       regexp_extract(target_table_name, '(?s)^(.*)[.]', 1) AS target_schema,
       [trim(k, ' ') FOR k IN string_split(primary_key, ',') IF trim(k, ' ') <> ''] AS key_columns,
       partition_columns[1] AS partition_column, table_properties['tablesize'] AS table_size
FROM load_entities e JOIN flows ON data_flow_fk = flow_key"""


def raw_run_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = MORNING_RUN_TIME
) -> DataFrame:
    """List the read strategy, write mode, protection and dependency status of each active entity in a due flow.

    This is a dry run: nothing is loaded, and dependencies are checked against the stored statuses.
    ``raw_run_gating`` also simulates the status changes that the run would make.
    """
    return runs.raw_plan(*read_configuration(spark, data_dir), run_time)


RAW_RUN_PLAN_SQL = f"""
WITH {FLOWS_CTE}, {ITEMS_CTE}
SELECT job_id, data_flow_fk, target_table_name,
       CASE WHEN source_format IS DISTINCT FROM 'Oracle DB' THEN 'unsupported_source'
            WHEN table_properties['tablesize'] = 'huge' AND split_load = 'Y' THEN 'backfill'
            WHEN (table_properties['tablesize'] = 'small'
                  OR table_properties['tablesize'] = 'huge' AND split_load = 'N') IS NOT TRUE THEN 'invalid'
            WHEN load_type = 'Full Refresh' THEN 'full_refresh' ELSE 'incremental' END AS route,
       cdc_logic AS write_mode, (tokenization_flag = 'Y') IS TRUE AS tokenize,
       (native_encryption_flag = 'Y') IS TRUE AS encrypt,
       job_id NOT IN (SELECT job_id FROM items) OR job_id IN (
           SELECT i.job_id FROM items i JOIN load_entities d ON i.item = d.job_id::VARCHAR
           WHERE d.status = 'Completed') AS may_load
FROM load_entities e JOIN flows ON data_flow_fk = flow_key
WHERE is_due AND e.is_active = 'Y'"""


def bronze_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingestion method (table copy or file stream) and options of each entity in a ready bronze flow.

    This is a dry run. Like the actual bronze run, it includes inactive entities and ignores dependencies.
    """
    return runs.bronze_plan(*read_configuration(spark, data_dir))


BRONZE_RUN_PLAN_SQL = f"""
WITH {FLOWS_CTE},
planned AS (SELECT e.*, source_format = 'Files' AS files FROM load_entities e JOIN flows ON data_flow_fk = flow_key
            WHERE is_ready AND source_format IN ('Oracle DB', 'Delta Table', 'Files'))
SELECT job_id, data_flow_fk, target_table_name, if(files, 'files', 'table') AS route,
       if(files, volume_details['working_dir'], source_table_name) AS source_location,
       if(files, volume_details['file_pattern'], NULL) AS file_pattern,
       (files AND volume_details['is_encrypted'] = 'Y') IS TRUE AS decrypt,
       (files AND volume_details['is_zipped'] = 'Y') IS TRUE AS unzip,
       if(files, encrypted_col, NULL) AS encrypted_col
FROM planned"""


def entity_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings of active entities that would make a load fail, load nothing or conflict with another.

    Returns one row per entity and problem, so the settings can be fixed before a run.
    """
    return validation.validate_entities(*read_configuration(spark, data_dir))


ENTITY_CONFIG_VALIDATION_SQL = f"""
WITH {FLOWS_CTE},
active AS (SELECT e.*, flow_key, target_layer, source_format, table_properties['tablesize'] AS size
           FROM load_entities e LEFT JOIN flows ON data_flow_fk = flow_key WHERE e.is_active = 'Y'),
db AS (SELECT * FROM active WHERE target_layer = 'Raw' AND source_format = 'Oracle DB')
SELECT job_id, 'no_flow' AS problem FROM active WHERE flow_key IS NULL
UNION ALL SELECT job_id, 'shared_target' FROM active
    WHERE target_table_name IN (SELECT target_table_name FROM active GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT job_id, 'bad_size' FROM db WHERE (size IN ('small', 'huge')) IS NOT TRUE
UNION ALL SELECT job_id, 'bad_mode' FROM db WHERE (cdc_logic IN ('overwrite', 'append', 'merge')) IS NOT TRUE
UNION ALL SELECT job_id, 'no_key' FROM db WHERE cdc_logic = 'merge' AND trim(coalesce(primary_key, ''), ' ,') = ''
UNION ALL SELECT job_id, 'bad_split' FROM db WHERE size = 'huge' AND (split_load = 'N' OR split_load = 'Y'
    AND split_load_configurations['splitColumn'] IS NOT NULL
    AND split_load_configurations['recurrence'] IN ('monthly', 'quarterly', 'yearly')) IS NOT TRUE
UNION ALL SELECT job_id, 'bad_lookback' FROM db WHERE load_type IS DISTINCT FROM 'Full Refresh'
    AND regexp_full_match(cdc_configuration['Delta'], '[0-9]+') IS NOT TRUE
UNION ALL SELECT job_id, 'no_token_columns' FROM db
    WHERE tokenization_flag = 'Y' AND coalesce(cardinality(tokenization_details), 0) = 0"""


def encryption_config_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each list of columns to encrypt against the source schema, so that no load writes plaintext.

    Column names must match exactly, as they must in a load. A list is rejected if it is null or references
    columns missing from the source. The unknown column names are included in the result.
    """
    return validation.validate_encryption_settings(
        ParquetFolder(spark, data_dir).read(ENTITIES_TABLE)
    )


ENCRYPTION_CONFIG_GATE_SQL = """
WITH settings AS (
    SELECT job_id, 'native_encryption_columns' AS setting_name, native_encryption_columns AS setting, table_schema
    FROM load_entities WHERE native_encryption_flag = 'Y'
    UNION ALL
    SELECT job_id, 'encrypted_col', encrypted_col, table_schema FROM load_entities WHERE volume_details IS NOT NULL),
checked AS (
    SELECT *, CASE WHEN setting <> 'NA' THEN list_sort(list_distinct([n FOR n IN string_split(setting, ',')
              IF list_contains(string_split(table_schema, ','), n) IS NOT TRUE])) ELSE [] END AS unknown_columns
    FROM settings)
SELECT job_id, setting_name,
       CASE WHEN setting = 'NA' THEN 'none' WHEN setting IS NULL OR len(unknown_columns) > 0 THEN 'refuse'
            ELSE 'encrypt' END AS verdict, unknown_columns
FROM checked"""


def entity_status_update(
    spark: SparkSession, data_dir: str, run_time: datetime = MORNING_RUN_TIME
) -> DataFrame:
    """Mark due entities as running, then mark the active ones without dependencies as completed.

    These are the first status updates of a run. Returns every entity with its previous and updated status.
    """
    flows, entities = read_configuration(spark, data_dir)
    config = Workspace(spark, data_dir).copy_configuration(ENTITIES_TABLE)
    config.start_flows(due(flows, run_time))
    root_entities = join_flow_settings(
        entities.filter(is_active() & F.col("load_dependency").isNull()),
        due(flows, run_time),
    )
    config.set_entity_status(COMPLETED, root_entities.select("job_id"))
    previous_statuses = entities.select(
        "job_id", F.col("status").alias("previous_status")
    )
    return (
        config.entities()
        .join(previous_statuses, "job_id")
        .select("job_id", "data_flow_fk", "previous_status", "status")
    )


ENTITY_STATUS_UPDATE_SQL = f"""
WITH {FLOWS_CTE}
SELECT job_id, data_flow_fk, status AS previous_status,
       CASE WHEN is_due AND e.is_active = 'Y' AND load_dependency IS NULL THEN 'Completed'
            WHEN is_due THEN 'Running' ELSE status END AS status
FROM load_entities e LEFT JOIN flows ON data_flow_fk = flow_key"""


def flow_status_update(
    spark: SparkSession, data_dir: str, run_time: datetime = MORNING_RUN_TIME
) -> DataFrame:
    """After a raw run, mark the downstream layers of its flow groups as ready.

    The bronze run only picks up flows with this status. Returns every flow with its previous and
    updated status.
    """
    workspace = Workspace(spark, data_dir)
    flows = workspace.inputs.read(FLOWS_TABLE)
    config = workspace.copy_configuration(FLOWS_TABLE)
    config.release_downstream(due(flows, run_time))
    return _get_status_changes(flows, config.flows())


FLOW_STATUS_UPDATE_SQL = f"""
WITH {FLOWS_CTE}
SELECT data_group_id, data_flow_group, data_flow_id, target_layer, data_flow_status AS previous_status,
       CASE WHEN target_layer IN ('Bronze', 'Silver', 'Gold')
             AND data_flow_group IN (SELECT data_flow_group FROM flows WHERE is_due)
            THEN 'Ready for DLT' ELSE data_flow_status END AS data_flow_status
FROM flows"""


def bronze_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a bronze run, mark the bronze flows of its flow groups as completed.

    Later bronze runs skip these flows until a raw run marks them as ready again. Returns every flow
    with its previous and updated status.
    """
    workspace = Workspace(spark, data_dir)
    flows = workspace.inputs.read(FLOWS_TABLE)
    config = workspace.copy_configuration(FLOWS_TABLE)
    config.complete_bronze(get_ready_flows(flows))
    return _get_status_changes(flows, config.flows())


BRONZE_STATUS_UPDATE_SQL = f"""
WITH {FLOWS_CTE}
SELECT data_group_id, data_flow_group, data_flow_id, target_layer, data_flow_status AS previous_status,
       CASE WHEN target_layer = 'Bronze' AND data_flow_group IN (SELECT data_flow_group FROM flows WHERE is_ready)
            THEN 'Completed' ELSE data_flow_status END AS data_flow_status
FROM flows"""


def _get_status_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    previous_statuses = before_df.select(
        *FLOW_ID_COLUMNS, F.col("data_flow_status").alias("previous_status")
    )
    return after_df.join(previous_statuses, FLOW_ID_COLUMNS).select(
        *FLOW_ID_COLUMNS, "target_layer", "previous_status", "data_flow_status"
    )
