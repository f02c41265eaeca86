import pytest
from pyspark.sql import functions as F

from millrace.errors import MissingTableError
from millrace.functions.crypto import decrypt
from millrace.loads.bronze import run_bronze_layer
from millrace.loads.configuration import Configuration
from millrace.sources.tables import FrameSource
from tests.configuration import make_entity, make_flow, tables
from tests.support import KEYS, to_multiset, utc, zipped

ITEMS = [(1, "a", utc("2023-01-01")), (2, "b", utc("2024-06-01")), (3, "c", None)]
LOAD_ORDER_SCHEMA = "job_id bigint, target_table_name string, may_load boolean, dependencies array<string>"
RAW_FLOWS = [
    make_flow("G-SALES-1"),
    make_flow("H-SALES-2", target_layer="Gold", data_flow_status="Completed"),
    make_flow("G-OTHER-3", target_layer="Bronze"),
]
INCREMENTAL = {
    "load_type": "Incremental",
    "cdc_logic": "append",
    "cdc_configuration": {
        "ColumnName": "insert_dt",
        "cdcCondition": "insert_dt >= {}",
        "Delta": "0",
    },
}
YEARLY_BACKFILL = {
    "table_properties": {"tablesize": "huge"},
    "split_load": "Y",
    "split_load_configurations": {"splitColumn": "insert_dt", "recurrence": "yearly"},
}


@pytest.fixture
def configure(lake):
    def save_config(flows, entities):
        config = Configuration(lake.control)
        config.replace(*tables(lake.spark, flows, entities))
        return config

    return save_config


@pytest.fixture
def open_source(source, spark):
    def open_entity_source(entity):
        if entity.source_table_name == "erp.broken":
            return FrameSource(spark.range(3).selectExpr("1 / id AS id"))
        if entity.source_table_name != "erp.items":
            raise MissingTableError(entity.source_table_name)
        return source(ITEMS)

    return open_entity_source


def get_entity_statuses(config):
    return dict(config.entities().select("job_id", "status").collect())


def get_flow_statuses(config):
    return [
        row.data_flow_status for row in config.flows().orderBy("data_flow_id").collect()
    ]


def test_later_update_overrides_completed_status(configure):
    config = configure(
        RAW_FLOWS,
        [
            make_entity(1, status=None),
            make_entity(2, status=None, data_flow_fk="other"),
        ],
    )
    for job_id in (1, 2, 2):
        config.complete_jobs([job_id])
    config.start_flows(config.flows())
    assert to_multiset(config.entities().select("job_id", "status")) == to_multiset(
        [(1, "Running"), (2, "Completed")]
    )


def test_bronze_run_copies_tables_and_loads_each_file_once(
    lake, configure, source, tmp_path
):
    def make_file_entity(job_id, encrypted_col, **volume):
        volume = {
            "working_dir": "/in",
            "file_pattern": "A",
            "file_format": "csv",
            **volume,
        }
        settings = {
            "table_schema": "id,note",
            "volume_details": volume,
            "encrypted_col": encrypted_col,
        }
        return make_entity(job_id, data_flow_fk="G-F-2", **settings)

    def run():
        options = {"data_group": "G", "landing_root": str(tmp_path)}
        results_df = run_bronze_layer(
            config, lake.bronze, lake.raw.read, lake.progress_root, KEYS, **options
        )
        return dict(results_df.select("job_id", "target_rows").collect())

    ready_settings = {"target_layer": "Bronze", "data_flow_status": "Ready for DLT"}
    config = configure(
        [
            make_flow("G-SALES-1", **ready_settings),
            make_flow("G-F-2", source_format="Files", **ready_settings),
            make_flow("H-F-3", **ready_settings),
        ],
        [
            make_entity(1, is_active="N", load_dependency="2"),
            make_entity(2, source_table_name="absent"),
            make_entity(3, data_flow_fk="H-F-3"),
            make_file_entity(4, "note"),
            make_file_entity(5, "NA", is_zipped="Y"),
            make_file_entity(6, "no_such_column"),
        ],
    )
    lake.raw.stage("items", source(ITEMS).read())
    (tmp_path / "in").mkdir()
    (tmp_path / "in/A1.dat").write_text("1\x1cx\n2\x1cy\n")
    (tmp_path / "in/A1.zip").write_bytes(zipped({"m": "1\x1cx"}))
    assert run() == {1: 3, 2: None, 4: 2, 5: 1, 6: None}

    (tmp_path / "in/A2.dat").write_text("3\x1cz")
    assert run() == {1: 3, 2: None, 4: 3, 5: 1, 6: None}
    assert to_multiset(lake.bronze.read("t1")) == to_multiset(ITEMS)
    assert to_multiset(
        lake.bronze.read("t4").select(decrypt(F.col("note"), KEYS.column))
    ) == to_multiset(zip("xyz"))
    assert not lake.bronze.exists("t6")
