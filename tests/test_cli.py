import base64
import json

import pytest
from pyspark.sql import functions as F

from millrace import cli
from millrace.functions.crypto import decrypt
from millrace.loads.configuration import ENTITIES_TABLE, FLOWS_TABLE, Configuration
from tests.configuration import make_entity, make_flow, tables
from tests.support import KEYS, to_multiset


@pytest.fixture
def run(spark):
    def run_command(*args):
        options = cli.parse_args(list(map(str, args)))
        return options.command(spark, options)

    return run_command


def test_loads_table_from_source_to_bronze(spark, frame, run, lake, tmp_path, capsys):
    tables_dir = tmp_path / "tables"
    secrets_path = tmp_path / "secrets.json"
    lake_args = ("--name", lake.name, lake.folder)
    flows_df, entities_df = tables(
        spark,
        [
            make_flow("G-SALES-1"),
            make_flow("G-SALES-2", target_layer="Bronze", source_format="Delta Table"),
        ],
        [
            make_entity(
                1, native_encryption_flag="Y", native_encryption_columns="note"
            ),
            make_entity(2, data_flow_fk="G-SALES-2", source_table_name="lake.raw.t1"),
        ],
    )
    for name, df in {
        FLOWS_TABLE: flows_df,
        ENTITIES_TABLE: entities_df,
        "items": frame([("x",)], "note string"),
    }.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    secrets_path.write_text(
        json.dumps({"keys": {"column": base64.b64encode(KEYS.column).decode()}})
    )
    raw_run_args = (
        "raw-run",
        *lake_args,
        "--sources",
        tables_dir,
        "--clock",
        "2024-06-30T20:45Z",
    )

    assert run("configure", *lake_args, tables_dir) == 0
    assert run(*raw_run_args) == 1
    assert "an encryption key must have" in capsys.readouterr().out
    assert run(*raw_run_args, "--secrets", secrets_path) == 0
    assert run("bronze-run", *lake_args, "--complete") == 0
    assert run("inspect", *lake_args) == 0

    assert "CREATE TABLE" in capsys.readouterr().out
    assert to_multiset(
        lake.bronze.read("t2").select(decrypt(F.col("note"), KEYS.column))
    ) == to_multiset([("x",)])
    assert to_multiset(
        Configuration(lake.control).flows().select("data_flow_status")
    ) == to_multiset([(None,), ("Completed",)])


@pytest.mark.parametrize(
    "command, encrypted",
    [("raw-run", "true"), ("bronze-run", "true"), ("inspect", None)],
)
def test_run_commands_enable_spark_io_encryption(command, encrypted):
    assert (
        cli.get_spark_config(cli.parse_args([command, "lake"])).get(
            "spark.io.encryption.enabled"
        )
        == encrypted
    )


def test_jobs_are_listed_and_run_by_name(spark, run, data_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "due_flows" in capsys.readouterr().out
    assert run("job", "due_flows", data_dir, "--output", tmp_path / "due") == 0
    assert "flow_key" in spark.read.parquet(str(tmp_path / "due")).columns
