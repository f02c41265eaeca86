"""Command-line interface to configure a lake, run its raw and bronze loads, and run the built-in jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.credentials import SecretsFile
from millrace.jobs import discover_jobs
from millrace.loads import settings
from millrace.loads.bronze import run_bronze_layer
from millrace.loads.configuration import ENTITIES_TABLE, FLOWS_TABLE, Configuration
from millrace.loads.raw import run_raw_layer
from millrace.loads.turns import FAILED
from millrace.operators.vault import TokenVault
from millrace.plans.flows import (
    build_flow_filter,
    get_ready_flows,
    start_of_schedule_hour,
)
from millrace.session import build_session
from millrace.sources.openpgp import openpgp_zip_packaging
from millrace.sources.tables import FrameSource, ParquetFolder
from millrace.tables.lake import Lake
from millrace.tables.scratch import cleanup_scratch_files
from millrace.tables.store import CatalogStore, TableStore

# Use the Hive metastore so that lake tables persist across processes.
HIVE_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}
# Sorts, joins and caching can write rows to executor disks before their columns are tokenized or encrypted.
IO_ENCRYPTION_CONFIG = {"spark.io.encryption.enabled": "true"}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session. Return exit code 1 if any entity failed to load."""
    options = parse_args(argv)
    if options.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:32}{_get_docstring_summary(job)}")
        return 0
    spark = build_session(options.local, get_spark_config(options))
    try:
        return options.command(spark, options)
    finally:
        cleanup_scratch_files(spark)
        spark.stop()


def get_spark_config(options: argparse.Namespace) -> dict[str, str]:
    """Return the Spark configuration that a command needs on top of the defaults."""
    return (HIVE_CATALOG_CONFIG if "lake" in options else {}) | (
        IO_ENCRYPTION_CONFIG if "secrets" in options else {}
    )


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command-line arguments. The result's ``command`` attribute is the handler to call."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of as submitted",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_lake_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument("lake", help="the lake's folder")
        subparser.add_argument(
            "--name", default="lake", help="the prefix of its databases (default: lake)"
        )
        return subparser

    add_lake_command("configure", configure).add_argument(
        "tables", help="a folder with the two tables as Parquet"
    )
    add_lake_command("inspect", show_configuration)
    raw_parser = add_lake_command("raw-run", raw_run)
    bronze_parser = add_lake_command("bronze-run", bronze_run)
    for run_parser in (raw_parser, bronze_parser):
        run_parser.add_argument(
            "--secrets",
            type=SecretsFile.read,
            default=SecretsFile(),
            help="a JSON file of secrets",
        )
        run_parser.add_argument(
            "--sources", help="read source tables from this Parquet folder"
        )
        run_parser.add_argument(
            "--parallel-loads",
            type=int,
            default=8,
            help="entities that load at once (default: 8)",
        )
        run_parser.add_argument(
            "--catalog",
            action="store_true",
            help="raw tables are catalog tables under their whole name",
        )
    raw_parser.add_argument(
        "--vault",
        help="take tokens from this table of the control database, and add new ones to it",
    )
    raw_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the run's time (default: this schedule hour)",
    )
    bronze_parser.add_argument("--data-group", help="load only this data group")
    bronze_parser.add_argument(
        "--landing-root",
        default="",
        help="what to put before each entity's working_dir",
    )
    bronze_parser.add_argument(
        "--complete",
        action="store_true",
        help="complete the flows unless an entity failed",
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    job_parser = add_command("job", run_job)
    job_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that 'millrace jobs' lists",
    )
    job_parser.add_argument(
        "data_dir", help="the folder of the data set's Parquet tables"
    )
    job_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser.parse_args(argv)


def configure(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the control and entities tables to a lake, overwriting any existing ones."""
    tables = ParquetFolder(spark, options.tables)
    Configuration(_create_lake(spark, options).control).replace(
        tables.read(FLOWS_TABLE), tables.read(ENTITIES_TABLE)
    )
    return 0


def show_configuration(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the definitions and the first rows of a lake's configuration tables."""
    config = Configuration(_create_lake(spark, options).control)
    for table, df in (
        (FLOWS_TABLE, config.flows()),
        (ENTITIES_TABLE, config.entities()),
    ):
        print(config.store.definition(table))
        df.show()
    return 0


def raw_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load all due database tables into the raw layer. Reuse the same --clock to restart an interrupted run."""

    def create_parquet_source(entity: Row) -> FrameSource:
        return FrameSource(
            ParquetFolder(spark, options.sources).read(
                settings.required(entity, "source_table_name")
            )
        )

    lake = _create_lake(spark, options)
    secrets = options.secrets
    run_time = options.clock or start_of_schedule_hour(datetime.now(UTC))
    outcomes = run_raw_layer(
        Configuration(lake.control),
        _get_raw_store(lake, options),
        (
            create_parquet_source
            if options.sources
            else partial(settings.database_source, spark, secrets.databases.__getitem__)
        ),
        run_time,
        secrets.keys,
        tokenizer=options.vault
        and TokenVault(lake.control, options.vault, secrets.keys.token, run_time),
        parallel_loads=options.parallel_loads,
    )
    return _report_outcomes(outcomes)


def bronze_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the raw tables and stream the new landing files of every ready flow into the bronze layer."""
    lake = _create_lake(spark, options)
    secrets = options.secrets
    config = Configuration(lake.control)
    outcomes = run_bronze_layer(
        config,
        lake.bronze,
        (
            ParquetFolder(spark, options.sources).read
            if options.sources
            else _get_raw_store(lake, options).read
        ),
        lake.progress_root,
        secrets.keys,
        data_group=options.data_group,
        landing_root=options.landing_root,
        encrypted=(
            openpgp_zip_packaging(spark, **secrets.openpgp) if secrets.openpgp else None
        ),
        parallel_loads=options.parallel_loads,
    )
    exit_code = _report_outcomes(outcomes)
    if options.complete and exit_code == 0:
        config.complete_bronze(
            get_ready_flows(
                config.flows().filter(build_flow_filter(options.data_group))
            )
        )
    return exit_code


def run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in job on a directory of Parquet tables."""
    result = discover_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _create_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.name, options.lake)


def _get_raw_store(lake: Lake, options: argparse.Namespace) -> TableStore:
    return CatalogStore(lake.spark) if options.catalog else lake.raw


def _report_outcomes(outcomes: DataFrame) -> int:
    outcomes.show(outcomes.count(), truncate=False)
    return int(not outcomes.filter(F.col("outcome") == FAILED).isEmpty())


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
