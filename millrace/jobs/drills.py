"""Recovery tests: crash a load at its most vulnerable point, restart it, and report the stored state.

Each restart uses new objects, so it can only rely on state that the previous run persisted to tables.
"""

from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions.crypto import SecretKeys
from millrace.jobs.loads import (
    MERGED_ORDER_LINES_CTE,
    ORDER_LINES_INCREMENT,
    ORDER_LINES_SPEC,
    PAYMENTS_SPEC,
)
from millrace.jobs.probes import build_chunked_cte
from millrace.jobs.runs import set_up_raw_layer
from millrace.jobs.workspace import (
    NIGHT_RUN_TIME,
    SAMPLE_KEYS,
    LOAD_METADATA_COLUMNS_SQL,
    Workspace,
)
from millrace.loads.backfill import backfill
from millrace.loads.bronze import run_bronze_layer
from millrace.loads.configuration import COMPLETIONS_TABLE, Configuration
from millrace.loads.loader import Loader
from millrace.loads.log import AUDIT_TABLE, LoadLog
from millrace.loads.raw import run_raw_layer
from millrace.loads.spec import BackfillSpec
from millrace.loads.turns import LOADED, Outcome
from millrace.operators.chunks import Chunks
from millrace.operators.columns import restore_column_order
from millrace.plans.entities import COMPLETED
from millrace.plans.runs import FILE_ROUTE
from millrace.sources.landing import write_landing_files
from millrace.tables.literal import literal_rows
from millrace.tables.scratch import pin
from millrace.tables.store import TableStore


class SimulatedCrash(BaseException):
    """Simulated process crash. Like ``KeyboardInterrupt``, it bypasses ``except Exception`` handlers."""


@dataclass
class StoppingStore(TableStore):
    """A store that allows a fixed number of appends to one table and simulates a crash on the next.

    Rows of the failing append that match ``torn`` are still written, to simulate a partial commit.
    """

    table: str
    appends_left: int
    torn: Column | None = None

    @classmethod
    def over(
        cls,
        store: TableStore,
        table: str,
        after_appends: int,
        torn: Column | None = None,
    ) -> "StoppingStore":
        """Create a fault-injecting store backed by the same tables as ``store``."""
        return cls(store.spark, store.database, table, after_appends, torn)

    def append(self, name: str, rows: DataFrame, *, clustered: bool = False) -> int:
        if name == self.table:
            self.appends_left -= 1
        if self.appends_left >= 0:
            return super().append(name, rows, clustered=clustered)
        if self.torn is not None:
            super().append(name, rows.filter(self.torn), clustered=clustered)
        raise SimulatedCrash


@dataclass
class CrashBeforeCommitStore(TableStore):
    """A store that fails a stream after a micro-batch is written but before its checkpoint is committed."""

    has_died: bool = False

    def replace_partitions(
        self, name: str, rows: DataFrame, *outdated, **options
    ) -> int | None:
        rows_written = super().replace_partitions(name, rows, *outdated, **options)
        if "archive_state" not in rows.columns and not self.read(name).isEmpty():
            self.has_died = True
            raise OSError("stopped for the drill")
        return rows_written


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a monthly backfill partway through its middle chunk, then resume it.

    Returns one row per chunk with the run that completed it, its row count and total amount in the final
    target, and its audit row count, which must be exactly one.
    """
    workspace = Workspace(spark, data_dir)
    source = workspace.source("src_payments")
    chunks = Chunks(*source.time_range("insert_dt"), "monthly")
    crash_chunk_no = chunks.count // 2
    backfill_spec = BackfillSpec(
        "insert_dt", "monthly", months_per_write=max(crash_chunk_no, 1)
    )
    partial_write_condition = (
        chunks.number_of(F.col("insert_dt")) == crash_chunk_no
    ) & _partial_write_filter()
    crashing_loader = workspace.loader(
        targets=StoppingStore.over(
            workspace.raw,
            PAYMENTS_SPEC.target,
            min(crash_chunk_no, 1),
            partial_write_condition,
        )
    )
    with suppress(SimulatedCrash):
        backfill(crashing_loader, "history", source, PAYMENTS_SPEC, backfill_spec)

    restarted_loader = workspace.loader()
    completed_chunk_count = len(restarted_loader.log.finished("history"))
    backfill(restarted_loader, "history", source, PAYMENTS_SPEC, backfill_spec)

    audit_counts_df = (
        restarted_loader.log.audit_rows()
        .groupBy(F.col("step_no").alias("chunk_no"))
        .count()
    )
    totals_df = chunks.totals(
        workspace.raw.read(PAYMENTS_SPEC.target),
        "insert_dt",
        F.sum("amount").alias("amount_total"),
    )
    run_no = F.when(F.col("chunk_no") < completed_chunk_count, 1).otherwise(2)
    return totals_df.join(audit_counts_df, "chunk_no", "left").select(
        "chunk_no",
        run_no.alias("run_no"),
        "row_count",
        "amount_total",
        F.zeroifnull("count").alias("audit_rows"),
    )


BACKFILL_RESTART_SQL = f"""
WITH {build_chunked_cte("src_payments", "monthly")}
SELECT chunk_no, if(chunk_no < (SELECT n // 2 FROM bounds), 1, 2) AS run_no, count(insert_dt) AS row_count,
       sum(amount)::DECIMAL(24, 2) AS amount_total, 1::BIGINT AS audit_rows
FROM chunked GROUP BY chunk_no"""


def batched_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a ten-batch payments append during its sixth batch, resume it, and return the target.

    Payments have no key and may contain valid duplicates, so the restart counts the copies already
    written instead of deduplicating.
    """
    workspace = Workspace(spark, data_dir)
    spec = replace(PAYMENTS_SPEC, batch_order=("insert_dt",), batch_from_rows=0)
    source = workspace.source("src_payments")
    crashing_loader = workspace.loader(
        targets=StoppingStore.over(
            workspace.raw, spec.target, 5, _partial_write_filter()
        )
    )
    with suppress(SimulatedCrash):
        crashing_loader.load("payments", source, spec)
    workspace.loader().load("payments", source, spec)
    return restore_column_order(workspace.raw.read(spec.target))


BATCHED_APPEND_RESTART_SQL = f"SELECT *, {LOAD_METADATA_COLUMNS_SQL} FROM src_payments"


def merge_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an incremental merge between its target and audit writes, resume it, and return the audit totals.

    On restart, the watermark has already advanced and inserted rows look like existing ones. The single
    audit row must still report the counts of the original merge.
    """
    workspace = Workspace(spark, data_dir)
    spec = ORDER_LINES_SPEC
    workspace.copy_target(spec.target)
    source = workspace.source("src_order_lines")
    crashing_loader = Loader(
        workspace.raw,
        LoadLog(
            StoppingStore.over(workspace.control, AUDIT_TABLE, after_appends=0),
            NIGHT_RUN_TIME,
        ),
    )
    with suppress(SimulatedCrash):
        crashing_loader.load("order lines", source, spec, ORDER_LINES_INCREMENT)

    restarted_loader = workspace.loader()
    restarted_loader.load("order lines", source, spec, ORDER_LINES_INCREMENT)

    count_columns = [
        "source_records_count",
        "insert_record_count",
        "update_record_count",
    ]
    audit_df = restarted_loader.log.audit_rows().agg(
        F.count("*").alias("audit_rows"), *[F.sum(c).alias(c) for c in count_columns]
    )
    return audit_df.withColumn(
        "target_rows", F.lit(workspace.raw.read(spec.target).count()).cast("bigint")
    )


MERGE_LOAD_RESTART_SQL = f"""
WITH {MERGED_ORDER_LINES_CTE}
SELECT 1::BIGINT AS audit_rows, (SELECT count(*) FROM changes) AS source_records_count,
       (SELECT count(*) FROM changes ANTI JOIN raw_order_lines USING (order_id, line_no)) AS insert_record_count,
       (SELECT count(*) FROM raw_order_lines SEMI JOIN changes USING (order_id, line_no)) AS update_record_count,
       (SELECT count(*) FROM merged) AS target_rows"""


def raw_run_restart(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Crash a raw-layer run between its third load and that load's status update, then restart it.

    Returns one row per entity with its outcome, final status, the run that completed it, and its target
    row count, which must match that of an uninterrupted run.
    """
    workspace = Workspace(spark, data_dir)
    config, open_source = set_up_raw_layer(workspace)
    crashing_config = Configuration(
        StoppingStore.over(workspace.control, COMPLETIONS_TABLE, after_appends=2)
    )
    with suppress(SimulatedCrash):
        run_raw_layer(
            crashing_config,
            workspace.raw,
            open_source,
            NIGHT_RUN_TIME,
            keys,
            parallel_loads=1,
        )
    status_at_crash_df = pin(
        config.entities().select("job_id", F.col("status").alias("status_at_stop"))
    )

    outcomes_df = run_raw_layer(
        config, workspace.raw, open_source, NIGHT_RUN_TIME, keys
    )

    run_no = F.when(
        F.col("outcome") == LOADED,
        F.when(F.col("status_at_stop") == COMPLETED, 1).otherwise(2),
    )
    return (
        outcomes_df.join(status_at_crash_df, "job_id")
        .join(config.entities().select("job_id", "status"), "job_id")
        .select("job_id", "outcome", "status", run_no.alias("run_no"), "target_rows")
    )


def bronze_run_restart(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Crash a bronze-layer run between two entities and again during a micro-batch, then complete it.

    Returns one row per entity with its outcome, the first run that completed it, and its target's file
    and row counts, which must match those of an uninterrupted run.
    """
    workspace = Workspace(spark, data_dir)
    write_landing_files(workspace.inputs.read("landing_files"), workspace.landing_root)
    config = workspace.copy_configuration()
    crashing_store = CrashBeforeCommitStore(spark, workspace.bronze.database)
    first_completed_run, results = {}, {}

    def record_outcome(run_no: int, entity: Row, result: Outcome) -> None:
        if run_no == 2 and crashing_store.has_died:
            raise SimulatedCrash
        metrics = None, None, None
        if result.outcome == LOADED:
            target_df = workspace.bronze.read(entity.target_table_name)
            file_count = (
                target_df.select(target_df[0]).distinct().count()
                if entity.route == FILE_ROUTE
                else None
            )
            metrics = (
                first_completed_run.setdefault(entity.job_id, run_no),
                file_count,
                result.target_rows,
            )
            if run_no == 1 and entity.route == FILE_ROUTE:
                raise SimulatedCrash
        results[entity.job_id] = (
            entity.job_id,
            entity.target_table_name,
            result.outcome,
            *metrics,
        )

    for run_no, bronze_store in enumerate(
        [workspace.bronze, crashing_store, workspace.bronze], start=1
    ):
        options = {
            "data_group": "CORE",
            "landing_root": workspace.landing_root,
            "report": partial(record_outcome, run_no),
        }
        with suppress(SimulatedCrash):
            run_bronze_layer(
                config,
                bronze_store,
                workspace.inputs.read,
                workspace.progress_root,
                keys,
                parallel_loads=1,
                **options,
            )
    base_schema = "job_id bigint, target_table_name string, outcome string, run_no int"
    return literal_rows(
        spark,
        results.values(),
        f"{base_schema}, files_loaded bigint, target_rows bigint",
    )


def _partial_write_filter() -> Column:
    """Return a hash-based filter matching about half of the payments, to simulate a partial write."""
    return F.xxhash64("payment_id") < 0
