"""Load a source into a target table: prepare, stage, plan, write and audit.

The source is read once and staged with tokenization and encryption already applied. The planned steps
and their row counts are then journaled. From that point the load needs neither the source nor the
watermark: if interrupted, it is completed by a retry or by the target's next load, at any load time.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from copy import copy
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.crypto import SecretKeys
from millrace.loads.log import LoadLog, LoadStep
from millrace.loads.spec import IncrementalSpec, LoadSpec
from millrace.loads.staging import StagingArea
from millrace.loads.steps import Step
from millrace.operators.columns import (
    ENRICHMENTS,
    KEY_BUCKET_COLUMN,
    Enrichments,
    apply_enrichment,
    add_load_metadata,
    with_key_bucket,
)
from millrace.operators.merge import deduplicate_merge_source
from millrace.operators.ordering import POSITION_COLUMN, sort_with_position
from millrace.operators.protection import encrypt_columns, tokenize_columns
from millrace.plans.entities import OVERWRITE
from millrace.session import shuffle_width
from millrace.sources.tables import Source
from millrace.tables.schema import conform_to_schema, require_columns
from millrace.tables.store import STAGING_SUFFIX, TableStore

Tokenizer = Callable[[DataFrame, Mapping[str, str]], DataFrame]

# Smaller partitions do not justify the overhead of a task and an output file.
MIN_SLICE_ROWS = 16_000
# The journal event prefix for load plans, and the timestamp format that links a staging table's name to its run.
PLANNED_STEP_PREFIX = "planned from step"
NAME_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S%f"


@dataclass(frozen=True)
class LoadResult:
    """Counts of the rows read, inserted and updated by a load across all attempts."""

    rows_read: int
    inserted: int
    updated: int

    @classmethod
    def of(cls, steps: Iterable[LoadStep]) -> "LoadResult":
        """Sum the row counts of the given steps."""
        steps = list(steps)
        return cls(
            sum(s.rows_read for s in steps),
            sum(s.inserted for s in steps),
            sum(s.updated for s in steps),
        )


class Loader:
    """Loads tables in ``targets`` using the load time of ``log``. Different targets can load concurrently.

    Tokens are derived from the token key unless a ``tokenizer`` fetches them from a vault or
    service. ``enrichments`` holds the enrichments that a load spec can reference by name.
    ``after_write`` is called with each completed step and its rows before the next step starts.
    """

    def __init__(
        self,
        targets: TableStore,
        log: LoadLog,
        keys: SecretKeys = SecretKeys(),
        *,
        tokenizer: Tokenizer | None = None,
        enrichments: Enrichments = ENRICHMENTS,
        after_write: Callable[[LoadStep, DataFrame], None] | None = None,
    ):
        self.targets = targets
        self.log = log
        self._keys = keys
        self._tokenizer = tokenizer
        self._enrichments = enrichments
        self._after_write = after_write

    def load(
        self,
        load_id: str,
        source: Source,
        spec: LoadSpec,
        incremental_spec: IncrementalSpec | None = None,
        *,
        first_step: int = 1,
    ) -> LoadResult:
        """Run a load, or resume it if it was interrupted. A completed load is not repeated.

        With ``incremental_spec``, only rows that are new to an existing target are read.
        ``first_step`` sets the starting audit step number when this load is part of a larger one.
        """
        if resumed_result := self.resume(load_id, first_step):
            return resumed_result
        self.finish_abandoned(spec.target)
        if incremental_spec and self.targets.exists(spec.target):
            spec.require_clear(incremental_spec.column)
            source = incremental_spec.narrow(
                source, self.targets.read(spec.target), self.log.load_time
            )
        staging = self._staging(load_id, first_step, spec)
        steps = self._plan(staging, source, spec, first_step)
        plan = {
            "spec": asdict(spec),
            "first_step": first_step,
            "steps": [step.to_journal() for step in steps],
        }
        self.log.remember(load_id, f"{PLANNED_STEP_PREFIX} {first_step}", plan)
        return self._carry_out(load_id, staging, spec, steps, resumed=False)

    def resume(self, load_id: str, first_step: int = 1) -> LoadResult | None:
        """Resume a load from its journaled plan. Return None if it has no plan, and so has not modified its target."""
        plan = self.log.recall(load_id, f"{PLANNED_STEP_PREFIX} {first_step}")
        if plan is None:
            return None
        spec = LoadSpec(**plan["spec"])
        steps = list(map(Step.from_journal, plan["steps"]))
        return self._carry_out(
            load_id, self._staging(load_id, first_step, spec), spec, steps, resumed=True
        )

    def finish_abandoned(self, target: str) -> None:
        """Complete any interrupted loads of ``target``, each with its original load time.

        A partial write may have advanced the target's watermark past rows that exist only in staging.
        """
        staging_tables = self.targets.beside(target, STAGING_SUFFIX)
        for timestamp in sorted(
            {
                table.rpartition(STAGING_SUFFIX)[2].partition("_")[0]
                for table in staging_tables
            }
        ):
            recovery_loader = copy(self)
            recovery_loader.log = self.log.at(
                datetime.strptime(timestamp, NAME_TIMESTAMP_FORMAT).replace(tzinfo=UTC)
            )
            for load_id, plan in recovery_loader.log.recall_all(PLANNED_STEP_PREFIX):
                if (
                    self.targets.qualified(plan["spec"]["target"]).lower()
                    == self.targets.qualified(target).lower()
                ):
                    recovery_loader.resume(load_id, plan["first_step"])
        # Any remaining staging tables belong to loads that never modified the target.
        if staging_tables:
            self.discard_staging(target)

    def discard_staging(self, target: str) -> None:
        """Drop the staging tables of all loads of ``target``."""
        for table in self.targets.beside(target, STAGING_SUFFIX):
            self.targets.drop(table)

    def prepare(
        self, df: DataFrame, spec: LoadSpec, num_sort_partitions: int = 0
    ) -> DataFrame:
        """Deduplicate, enrich, tokenize and encrypt rows, add load metadata and conform to the target schema.

        With ``num_sort_partitions``, also add each row's position in the batch order. Expensive expressions
        are applied after the sort, so its sampling pass skips them and they are spread across all its tasks.
        """
        if spec.latest_by:
            require_columns(
                df, (*spec.key, *spec.latest_by), "to pick each key's latest row by"
            )
            df = deduplicate_merge_source(df, spec.key, spec.latest_by)
        df = apply_enrichment(df, spec.enrichment, self._enrichments)
        require_columns(df, (*spec.key, *spec.batch_order), "to match or order rows by")
        if self._tokenizer and spec.tokenize:
            df = self._tokenizer(df, spec.tokenize)
        if num_sort_partitions:
            df = sort_with_position(df, spec.batch_order, num_sort_partitions)
        if not self._tokenizer:
            df = tokenize_columns(df, spec.tokenize, self._keys.token)
        df = add_load_metadata(
            encrypt_columns(df, spec.encrypt, self._keys.column),
            self.log.load_time,
            spec.month_from,
        )
        if spec.mode == OVERWRITE or not self.targets.exists(spec.target):
            return (
                with_key_bucket(df, spec.key, spec.key_buckets)
                if spec.partition == KEY_BUCKET_COLUMN
                else df
            )
        target_schema = self.targets.read(spec.target).schema
        if spec.key and KEY_BUCKET_COLUMN in target_schema.names:
            df = with_key_bucket(df, spec.key, spec.key_buckets)
        return conform_to_schema(
            df,
            (
                StructType([*target_schema, df.schema[POSITION_COLUMN]])
                if num_sort_partitions
                else target_schema
            ),
        )

    @contextmanager
    def fetch(
        self, source: Source, spec: LoadSpec, num_sort_partitions: int = 0
    ) -> Iterator[DataFrame]:
        """Yield the prepared rows, reading the source only once even if a sort or tokenizer needs an extra scan."""
        needs_multiple_scans = num_sort_partitions or (
            self._tokenizer and spec.tokenize
        )
        with (
            source.held() if needs_multiple_scans else nullcontext(source.read())
        ) as df:
            yield self.prepare(df, spec, num_sort_partitions)

    def _carry_out(
        self,
        load_id: str,
        staging: StagingArea,
        spec: LoadSpec,
        steps: list[Step],
        resumed: bool,
    ) -> LoadResult:
        pending_steps = [
            step for step in steps if step.number not in self.log.finished(load_id)
        ]
        for index, step in enumerate(pending_steps):
            completed_step = staging.write(step, maybe_begun=resumed and index == 0)
            self.log.finish(load_id, spec.target, [completed_step])
            if self._after_write:
                self._after_write(completed_step, staging.rows_of(step))
        staging.discard()
        completed_steps = self.log.finished(load_id)
        return LoadResult.of(completed_steps[step.number] for step in steps)

    def _plan(
        self, staging: StagingArea, source: Source, spec: LoadSpec, first_step: int
    ) -> list[Step]:
        try:
            with self.fetch(source, spec, self._slices_for_batches(source, spec)) as df:
                steps = staging.fill(df, first_step)
            if (
                spec.mode != OVERWRITE
                and self.log.has_written(spec.target)
                and any(step.inserted for step in steps)
            ):
                staging.note_lookalikes()
        except Exception:
            staging.discard()
            raise
        return steps

    def _slices_for_batches(self, source: Source, spec: LoadSpec) -> int:
        """Return enough sort partitions for each batch to saturate the cluster, or 0 if the load is not batched."""
        if not spec.batch_order or (row_count := source.count()) < spec.batch_from_rows:
            return 0
        return min(
            row_count // MIN_SLICE_ROWS + 1,
            shuffle_width(self.targets.spark) * spec.batch_count,
        )

    def _staging(self, load_id: str, first_step: int, spec: LoadSpec) -> StagingArea:
        load_hash = hashlib.sha256(f"{first_step} {load_id}".encode()).hexdigest()
        table_name = f"{spec.target}{STAGING_SUFFIX}{self.log.load_time:{NAME_TIMESTAMP_FORMAT}}_{load_hash[:12]}"
        return StagingArea(self.targets, table_name, spec, self.log.load_time)
