"""Staging tables that allow each step of a load to be retried after an interruption."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, only
from millrace.loads.log import CREATE
from millrace.loads.spec import LoadSpec
from millrace.loads.steps import Step, get_step_write_mode
from millrace.operators.columns import LOAD_TIME_COLUMN
from millrace.operators.merge import (
    apply_merge,
    has_non_null_key,
    match_keys,
    compute_merge_effects,
    filter_merge_candidates,
)
from millrace.operators.ordering import (
    POSITION_COLUMN,
    batch_number,
    split_into_batches,
)
from millrace.operators.skew import skew_safe_except_all
from millrace.plans.entities import MERGE, OVERWRITE
from millrace.tables.store import TableStore

# Write modes that replace the entire target.
REPLACE_MODES = (OVERWRITE, CREATE)


class StagingArea:
    """Stores a load's prepared rows alongside its target table until the load completes."""

    def __init__(
        self, store: TableStore, name: str, spec: LoadSpec, load_time: datetime
    ):
        self._store = store
        self._spec = spec
        self._load_time = load_time
        self._rows = name
        self._matches = f"{name}_matches"
        self._lookalikes = f"{name}_lookalikes"

    def fill(self, df: DataFrame, first_step: int) -> list[Step]:
        """Stage ``df`` and plan the write steps without modifying the target.

        If ``df`` has a position column, it is split into batches.
        """
        store, spec = self._store, self._spec
        target_exists, batches = store.exists(spec.target), []
        if POSITION_COLUMN in df.columns:
            store.stage(self._rows, df)
            batches = split_into_batches(store.read(self._rows), spec.batch_count)
        if batches:
            steps = [
                Step(
                    step_number,
                    get_step_write_mode(
                        spec.mode, step_number == first_step, target_exists
                    ),
                    batch.rows,
                    batch.rows,
                    batch=batch,
                )
                for step_number, batch in enumerate(batches, start=first_step)
            ]
        else:
            mode = get_step_write_mode(spec.mode, True, target_exists)
            # Stage a full replacement with the target's partitioning, so that publishing it is just a rename.
            row_count = store.stage(
                self._rows,
                df.drop(POSITION_COLUMN),
                spec.partition if mode in REPLACE_MODES else None,
            )
            steps = [Step(first_step, mode, row_count, row_count)]
        return (
            self._matched(steps)
            if spec.mode == MERGE and target_exists and steps[0].rows_read
            else steps
        )

    def note_lookalikes(self) -> None:
        """Snapshot the existing target rows that a retry could mistake for this load's output.

        These are rows written by another load with the same load time that no merge key can distinguish.
        """
        existing_df = self._with_own_load_time()
        self._store.stage(
            self._lookalikes,
            (
                existing_df.filter(~has_non_null_key(self._spec.key))
                if self._spec.mode == MERGE
                else existing_df
            ),
        )

    def write(self, step: Step, maybe_begun: bool) -> Step:
        """Write a step's rows to the target and return the step with the observed insert count.

        If ``maybe_begun`` is true, some or all rows may already be written, so the planned counts are kept.
        """
        store, spec = self._store, self._spec
        if step.mode in REPLACE_MODES and not step.batch:
            if store.exists(self._rows):
                store.swap_in(self._rows, spec.target)
            return step
        df = self.rows_of(step)
        if step.mode in REPLACE_MODES and step.batch.number == 1:
            return replace(
                step, inserted=store.overwrite(spec.target, df, spec.partition)
            )
        store.create(spec.target, df.schema, spec.partition)
        if maybe_begun:
            store.settle(spec.target)
        if step.updated:
            return self._merge(step, df, maybe_begun)
        if maybe_begun:
            store.append(spec.target, self._not_yet_written(step))
        elif step.rows_read:
            sorted_by_month = (
                step.batch is not None and spec.batch_order[0] == spec.month_from
            )
            return replace(
                step, inserted=store.append(spec.target, df, clustered=sorted_by_month)
            )
        return step

    def rows_of(self, step: Step) -> DataFrame:
        """Read a step's prepared rows from staging, or from the target if the staging table was swapped in."""
        return step.part_of(
            self._store.read(
                self._rows if self._store.exists(self._rows) else self._spec.target
            )
        )

    def discard(self) -> None:
        """Drop the staging tables."""
        for table in (self._rows, self._matches, self._lookalikes):
            self._store.drop(table)

    def _matched(self, steps: list[Step]) -> list[Step]:
        """Match all steps' keys against the target in one pass, stage the matches and update the step counts."""
        store, spec = self._store, self._spec
        staged_df = store.read(self._rows)
        partition_column = store.partition_column(spec.target)
        batches = [step.batch for step in steps if step.batch]
        passthrough_columns = [POSITION_COLUMN] if batches else []
        candidates_df = filter_merge_candidates(
            store.read(spec.target),
            staged_df,
            spec.key,
            sum(step.rows_read for step in steps),
        )
        store.stage(
            self._matches,
            match_keys(
                staged_df,
                candidates_df,
                spec.key,
                partition_column,
                passthrough_columns,
            ),
        )
        effects = compute_merge_effects(
            staged_df,
            store.read(self._matches),
            partition_column,
            batch_number(batches),
        )
        return [
            replace(
                step,
                inserted=step.rows_read - effect.matched,
                updated=effect.updated,
                effect=effect,
            )
            for step, (_, effect) in zip(steps, sorted(effects.items()), strict=True)
        ]

    def _merge(self, step: Step, df: DataFrame, maybe_begun: bool) -> Step:
        key_columns = list(self._spec.key)
        matches_df = step.part_of(self._store.read(self._matches))
        if maybe_begun:
            # Updates are idempotent and safe to replay, but replaying inserts would create duplicates.
            matched_keys_df = only(matches_df, key_columns)
            inserts_df = self._not_yet_written(step).join(
                matched_keys_df, key_columns, "left_anti"
            )
            df = df.join(matched_keys_df, key_columns, "left_semi").unionByName(
                inserts_df
            )
        inserted_count = apply_merge(
            self._store, self._spec.target, df, matches_df, key_columns, step.effect
        )
        return step if maybe_begun else replace(step, inserted=inserted_count)

    def _not_yet_written(self, step: Step) -> DataFrame:
        """Return the rows of a step that are missing from the target after an interrupted attempt."""
        expected_df = self._store.read(self._rows)
        written_df = self._with_own_load_time()
        range_filter = F.lit(True)
        if step.batch:
            # Earlier batches matter only where their sort key ties with this batch, as they may hold identical rows.
            sort_key = F.struct(*map(named, self._spec.batch_order))
            range_filter = (
                sort_key >= step.part_of(expected_df).agg(F.min(sort_key)).scalar()
            )
            expected_df = expected_df.filter(
                F.col(POSITION_COLUMN) <= step.batch.last
            ).drop(POSITION_COLUMN)
        if self._store.exists(self._lookalikes):
            expected_df = expected_df.unionByName(self._store.read(self._lookalikes))
        return skew_safe_except_all(
            expected_df.filter(range_filter), written_df.filter(range_filter)
        )

    def _with_own_load_time(self) -> DataFrame:
        return self._store.read(self._spec.target).filter(
            F.col(LOAD_TIME_COLUMN) == self._load_time
        )
