"""Persistent run log: an audit row for each write and a journal of started work.

A write is complete if and only if its audit row exists, so it cannot be audited twice. The journal
holds the remaining state needed for a restart, such as a load's planned steps. Both tables are
partitioned by day, and a run reads only its own entries, once.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import to_utc
from millrace.loads.group_commit import GroupCommit
from millrace.plans.entities import APPEND, MERGE, OVERWRITE
from millrace.tables.literal import literal_rows
from millrace.tables.store import TableStore, get_short_name

AUDIT_TABLE = "load_audit"
JOURNAL_TABLE = "load_journal"
LOG_TABLE_SCHEMAS = {
    AUDIT_TABLE: "table_name string, data_time timestamp, action_type string, source_records_count bigint, "
    "insert_record_count bigint, update_record_count bigint, overall_health double, "
    "load_id string, step_no int, load_day date",
    JOURNAL_TABLE: "subject string, event string, detail string, data_time timestamp, load_day date",
}

# Maps each write mode to its action_type value in the audit table.
ACTION_TYPES = {OVERWRITE: "Overwrite", APPEND: "append", MERGE: "Merge"}
# Write mode for a merge that creates its target. Recorded in the journal instead of the audit table.
CREATE = "create"


@dataclass(frozen=True)
class LoadStep:
    """A single write: an entire load, one batch or one backfill chunk."""

    number: int
    mode: str
    rows_read: int
    inserted: int
    updated: int = 0

    @property
    def health(self) -> float:
        """Return 1 for an empty source, the ratio of affected to read rows for a merge, and 0 otherwise."""
        if self.rows_read == 0:
            return 1.0
        return (
            (self.inserted + self.updated) / self.rows_read
            if self.mode == MERGE
            else 0.0
        )


class LoadLog:
    """Audit log and journal for the run identified by ``load_time``, persisted in ``store``.

    Loads in multiple threads can share an instance; concurrent entries are batched into one write.
    """

    def __init__(self, store: TableStore, load_time: datetime):
        self.store = store
        self.load_time = to_utc(load_time)
        self._commits = {
            table: GroupCommit(partial(self._append, table))
            for table in LOG_TABLE_SCHEMAS
        }
        self._journal: dict[tuple[str, str], Any] = {}
        self._finished: dict[str, dict[int, LoadStep]] = defaultdict(dict)
        self._written_tables: set[str] = set()
        self._read_back()

    def recall(self, subject: str, event: str) -> Any:
        """Return the detail that this run journaled for an event, or None if there is no entry."""
        return self._journal.get((subject, event))

    def recall_all(self, event_prefix: str) -> list[tuple[str, Any]]:
        """Return the subject and detail of this run's journal events that start with ``event_prefix``."""
        entries = list(self._journal.items())
        return [
            (subject, detail)
            for (subject, event), detail in entries
            if event.startswith(event_prefix)
        ]

    def at(self, load_time: datetime) -> "LoadLog":
        """Return the log for the run at ``load_time``, sharing this log's tables and write locks."""
        if load_time == self.load_time:
            return self
        with self._commits[AUDIT_TABLE].lock, self._commits[JOURNAL_TABLE].lock:
            other_log = LoadLog(self.store, load_time)
        other_log._commits = self._commits
        return other_log

    def remember(self, subject: str, event: str, detail: Any = True) -> None:
        """Append an event to the journal. ``detail`` must be JSON-serializable."""
        self._commits[JOURNAL_TABLE].add(
            [
                (
                    subject,
                    event,
                    json.dumps(detail),
                    self.load_time,
                    self.load_time.date(),
                )
            ]
        )
        self._journal[subject, event] = detail

    def finished(self, load_id: str) -> dict[int, LoadStep]:
        """Return the completed steps of a load, keyed by step number."""
        return dict(self._finished[load_id])

    def has_written(self, table: str) -> bool:
        """Return whether any load in this run has completed a write to ``table``."""
        return get_short_name(table).lower() in self._written_tables

    def finish(self, load_id: str, table: str, steps: Sequence[LoadStep]) -> None:
        """Record that ``steps`` have been written to the target table."""
        for step in steps:
            if step.mode == CREATE:
                self.remember(
                    load_id,
                    f"{CREATE} {step.number}",
                    [table, step.rows_read, step.inserted],
                )
        if audit_rows := [
            self._audit_row(load_id, table, step)
            for step in steps
            if step.mode != CREATE
        ]:
            self._commits[AUDIT_TABLE].add(audit_rows)
        for step in steps:
            self._note(load_id, table, step)

    def audit_rows(self) -> DataFrame:
        """Read the audit table for all runs, creating it if necessary."""
        self._create(AUDIT_TABLE)
        return self.store.read(AUDIT_TABLE)

    def _read_back(self) -> None:
        for entry in self._own_rows(JOURNAL_TABLE):
            detail = self._journal[entry.subject, entry.event] = json.loads(
                entry.detail
            )
            event, _, step_number = entry.event.partition(" ")
            if event == CREATE:
                table, *counts = detail
                self._note(
                    entry.subject, table, LoadStep(int(step_number), CREATE, *counts)
                )
        mode_by_action = {action: mode for mode, action in ACTION_TYPES.items()}
        for row in self._own_rows(AUDIT_TABLE):
            counts = (
                row.source_records_count,
                row.insert_record_count,
                row.update_record_count,
            )
            self._note(
                row.load_id,
                row.table_name,
                LoadStep(row.step_no, mode_by_action[row.action_type], *counts),
            )

    def _note(self, load_id: str, table: str, step: LoadStep) -> None:
        self._finished[load_id][step.number] = step
        self._written_tables.add(get_short_name(table).lower())

    def _own_rows(self, table: str) -> list[Row]:
        if not self.store.exists(table):
            return []
        self.store.settle(table)
        run_filter = (F.col("load_day") == self.load_time.date()) & (
            F.col("data_time") == self.load_time
        )
        return self.store.read(table).filter(run_filter).collect()

    def _audit_row(self, load_id: str, table: str, step: LoadStep) -> tuple:
        metrics = step.rows_read, step.inserted, step.updated, step.health
        return (
            table,
            self.load_time,
            ACTION_TYPES[step.mode],
            *metrics,
            load_id,
            step.number,
            self.load_time.date(),
        )

    def _create(self, table: str) -> None:
        if not self.store.exists(table):
            self.store.create(
                table,
                StructType.fromDDL(LOG_TABLE_SCHEMAS[table]),
                partition_by="load_day",
            )

    def _append(self, table: str, rows: Sequence[tuple]) -> None:
        # Coalesce these few rows into a single file so that the append is atomic.
        entries_df = literal_rows(
            self.store.spark, rows, LOG_TABLE_SCHEMAS[table]
        ).coalesce(1)
        self._create(table)
        self.store.append(table, entries_df, clustered=True)
