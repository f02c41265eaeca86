"""Read the flow and entity configuration tables and update their statuses during runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, only
from millrace.operators.skew import salted_lookup_join
from millrace.plans.entities import COMPLETED, RUNNING
from millrace.plans.flows import BRONZE, GOLD, READY_STATUS, SILVER, flow_key
from millrace.tables.literal import literal_rows
from millrace.tables.store import TableStore

FLOWS_TABLE = "load_control"
ENTITIES_TABLE = "load_entities"
COMPLETIONS_TABLE = "load_completions"


@dataclass(frozen=True)
class Configuration:
    """The flow and entity tables in ``store``. Updates overwrite the table, so re-read it afterwards.

    A run completes a few entities at a time, and rewriting the table each time would be quadratic.
    Completions are instead appended to a side table, merged on read and compacted at the end of the run.
    """

    store: TableStore

    def flows(self) -> DataFrame:
        """Read the flow control table."""
        return self.store.read(FLOWS_TABLE)

    def entities(self) -> DataFrame:
        """Read the entities table with any pending completions applied."""
        entities_df = self.store.read(ENTITIES_TABLE)
        if not self.store.exists(COMPLETIONS_TABLE):
            return entities_df
        return _update_matching_rows(
            entities_df, "status", COMPLETED, self.store.read(COMPLETIONS_TABLE)
        )

    def replace(self, flows_df: DataFrame, entities_df: DataFrame) -> None:
        """Overwrite both configuration tables."""
        self.fold_completions()
        self.store.overwrite(FLOWS_TABLE, flows_df)
        self.store.overwrite(ENTITIES_TABLE, entities_df)

    def start_flows(self, flows_df: DataFrame) -> None:
        """Mark all entities of the given flows as 'Running'."""
        self.set_entity_status(
            RUNNING, flows_df.select(flow_key().alias("data_flow_fk"))
        )

    def set_entity_status(self, status: str, keys_df: DataFrame) -> None:
        """Set the status of the entities that match ``keys_df`` on ``data_flow_fk`` or ``job_id``."""
        self.fold_completions()
        self.store.overwrite(
            ENTITIES_TABLE,
            _update_matching_rows(self.entities(), "status", status, keys_df),
        )

    def complete_jobs(self, job_ids: Sequence[int]) -> None:
        """Atomically mark the entities with the given job IDs as 'Completed'."""
        if job_ids:
            completions_df = literal_rows(
                self.store.spark, zip(job_ids), "job_id bigint"
            ).coalesce(1)
            self.store.create(COMPLETIONS_TABLE, completions_df.schema)
            self.store.append(COMPLETIONS_TABLE, completions_df, clustered=True)

    def fold_completions(self) -> None:
        """Compact pending completions into the entities table without changing what readers see."""
        if self.store.exists(COMPLETIONS_TABLE):
            self.store.overwrite(ENTITIES_TABLE, self.entities())
            self.store.drop(COMPLETIONS_TABLE)

    def release_downstream(self, finished_flows_df: DataFrame) -> None:
        """After a raw run, mark the downstream layers in the finished flows' groups as ready."""
        self.set_group_status(READY_STATUS, finished_flows_df, (BRONZE, SILVER, GOLD))

    def complete_bronze(self, finished_flows_df: DataFrame) -> None:
        """After a bronze run, mark the bronze flows in the finished flows' groups as completed."""
        self.set_group_status(COMPLETED, finished_flows_df, (BRONZE,))

    def set_group_status(
        self, status: str, groups_df: DataFrame, layers: Sequence[str]
    ) -> None:
        """Set the status of the flows in ``layers`` whose ``data_flow_group`` appears in ``groups_df``."""
        keys_df = groups_df.select("data_flow_group")
        layer_filter = F.col("target_layer").isin(*layers)
        self.store.overwrite(
            FLOWS_TABLE,
            _update_matching_rows(
                self.flows(), "data_flow_status", status, keys_df, layer_filter
            ),
        )


def _update_matching_rows(
    df: DataFrame,
    column: str,
    value: str,
    keys_df: DataFrame,
    condition: Column | bool = True,
) -> DataFrame:
    """Set ``column`` to ``value`` in rows that match ``keys_df`` on all its columns and satisfy ``condition``."""
    flagged_df = salted_lookup_join(
        df, keys_df.distinct().withColumn("_chosen", F.lit(True)), keys_df.columns
    )
    new_value = F.when(F.col("_chosen") & condition, value).otherwise(named(column))
    return only(flagged_df.withColumn(column, new_value), df.columns)
