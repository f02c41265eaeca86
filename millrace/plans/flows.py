"""Filters for flows, the rows of the control table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import to_utc

# Control table values: layers, source formats and the status that marks a bronze flow as ready.
RAW = "Raw"
BRONZE = "Bronze"
SILVER = "Silver"
GOLD = "Gold"
DATABASE = "Oracle DB"
TABLE = "Delta Table"
FILES = "Files"
READY_STATUS = "Ready for DLT"

FLOW_ID_COLUMNS = ["data_group_id", "data_flow_group", "data_flow_id"]
# UTC offset of the start hours in the control table.
SCHEDULE_OFFSET = timedelta(minutes=330)


def flow_key() -> Column:
    """Return the join key that entities use to reference their flow."""
    return F.concat_ws("-", *FLOW_ID_COLUMNS)


def start_of_schedule_hour(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the hour in the schedule's time zone, so a run and its restarts share one run time."""
    return (to_utc(timestamp) + SCHEDULE_OFFSET).replace(
        minute=0, second=0, microsecond=0
    ) - SCHEDULE_OFFSET


def due(flows_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the raw flows, active or not, scheduled to start in the hour of ``run_time``."""
    hour = str((to_utc(run_time) + SCHEDULE_OFFSET).hour)
    return flows_df.filter(
        (F.col("target_layer") == RAW)
        & (F.col("job_schedule")["Load_Start_Time"] == hour)
    )


def get_ready_flows(flows_df: DataFrame) -> DataFrame:
    """Return the bronze flows, active or not, that a raw run has marked as ready."""
    return flows_df.filter(
        (F.col("target_layer") == BRONZE) & (F.col("data_flow_status") == READY_STATUS)
    )


def build_flow_filter(
    data_group_id: str | None = None,
    data_flow_group: str | None = None,
    data_flow_id: str | None = None,
    *,
    active_only: bool = False,
) -> Column:
    """Build a filter for flows with the given IDs; an omitted ID matches any value."""
    condition = F.col("is_active") == "Y" if active_only else F.lit(True)
    for column, value in zip(
        FLOW_ID_COLUMNS, (data_group_id, data_flow_group, data_flow_id)
    ):
        if value is not None:
            condition &= F.col(column) == value
    return condition
