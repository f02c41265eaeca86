"""Shared job setup: default run times, sample keys and a scratch workspace."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from millrace.functions.crypto import SecretKeys
from millrace.loads.configuration import ENTITIES_TABLE, FLOWS_TABLE, Configuration
from millrace.loads.loader import Loader
from millrace.loads.log import LoadLog
from millrace.operators.columns import MONTH_COLUMN
from millrace.sources.tables import FrameSource, ParquetFolder
from millrace.streaming.sinks import StreamSink
from millrace.tables.lake import Lake
from millrace.tables.scratch import new_scratch_path
from millrace.tables.store import TableStore

# The two scheduled runs on the dataset's last day: start hours '6' and '2'.
MORNING_RUN_TIME = datetime(2024, 6, 30, 0, 30, tzinfo=UTC)
NIGHT_RUN_TIME = datetime(2024, 6, 30, 20, 45, tzinfo=UTC)

# SQL fragment for the two load metadata columns that the night run adds to each row.
LOAD_METADATA_COLUMNS_SQL = f"""strftime(insert_dt AT TIME ZONE 'UTC', '%Y%m') AS year_month_code,
    TIMESTAMPTZ '{NIGHT_RUN_TIME}' AS delta_insert_timestamp"""

# Dummy keys for the sample data. They are not secure: pass your own for real data.
SAMPLE_KEYS = SecretKeys(
    token=b"sample-token-key-not-a-secret-01",
    column=b"sample-column-key-not-a-secret-1",
    file=b"landing-test-key-not-a-secret-01",
)


class Workspace(Lake):
    """An isolated, initially empty lake for one job, with access to its input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        scratch_path = new_scratch_path(spark, "job")
        super().__init__(spark, scratch_path.rpartition("/")[2], scratch_path)
        self.inputs = ParquetFolder(spark, data_dir)
        self.landing_root = f"{self.folder}/files"

    def source(self, table: str) -> FrameSource:
        """Wrap an input table as a load source."""
        return FrameSource(self.inputs.read(table))

    def copy_target(
        self, table: str, target_name: str | None = None, *, by_month: bool = True
    ) -> None:
        """Copy an input table into the raw layer to simulate a target populated by earlier loads."""
        self.raw.stage(
            target_name or table,
            self.inputs.read(table),
            MONTH_COLUMN if by_month else None,
        )

    def copy_configuration(self, *tables: str) -> Configuration:
        """Copy the given configuration tables (both by default) into the control layer."""
        for table in tables or (FLOWS_TABLE, ENTITIES_TABLE):
            self.control.stage(table, self.inputs.read(table))
        return Configuration(self.control)

    def loader(
        self,
        keys: SecretKeys = SecretKeys(),
        targets: TableStore | None = None,
        **options,
    ) -> Loader:
        """Create a loader, for the raw layer by default, that has only persisted state, as after a restart."""
        return Loader(
            targets or self.raw, LoadLog(self.control, NIGHT_RUN_TIME), keys, **options
        )

    def sink(self, table: str) -> StreamSink:
        """Create a streaming sink that writes to a bronze table."""
        return StreamSink(self.bronze, table, self.progress_root)
