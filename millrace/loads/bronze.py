"""Bronze layer run: publish source tables and stream landing files for every ready flow."""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, Row

from millrace.functions.crypto import SecretKeys
from millrace.loads import settings
from millrace.loads.configuration import Configuration
from millrace.loads.turns import OUTCOME_COLUMNS, Outcome, take_turns
from millrace.plans.flows import build_flow_filter
from millrace.plans.runs import FILE_ROUTE, bronze_turns
from millrace.sources.archives import Packaging, aes_zip_packaging
from millrace.streaming.files import load_files
from millrace.streaming.sinks import StreamSink
from millrace.tables.literal import literal_rows
from millrace.tables.store import TableStore

TableReader = Callable[[str], DataFrame]


def publish_table(
    read_table: TableReader,
    source_table: str,
    bronze_store: TableStore,
    target_table: str,
) -> int:
    """Create or overwrite a bronze table with an exact copy of a source table and return the row count."""
    return bronze_store.overwrite(target_table, read_table(source_table))


def run_bronze_layer(
    config: Configuration,
    bronze_store: TableStore,
    read_table: TableReader,
    checkpoint_root: str,
    keys: SecretKeys = SecretKeys(),
    *,
    data_group: str | None = None,
    landing_root: str = "",
    encrypted: Packaging | None = None,
    parallel_loads: int = 8,
    report: Callable[[Row, Outcome], None] | None = None,
) -> DataFrame:
    """Load the entities of all ready bronze flows, optionally for one data group, and return the outcomes.

    Entities are independent and load concurrently, except that those sharing a target run
    sequentially. Each entity checkpoints under ``checkpoint_root``, so later runs load only new files.
    ``read_table`` resolves a source by name; ``CatalogStore.read`` accepts any catalog table or view.
    ``report`` is called with each entity and its outcome as soon as that outcome is available.
    ``encrypted`` specifies how to unpack encrypted files; the default is AES ZIP with the file key.
    Flow statuses are not updated: call ``Configuration.complete_bronze`` to mark the flows completed.
    """

    def load_entity(entity: Row) -> tuple[None, int]:
        target_table = settings.required(entity, "target_table_name")
        if entity.route != FILE_ROUTE:
            return None, publish_table(
                read_table,
                settings.required(entity, "source_table_name"),
                bronze_store,
                target_table,
            )
        feed = settings.file_feed(
            entity, landing_root, lambda: encrypted or aes_zip_packaging(keys.file)
        )
        stream_name = f"job_{entity.job_id}".replace("-", "minus_")
        load_files(
            feed,
            StreamSink(bronze_store, target_table, checkpoint_root, stream_name),
            keys.column,
        )
        return None, bronze_store.read(target_table).count()

    entities = bronze_turns(
        config.flows().filter(build_flow_filter(data_group)), config.entities()
    )
    outcomes = []
    with closing(take_turns(entities, load_entity, parallel_loads)) as results:
        for entity, outcome in results:
            outcomes.append(outcome)
            if report:
                report(entity, outcome)
    return literal_rows(bronze_store.spark, outcomes, OUTCOME_COLUMNS).drop("rows_read")
