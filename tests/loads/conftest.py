import pytest

from millrace.loads.loader import Loader
from millrace.loads.log import LoadLog
from millrace.sources.tables import FrameSource
from tests.support import KEYS, LOAD_TIME


@pytest.fixture
def new_loader(lake):
    """Return a factory for fresh loaders whose only state is what is persisted in the lake."""

    def make_loader(load_time=LOAD_TIME, targets=None, control=None, **options):
        return Loader(
            targets or lake.raw,
            LoadLog(control or lake.control, load_time),
            KEYS,
            **options
        )

    return make_loader


@pytest.fixture
def source(frame):
    """Return a factory that builds a source from (id, note, insert_dt) rows."""
    return lambda rows: FrameSource(
        frame(rows, "id int, note string, insert_dt timestamp")
    )


@pytest.fixture
def loaded(lake):
    """Return a function that reads the source columns from target table 't'."""
    return lambda: lake.raw.read("t").select("id", "note", "insert_dt")


@pytest.fixture
def audited(lake):
    """Return a function that reads the step number, action type and record counts of each audit row."""
    columns = (
        "step_no",
        "action_type",
        "source_records_count",
        "insert_record_count",
        "update_record_count",
    )
    return lambda: sorted(
        map(
            tuple,
            LoadLog(lake.control, LOAD_TIME).audit_rows().select(*columns).collect(),
        )
    )
