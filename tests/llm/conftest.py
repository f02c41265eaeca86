import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a DataFrame factory that adds extra columns whose names collide with the operators' internal ones."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        return frame(list(rows), schema).withColumns(
            {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_df
