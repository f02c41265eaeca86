import pytest

from millrace.jobs.workspace import Workspace
from millrace.operators.columns import MONTH_COLUMN
from tests.support import to_multiset


@pytest.mark.parametrize("odd_code", [None, " a/b%", ""])
def test_copy_target_preserves_edge_case_partition_values(
    spark, frame, tmp_path, odd_code
):
    rows = [(1, "202401"), (2, odd_code)]
    frame(rows, f"id int, {MONTH_COLUMN} string").write.parquet(
        str(tmp_path / "t.parquet")
    )
    workspace = Workspace(spark, str(tmp_path))
    workspace.copy_target("t")
    assert to_multiset(workspace.raw.read("t")) == to_multiset(rows)
    assert workspace.raw.partition_column("t") == MONTH_COLUMN
