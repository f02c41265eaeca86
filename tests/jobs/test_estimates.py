"""Check the approximation and profiling jobs against exact results."""

import pytest

from millrace.jobs import control, probes
from tests.support import connect_duckdb


def test_approx_batch_boundaries(spark, data_dir):
    relation = connect_duckdb(data_dir).sql(
        "SELECT epoch_us(insert_dt) FROM src_order_lines WHERE insert_dt IS NOT NULL"
    )
    timestamps = [ts for (ts,) in relation.fetchall()]
    boundaries_df = probes.approx_batch_boundaries(spark, data_dir).selectExpr(
        "cut_no", "unix_micros(boundary)", "dated_rows"
    )
    assert [row.cut_no for row in boundaries_df.collect()] == list(range(1, 10))
    for decile, boundary, row_count in boundaries_df.collect():
        assert row_count == len(timestamps)
        assert boundary in timestamps
        assert (
            sum(ts < boundary for ts in timestamps)
            <= row_count * (decile / 10 + 0.001) + 1
        )
        assert (
            sum(ts <= boundary for ts in timestamps)
            >= row_count * (decile / 10 - 0.001) - 1
        )


def test_approx_token_cardinality(spark, data_dir):
    estimates = {
        name: counts
        for name, *counts in probes.approx_token_cardinality(spark, data_dir).collect()
    }
    queries = {
        name: f"SELECT {name} AS v FROM {name.split('.')[0]}"
        for name in estimates.keys() - {"all_emails"}
    }
    queries["all_emails"] = " UNION ALL ".join(
        sql for name, sql in queries.items() if name != "src_customers.phone"
    )
    assert len(queries) == 6
    for name, sql in queries.items():
        total, distinct = (
            connect_duckdb(data_dir)
            .sql(f"SELECT count(v), count(DISTINCT v) FROM ({sql})")
            .fetchall()[0]
        )
        assert estimates[name] == [total, pytest.approx(distinct, rel=0.02)]


def test_config_inventory(spark, data_dir):
    conn = connect_duckdb(data_dir)
    inventory = control.config_inventory(spark, data_dir).collect()
    assert len(inventory) == sum(
        len(conn.view(name).columns) for name in ("load_control", "load_entities")
    )
    for row in inventory:
        expected = conn.sql(
            f"SELECT count({row.column_name}), count(*) FROM {row.table_name}"
        ).fetchall()
        assert [(row.filled_rows, row.table_rows)] == expected
