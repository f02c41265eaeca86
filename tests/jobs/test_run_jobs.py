"""Check end-to-end runs of the dataset's 'CORE' group against the results expected from its configuration."""

from millrace.jobs import drills, loads
from tests.jobs import by_hand
from tests.support import to_multiset, connect_duckdb


def expected_raw_run(data_dir: str) -> list[tuple]:
    """Return the job ID, outcome, number of rows read and target row count for each due entity."""

    def count_rows(sql):
        return (
            connect_duckdb(data_dir)
            .sql(f"SELECT count(*) FROM ({sql})")
            .fetchall()[0][0]
        )

    customer_count = count_rows("FROM src_customers")
    payment_count = count_rows(loads.INCREMENTAL_APPEND_LOAD_SQL)
    counts_by_job = {
        **dict.fromkeys([101, 107, 205], (customer_count, customer_count)),
        102: (
            count_rows(f"WITH {loads.MERGED_ORDER_LINES_CTE} FROM changes"),
            count_rows(loads.INCREMENTAL_MERGE_LOAD_SQL),
        ),
        103: (payment_count - count_rows("FROM raw_payments"), payment_count),
        201: (count_rows("FROM src_payments WHERE insert_dt IS NOT NULL"),) * 2,
    }
    not_loaded = {
        105: "blocked",
        106: "blocked",
        202: "failed",
        203: "blocked",
        204: "failed",
    }
    return [
        *[(job_id, "loaded", *counts) for job_id, counts in counts_by_job.items()],
        *[(job_id, outcome, None, None) for job_id, outcome in not_loaded.items()],
    ]


def test_raw_run_restart(spark, data_dir):
    expected = [
        (
            (job_id, outcome, "Running", None, None)
            if outcome != "loaded"
            else (job_id, outcome, "Completed", 1 if job_id <= 102 else 2, target_rows)
        )
        for job_id, outcome, _, target_rows in expected_raw_run(data_dir)
    ]
    assert to_multiset(drills.raw_run_restart(spark, data_dir)) == to_multiset(expected)


def test_bronze_run_restart(spark, data_dir):
    rows_by_job = {
        row.job_id: row for row in drills.bronze_run_restart(spark, data_dir).collect()
    }
    expected_completion_runs = {
        111: 1,
        112: 1,
        113: None,
        211: 1,
        212: 3,
        213: 3,
        221: 3,
    }
    assert {
        job_id: row.run_no for job_id, row in rows_by_job.items()
    } == expected_completion_runs
    for job_id, suffix in enumerate([".dat", ".zip", ".zip.aes"], start=211):
        claims = by_hand.claims(by_hand.read_deliveries(spark, data_dir), suffix)
        assert rows_by_job[job_id][-2:] == (
            len({claim[0] for claim in claims}),
            len(claims),
        )
