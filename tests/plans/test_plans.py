from datetime import timedelta, timezone

from millrace.plans import validation
from millrace.plans.entities import build_lineage, resolve_entities
from millrace.plans.flows import due, build_flow_filter, start_of_schedule_hour
from tests.configuration import make_entity, make_flow, tables
from tests.support import LOAD_TIME, to_multiset, utc

SALES_FLOW = make_flow("G-SALES-1")


def test_due_flows_require_exact_hour_and_layer_match(spark):
    near_miss_flows = [
        make_flow(f"G-F-{hour!r}", job_schedule={"Load_Start_Time": hour})
        for hour in ("02", "2 ", "20", None)
    ]
    other_flows = [
        make_flow("G-F-a", target_layer="raw"),
        make_flow("G-F-b", job_schedule=None),
        make_flow("G-F-off", is_active="N"),
    ]
    flows_df, _ = tables(spark, [*near_miss_flows, *other_flows], [])
    non_utc_load_time = LOAD_TIME.astimezone(timezone(timedelta(hours=-7)))
    assert to_multiset(
        due(flows_df, non_utc_load_time).select("data_flow_id")
    ) == to_multiset([("off",)])


def test_run_and_retry_resolve_to_same_schedule_hour():
    for time in ("20:30", "21:29:59"):
        assert start_of_schedule_hour(utc(f"2024-06-30 {time}")) == utc(
            "2024-06-30 20:30"
        )


def test_flow_filter_treats_values_as_literals(spark):
    flows_df, _ = tables(
        spark,
        [
            make_flow("G-it's-1"),
            make_flow("G-it's-2", is_active=None),
            make_flow("G-F-1"),
        ],
        [],
    )
    assert flows_df.filter(build_flow_filter(data_flow_group="it's")).count() == 2
    assert (
        flows_df.filter(build_flow_filter("G", "it's", active_only=True)).count() == 1
    )
    assert flows_df.filter(build_flow_filter("' OR '1' = '1")).isEmpty()


def test_entities_are_resolved_in_job_order(spark):
    rows = [
        make_entity(10, primary_key=" a, ,b", partition_columns=["p", "q"]),
        make_entity(
            9,
            source_table_name="bare",
            target_table_name="bare",
            partition_columns=[],
            table_properties=None,
        ),
        make_entity(1, is_active="N", source_table_name=None, primary_key=""),
        make_entity(2, data_flow_fk="no-such-flow"),
    ]
    flows_df, entities_df = tables(spark, [SALES_FLOW], rows)
    assert to_multiset(
        resolve_entities(entities_df, flows_df).drop(
            "data_flow_fk", "target_layer", "source_format"
        )
    ) == to_multiset(
        [
            (10, 2, "items", "lake.raw", ["a", "b"], "p", "small"),
            (9, 1, "bare", "", None, None, None),
            (1, None, None, "lake.raw", [], None, "small"),
        ]
    )


def test_validation_reports_each_problem_type(spark):
    cases = [
        ("no_flow", {"data_flow_fk": None, "cdc_logic": "not checked without a flow"}),
        ("shared_target", {"target_table_name": "shared"}),
        ("shared_target", {"target_table_name": "shared"}),
        ("bad_size", {"table_properties": {}, "target_table_name": None}),
        ("bad_mode", {"cdc_logic": "Merge", "target_table_name": None}),
        ("no_key", {"cdc_logic": "merge", "primary_key": " ,"}),
        ("bad_split", {"table_properties": {"tablesize": "huge"}, "split_load": "Y"}),
        ("bad_lookback", {"load_type": None, "cdc_configuration": {"Delta": "1\n"}}),
        ("no_token_columns", {"tokenization_flag": "Y", "tokenization_details": {}}),
    ]
    rows = [
        make_entity(job_id, **settings) for job_id, (_, settings) in enumerate(cases)
    ]
    rows += [
        make_entity(50),
        make_entity(
            51, is_active="N", target_table_name="lake.raw.t50", cdc_logic=None
        ),
    ]
    assert to_multiset(
        validation.validate_entities(*tables(spark, [SALES_FLOW], rows))
    ) == to_multiset(enumerate(problem for problem, _ in cases))


def test_encryption_columns_must_match_source_columns_exactly(spark):
    expected_by_setting = {
        "NA": ("none", []),
        "b,a": ("encrypt", []),
        "a, b,A,,A": ("refuse", ["", " b", "A"]),
        None: ("refuse", []),
    }
    rows = [
        make_entity(
            job_id,
            table_schema="a,b",
            native_encryption_flag="Y",
            native_encryption_columns=setting,
        )
        for job_id, setting in enumerate(expected_by_setting)
    ]
    result_df = validation.validate_encryption_settings(
        tables(spark, [], [*rows, make_entity(9)])[1]
    ).drop("setting_name")
    assert to_multiset(result_df) == to_multiset(
        (job_id, *expected)
        for job_id, expected in enumerate(expected_by_setting.values())
    )


def test_lineage_includes_source_directories_and_handles_cycles(spark):
    edges = [
        ("erp.a", "raw.a"),
        ("raw.a", "gold"),
        ("raw.b", "gold"),
        ("gold", "raw.a"),
        ("island", "island"),
    ]
    rows = [
        make_entity(job_id, source_table_name=source, target_table_name=target)
        for job_id, (source, target) in enumerate(edges)
    ]
    rows.append(
        make_entity(
            9,
            source_table_name=None,
            volume_details={"working_dir": "/in"},
            target_table_name="raw.b",
        )
    )
    assert to_multiset(build_lineage(tables(spark, [], rows)[1])) == to_multiset(
        [
            ("raw.a", "erp.a", 1),
            ("gold", "erp.a", 2),
            ("raw.b", "/in", 1),
            ("gold", "/in", 2),
            ("raw.a", "/in", 3),
        ]
    )
