from datetime import datetime

import pytest

from millrace.errors import ConfigurationError
from millrace.operators.columns import apply_enrichment, add_load_metadata
from millrace.operators.watermark import watermark, compute_watermarks
from tests.support import LOAD_TIME, to_multiset, utc


def test_domain_is_substring_after_last_at_sign(frame):
    # These email addresses are synthetic test data.
    expected = [
        ("a@b@Example.ORG ", "Example.ORG "),
        ("no sign", "no sign"),
        ("ends@", ""),
        ("", ""),
        (None, None),
    ]
    df = frame(expected, "cust_hier5_name string, old string").drop("old")
    assert to_multiset(apply_enrichment(df, "add_domain_field")) == to_multiset(
        expected
    )


def test_enrichments_are_looked_up_by_name_and_never_evaluated(spark):
    df = spark.range(1)
    assert apply_enrichment(df, "") is df
    assert (
        apply_enrichment(df, "twice", {"twice": lambda df: df.union(df)}).count() == 2
    )
    for name in ("print", "add_domain_field"):
        with pytest.raises(ConfigurationError):
            apply_enrichment(df, name)


def test_load_metadata_is_appended_after_source_columns(frame, far_time_zone):
    df = frame([(utc("2024-03-01"),), (None,)], "at timestamp")
    result_df = add_load_metadata(df, datetime(2024, 6, 30, 20, 45), month_from="at")
    assert result_df.columns == ["at", "year_month_code", "delta_insert_timestamp"]
    assert to_multiset(result_df) == to_multiset(
        [(utc("2024-03-01"), "202403", LOAD_TIME), (None, None, LOAD_TIME)]
    )


def test_watermark_is_utc_midnight_or_none(frame, far_time_zone):
    target_df = frame(
        [(utc("2024-03-07 01:00"), None), (None, None)],
        "added timestamp, changed timestamp",
    )
    for recent_cutoff in (None, utc("2024-03-01"), utc("2024-04-01")):
        assert watermark(target_df, "added", 2, recent_cutoff) == utc("2024-03-05")
        assert watermark(target_df, "changed", 2, recent_cutoff) is None
    assert to_multiset(
        compute_watermarks(target_df, {"added": 2, "changed": 0})
    ) == to_multiset(
        [
            ("added", 2, utc("2024-03-07 01:00"), utc("2024-03-05"), "05-MAR-24"),
            ("changed", 0, None, None, None),
        ]
    )
