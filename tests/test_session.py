from millrace.session import preferring

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    first_context = preferring(spark, {CONF_KEY: "7"})
    second_context = preferring(spark, {CONF_KEY: "7"})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "7"
    assert spark.conf.get(CONF_KEY, None) is None


def test_preferred_config_does_not_override_user_config(spark):
    with preferring(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
