from pathlib import Path

from pyspark.sql import functions as F

from millrace.session import preferring
from millrace.tables.scratch import noting_pins, pin, cleanup_scratch_files, unpin
from tests.support import to_multiset


def test_pin_materializes_once_in_checkpoint_directory(spark):
    pinned_df = pin(spark.range(5).select(F.expr("uuid()").alias("drawn")))
    assert to_multiset(pinned_df) == to_multiset(pinned_df.select("*"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in pinned_df.inputFiles()
    )


def test_cleanup_removes_only_own_scratch_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_file = Path(pin(spark.range(1)).inputFiles()[0].removeprefix("file://"))
    (checkpoint_dir / "someone_else").write_text("keep")
    assert scratch_file.exists()
    cleanup_scratch_files(spark)
    assert not scratch_file.exists()
    assert (checkpoint_dir / "someone_else").read_text() == "keep"


def test_unpin_deletes_files_only_for_dataframes_returned_by_pin(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    released_df = pin(spark.range(3))
    in_use_df = pin(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (external_df, released_df, in_use_df)
    ]
    unpin(external_df, released_df, released_df, in_use_df.select("id"))
    assert [file.exists() for file in files] == [True, False, True]


def test_pin_is_tracked_by_innermost_context(spark):
    with noting_pins() as outer_pins:
        with noting_pins() as inner_pins:
            first_df = pin(spark.range(1))
        second_df = pin(first_df)
    pin(second_df)
    assert (inner_pins, outer_pins) == ([first_df], [second_df])


def test_preferred_config_is_temporary_and_does_not_override_user_config(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {user_set_key: "99", unset_key: "7"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("4", "7")
    assert spark.conf.get(unset_key, None) is None
