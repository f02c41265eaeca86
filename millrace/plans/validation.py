"""Configuration checks that catch invalid load settings before a run starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import comma_items, is_one_of, is_yes, matches_fully
from millrace.operators.chunks import MONTHS_PER_CHUNK
from millrace.operators.protection import NO_COLUMNS
from millrace.operators.skew import salted_lookup_join
from millrace.plans.entities import (
    MERGE,
    WRITE_MODES,
    is_active,
    table_size,
    join_flow_settings,
)
from millrace.plans.flows import DATABASE, RAW
from millrace.plans.runs import FULL_REFRESH_TYPE


def validate_entities(flows_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return one row per active entity and failed check, with the check's name in ``problem``."""
    active_df = entities_df.filter(is_active())
    shared_targets_df = (
        active_df.groupBy("target_table_name")
        .agg(F.count("*").alias("writers"))
        .filter("writers > 1")
    )
    split_config = F.col("split_load_configurations")
    write_mode = F.col("cdc_logic")
    can_split = split_config["splitColumn"].isNotNull() & is_one_of(
        split_config["recurrence"], *MONTHS_PER_CHUNK
    )
    is_valid_split = F.col("split_load").eqNullSafe("N") | (
        is_yes(F.col("split_load")) & can_split
    )
    is_valid_lookback = matches_fully(F.col("cdc_configuration")["Delta"], "[0-9]+")
    database_checks = {
        "bad_size": ~is_one_of(table_size(), "small", "huge"),
        "bad_mode": ~is_one_of(write_mode, *WRITE_MODES),
        "no_key": (write_mode == MERGE)
        & F.get(comma_items(F.col("primary_key")), 0).isNull(),
        "bad_split": (table_size() == "huge") & ~is_valid_split,
        "bad_lookback": ~F.col("load_type").eqNullSafe(FULL_REFRESH_TYPE)
        & ~is_valid_lookback,
        "no_token_columns": is_yes(F.col("tokenization_flag"))
        & F.get(F.map_keys("tokenization_details"), 0).isNull(),
    }
    is_database_load = (F.col("target_layer") == RAW) & (
        F.col("source_format") == DATABASE
    )
    checks = {
        "no_flow": F.col("data_flow_group").isNull(),
        "shared_target": F.col("writers").isNotNull(),
        **{
            problem: is_database_load & condition
            for problem, condition in database_checks.items()
        },
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    joined_df = join_flow_settings(
        salted_lookup_join(active_df, shared_targets_df, ["target_table_name"]),
        flows_df,
        "left",
    )
    return joined_df.select("job_id", F.explode(problems).alias("problem"))


def validate_encryption_settings(entities_df: DataFrame) -> DataFrame:
    """Return a verdict for each applicable encryption column list: 'encrypt', 'refuse' or 'none' (nothing to encrypt)."""
    setting_conditions = {
        "native_encryption_columns": is_yes(F.col("native_encryption_flag")),
        "encrypted_col": F.col("volume_details").isNotNull(),
    }
    setting_structs = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("setting_name"), F.col(name).alias("setting")),
        )
        for name, condition in setting_conditions.items()
    ]
    setting = F.col("setting")
    empty_array = F.array().cast("array<string>")
    missing_from_schema = F.array_except(
        F.split(setting, ","), F.coalesce(F.split("table_schema", ","), empty_array)
    )
    unknown_columns = F.when(
        setting != NO_COLUMNS, F.sort_array(missing_from_schema)
    ).otherwise(empty_array)
    is_invalid = setting.isNull() | (F.size(unknown_columns) > 0)
    verdict = (
        F.when(setting == NO_COLUMNS, "none")
        .when(is_invalid, "refuse")
        .otherwise("encrypt")
    )
    return entities_df.select(
        "job_id", "table_schema", F.inline(F.array_compact(F.array(*setting_structs)))
    ).select(
        "job_id",
        "setting_name",
        verdict.alias("verdict"),
        unknown_columns.alias("unknown_columns"),
    )
