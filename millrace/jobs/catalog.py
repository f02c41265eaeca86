"""Jobs that read or write user-managed catalog tables instead of lake tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.loads import ORDER_LINES_SPEC, PAYMENTS_SPEC
from millrace.jobs.workspace import NIGHT_RUN_TIME, Workspace
from millrace.loads.spec import LoadSpec
from millrace.operators.columns import LOAD_TIME_COLUMN
from millrace.plans.entities import OVERWRITE
from millrace.tables.store import CatalogStore


def catalog_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, append and overwrite into three tables with the same name, each with its own schema and format.

    The existing ORC and Parquet tables keep their formats, and the missing table is created in its
    configured format. Returns one summary row per target, as read back through the catalog. Schema names
    are prefixed with the workspace name so that the job never overwrites the user's tables.
    """
    workspace = Workspace(spark, data_dir)
    reports = []
    sales_table, billing_table, crm_table = (
        f"{workspace.schema(name)}.records" for name in ("sales", "billing", "crm")
    )
    workspace.inputs.read("raw_order_lines").write.saveAsTable(sales_table, "orc")
    workspace.inputs.read("raw_payments").write.saveAsTable(billing_table, "parquet")
    loader = workspace.loader(targets=CatalogStore(spark, formats={crm_table: "orc"}))
    for source, spec, amount_column in [
        (
            "src_order_lines",
            replace(ORDER_LINES_SPEC, target=sales_table),
            "net_amount",
        ),
        ("src_payments", replace(PAYMENTS_SPEC, target=billing_table), "amount"),
        ("src_customers", LoadSpec(crm_table, OVERWRITE), "credit_limit"),
    ]:
        result = loader.load(source, workspace.source(source), spec)
        report = spark.table(spec.target).agg(
            F.lit(spec.target.removeprefix(f"{workspace.name}_")).alias("target_name"),
            F.lit(loader.targets.table_format(spec.target)).alias("table_format"),
            F.lit(result.inserted).cast("bigint").alias("inserted"),
            F.lit(result.updated).cast("bigint").alias("updated"),
            F.count("*").alias("target_rows"),
            F.count_if(F.col(LOAD_TIME_COLUMN) == NIGHT_RUN_TIME).alias("fresh_rows"),
            F.sum(amount_column).alias("amount_total"),
        )
        reports.append(report)
    return reduce(DataFrame.union, reports)


CATALOG_TARGET_LOAD_SQL = f"""
WITH stored AS (
    SELECT 'sales.records' AS target_name, 'orc' AS table_format, s.net_amount AS amount,
           if(t.order_id IS NULL, 'inserted', 'updated') AS fate, true AS is_fresh
    FROM src_order_lines s LEFT JOIN raw_order_lines t USING (order_id, line_no)
    UNION ALL SELECT 'sales.records', 'orc', net_amount, 'kept', delta_insert_timestamp = '{NIGHT_RUN_TIME}'
    FROM raw_order_lines ANTI JOIN src_order_lines USING (order_id, line_no)
    UNION ALL SELECT 'billing.records', 'parquet', amount, 'inserted', true FROM src_payments
    UNION ALL SELECT 'billing.records', 'parquet', amount, 'kept', delta_insert_timestamp = '{NIGHT_RUN_TIME}'
    FROM raw_payments
    UNION ALL SELECT 'crm.records', 'orc', credit_limit, 'inserted', true FROM src_customers)
SELECT target_name, table_format, count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated, count(*) AS target_rows,
       count(*) FILTER (is_fresh) AS fresh_rows, sum(amount) AS amount_total
FROM stored GROUP BY ALL"""
