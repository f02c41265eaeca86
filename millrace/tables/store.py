"""Read and write catalog tables, either within one lake layer or by fully qualified name."""

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import CorruptTableError, MissingTableError
from millrace.functions.names import named, quoted
from millrace.session import preferring
from millrace.tables.files import HadoopPath
from millrace.tables.schema import conform_to_schema

DRAFT_SUFFIX = "__draft"
STAGING_SUFFIX = "__staging_"
RETIRED_SUFFIX = "__retired"
# Partition directory names cannot distinguish an empty string from null, so empty strings use this sentinel.
EMPTY_PARTITION = "__EMPTY__"
# Table formats that support an atomic MERGE.
TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")


def get_short_name(name: str) -> str:
    """Return the last component of a dotted name, which identifies a table within its layer."""
    return name.rpartition(".")[2]


def build_partition_filter(column: str, values: Collection) -> Column:
    """Build a null-safe IN filter that Spark can use for partition pruning."""
    in_values = named(column).isin(
        sorted(value for value in values if value is not None)
    )
    return in_values | named(column).isNull() if None in values else in_values


@dataclass
class TableStore:
    """Manages the tables of one lake layer. Each table supports only one writer at a time.

    Old rows are removed only after the new ones are fully written, so a failed Spark job
    leaves its table unchanged.

    Writes to partitioned tables are rebalanced, which compacts each small partition into one file
    and splits large ones across tasks. Set ``clustered`` to skip that shuffle when the rows are
    already grouped by partition.
    """

    spark: SparkSession
    database: str

    @classmethod
    def at(cls, spark: SparkSession, database: str, location: str) -> "TableStore":
        """Return the store for ``database``, creating the database at ``location`` if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?",
            args=[location],
        )
        store = cls(spark, database)
        store._undo_cut_renames(HadoopPath(spark, location))
        return store

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified table name for use in Spark SQL."""
        return f"{quoted(self.database)}.{quoted(get_short_name(name))}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists, first rolling back any interrupted ``swap_in``."""
        if self._in_catalog(name):
            return True
        if not self._in_catalog(name + RETIRED_SUFFIX):
            return False
        self._rename(name + RETIRED_SUFFIX, name)
        return True

    def read(self, name: str) -> DataFrame:
        """Read the table. The partition column, if any, comes last."""
        if not self.exists(name):
            raise MissingTableError(f"there is no table {self.qualified(name)}")
        df = self.spark.table(self.qualified(name))
        last_col, dtype = df.dtypes[-1]
        if dtype == "string" and last_col == self.partition_column(name):
            return df.withColumn(
                last_col,
                F.when(named(last_col) == EMPTY_PARTITION, "").otherwise(
                    named(last_col)
                ),
            )
        return df

    def beside(self, name: str, suffix: str) -> list[str]:
        """List the tables whose names start with ``name`` followed by ``suffix``."""
        prefix = get_short_name(name).lower() + suffix
        database = self.qualified(name).rpartition(".")[0]
        tables = self.spark.sql(
            f"SHOW TABLES {database and f'IN {database}'} LIKE '*{suffix}*'"
        ).collect()
        return sorted(
            name + suffix + row.tableName[len(prefix) :]
            for row in tables
            if row.tableName.startswith(prefix)
        )

    def table_format(self, name: str) -> str:
        """Return the table's format, or the format it would be created with."""
        return "parquet"

    def definition(self, name: str) -> str:
        """Return the table's CREATE TABLE statement."""
        return self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]

    def partition_column(self, name: str) -> str | None:
        """Return the partition column, or None if the table is unpartitioned."""
        return next(iter(self._description(name).get("partition_columns", [])), None)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            columns_ddl = schema.toNullable().toDDL()
            partition_clause = (
                f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
            )
            using_clause = f"USING {quoted(self.table_format(name))}"
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({columns_ddl}) {using_clause} {partition_clause}"
            )

    def add_text_columns(self, name: str, columns: Sequence[str]) -> None:
        """Add string columns to a table. The new columns are null for existing rows."""
        if columns:
            columns_ddl = ", ".join(f"{quoted(column)} string" for column in columns)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns_ddl})"
            )

    def append(self, name: str, rows: DataFrame, *, clustered: bool = False) -> int:
        """Append rows to a table, matching columns by name, and return the number of rows written."""
        observation = Observation()
        rows = self._laid_out(name, rows, self.partition_column(name), clustered)
        with nullcontext() if clustered else _rebalanced_write_conf(rows.sparkSession):
            rows.observe(observation, F.expr("count(*) AS total")).write.insertInto(
                self.qualified(name)
            )
        self.refresh(name)
        return observation.get["total"]

    def stage(self, name: str, rows: DataFrame, partition_by: str | None = None) -> int:
        """Write a staging table, discarding data from any interrupted attempt, and return its row count."""
        self.drop(name)
        # Create the table first so that an interrupted write leaves no orphaned files.
        self.create(name, rows.schema, partition_by)
        try:
            return self.append(name, rows, clustered=partition_by is None)
        except Exception:
            self.drop(name)
            raise

    def swap_in(self, draft_name: str, name: str) -> None:
        """Rename the table ``draft_name`` to ``name``, replacing any existing table."""
        retired_name = name + RETIRED_SUFFIX
        if self.exists(name):
            self.drop(retired_name)
            self._rename(name, retired_name)
        self._rename(draft_name, name)
        self.drop(retired_name)

    def overwrite(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Create or replace the table and return its row count. ``rows`` may read from the same table."""
        row_count = self.stage(name + DRAFT_SUFFIX, rows, partition_by)
        self.swap_in(name + DRAFT_SUFFIX, name)
        return row_count

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        outdated: Collection = (),
        *,
        clustered: bool = False,
    ) -> int | None:
        """Overwrite the partitions present in ``rows`` and drop any ``outdated`` ones that receive no rows.

        If ``outdated`` is non-empty, observe the write and return the number of rows written.
        """
        table = self.qualified(name)
        partition_col = self.partition_column(name)
        observation = Observation()
        rows = self._laid_out(name, rows, partition_col, clustered)
        if outdated:
            # Wrap each value in an array because collect_set drops nulls.
            written_partitions = F.flatten(
                F.collect_set(F.array(named(partition_col)))
            ).alias("filled")
            rows = rows.observe(
                observation, written_partitions, F.expr("count(*) AS total")
            )
        with nullcontext() if clustered else _rebalanced_write_conf(rows.sparkSession):
            statement = f"INSERT OVERWRITE {table} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{rows}}"
            rows.sparkSession.sql(statement, rows=rows)
        outdated = {EMPTY_PARTITION if value == "" else value for value in outdated}
        for value in outdated and outdated - set(observation.get["filled"]):
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({quoted(partition_col)} = ?)",
                args=[value],
            )
        self.refresh(name)
        return observation.get["total"] if outdated else None

    def delete_where(self, name: str, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected partitions."""
        df = self.read(name)
        partition_col = self.partition_column(name)
        remaining_df = df.filter(~condition.eqNullSafe(True))
        if partition_col is None:
            self.overwrite(name, remaining_df)
        elif affected := {
            value
            for (value,) in df.filter(condition)
            .select(named(partition_col))
            .distinct()
            .collect()
        }:
            self.replace_partitions(
                name,
                remaining_df.filter(build_partition_filter(partition_col, affected)),
                affected,
                clustered=True,
            )

    def settle(self, name: str) -> None:
        """Recover a table after an application was killed mid-write, making any leftover output visible.

        Otherwise the next write would expose that output as duplicates: it commits the killed job's
        completed tasks along with its own and registers partition directories that already contain files.
        """
        self.read(name).limit(0).write.insertInto(self.qualified(name))
        if self.partition_column(name):
            registered = {
                partition
                for (partition,) in self.spark.sql(
                    f"SHOW PARTITIONS {self.qualified(name)}"
                ).collect()
            }
            location = self._description(name)["location"]
            children = HadoopPath(self.spark, location).child_names()
            on_disk = {child for child in children if "=" in child}
            for missing in sorted(registered - on_disk):
                # Spark deletes a partition only after fully writing its replacement to a sibling staging directory.
                candidates = (
                    f"{child}/{missing}"
                    for child in children
                    if child.startswith(".spark-staging-")
                )
                staged = [
                    path
                    for path in candidates
                    if HadoopPath(self.spark, f"{location}/{path}").exists()
                ]
                if len(staged) != 1:
                    raise CorruptTableError(
                        f"{missing} is gone from {location}, which has {len(staged)} replacements"
                    )
                HadoopPath(self.spark, location).rename_child(staged[0], missing)
            if on_disk != registered:
                self.spark.sql(f"REPAIR TABLE {self.qualified(name)}")
        self.refresh(name)

    def truncate(self, name: str) -> None:
        """Remove all rows, keeping the table's schema."""
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(name)}")

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        if self._in_catalog(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def refresh(self, name: str) -> None:
        """Invalidate the table's cached file listing, since streaming queries write through their own sessions."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _description(self, name: str) -> dict:
        if not self.exists(name):
            raise MissingTableError(f"there is no table {self.qualified(name)}")
        [(description,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).collect()
        return json.loads(description)

    def _laid_out(
        self, name: str, rows: DataFrame, partition_col: str | None, clustered: bool
    ) -> DataFrame:
        rows = conform_to_schema(rows, self.spark.table(self.qualified(name)).schema)
        if (partition_col, "string") in rows.dtypes:
            value = named(partition_col)
            rows = rows.withColumn(
                partition_col, F.when(value == "", EMPTY_PARTITION).otherwise(value)
            )
        return (
            rows.hint("rebalance", partition_col)
            if partition_col and not clustered
            else rows
        )

    def _undo_cut_renames(self, location: HadoopPath) -> None:
        """Roll back renames where the metastore moved the directory but failed before recording the new name."""
        if directories := location.exists() and location.child_names():
            tables = {
                row.tableName
                for row in self.spark.sql(
                    f"SHOW TABLES IN {quoted(self.database)}"
                ).collect()
            }
            for table in tables - directories:
                for new_name in {table + RETIRED_SUFFIX, table.rpartition("__")[0]} & (
                    directories - tables
                ):
                    location.rename_child(new_name, table)

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(old_name)} RENAME TO {self.qualified(new_name)}"
        )
        if self.partition_column(new_name):
            # Spark's in-memory catalog leaves the partitions pointing at the old directory.
            self.spark.sql(f"REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")


@dataclass
class CatalogStore(TableStore):
    """Manages user-owned tables and views, addressed by fully qualified name such as 'catalog.schema.table'.

    An existing table keeps its format, which its draft and staging tables inherit. A new table uses its
    entry in ``formats``, defaulting to Parquet.
    """

    database: str = ""
    formats: Mapping[str, str] = field(default_factory=dict)

    def qualified(self, name: str) -> str:
        return ".".join(map(quoted, name.split(".")))

    def table_format(self, name: str) -> str:
        for table in (
            name,
            name.removesuffix(DRAFT_SUFFIX).partition(STAGING_SUFFIX)[0],
        ):
            if self._in_catalog(table):
                metadata = self.spark.sql(
                    f"DESCRIBE EXTENDED {self.qualified(table)}"
                ).collect()
                return {row.col_name: row.data_type for row in metadata}[
                    "Provider"
                ].lower()
            if table in self.formats:
                return self.formats[table]
        return super().table_format(name)

    def partition_column(self, name: str) -> str | None:
        columns = self.spark.sql(f"DESCRIBE {self.qualified(name)}").collect()
        # DESCRIBE lists the partition columns again under a "# col_name" header.
        return next(
            (
                next_row.col_name
                for row, next_row in pairwise(columns)
                if row.col_name == "# col_name"
            ),
            None,
        )


def _rebalanced_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune task sizes for a rebalanced write so that small machines use all cores and clusters write large files."""
    target_size_mb = min(max(spark.sparkContext.defaultParallelism, 8), 256)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_size_mb}m",
        # Small writes are dominated by the cost of opening a file per partition, not by row count.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return preferring(spark, settings)
