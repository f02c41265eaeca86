"""Data lake layout: one catalog database per layer, all under a single root directory."""

from functools import cached_property

from pyspark.sql import SparkSession

from millrace.tables.files import HadoopPath
from millrace.tables.store import TableStore


class Lake:
    """The databases ``<name>_control``, ``<name>_raw`` and ``<name>_bronze``, each created on first use."""

    def __init__(self, spark: SparkSession, name: str, root_dir: str):
        self.spark = spark
        self.name = name
        self.folder = HadoopPath(spark, root_dir).qualified()
        self.progress_root = f"{self.folder}/progress"

    @cached_property
    def control(self) -> TableStore:
        """The store for configuration, audit and journal tables."""
        return self._layer("control")

    @cached_property
    def raw(self) -> TableStore:
        """The store for the target tables of database loads."""
        return self._layer("raw")

    @cached_property
    def bronze(self) -> TableStore:
        """The store for published tables and the target tables of file streams."""
        return self._layer("bronze")

    def schema(self, name: str) -> str:
        """Return the catalog name of an additional database in the lake, creating it if it does not exist."""
        return self._layer(name).database

    def _layer(self, layer: str) -> TableStore:
        return TableStore.at(
            self.spark, f"{self.name}_{layer}", f"{self.folder}/{layer}"
        )
