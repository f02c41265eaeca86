"""Schema enforcement: a load may write to a table's columns but never change its schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import SchemaMismatchError, ConfigurationError
from millrace.functions.names import only


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise ``ConfigurationError`` if any of ``columns`` is missing from ``df`` (case-sensitive)."""
    available_columns = df.columns
    missing_columns = [column for column in columns if column not in available_columns]
    if missing_columns:
        raise ConfigurationError(f"unknown columns {purpose}: {missing_columns}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` by name to match ``schema``, filling missing columns with nulls.

    Raises ``SchemaMismatchError`` on an extra column or a type mismatch.
    """
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    source_types = dict(df.dtypes)
    mismatched_columns = [
        name for name, dtype in source_types.items() if target_types.get(name) != dtype
    ]
    if mismatched_columns:
        detail = "; ".join(
            f"{name} is {source_types[name]} in the load but {target_types.get(name, 'absent')} in the table"
            for name in mismatched_columns
        )
        raise SchemaMismatchError(mismatched_columns, detail)
    if list(source_types) == list(target_types):
        return df
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in source_types
    }
    return only(df.withColumns(null_columns), target_types)
