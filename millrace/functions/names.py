"""Quoting helpers for column and table names, which come from configuration and may contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column reference that treats ``name`` as a literal column name."""
    return F.expr(quoted(name))


def only(df: DataFrame, columns: Iterable[str], *expressions: str) -> DataFrame:
    """Select ``columns`` by their literal names, followed by any SQL ``expressions``."""
    return df.selectExpr(*map(quoted, columns), *expressions)
