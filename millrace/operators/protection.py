"""Column-level tokenisation and encryption for batch and streaming DataFrames.

Invalid configuration raises an error: a load must never continue with a protected column in plaintext.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.errors import ConfigurationError
from millrace.functions import crypto
from millrace.functions.names import named
from millrace.tables.schema import require_columns

NO_COLUMNS = "NA"
TOKEN_SUFFIX = "_tokenized"


def parse_encrypted_columns(setting: str | None) -> tuple[str, ...]:
    """Parse the comma-separated columns to encrypt. Only 'NA' means no columns; null raises an error."""
    if setting is None:
        raise ConfigurationError(
            f"the columns to encrypt are not set; write {NO_COLUMNS!r} for none"
        )
    return () if setting == NO_COLUMNS else tuple(setting.split(","))


def require_data_classes(df: DataFrame, data_classes: Mapping[str, str]) -> None:
    """Validate that every column configured for tokenisation exists and has a data class."""
    require_columns(df, data_classes, "to tokenise")
    unclassified_columns = [
        column for column, data_class in data_classes.items() if data_class is None
    ]
    if unclassified_columns:
        raise ConfigurationError(
            f"columns to tokenise without a data class: {unclassified_columns}"
        )


def tokenize_columns(
    df: DataFrame,
    data_classes: Mapping[str, str],
    key: bytes | None,
    *,
    drop_clear: bool = False,
) -> DataFrame:
    """Add ``<column>_tokenized`` for each entry in ``data_classes``, a mapping of column name to data class."""
    require_data_classes(df, data_classes)
    token_columns = {
        column + TOKEN_SUFFIX: crypto.token(named(column), data_class, key)
        for column, data_class in data_classes.items()
    }
    df = df.withColumns(token_columns)
    return df.drop(*data_classes) if drop_clear else df


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes | None
) -> DataFrame:
    """Replace columns of any type with their encrypted string values, preserving names and positions."""
    require_columns(df, columns, "to encrypt")
    return df.withColumns(
        {column: crypto.encrypt(named(column), key) for column in columns}
    )
