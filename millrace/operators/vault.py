"""Vault-based tokenization: issue tokens, persist them and look them up.

A vault has the columns ``token_value``, ``data_class`` and ``clear_value``. It grows with the
data, so it is joined like any large table.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.crypto import token
from millrace.functions.names import named
from millrace.operators.protection import TOKEN_SUFFIX, require_data_classes
from millrace.operators.skew import salted_lookup_join
from millrace.tables.scratch import pin
from millrace.tables.store import TableStore

VAULT_SCHEMA = (
    "token_value string, data_class string, clear_value string, issued_at timestamp"
)
ENTRY_KEY_COLUMNS = ["data_class", "clear_value"]

# A token service client: takes a data class and values, and returns their tokens in the same order.
TokenClient = Callable[[str, list[str]], Sequence[str]]


def attach_tokens(
    rows: DataFrame, classes: Mapping[str, str], vault: DataFrame
) -> DataFrame:
    """Add ``<column>_tokenized`` from the vault; null if the value has no token in the column's data class."""
    require_data_classes(rows, classes)
    tokenized_df = rows
    for column, data_class in classes.items():
        tokens_df = (
            vault.where(F.col("data_class") == data_class)
            .groupBy(F.col("clear_value").alias("_clear"))
            .agg(F.min("token_value").alias(column + TOKEN_SUFFIX))
        )
        tokenized_df = salted_lookup_join(
            tokenized_df.withColumn("_clear", named(column).cast("string")),
            tokens_df,
            ["_clear"],
        )
    return tokenized_df.drop("_clear")


def count_sensitive_values(
    sources: Iterable[tuple[DataFrame, Mapping[str, str]]],
) -> DataFrame:
    """Return the distinct sensitive values per data class across the sources, with their ``use_count``."""
    values_df = reduce(
        DataFrame.unionByName,
        (_unpivot_sensitive_values(rows, classes) for rows, classes in sources),
    )
    return values_df.groupBy(ENTRY_KEY_COLUMNS).agg(F.count("*").alias("use_count"))


def find_missing_entries(values_df: DataFrame, vault: DataFrame) -> DataFrame:
    """Return the ``count_sensitive_values`` entries that have no token for their data class yet."""
    return values_df.select(ENTRY_KEY_COLUMNS).join(
        vault, ENTRY_KEY_COLUMNS, "left_anti"
    )


def issue_tokens_with_key(
    entries_df: DataFrame, data_classes: Iterable[str], key: bytes | None
) -> DataFrame:
    """Add ``token_value`` to each entry, using the same token that ``tokenize_columns`` computes."""
    token_exprs = [
        F.when(
            F.col("data_class") == data_class,
            token(F.col("clear_value"), data_class, key),
        )
        for data_class in data_classes
    ]
    return entries_df.withColumn("token_value", F.coalesce(*token_exprs))


def issue_tokens_with_service(
    entries_df: DataFrame,
    client_factory: Callable[[], TokenClient],
    values_per_request: int = 1_000,
) -> DataFrame:
    """Request each entry's token from a token service, on the executors, with one client per task.

    The responses are materialized before use, so a value is resent only if its task fails.
    """

    def request_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            for data_class, values in _iter_token_requests(batch, values_per_request):
                tokens = list(client(data_class, values))
                if len(tokens) != len(values) or None in tokens:
                    raise ValueError(
                        f"the token service left values of class {data_class!r} unanswered"
                    )
                yield pa.record_batch(
                    [[data_class] * len(values), values, tokens],
                    [*ENTRY_KEY_COLUMNS, "token_value"],
                )

    return pin(
        entries_df.select(ENTRY_KEY_COLUMNS).mapInArrow(
            request_tokens, "data_class string, clear_value string, token_value string"
        )
    )


def tokenize_by_service(
    rows: DataFrame,
    classes: Mapping[str, str],
    client_factory: Callable[[], TokenClient],
) -> DataFrame:
    """Add ``<column>_tokenized``, requesting one token per distinct value and data class."""
    if not classes:
        return rows
    return attach_tokens(
        rows,
        classes,
        issue_tokens_with_service(
            count_sensitive_values([(rows, classes)]), client_factory
        ),
    )


class TokenVault:
    """A tokenizer backed by a vault table: reuses existing tokens and appends the missing ones.

    Safe to share between loads in several threads; a lock serializes token issuance.
    """

    def __init__(
        self, store: TableStore, table: str, key: bytes | None, issued_at: datetime
    ):
        self._store = store
        self._table = table
        self._key = key
        self._issued_at = issued_at
        self._issuing = Lock()
        store.create(table, StructType.fromDDL(VAULT_SCHEMA))

    def __call__(self, rows: DataFrame, classes: Mapping[str, str]) -> DataFrame:
        """Add ``<column>_tokenized``. New tokens are written to the vault before any row uses them."""
        with self._issuing:
            missing_df = find_missing_entries(
                count_sensitive_values([(rows, classes)]), self._store.read(self._table)
            )
            issued_df = issue_tokens_with_key(
                missing_df, set(classes.values()), self._key
            )
            self._store.append(
                self._table, issued_df.withColumn("issued_at", F.lit(self._issued_at))
            )
            return attach_tokens(rows, classes, self._store.read(self._table))


def _unpivot_sensitive_values(rows: DataFrame, classes: Mapping[str, str]) -> DataFrame:
    require_data_classes(rows, classes)
    entry_structs = [
        F.struct(
            F.lit(data_class).alias("data_class"),
            named(column).cast("string").alias("clear_value"),
        )
        for column, data_class in classes.items()
    ]
    return rows.select(F.inline(F.array(*entry_structs))).where(
        F.col("clear_value").isNotNull()
    )


def _iter_token_requests(
    batch: pa.RecordBatch, values_per_request: int
) -> Iterator[tuple[str, list[str]]]:
    for data_class, values in batch.to_pandas().groupby("data_class")["clear_value"]:
        for start in range(0, len(values), values_per_request):
            yield data_class, values.iloc[start : start + values_per_request].tolist()
