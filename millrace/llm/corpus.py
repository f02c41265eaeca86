"""Shared Spark helpers for the text operators: document normalisation, materialisation and counting."""

import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import preferring
from millrace.tables.scratch import noting_pins, pin, unpin

# Maximum number of keys to broadcast. Each key is one or two numbers.
BROADCAST_KEYS = 1_000_000

_STEP_SETTINGS = {
    # Shuffle files are not needed once a step is materialised, so cleanup limits scratch space to one step's worth.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks process blocks of a few megabytes, so larger batches would only waste JVM and Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def readable(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def texts(docs_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` sanitised by ``readable``, and any ``extra_columns``."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        readable("text").alias("text"),
        *extra_columns,
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(readable("text")).alias("text_hash")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to the cluster's shared storage so they are computed once and survive executor loss."""
    with preferring(rows.sparkSession, _STEP_SETTINGS):
        return pin(rows)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialise its result with ``stored`` and release its intermediate results."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with noting_pins() as intermediates:
            df = step(*args, **kwargs)
        result_df = stored(df)
        unpin(*intermediates)
        return result_df

    return wrapper


def filter_by_keys(
    rows: DataFrame, on: Sequence[Column], keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a null-safe 'left_semi' or 'left_anti' join of the ``on`` expressions against ``keys``.

    This triggers a count of ``keys``, so it should be cheap to read. Up to ``BROADCAST_KEYS`` keys are
    broadcast to avoid shuffling the text; above that, both sides are shuffled.
    """
    keys = keys.toDF(*(f"key_{uuid.uuid4().hex}" for _ in on))
    join_conditions = [
        key_expr.eqNullSafe(F.col(name)) for key_expr, name in zip(on, keys.columns)
    ]
    return rows.join(
        F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys,
        join_conditions,
        how,
    )


def get_texts_by_id(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``texts`` of the documents whose id appears in the single-column DataFrame ``ids``."""
    return texts(filter_by_keys(docs_df, [F.col("doc_id")], ids))


def count_words(rows: DataFrame, text: Column, *group_columns: str) -> DataFrame:
    """Split ``text`` on ASCII whitespace and return the ``count`` of each ``word`` per group."""
    words_df = rows.select(
        *group_columns, F.explode(F.split(text, r"\s")).alias("word")
    )
    return words_df.filter("word != ''").groupBy(*group_columns, "word").count()


def count_char_ngrams(
    word_counts_df: DataFrame, size: int, left_padding: int, *group_columns: str
) -> DataFrame:
    """Count character n-grams of length ``size``, padding words with ``left_padding`` spaces before and one after."""
    # A lookahead extracts overlapping n-grams in a single pass, regardless of word length.
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(" " * left_padding), "word", F.lit(" ")),
        F.lit(f"(?s)(?=(.{{{size}}}))."),
    )
    ngrams_df = word_counts_df.select(
        *group_columns, F.explode(ngrams).alias("gram"), "count"
    )
    return ngrams_df.groupBy(*group_columns, "gram").agg(F.sum("count").alias("count"))
