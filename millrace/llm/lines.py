"""Exact and fuzzy line deduplication using a deletion-neighbourhood join (after Bocek et al., 2007).

A *variant* of a line has k gaps, each of which deletes one character or none. Two lines are within k
edits if and only if they share a variant. Because the gaps are part of the variant, all lines with the
same key are within k edits of each other, so each only needs to be compared with the earliest.

A line of n characters has about (2n)^k / k! variants, so variants are generated only for lines that can
match: one copy of each line, and only if one of its k + 1 segments occurs at the corresponding position
in another line. Since k edits cannot affect all k + 1 segments, this filter has no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.collisions import find_key_collisions
from millrace.llm.corpus import filter_by_keys, readable, stored, stored_step, text_hash
from millrace.llm.words import Batches, iter_blocks, mix64
from millrace.operators.skew import salted_lookup_join
from millrace.session import shuffle_width

_DOCUMENT_KEY = ["rank", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_NULL_ID_RANK = 2**63 - 1
# Line status codes. When a line has several, the highest takes precedence.
_REPEAT, _FIRST, _NEAR_REPEAT = range(3)
# Variants use a polynomial hash with an odd base. A gap is encoded as a code point that cannot occur in text.
_HASH_BASE = 0x9E3779B97F4A7C15
_GAP_SENTINEL = 0x110000


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id``, ``text`` with duplicate lines removed, ``n_lines`` and ``n_removed`` for each row.

    A line is removed if an earlier line, ordered by document id and then line number, is within ``max_edits``
    character insertions, deletions or substitutions. Lines are split on LF and compared without leading or
    trailing whitespace. Blank lines are neither counted nor removed, and null text stays null.

    Documents with a null id sort last, and documents that share an id are ordered by text hash.
    Duplicate rows are treated as one document, so they all get the same result.
    """
    return _clean_documents(docs, max_edits).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def remove_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Replace each text with its ``deduplicate_lines`` result, dropping documents that lose every line."""
    retained_df = _clean_documents(docs, max_edits).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return retained_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def generate_variant_keys(line: str, num_gaps: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants of ``line`` with ``num_gaps`` (at least 1) gaps, in linear-size arrays."""
    hashes = mix64(
        np.append(np.frombuffer(line.encode("utf-32-le"), "<u4"), _GAP_SENTINEL) + 1
    )
    char_hashes, gap_hash = hashes[:-1], hashes[-1:]
    powers = np.cumprod(np.full(len(char_hashes) + num_gaps + 1, _HASH_BASE, np.uint64))

    def hash_variants(
        symbols: np.ndarray, start: int, remaining_gaps: int
    ) -> Iterator[np.ndarray]:
        if remaining_gaps > 1:
            for gap_pos in range(start, len(symbols) + 1):
                for suffix_start in range(gap_pos, min(gap_pos + 1, len(symbols)) + 1):
                    yield from hash_variants(
                        np.concatenate(
                            [symbols[:gap_pos], gap_hash, symbols[suffix_start:]]
                        ),
                        gap_pos + 1,
                        remaining_gaps - 1,
                    )
            return
        prefixes = np.cumulative_sum(
            symbols * powers[: len(symbols)], include_initial=True
        )
        prefixes_with_gap = (prefixes + gap_hash * powers[: len(prefixes)])[start:]
        suffixes = (prefixes[-1] - prefixes)[start:]
        yield np.concatenate(
            [
                prefixes_with_gap + suffixes * np.uint64(_HASH_BASE),
                prefixes_with_gap[:-1] + suffixes[1:],
            ]
        ).view(np.int64)

    return hash_variants(char_hashes, 0, num_gaps)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string length."""
    if left == right or max_edits == 0:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _clean_documents(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_lines`` and ``n_removed``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)).alias("rank")
    ranked = docs.select(rank, text_hash(), F.struct("*").alias("row"))
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return (
        ranked.join(_find_lines_to_remove(ranked, max_edits), _DOCUMENT_KEY, "left")
        .withColumn(
            "lines", F.when(F.size("removed") > 0, _split_lines(F.col("row.text")))
        )
        .selectExpr(
            "row",
            f"if(lines IS NULL, row.text, array_join({remaining_lines_sql}, '\\n')) AS text",
            "coalesce(n_lines, 0) AS n_lines",
            "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        )
    )


@stored_step
def _find_lines_to_remove(ranked: DataFrame, max_edits: int) -> DataFrame:
    """Return ``n_lines`` and the ``removed`` line numbers for each document with non-blank lines."""
    lines_df = stored(
        _explode_lines(ranked).select(
            *_LINE_KEY,
            F.unhex(F.md5("line")).alias("digest"),
            _segment_keys(max_edits).alias("pieces"),
        )
    )
    first_occurrences_df = lines_df.groupBy("digest").agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.first("pieces").alias("pieces")
    )
    distinct = stored(first_occurrences_df.select("first.*", "pieces"))

    status_df = lines_df.select(*_LINE_KEY, F.lit(_REPEAT).alias("mark")).union(
        distinct.select(*_LINE_KEY, F.lit(_FIRST))
    )
    if max_edits:
        status_df = status_df.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(ranked, distinct), max_edits
            ).select(*_LINE_KEY, F.lit(_NEAR_REPEAT))
        )
    removed_line_nos = F.collect_list(F.when(F.col("mark") != _FIRST, F.col("line_no")))
    return (
        status_df.repartition(*_DOCUMENT_KEY)
        .groupBy(*_LINE_KEY)
        .agg(F.max("mark").alias("mark"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.count("*").alias("n_lines"), removed_line_nos.alias("removed"))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _explode_lines(ranked: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank ``line``, with its line key and ``length``."""
    lines_df = ranked.select(
        *_DOCUMENT_KEY,
        F.posexplode(_split_lines(readable("row.text"))).alias("line_no", "line"),
    )
    trimmed_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(" \t\v\f\r"))
    ).filter("line != ''")
    return trimmed_df.withColumn("length", F.length("line"))


def _segment_keys(max_edits: int) -> Column:
    """Return the hashes of the segments that a line may share with a near-duplicate.

    The shorter of two lines is split into even segments. An unedited segment, preceded by no more edits
    than segments, appears in the longer line shifted by at most that number of edits.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            start, end = (
                f"(length - {length_diff}) * {boundary} DIV {max_edits + 1}"
                for boundary in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                segment_sql = f"substring(line, {start} + {shift + 1}, {end} - {start})"
                keys.append(
                    F.expr(
                        f"xxhash64(length - {length_diff}, {segment}, {segment_sql})"
                    )
                )
    return F.array_distinct(F.array(*keys))


@stored_step
def _find_candidate_lines(ranked: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return each distinct ``line`` that shares a segment with another, with its key (``place``) and a new ``id``."""

    def explode_segment_keys(batches: Batches) -> Batches:
        for batch in batches:
            line_keys = batch.select(_LINE_KEY).take(
                batch["pieces"].value_parent_indices()
            )
            yield line_keys.add_column(0, "key", batch["pieces"].flatten())

    collisions_df = find_key_collisions(
        distinct,
        explode_segment_keys,
        "key long, rank long, text_hash long, line_no int",
    )
    line_keys_df = stored(collisions_df.select(*_LINE_KEY).distinct())
    candidate_docs_df = filter_by_keys(
        ranked,
        [F.col(name) for name in _DOCUMENT_KEY],
        line_keys_df.select(*_DOCUMENT_KEY),
    )
    candidates_df = filter_by_keys(
        _explode_lines(candidate_docs_df),
        [F.col(name) for name in _LINE_KEY],
        line_keys_df,
    )
    # Materialize before assigning ids so that they are stable across task retries.
    materialized_df = stored(
        candidates_df.select(F.struct(*_LINE_KEY).alias("place"), "line").distinct()
    )
    return materialized_df.withColumn("id", F.monotonically_increasing_id())


def _find_near_duplicate_lines(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the lines that share a variant with an earlier line, verified by edit distance."""

    def emit_variant_keys(batches: Batches) -> Batches:
        for block in iter_blocks(batches, "line"):
            for line_id, line in zip(
                block["id"].to_pylist(), block["line"].to_pylist()
            ):
                for keys in generate_variant_keys(line, max_edits):
                    yield pa.record_batch(
                        {"key": keys, "id": np.full(len(keys), line_id, np.int64)}
                    )

    def filter_by_edit_distance(batches: Batches) -> Batches:
        for block in iter_blocks(batches, "line"):
            pairs = zip(block["line"].to_pylist(), block["earlier_line"].to_pylist())
            yield block.select(_LINE_KEY).filter(
                [
                    is_within_edit_distance(line, earlier, max_edits)
                    for line, earlier in pairs
                ]
            )

    repartitioned_df = candidates_df.select("id", "line").repartition(
        shuffle_width(candidates_df.sparkSession), "id"
    )
    variants_df = stored(
        find_key_collisions(
            repartitioned_df, emit_variant_keys, "key long, id long"
        ).join(candidates_df.select("id", "place"), "id")
    )
    earliest_df = variants_df.groupBy("key").agg(
        F.min_by("id", "place").alias("earlier")
    )
    pairs_df = salted_lookup_join(
        variants_df.select("key", "id"), earliest_df, ["key"], "inner"
    )
    pairs_df = stored(
        pairs_df.filter("id != earlier").select("id", "earlier").distinct()
    )
    earlier_lines_df = candidates_df.selectExpr("id AS earlier", "line AS earlier_line")
    line_pairs_df = salted_lookup_join(
        pairs_df.join(candidates_df, "id"),
        earlier_lines_df,
        ["earlier"],
        "inner",
        probe=pairs_df,
    )
    line_pairs_df = line_pairs_df.select("place.*", "line", "earlier_line")
    return line_pairs_df.mapInArrow(
        filter_by_edit_distance, "rank long, text_hash long, line_no int"
    ).distinct()
