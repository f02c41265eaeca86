"""Near-duplicate document detection using a Hamming join of b-bit MinHash signatures.

1. Compute a signature for each document's shingle set, and deduplicate identical sets.
2. Compare every member of an index bucket with the bucket's pivot. This alone connects a cluster
   of close copies of any size, with about one comparison per copy.
3. Compare all pairs within the signature radius whose documents are still in different components.

A candidate pair becomes an edge only after it is verified against the shingles of both texts.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.corpus import (
    filter_by_keys,
    stored,
    stored_step,
    text_hash,
    texts,
    get_texts_by_id,
)
from millrace.llm.hamming import ColumnArrays, HammingJoin, MultiIndex
from millrace.llm.words import (
    Batches,
    Shingles,
    to_binary_column,
    iter_blocks,
    mix64,
    offsets,
    offsets_to_group_ids,
    permute_hashes,
    find_run_starts,
    shingle_set,
    split_words,
)
from millrace.operators.skew import salted_lookup_join

PARITY_BITS = 2048


@stored_step
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    bits: int = 8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set is its
    distinct sequences of ``width`` words, or a single shingle of all its words if it has fewer. Documents
    are connected if the Jaccard similarity of their sets is at least ``similarity``. Signatures keep ``bits``
    (1 to 8) bits of each min-hash, and are sized so that a pair exactly at the threshold falls outside the
    Hamming radius with probability ``miss_rate``. No pair within the radius is missed.

    Documents with no words are never matched. Neither are documents with a null id, which are kept and have
    a null component. Rows that share an id share a component, which includes the edges of all their texts.
    """
    threshold = Fraction(str(similarity))
    index = MultiIndex.covering((1 - similarity) * (1 - 0.5**bits), miss_rate)
    sketches_df = stored(_build_sketches(docs, width, index.symbols, bits))
    eligible_df = sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "parity")
    ]
    distinct_sets_df = stored(
        eligible_df.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n"), *sketch_aggs
        )
    )
    exact_matches_df = salted_lookup_join(
        eligible_df.select("digest", "doc_id"),
        distinct_sets_df.filter("n > 1"),
        ["digest"],
        "inner",
    )

    hamming_join = HammingJoin(
        distinct_sets_df.drop("digest", "n"),
        index,
        lambda left, right: _may_reach_threshold(left, right, threshold),
    )
    pivot_components_df = connected_components(
        _verify_pairs(docs, hamming_join.pivot_pairs(), width, threshold)
    )
    edges_df = _verify_pairs(
        docs, hamming_join.pairs_across(pivot_components_df), width, threshold
    )
    components_df = connected_components(
        edges_df.union(pivot_components_df).union(
            exact_matches_df.select("doc_id", "id")
        )
    ).toDF("doc_id", "component")
    return salted_lookup_join(
        sketches_df.select("doc_id", "n_shingles"), components_df, ["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``.

    Duplicate rows are kept once, as is each distinct text with a null id. Only rows that share an id
    (including null) are shuffled for this step.
    """
    id_counts_df = (
        near_duplicate_groups(docs, **options).groupBy("doc_id", "kept").count()
    )
    flagged_ids_df = stored(id_counts_df.filter("NOT kept OR count > 1"))
    key_cols = [F.col("doc_id")]
    shared_id_df = filter_by_keys(
        docs, key_cols, flagged_ids_df.filter("kept").select("doc_id")
    )
    hashed_df = shared_id_df.select("doc_id", text_hash(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated_df = (
        hashed_df.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )
    return filter_by_keys(
        docs, key_cols, flagged_ids_df.select("doc_id"), "left_anti"
    ).union(deduplicated_df)


def _build_sketches(
    docs: DataFrame, width: int, num_permutations: int, bits: int
) -> DataFrame:
    """Compute each shingle set's size, 128-bit ``digest``, MinHash ``signature`` and ``parity`` bitmap."""

    def compute_sketches(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            shingles = split_words(pc.ascii_lower(block["text"])).shingles(
                width, whole_if_shorter=True
            )
            sorted_hashes = (
                np.sort(shingles.hashes[start:end])
                for start, end in pairwise(shingles.starts)
            )
            hash_sets = [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]
            shingle_sets = Shingles(
                np.concatenate(hash_sets),
                offsets([len(hashes) for hashes in hash_sets]),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(shingle_sets.starts),
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
                    "signature": _matrix_to_binary_column(
                        _compute_signatures(shingle_sets, num_permutations, bits)
                    ),
                    "parity": _matrix_to_binary_column(
                        _compute_parity_bitmaps(shingle_sets)
                    ),
                }
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, signature binary, parity binary"
    )
    return texts(docs).mapInArrow(compute_sketches, schema)


def _compute_signatures(
    shingle_sets: Shingles, num_permutations: int, bits: int
) -> np.ndarray:
    min_hashes = np.zeros((len(shingle_sets.starts) - 1, num_permutations), np.uint32)
    non_empty = np.flatnonzero(np.diff(shingle_sets.starts))
    for i, permuted_hashes in enumerate(
        permute_hashes(shingle_sets.hashes, num_permutations)
    ):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            permuted_hashes, shingle_sets.starts[non_empty]
        )
    return (mix64(min_hashes) >> np.uint64(64 - bits)).astype(np.uint8)


def _compute_parity_bitmaps(shingle_sets: Shingles) -> np.ndarray:
    """Build one bitmap per shingle set, in which each shingle flips one bit."""
    bit_indices = offsets_to_group_ids(shingle_sets.starts) * PARITY_BITS + (
        shingle_sets.hashes % np.uint64(PARITY_BITS)
    ).astype(np.int64)
    flip_counts = np.bincount(
        bit_indices, minlength=(len(shingle_sets.starts) - 1) * PARITY_BITS
    ).astype(np.uint8)
    return np.packbits(flip_counts & 1).reshape(-1, PARITY_BITS // 8)


def _matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _may_reach_threshold(
    left: ColumnArrays, right: ColumnArrays, threshold: Fraction
) -> np.ndarray:
    """Return False only for pairs that are provably below the threshold, to avoid fetching their texts.

    Shared shingles flip the same parity bits, so each differing bit implies a shingle that is in only one set.
    """
    parity_distance = np.bitwise_count(
        (left["parity"] ^ right["parity"]).view(np.uint64)
    ).sum(axis=-1, dtype=np.int64)
    min_symmetric_diff = np.maximum(
        parity_distance, np.abs(left["n_shingles"] - right["n_shingles"])
    )
    total_size = left["n_shingles"] + right["n_shingles"]
    return total_size - min_symmetric_diff >= np.floor(
        float(threshold) * (total_size + min_symmetric_diff)
    )


@stored_step
def _verify_pairs(
    docs: DataFrame, pairs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity is at least ``threshold``."""

    def to_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return shingle_set(words, min(width, len(words)))

    def is_similar(left: set[tuple], right: set[tuple]) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    def filter_similar_pairs(batches: Batches) -> Batches:
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"])
            yield batch.select(["a", "b"]).filter(
                [
                    is_similar(to_shingles(a.as_py()), to_shingles(b.as_py()))
                    for a, b in text_pairs
                ]
            )

    pairs = stored(pairs)
    texts_df = stored(
        get_texts_by_id(docs, pairs.selectExpr("explode(array(a, b))")).selectExpr(
            "doc_id", "binary(text)"
        )
    )
    text_pairs_df = salted_lookup_join(
        pairs, texts_df.toDF("a", "text_a"), ["a"], "inner"
    )
    text_pairs_df = salted_lookup_join(
        text_pairs_df, texts_df.toDF("b", "text_b"), ["b"], "inner", probe=pairs
    )
    return text_pairs_df.mapInArrow(filter_similar_pairs, "a long, b long")
