"""Detect benchmark items in documents using size-partitioned MinHash (based on Zhu et al., 2016).

A short item has low Jaccard similarity to a long document that contains it, so plain MinHash would miss it.
Items are therefore partitioned by size, and for each partition the documents are split into windows
of its upper size bound. For sets of comparable size, a containment threshold converts to a Jaccard
threshold, which determines how many min-hashes the partition needs.

Items often share a template. A document containing that template would be a candidate for all of
them, so frequent shingles are excluded from the item sketches, as far as the threshold allows.

Items are broadcast one bounded block at a time, so the documents are never shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby
from math import ceil, floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import filter_by_keys, readable, stored, text_hash, texts
from millrace.llm.words import (
    Batches,
    Shingles,
    iter_blocks,
    offsets,
    permute_hashes,
    split_normalized_words,
    concat_ranges,
    shingle_set,
)

# Approximate size of one block of items, including min-hashes. Each block requires a full scan of the documents.
ITEM_BLOCK_BYTES = 32 << 20
# Shingles that occur more often than this across items count as template text; only the most frequent are tracked.
TEMPLATE_USES = 64
MAX_TEMPLATE_SHINGLES = 100_000
_SKETCH = "item_id long, words string, size int, bound int, minima array<long>"
_LEAK = (
    "doc_id long, text_hash long, item_id long, item_shingles int, shared_shingles int"
)


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find documents containing at least a ``containment`` fraction of the shingles of an item ``(item_id, text)``.

    Returns one row per matching document and item: ``doc_id``, ``text_hash``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. Shingles are sequences of ``width`` words, ignoring case and
    surrounding punctuation, and may appear anywhere in the document. Every match is verified against the
    actual words; a leak exactly at the threshold is missed with probability ``miss_rate``.

    A text with fewer than ``width`` words has no shingles and never matches. IDs may be null, and
    duplicate documents or items are reported once.
    """
    sketches = stored(_build_sketches(items, containment, width, miss_rate))
    total_bytes = sketches.agg(
        F.sum(F.octet_length("words") + 8 * F.size("minima"))
    ).first()[0]
    block_count = ceil((total_bytes or 1) / ITEM_BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(block_count))
    block_leaks = [
        _find_leaks_in_block(docs, sketches.filter(block_id == i), containment, width)
        for i in range(block_count)
    ]
    leaks = reduce(DataFrame.union, block_leaks).distinct()
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def remove_benchmark_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Filter out the documents reported by ``find_benchmark_leaks``."""
    leaked_keys = find_benchmark_leaks(docs, items, **options).select(
        "doc_id", "text_hash"
    )
    return filter_by_keys(
        docs, [F.col("doc_id"), text_hash()], leaked_keys, "left_anti"
    )


def required_num_hashes(bound: int, containment: float, miss_rate: float) -> int:
    """Return the number of min-hashes needed for items with more than ``bound / 2`` and at most ``bound`` shingles.

    An item's minimum-hash shingle appears in the document with probability ``containment``. It is then
    also the minimum of its window, unless another shingle in that window has a smaller hash.
    """
    min_size = bound // 2 + 1
    jaccard = containment * min_size / (min_size + bound)
    return ceil(log(miss_rate) / log(1 - jaccard))


def _count_template_shingles(items: DataFrame, width: int) -> dict[int, int]:
    """Return counts of the most frequent shingles across items. Omitting a shingle only produces extra candidates."""

    def emit_shingles(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            yield pa.record_batch(
                {
                    "shingle": split_normalized_words(block["text"])
                    .shingles(width)
                    .hashes.view(np.int64)
                }
            )

    counts = (
        items.mapInArrow(emit_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(f"count > {TEMPLATE_USES}")
    )
    return dict(
        counts.orderBy(F.desc("count"), "shingle")
        .limit(MAX_TEMPLATE_SHINGLES)
        .collect()
    )


def _select_distinctive_shingles(
    hashes: np.ndarray, template_counts: Mapping[int, int], containment: float
) -> tuple[list[int], float]:
    """Return the shingles to sketch for an item, and the fraction of them that any leak must contain.

    The most frequent shingles are dropped, but enough are kept that a leak missing the maximum allowed
    number of shingles still reaches ``containment / 2`` on the rest.
    """
    by_frequency = sorted(
        set(hashes.view(np.int64).tolist()),
        key=lambda shingle: (template_counts.get(shingle, 0), shingle),
    )
    max_missing = len(by_frequency) - floor(containment * len(by_frequency))
    keep_count = max(
        sum(shingle not in template_counts for shingle in by_frequency),
        ceil(max_missing / (1 - containment / 2)),
        1,
    )
    return by_frequency[:keep_count], (
        containment if keep_count >= len(by_frequency) else containment / 2
    )


def _build_sketches(
    items: DataFrame, containment: float, width: int, miss_rate: float
) -> DataFrame:
    """Return each item's ``words``, shingle count, and the ``bound`` and min-hashes of its distinctive shingles."""
    item_texts = items.select(
        F.col("item_id").cast("long").alias("item_id"), readable("text").alias("text")
    )
    template_counts = _count_template_shingles(item_texts, width)

    def sketch_batches(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            words = split_normalized_words(block["text"])
            hashes, starts = words.shingles(width)
            nonempty_idx = np.flatnonzero(np.diff(starts))
            item_words = [words.of_text(i) for i in nonempty_idx]
            selections = [
                _select_distinctive_shingles(
                    hashes[starts[i] : starts[i + 1]], template_counts, containment
                )
                for i in nonempty_idx
            ]
            bounds = [
                1 << (len(shingles) - 1).bit_length() for shingles, _ in selections
            ]
            hash_counts = [
                required_num_hashes(bound, threshold, miss_rate)
                for bound, (_, threshold) in zip(bounds, selections)
            ]
            flat_shingles = np.array(
                [shingle for shingles, _ in selections for shingle in shingles],
                np.int64,
            )
            item_offsets = offsets([len(shingles) for shingles, _ in selections])[:-1]
            permutations = permute_hashes(flat_shingles, max(hash_counts, default=0))
            min_hashes = np.array(
                [
                    np.minimum.reduceat(permuted, item_offsets)
                    for permuted in permutations
                ],
                np.int64,
            ).T
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].take(nonempty_idx),
                    "words": pa.array(map(" ".join, item_words), pa.string()),
                    "size": pa.array(
                        [len(shingle_set(tokens, width)) for tokens in item_words],
                        pa.int32(),
                    ),
                    "bound": pa.array(bounds, pa.int32()),
                    "minima": pa.array(
                        [row[:count] for row, count in zip(min_hashes, hash_counts)],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    return item_texts.distinct().mapInArrow(sketch_batches, _SKETCH)


class _Partition:
    """Items with the same size bound and min-hash count, indexed by each min-hash."""

    def __init__(self, sketches: pa.Table, bound: int, item_indices: np.ndarray):
        min_hashes = np.stack(
            sketches["minima"].take(item_indices).to_numpy(), axis=1
        ).astype(np.uint32)
        order = np.argsort(min_hashes, axis=1)
        self.bound = bound
        self.hash_count = len(min_hashes)
        self._minima = np.take_along_axis(min_hashes, order, axis=1)
        self._items = item_indices.astype(np.int32)[order]
        # Almost no windows match, and a lookup table on the low bits rejects them faster than a binary search.
        self._mask = np.uint32((1 << min(min_hashes.size.bit_length() + 6, 25)) - 1)
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[min_hashes & self._mask] = True

    def collisions(
        self, hash_idx: int, window_min_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the windows and items that collide on min-hash ``hash_idx``."""
        windows = np.flatnonzero(self._taken.take(window_min_hashes & self._mask))
        starts = np.searchsorted(self._minima[hash_idx], window_min_hashes[windows])
        counts = (
            np.searchsorted(self._minima[hash_idx], window_min_hashes[windows], "right")
            - starts
        )
        return (
            np.repeat(windows, counts),
            self._items[hash_idx][concat_ranges(starts, counts)],
        )


def _build_partitions(sketches: pa.Table) -> list[_Partition]:
    """Partition item sketches by size bound and min-hash count, in ascending order."""
    bounds = sketches["bound"].to_numpy()
    hash_counts = pc.list_value_length(sketches["minima"]).to_numpy()
    partition_keys = sorted(set(zip(bounds.tolist(), hash_counts.tolist())))
    return [
        _Partition(
            sketches, bound, np.flatnonzero((bounds == bound) & (hash_counts == n))
        )
        for bound, n in partition_keys
    ]


def _find_candidates(
    shingles: Shingles, partitions: list[_Partition]
) -> Iterator[tuple[int, int]]:
    """Yield ``(document, item)`` indices for each min-hash collision. Partitions must be sorted by ascending bound."""
    hashes = np.pad(shingles.hashes, (0, -len(shingles.hashes) % partitions[-1].bound))
    for hash_idx, permuted in enumerate(
        permute_hashes(hashes, max(partition.hash_count for partition in partitions))
    ):
        permuted[len(shingles.hashes) :] = np.iinfo(permuted.dtype).max
        min_hashes = permuted
        for partition in (
            partition for partition in partitions if hash_idx < partition.hash_count
        ):
            while len(min_hashes) * partition.bound > len(permuted):
                min_hashes = np.minimum(min_hashes[0::2], min_hashes[1::2])
            windows, items = partition.collisions(hash_idx, min_hashes)
            positions = windows * partition.bound + permuted.reshape(
                -1, partition.bound
            )[windows].argmin(axis=1)
            yield from zip(
                (
                    np.searchsorted(shingles.starts[:-1], positions, "right") - 1
                ).tolist(),
                items.tolist(),
            )


def _find_leaks_in_block(
    docs: DataFrame, item_block: DataFrame, containment: float, width: int
) -> DataFrame:
    """Return the verified leaks for one block of items."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        item_block.toArrow().combine_chunks()
    )

    def search_batches(batches: Batches) -> Batches:
        items = broadcast_items.value
        partitions = _build_partitions(items)
        for block in iter_blocks(batches) if partitions else ():
            words = split_normalized_words(block["text"])
            leaks = []
            candidates = sorted(
                set(_find_candidates(words.shingles(width), partitions))
            )
            for doc_idx, pairs in groupby(candidates, itemgetter(0)):
                doc_shingles = shingle_set(words.of_text(doc_idx), width)
                for _, item_idx in pairs:
                    item_shingles = shingle_set(
                        items["words"][item_idx].as_py().split(" "), width
                    )
                    if (
                        len(item_shingles & doc_shingles) / len(item_shingles)
                        >= containment
                    ):
                        leaks.append(
                            (
                                doc_idx,
                                item_idx,
                                len(item_shingles),
                                len(item_shingles & doc_shingles),
                            )
                        )
            doc_idx, item_idx, item_sizes, shared_counts = (
                np.array(leaks, np.int32).reshape(-1, 4).T
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "text_hash": block["text_hash"].take(doc_idx),
                    "item_id": items["item_id"].take(item_idx).combine_chunks(),
                    "item_shingles": item_sizes,
                    "shared_shingles": shared_counts,
                }
            )

    leaks = stored(texts(docs, text_hash()).mapInArrow(search_batches, _LEAK))
    broadcast_items.destroy()
    return leaks
