"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with distributed n-gram counts.

Each n-gram is encoded as one integer: its context words from nearest to farthest, followed by the
predicted word. N-grams are sharded by the nearest context word, so a single shard holds the counts of
every order that a prediction interpolates, and scoring is a single join of n-grams with shards. To limit
skew, a frequent word is salted across several shards (``lanes``) by a hash of the preceding word.

Only data bounded by the vocabulary size is broadcast: the words and their unigram counts. There are
as many n-grams as words of text, so they are shuffled as compressed arrays rather than as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.names import named
from millrace.llm.corpus import readable, stored
from millrace.llm.vocabulary import BOUNDARY, Vocabulary, learn_vocabulary
from millrace.llm.words import (
    Batches,
    iter_blocks,
    lookup_sorted,
    mix64,
    offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from millrace.session import shuffle_width
from millrace.tables.literal import literal_rows

WORD_BITS = 16
SHARD_NGRAMS = 2_000_000
BLOCK_BYTES = 6 << 20
PROBE_FRACTION = 0.01
# Costs are quantized to integer multiples of this many nats, so totals do not depend on summation order.
COST_UNIT = 2**-10
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_WORD_MASK = np.uint64((1 << WORD_BITS) - 1)
# Row kinds in the join. Count rows use their n-gram order as their kind, so they sort first within a shard.
_NGRAMS, _DOCUMENTS = 100, 101


@dataclass(frozen=True)
class _Sharding:
    """Maps each word to its first shard (``home``) and shard count (``lanes``), in proportion to training frequency."""

    count: int
    home: np.ndarray
    lanes: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray, count: int) -> "_Sharding":
        bounds = (offsets(frequencies) / (frequencies.sum() + 1) * count).astype(
            np.min_scalar_type(count)
        )
        return cls(count, bounds[:-1], np.maximum(np.diff(bounds), 1))

    def split(self, ngrams: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id with the indices of its n-grams, in ascending order."""
        nearest_word = ngrams >> np.uint64(WORD_BITS * (order - 1))
        shards = self.home[nearest_word]
        if order > 2:
            preceding_word = ngrams >> np.uint64(WORD_BITS * (order - 2)) & _WORD_MASK
            shards += (mix64(preceding_word) % self.lanes[nearest_word]).astype(
                shards.dtype
            )
        indices = np.argsort(shards, kind="stable")
        for start, end in pairwise([*find_run_starts(shards[indices]), len(indices)]):
            yield int(shards[indices[start]]), indices[start:end]


class _OrderTable:
    """Discounted n-gram probabilities and backoff weights for a subset of the contexts of one order."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: Sequence[float]
    ):
        contexts = ngrams >> np.uint64(WORD_BITS)
        starts = find_run_starts(contexts)
        ngram_discounts = np.array(discounts)[np.minimum(counts, 3) - 1]
        totals = np.add.reduceat(counts, starts)
        self._grams = ngrams
        self._contexts = contexts[starts]
        self._shares = np.append(
            (counts - ngram_discounts)
            / np.repeat(totals, np.diff(starts, append=len(ngrams))),
            0.0,
        )
        self._left = np.append(np.add.reduceat(ngram_discounts, starts) / totals, 1.0)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probabilities of ``ngrams``, interpolated with their lower-order probabilities."""
        backoff_weights = self._left[
            lookup_sorted(self._contexts, ngrams >> np.uint64(WORD_BITS))
        ]
        return (
            self._shares[lookup_sorted(self._grams, ngrams)]
            + backoff_weights * lower_order_probs
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``counts`` holds the materialized count shards for each order from 2 up."""

    order: int
    vocabulary: Vocabulary
    sharding: _Sharding
    counts: dict[int, DataFrame]
    discounts: dict[int, Sequence[float]]
    word_probabilities: np.ndarray

    @classmethod
    def train(
        cls, train_df: DataFrame, order: int = 3, vocabulary_size: int = 32_768
    ) -> "KneserNeyModel":
        """Train on the ``text`` column of ``train_df``, with an ``order`` of 2 to 4 and up to 65,536 words.

        Lower orders use continuation counts: the number of distinct words seen before the n-gram.
        With no training text, the model is uniform over all words.
        """
        if not 2 <= order <= 64 // WORD_BITS or vocabulary_size > 1 << WORD_BITS:
            raise ValueError("an n-gram must be 2 to 4 words out of at most 65,536")
        train_df = train_df.select(readable("text").alias("text"))
        vocabulary = learn_vocabulary(train_df, vocabulary_size)
        num_shards = max(
            shuffle_width(train_df.sparkSession),
            int(vocabulary.frequencies.sum()) // SHARD_NGRAMS,
        )
        sharding = _Sharding.of(vocabulary.frequencies, num_shards)

        def iter_text_ngrams(batches: Batches) -> Iterator[np.ndarray]:
            for block in iter_blocks(batches, size=BLOCK_BYTES):
                yield _extract_ngrams(*vocabulary.encode(block["text"]), order)[0]

        def iter_lower_order_ngrams(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                for packed in batch["packed"]:
                    yield _to_lower_order(_unpack(packed.as_py())[0])

        counts = {order: _count_ngrams(train_df, iter_text_ngrams, sharding, order)}
        for n in range(order - 1, 0, -1):
            counts[n] = _count_ngrams(
                counts[n + 1].select("packed"), iter_lower_order_ngrams, sharding, n
            )
        discounts = {
            n: _estimate_discounts(counts_df) for n, counts_df in counts.items()
        }
        unigram_table = _OrderTable(
            *_merge_counts(row.packed for row in counts.pop(1).collect()), discounts[1]
        )
        probabilities = unigram_table.interpolate(
            np.arange(len(vocabulary), dtype=np.uint64), 1 / len(vocabulary)
        )
        return cls(order, vocabulary, sharding, counts, discounts, probabilities)

    def perplexities(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``n_words`` and ``perplexity`` for each row.

        Perplexity covers the words and the end-of-text token, and is null for a text with no words.
        """
        rows = docs.select(
            F.struct(*map(named, keep)).alias("kept"), readable("text").alias("text")
        )
        replica_counts = self._copies(rows)
        # Scores are matched to documents by position in a block. Sorting keeps positions stable across task retries.
        queries_df = self._asked(
            rows.sortWithinPartitions("kept", F.xxhash64("text")), replica_counts
        )
        combined_df = queries_df.unionByName(
            self._offered(replica_counts), allowMissingColumns=True
        )
        scored_df = self._scored(
            combined_df.repartition("shard", "copy").sortWithinPartitions(
                "shard", "copy", "kind"
            )
        )

        def compute_perplexity(block: pa.Table) -> pa.Table:
            parts = sorted(
                block.select(["kind", "packed"]).to_pylist(), key=itemgetter("kind")
            )
            documents = pa.ipc.open_stream(parts.pop()["packed"]).read_all()
            total_costs = np.zeros(len(documents), np.uint64)
            for part in parts:
                doc_deltas, costs = _unpack(part["packed"])
                total_costs[np.cumsum(doc_deltas)] += costs
            n_words = documents["n_words"].to_numpy()
            perplexity = np.exp(
                (total_costs * COST_UNIT + documents["spelling"].to_numpy())
                / (n_words + 1)
            )
            return documents.set_column(
                2, "perplexity", pa.array(perplexity, mask=n_words == 0)
            )

        schema = (
            StructType([rows.schema["kept"]])
            .add("n_words", "long")
            .add("perplexity", "double")
        )
        return (
            scored_df.groupBy("block")
            .applyInArrow(compute_perplexity, schema)
            .select("kept.*", "n_words", "perplexity")
        )

    def _copies(self, rows: DataFrame) -> np.ndarray:
        """Return the replica count per shard. Shards that a sample shows to be skewed get more than one."""
        vocabulary = self.vocabulary
        sharding = self.sharding
        order = self.order

        def count_ngrams_per_shard(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                ngrams, _ = _extract_ngrams(*vocabulary.encode(block["text"]), order)
                shards, sizes = zip(
                    *(
                        (shard, len(indices))
                        for shard, indices in sharding.split(ngrams, order)
                    )
                )
                yield pa.record_batch({"shard": shards, "size": sizes})

        load = np.zeros(sharding.count)
        sizes_df = (
            rows.select("text")
            .sample(PROBE_FRACTION, seed=0)
            .mapInArrow(count_ngrams_per_shard, "shard long, size long")
        )
        for shard, size in sizes_df.groupBy("shard").sum("size").collect():
            load[shard] = size
        return np.maximum(load / max(load.mean(), 1) // 2, 1).astype(np.int64)

    def _asked(self, rows: DataFrame, replica_counts: np.ndarray) -> DataFrame:
        """Build the query rows for each block of documents: one row of n-grams per shard, plus one of metadata."""
        vocabulary = self.vocabulary
        sharding = self.sharding
        order = self.order

        def build_queries(batches: Batches) -> Batches:
            for block_index, block in enumerate(iter_blocks(batches, size=BLOCK_BYTES)):
                block_id = int(
                    mix64(
                        np.array([TaskContext.get().partitionId() << 32 | block_index])
                    ).view(np.int64)[0]
                )
                ids, starts = vocabulary.encode(block["text"])
                ngrams, doc_indices = _extract_ngrams(ids, starts, order)
                parts = [
                    (
                        shard,
                        _NGRAMS,
                        _pack(
                            ngrams[indices], np.diff(doc_indices[indices], prepend=0)
                        ),
                    )
                    for shard, indices in sharding.split(ngrams, order)
                ]
                spelling_costs = np.bincount(
                    offsets_to_group_ids(starts),
                    vocabulary.spelling_costs[ids],
                    len(block),
                ).astype(float)
                documents = pa.record_batch(
                    {
                        "kept": block["kept"],
                        "n_words": np.diff(starts),
                        "spelling": spelling_costs,
                    }
                )
                stream = (
                    documents.schema.serialize().to_pybytes()
                    + documents.serialize().to_pybytes()
                )
                shard, kind, packed = zip(
                    *parts, (block_id % sharding.count, _DOCUMENTS, stream)
                )
                replica = block_id % replica_counts[list(shard)]
                block_ids = np.full(len(shard), block_id)
                yield pa.record_batch(
                    {
                        "shard": shard,
                        "copy": replica,
                        "kind": kind,
                        "block": block_ids,
                        "packed": packed,
                    }
                )

        return rows.mapInArrow(
            build_queries, "shard long, copy long, kind long, block long, packed binary"
        )

    def _offered(self, replica_counts: np.ndarray) -> DataFrame:
        """Route the counts to every replica of each shard. Bigram counts go to all salted shards of their words."""
        fanout = np.ones(self.sharding.count, np.int64)
        np.maximum.at(fanout, self.sharding.home, self.sharding.lanes)
        routes = [
            (order, home_shard, shard, replica)
            for order in self.counts
            for home_shard in range(self.sharding.count)
            for shard in range(
                home_shard, home_shard + (fanout[home_shard] if order == 2 else 1)
            )
            for replica in range(replica_counts[shard])
        ]
        count_dfs = [
            df.selectExpr(f"{n}L AS kind", "shard AS home", "packed")
            for n, df in self.counts.items()
        ]
        routes_df = literal_rows(
            count_dfs[0].sparkSession,
            routes,
            "kind long, home long, shard long, copy long",
        )
        return (
            reduce(DataFrame.union, count_dfs)
            .join(routes_df, ["kind", "home"])
            .drop("home")
        )

    def _scored(self, combined_df: DataFrame) -> DataFrame:
        """Score each row of n-grams as a cost per document, holding one shard's counts in memory at a time."""
        order = self.order
        discounts = self.discounts
        word_probabilities = self.word_probabilities

        def compute_probabilities(
            ngrams: np.ndarray, n: int, tables: dict[int, _OrderTable]
        ) -> np.ndarray:
            if n == 1:
                return word_probabilities[ngrams]
            lower_order_probs = compute_probabilities(
                _to_lower_order(ngrams), n - 1, tables
            )
            return (
                tables[n].interpolate(ngrams, lower_order_probs)
                if n in tables
                else lower_order_probs
            )

        def compute_doc_costs(packed: bytes, tables: dict[int, _OrderTable]) -> bytes:
            ngrams, doc_deltas = _unpack(packed)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            costs = np.rint(
                -np.log(compute_probabilities(unique_ngrams, order, tables)) / COST_UNIT
            ).astype(np.uint64)
            doc_starts = find_run_starts(np.cumsum(doc_deltas))
            return _pack(
                doc_deltas[doc_starts], np.add.reduceat(costs[inverse], doc_starts)
            )

        def score_partition(batches: Batches) -> Batches:
            rows = (
                row
                for block in iter_blocks(batches, "packed")
                for row in block.to_pylist()
            )
            for _, shard_rows in groupby(rows, itemgetter("shard", "copy")):
                tables = {}
                for kind, kind_rows in groupby(shard_rows, itemgetter("kind")):
                    if kind <= order:
                        tables[kind] = _OrderTable(
                            *_merge_counts(row["packed"] for row in kind_rows),
                            discounts[kind],
                        )
                        continue
                    for row in kind_rows:
                        packed = (
                            compute_doc_costs(row["packed"], tables)
                            if kind == _NGRAMS
                            else row["packed"]
                        )
                        yield pa.record_batch(
                            {
                                "block": [row["block"]],
                                "kind": [kind],
                                "packed": [packed],
                            }
                        )

        return combined_df.mapInArrow(
            score_partition, "block long, kind long, packed binary"
        )


def _extract_ngrams(
    ids: np.ndarray, starts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram for each word and end-of-text token, and the index of its document."""
    lengths, pad_width = np.diff(starts), order - 1
    padded_starts = starts[:-1] + pad_width * np.arange(1, len(starts))
    padded = np.full(len(ids) + pad_width * len(starts), BOUNDARY, np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = ids
    ngrams = padded[pad_width:].copy()
    for lag in range(1, order):
        ngrams |= padded[pad_width - lag : -lag] << np.uint64(WORD_BITS * (order - lag))
    return ngrams[
        concat_ranges(padded_starts - pad_width, lengths + 1)
    ], offsets_to_group_ids(offsets(lengths + 1))


def _to_lower_order(ngrams: np.ndarray) -> np.ndarray:
    """Drop the farthest context word from each n-gram."""
    return (
        ngrams >> np.uint64(2 * WORD_BITS) << np.uint64(WORD_BITS) | ngrams & _WORD_MASK
    )


def _count_ngrams(
    rows: DataFrame,
    iter_ngrams: Callable[[Batches], Iterator[np.ndarray]],
    sharding: _Sharding,
    order: int,
) -> DataFrame:
    """Materialize one row per ``shard`` with its ``packed`` counts and its counts-of-counts for 1 to 4 (``rare``)."""

    def compute_partial_counts(batches: Batches) -> Batches:
        for block_ngrams in iter_ngrams(batches):
            ngrams, counts = np.unique(block_ngrams, return_counts=True)
            parts = [
                (shard, _pack(ngrams[indices], counts[indices]))
                for shard, indices in sharding.split(ngrams, order)
            ]
            yield pa.record_batch(list(zip(*parts)), ["shard", "packed"])

    def merge_shard_counts(shard: pa.Table) -> pa.Table:
        ngrams, counts = _merge_counts(shard["packed"].to_pylist())
        counts_of_counts = [np.count_nonzero(counts == count) for count in range(1, 5)]
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "packed": [_pack(ngrams, counts)],
                "rare": [counts_of_counts],
            }
        )

    partial_df = rows.mapInArrow(compute_partial_counts, "shard long, packed binary")
    return stored(
        partial_df.groupBy("shard").applyInArrow(
            merge_shard_counts, "shard long, packed binary, rare array<long>"
        )
    )


def _estimate_discounts(counts_df: DataFrame) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts-of-counts."""
    counts_of_counts = counts_df.agg(
        *(F.sum(F.col("rare")[i]) for i in range(4))
    ).first()
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _merge_counts(packed: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed partial counts into sorted distinct n-grams and their total counts."""
    ngrams, counts = np.concatenate(
        [np.zeros((2, 0), np.uint64), *map(_unpack, packed)], axis=1
    )
    sort_indices = np.argsort(ngrams)
    starts = find_run_starts(ngrams[sort_indices])
    return ngrams[sort_indices[starts]], np.add.reduceat(
        counts[sort_indices], starts
    ).astype(np.int64)


def _pack(first: np.ndarray, second: np.ndarray) -> bytes:
    """Compress two equal-length unsigned integer arrays. Each byte plane is coded with its own statistics."""
    planes = (
        np.column_stack([first.astype("<u8"), second.astype("<u8")]).view(np.uint8).T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(16, -1)
    return np.ascontiguousarray(planes.T).view("<u8").T
