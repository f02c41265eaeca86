"""Self-join signatures by Hamming distance using multi-index hashing (Norouzi et al., 2012).

Each signature is split into m chunks. Two signatures that differ in fewer than m * (e + 1) symbols differ
in at most e symbols of some chunk. Each chunk is therefore indexed once for every way of masking e of its
symbols, which guarantees that every pair within that radius shares a bucket.

Similar signatures collide in many buckets. To avoid comparing them again in each one, every bucket selects
one member as its *pivot*, and all buckets with the same pivot are searched together as its *neighbourhood*.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.collisions import find_key_collisions
from millrace.llm.corpus import stored, stored_step
from millrace.llm.words import Batches, iter_blocks, flatten_bytes, mix64
from millrace.operators.skew import salted_lookup_join

# A chunk is packed into one 64-bit integer, one byte per symbol.
MAX_CHUNK_SYMBOLS = 8
MAX_SYMBOLS = 210
# Buckets are compared in tiles of roughly this many signatures per side.
TILE_ROWS = 1024

ColumnArrays = dict[str, np.ndarray]
PairPredicate = Callable[[ColumnArrays, ColumnArrays], np.ndarray]


@dataclass(frozen=True)
class MultiIndex:
    """Chunk layout and per-chunk error tolerance for signatures with one byte per symbol."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def covering(cls, error_rate: float, miss_rate: float) -> "MultiIndex":
        """Return the most selective index for pairs whose symbols differ with probability ``error_rate``.

        At most a ``miss_rate`` fraction of such pairs falls outside the index radius.
        """
        for chunk_symbols in range(MAX_CHUNK_SYMBOLS, 2, -1):
            for chunks in range(1, MAX_SYMBOLS // chunk_symbols + 1):
                index = cls(chunks, chunk_symbols)
                n, missed_distances = index.symbols, range(
                    index.radius + 1, index.symbols + 1
                )
                if (
                    sum(
                        comb(n, k) * error_rate**k * (1 - error_rate) ** (n - k)
                        for k in missed_distances
                    )
                    <= miss_rate
                ):
                    return index
        raise ValueError(
            f"signatures that differ in {error_rate:.0%} of their symbols are too far apart to index"
        )

    @property
    def symbols(self) -> int:
        """The signature length, in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys per signature, with one key per chunk and combination of masked symbols."""
        chunked = signatures.reshape(len(signatures), self.chunks, self.chunk_symbols)
        packed_chunks = np.pad(
            chunked, [(0, 0), (0, 0), (0, MAX_CHUNK_SYMBOLS - self.chunk_symbols)]
        ).view("<u8")
        error_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = np.array(
            [
                sum(0xFF << 8 * pos for pos in positions)
                for positions in error_positions
            ],
            np.uint64,
        )
        variants = (packed_chunks | masks).reshape(len(signatures), -1)
        return (mix64(variants) + np.arange(variants.shape[1], dtype=np.uint64)).view(
            np.int64
        )


class HammingJoin:
    """Self-join that finds pairs ``(a, b)`` of materialized rows ``(id, signature, ...)`` within an index's radius.

    An optional ``condition`` filters pairs inside the task that compares them. It receives both sides' columns
    as NumPy arrays that broadcast against each other; a binary column has its bytes on the last axis.
    """

    def __init__(
        self, rows: DataFrame, index: MultiIndex, condition: PairPredicate | None = None
    ):
        def is_near(left: ColumnArrays, right: ColumnArrays) -> np.ndarray:
            within_radius = (
                np.count_nonzero(left["signature"] != right["signature"], axis=-1)
                <= index.radius
            )
            return (
                within_radius & condition(left, right) if condition else within_radius
            )

        self._is_near = is_near
        self._rows = rows.select("id", F.struct("*").alias("row"))
        self._neighbourhoods = _neighbourhoods(rows, index)

    def pivot_pairs(self) -> DataFrame:
        """Return a subset of the matching pairs in linear time by comparing neighbourhood members to their pivot."""
        is_near = self._is_near

        def compare_to_pivot(batches: Batches) -> Batches:
            for batch in batches:
                left = _to_column_arrays(batch["row"])
                right = _to_column_arrays(batch["pivot_row"])
                is_match = is_near(left, right)
                yield pa.record_batch(
                    {"a": left["id"][is_match], "b": right["id"][is_match]}
                )

        pairs = self._neighbourhoods.filter("id != pivot")
        pivots = self._rows.toDF("pivot", "pivot_row")
        joined = salted_lookup_join(
            pairs.join(self._rows, "id"), pivots, ["pivot"], "inner", probe=pairs
        )
        return joined.select("row", "pivot_row").mapInArrow(
            compare_to_pivot, "a long, b long"
        )

    def pairs_across(self, known_components: DataFrame) -> DataFrame:
        """Return all matching pairs, ``a < b``, except those within one of ``known_components`` ``(id, component)``.

        Neighbourhood members outside the pivot's component are *outsiders*. Only outsiders are compared,
        with each other and with the remaining members, in tiles that are distributed across the cluster.
        """
        is_near = self._is_near

        def compare_tile(tile: pa.Table) -> pa.Table:
            rows = _to_column_arrays(tile["row"].combine_chunks())
            components = tile["component"].to_numpy()
            parts, (left_part, right_part) = (
                tile["part"].to_numpy(),
                tile["tile"][0].as_py(),
            )
            left_indices = np.flatnonzero(parts == left_part)
            right_indices = np.flatnonzero(parts == right_part)
            right = {name: values[right_indices] for name, values in rows.items()}
            is_match = components[left_indices, None] != components[right_indices]
            for i, left_idx in enumerate(left_indices):
                is_match[i] &= is_near(
                    {name: values[left_idx] for name, values in rows.items()}, right
                )
            left_matches, right_matches = np.nonzero(
                np.triu(is_match) if left_part == right_part else is_match
            )
            a = rows["id"][left_indices[left_matches]]
            b = right["id"][right_matches]
            return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

        tiles = _assign_tiles(self._neighbourhoods, known_components).join(
            self._rows, "id"
        )
        tiles = tiles.selectExpr(
            "pivot", "part", "component", "row", "explode(tiles) AS tile"
        )
        return (
            tiles.groupBy("pivot", "tile")
            .applyInArrow(compare_tile, "a long, b long")
            .distinct()
        )


@stored_step
def _neighbourhoods(rows: DataFrame, index: MultiIndex) -> DataFrame:
    """Map each ``id`` to the ``pivot`` of every bucket it shares with other rows.

    The pivot is the member with the most colliding keys. Among variants of a text, that is typically the original.
    """

    def emit_keys(batches: Batches) -> Batches:
        for block in iter_blocks(batches, "signature"):
            keys = index.keys(_to_numpy(block["signature"]))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "id": np.repeat(block["id"].to_numpy(), keys.shape[1]),
                }
            )

    collisions = find_key_collisions(
        rows.select("id", "signature"), emit_keys, "key long, id long"
    )
    collisions = stored(
        collisions.groupBy("id").agg(F.collect_set("key").alias("keys"))
    )
    members = collisions.selectExpr(
        "id", "size(keys) AS centrality", "explode(keys) AS key"
    )
    pivots = stored(
        members.groupBy("key").agg(F.expr("max(struct(centrality, id)).id AS pivot"))
    )
    return (
        salted_lookup_join(members, pivots, ["key"], "inner")
        .select("id", "pivot")
        .distinct()
    )


def _assign_tiles(neighbourhoods: DataFrame, known_components: DataFrame) -> DataFrame:
    """Assign a ``component``, ``part`` and ``tiles`` to each member of the neighbourhoods that have outsiders.

    Outsiders are hashed into the lowest-numbered parts. A tile is a pair of parts, the first of which holds outsiders.
    """
    pivot_components = known_components.toDF("pivot", "inside")
    members = stored(
        salted_lookup_join(
            neighbourhoods.join(known_components, "id", "left"),
            pivot_components,
            ["pivot"],
            probe=neighbourhoods,
        )
        .withColumn("component", F.coalesce("component", "id"))
        .selectExpr(
            "pivot",
            "id",
            "component",
            "component != coalesce(inside, pivot) AS is_outsider",
        )
    )
    part_counts = members.groupBy("pivot").agg(
        F.expr(f"ceil(count_if(is_outsider) / {TILE_ROWS}) AS outer_parts"),
        F.expr(f"ceil(count_if(NOT is_outsider) / {TILE_ROWS}) AS inner_parts"),
    )
    part_expr = "if(is_outsider, pmod(xxhash64(id), outer_parts), outer_parts + pmod(xxhash64(id), inner_parts))"
    paired_parts_expr = "sequence(0, outer_parts + if(is_outsider, inner_parts, 0) - 1)"
    return (
        salted_lookup_join(
            members, part_counts.filter("outer_parts > 0"), ["pivot"], "inner"
        )
        .withColumn("part", F.expr(part_expr))
        .withColumn(
            "tiles",
            F.expr(
                f"transform({paired_parts_expr}, other -> array(least(part, other), greatest(part, other)))"
            ),
        )
        .select("pivot", "id", "component", "part", "tiles")
    )


def _to_column_arrays(rows: pa.StructArray) -> ColumnArrays:
    return {
        field.name: _to_numpy(column)
        for field, column in zip(rows.type, rows.flatten())
    }


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return column.to_numpy()
    return flatten_bytes(column)[0].reshape(len(column), -1)
