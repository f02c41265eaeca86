"""Prefilter for self-joins on hashed keys, where most keys are unique and have no match.

Similarity joins emit hundreds of small records per document. As Spark rows these would be several
times the size of the text, so they are shuffled as binary packs grouped by hash bucket, and only
colliding records become rows. Packs are byte-transposed (the first byte of every record, then the
second, and so on) so that shuffle compression can remove the high bytes of ids and positions.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.corpus import stored, stored_step
from millrace.llm.words import (
    Batches,
    to_binary_column,
    lookup_sorted,
    mix64,
    find_run_starts,
)
from millrace.session import shuffle_width

PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 20
MAX_FREQUENT_KEYS = 100_000
SCREEN_BITS = 18
BUCKET_RECORDS = 1_000_000
BUCKETS_PER_TASK = 4
# For an all-to-all shuffle between buckets, exceed FEW_BUCKETS only if packs still average about PACK_RECORDS records.
FEW_BUCKETS = 64
PACK_RECORDS = 1024


def find_key_collisions(
    rows: DataFrame, emit: Callable[[Batches], Batches], columns: str
) -> DataFrame:
    """Return the records of ``rows.mapInArrow(emit, columns)`` whose ``key`` occurs more than once.

    ``columns`` is a DDL schema of non-null integers: ``key long``, the record's owner id, then any others.
    A sample of the rows determines the bucket count and detects hot keys. These are known to collide,
    so their records need not be co-located and are salted by owner id. Sampling never affects the result.
    """
    record_dtype = _to_record_dtype(columns)
    packed_df, _, hot_keys = _bucket_by_key(rows, emit, columns)

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        collisions = _filter_colliding_records(
            _unpack_records(bucket, record_dtype), hot_keys
        )
        return pa.table(
            {
                name: np.ascontiguousarray(collisions[name])
                for name in record_dtype.names
            }
        )

    return packed_df.groupBy("bucket").applyInArrow(filter_bucket, columns)


@stored_step
def shared_by_holder(
    rows: DataFrame,
    emit: Callable[[Batches], Batches],
    columns: str,
    holder: Sequence[str],
    needs: Sequence[str],
    value: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Group the records of ``find_key_collisions`` by ``holder``, concatenating their ``value`` bytes as ``shared``.

    ``value`` receives records with the ``holder`` and ``needs`` columns. ``needs`` may include the key's
    occurrence ``count`` and the columns of the key's minimum record, each named ``source_<column>``.
    """
    record_dtype, (packed_df, num_buckets, hot_keys) = _to_record_dtype(
        columns
    ), _bucket_by_key(rows, emit, columns, packed_again=True)
    source_columns = {f"source_{name}": name for name in record_dtype.names[1:]}
    dtypes = {
        name: record_dtype[source_columns.get(name, name)]
        for name in (*record_dtype.names, *source_columns)
    } | {"count": np.int64}
    annotated_dtype = np.dtype(
        [*((name, dtypes[name]) for name in (*holder, *needs)), ("slot", np.int32)]
    )
    stats_fields = [
        (name, pa.from_numpy_dtype(dtypes[name])) for name in (*source_columns, "count")
    ]
    annotated_schema = pa.schema(
        [
            ("bucket", pa.int64()),
            ("records", pa.binary()),
            *stats_fields,
            ("slot", pa.int64()),
        ]
    )

    def hash_holder(records: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, name: mix64(acc + records[name].astype(np.uint64)),
            holder,
            np.uint64(0),
        )

    def annotate_collisions(bucket: pa.Table) -> pa.Table:
        collisions = _filter_colliding_records(
            _unpack_records(bucket, record_dtype), hot_keys
        )
        starts = find_run_starts(collisions["key"])
        is_min = np.ones(len(collisions), bool)
        counts, key_stats = np.diff(starts, append=len(collisions)), {}
        for alias, name in source_columns.items():
            key_stats[alias] = np.minimum.reduceat(
                np.where(is_min, collisions[name], np.iinfo(record_dtype[name]).max),
                starts,
            )
            is_min &= collisions[name] == np.repeat(key_stats[alias], counts)
        key_stats |= {
            "count": counts,
            "slot": lookup_sorted(hot_keys, collisions["key"][starts]),
        }
        arrays = [
            (
                np.repeat(key_stats[name], counts)
                if name in key_stats
                else collisions[name]
            )
            for name in annotated_dtype.names
        ]
        records = np.rec.fromarrays(arrays, annotated_dtype).view(np.ndarray)
        repacked = pa.table(_pack_records(records, hash_holder(records), num_buckets))
        partial_stats = pa.table(key_stats).filter(key_stats["slot"] < len(hot_keys))
        return pa.concat_tables([repacked, partial_stats], promote_options="default")

    # Hot keys are spread across buckets, so each bucket emits a partial aggregate that is merged here.
    annotated_df = stored(
        packed_df.groupBy("bucket").applyInArrow(
            annotate_collisions, from_arrow_schema(annotated_schema)
        )
    )
    hot_stats_df = (
        annotated_df.where("slot IS NOT NULL")
        .groupBy("slot")
        .agg(F.min(F.struct(*source_columns)), F.sum("count"))
    )
    hot_stats = (
        hot_stats_df.toDF("slot", "least", "count")
        .select("slot", "least.*", "count")
        .toArrow()
        .sort_by("slot")
    )
    slots = hot_stats["slot"].to_numpy()
    global_stats = {
        name: hot_stats[name].to_numpy() for name, _ in stats_fields if name in needs
    }

    def group_by_holder(bucket: pa.Table) -> pa.Table:
        records = _unpack_records(bucket, annotated_dtype)
        hot_indices = np.flatnonzero(records["slot"] < len(hot_keys))
        for name, stat_values in global_stats.items():
            records[name][hot_indices] = stat_values[
                np.searchsorted(slots, records["slot"][hot_indices])
            ]
        hashes = hash_holder(records)
        order = np.argsort(hashes)
        records, starts = records.take(order), find_run_starts(hashes[order])
        packed_values = to_binary_column(
            value(records), np.append(starts, len(records))
        )
        return pa.table(
            {
                **{name: records[name][starts] for name in holder},
                "shared": packed_values,
            }
        )

    output_schema = StructType(
        [StructType.fromDDL(columns)[name] for name in holder]
    ).add("shared", "binary")
    return (
        annotated_df.where("slot IS NULL")
        .select("bucket", "records")
        .groupBy("bucket")
        .applyInArrow(group_by_holder, output_schema)
    )


def _to_record_dtype(columns: str) -> np.dtype:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return np.dtype([(field.name, field.type.to_pandas_dtype()) for field in schema])


def _bucket_by_key(
    rows: DataFrame,
    emit: Callable[[Batches], Batches],
    columns: str,
    packed_again: bool = False,
) -> tuple[DataFrame, int, np.ndarray]:
    """Return the emitted ``records`` packed by ``bucket``, the bucket count, and the sorted hot keys."""
    record_dtype = _to_record_dtype(columns)
    estimated_records, hot_keys = _estimate_key_stats(
        rows.sample(PROBE_FRACTION, seed=0).mapInArrow(emit, columns)
    )
    min_buckets = BUCKETS_PER_TASK * shuffle_width(rows.sparkSession)
    if packed_again:
        min_buckets = min(
            min_buckets, max(FEW_BUCKETS, isqrt(estimated_records // PACK_RECORDS))
        )
    num_buckets = max(min_buckets, estimated_records // BUCKET_RECORDS)

    def pack_batches(batches: Batches) -> Batches:
        for records in _coalesce_batches(emit(batches), record_dtype):
            salted_keys = (
                records["key"]
                + _is_frequent_key(records["key"], hot_keys)
                * records[record_dtype.names[1]]
            )
            yield _pack_records(records, salted_keys, num_buckets)

    return (
        rows.mapInArrow(pack_batches, "bucket long, records binary"),
        num_buckets,
        hot_keys,
    )


def _pack_records(
    records: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the records by ``partition_keys`` and serialise one pack per non-empty bucket."""
    bucket_ids = (mix64(partition_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    bounds = pairwise([*starts.tolist(), len(order)])
    packed = pa.array(
        [record_bytes[start:end].T.copy().tobytes() for start, end in bounds],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), "records": packed}
    )


def _unpack_records(bucket: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    packs = [
        np.frombuffer(data, np.uint8).reshape(record_dtype.itemsize, -1)
        for data in bucket["records"].to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(packs).T).view(record_dtype).ravel()


def _filter_colliding_records(records: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return a bucket's records that have a duplicate or hot key, sorted by key."""
    order = np.argsort(records["key"])
    keys = records["key"][order]
    counts = np.diff(find_run_starts(keys), append=len(keys))
    return records.take(
        order[np.repeat(counts > 1, counts) | _is_frequent_key(keys, hot_keys)]
    )


def _is_frequent_key(keys: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` found in the sorted ``hot_keys``. A Bloom filter avoids most binary searches."""

    def hash_to_index(values: np.ndarray) -> np.ndarray:
        return values * 0x1E3779B97F4A7C15 >> 64 - SCREEN_BITS

    bloom_filter = np.zeros(1 << SCREEN_BITS, bool)
    bloom_filter[hash_to_index(hot_keys)] = True
    is_hot = bloom_filter[hash_to_index(keys)]
    candidates = np.flatnonzero(is_hot)
    is_hot[candidates] = lookup_sorted(hot_keys, keys[candidates]) < len(hot_keys)
    return is_hot


def _estimate_key_stats(sample_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the estimated total record count and the sorted hot keys."""
    counts_df = sample_df.rollup("key").count().where(f"count >= {MIN_PROBE_HITS}")
    key_counts = dict(
        counts_df.orderBy(F.desc("count")).limit(MAX_FREQUENT_KEYS + 1).collect()
    )
    return int(key_counts.pop(None, 0) / PROBE_FRACTION), np.sort(
        np.fromiter(key_counts, np.int64)
    )


def _coalesce_batches(batches: Batches, record_dtype: np.dtype) -> Iterator[np.ndarray]:
    """Combine batches into record arrays large enough to avoid tiny per-bucket packs."""
    buffer = []
    for batch in batches:
        buffer.append(
            np.rec.fromarrays(
                [batch[name].to_numpy() for name in record_dtype.names], record_dtype
            )
        )
        if sum(map(len, buffer)) >= BUCKET_RECORDS // 2:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
