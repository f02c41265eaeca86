"""The words and shingles of a block of texts as flat arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
# What a row counts for besides its text, so that a block of empty texts is bounded too.
ROW_BYTES = 512
# ASCII punctuation, and the dashes, quotation marks and stops of typeset text.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’‚“”„…、。"

Batches = Iterator[pa.RecordBatch]


class Shingles(NamedTuple):
    """The 64-bit hashes of each text's shingles, in order: text i has ``starts[i]`` to ``starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Each ``distinct`` word once, so that work on a word is done once, and the texts as ``codes`` into them."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def of_text(self, index: int) -> list[str]:
        """The words of one text."""
        return self.distinct.take(
            self.codes[self.starts[index] : self.starts[index + 1]]
        ).to_pylist()

    def respelt(self, distinct: pa.Array) -> "Words":
        """The same texts with another spelling for each distinct word; words spelt as nothing are left out."""
        gone = np.flatnonzero((pc.binary_length(distinct).to_numpy() == 0)[self.codes])
        return Words(
            distinct,
            np.delete(self.codes, gone),
            self.starts - np.searchsorted(gone, self.starts),
        )

    def shingles(self, width: int, whole_if_shorter: bool = False) -> Shingles:
        """Every run of ``width`` words; a text with fewer has none, or all its words as one."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]
        hashes = hash_ngrams(np.pad(words, (0, width)), width)
        lengths = np.diff(self.starts)
        counts = np.maximum(lengths - width + 1, 0)
        if whole_if_shorter:
            for text in np.flatnonzero((lengths > 0) & (counts == 0)):
                start, end = self.starts[text : text + 2]
                hashes[start], counts[text] = (
                    hash_ngrams(words[start:end], end - start)[0],
                    1,
                )
        return Shingles(
            hashes[concat_ranges(self.starts[:-1], counts)], offsets(counts)
        )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Batches:
    """The rows in blocks of about ``size`` bytes of ``column``, which bounds a task's working arrays."""
    for batch in batches:
        filled = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        for start, end in pairwise([*find_run_starts(filled // size), len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """The words between ASCII white space, as they are spelt."""
    words = _dictionary_encode(pc.ascii_split_whitespace(texts))
    return words.respelt(words.distinct)


def split_normalized_words(texts: pa.Array) -> Words:
    """The words between any white space, in lower case and without the punctuation around them."""
    words = _dictionary_encode(pc.utf8_split_whitespace(texts))
    return words.respelt(pc.utf8_trim(pc.utf8_lower(words.distinct), PUNCTUATION))


def shingle_set(words: Sequence, width: int) -> set[tuple]:
    """The distinct runs of ``width`` words themselves, for exact comparisons."""
    return set(zip(*(words[place:] for place in range(width))))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive hashes."""
    runs = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for place in range(length):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[place : place + len(runs)]
    return mix64(runs)


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one, by the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def permute_hashes(hashes: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """``hashes`` under each of ``count`` fixed random orders, as 32-bit ranks."""
    low = hashes.astype(np.uint32)
    for seed in mix64(np.arange(1, count + 1)).tolist():
        yield (low ^ np.uint32(seed >> 32)) * np.uint32(seed & 0xFFFFFFFF | 1)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(starts: np.ndarray) -> np.ndarray:
    """The group of each element, given the groups' ``offsets``."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def concat_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``firsts[i]`` on."""
    return np.arange(counts.sum()) + np.repeat(firsts - offsets(counts)[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def lookup_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each ``wanted`` value among the sorted ``known`` ones, or ``len(known)`` if it has none."""
    places = np.searchsorted(known, wanted)
    return (
        np.where(known.take(places, mode="clip") == wanted, places, len(known))
        if len(known)
        else places
    )


def to_binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each group of ``values``, given the groups' ``offsets``."""
    ends = (starts * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All the bytes of a string or binary column without nulls, and the ``offsets`` of its values."""
    column = column.cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def _dictionary_encode(lists: pa.ListArray) -> Words:
    words = lists.flatten().dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        offsets(lists.value_lengths().to_numpy()),
    )
