"""Byte-level BPE encoding and decoding of whole texts, without a shuffle."""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from millrace.llm.corpus import texts
from millrace.llm.transducers import MergeTransducer, Utf8StreamDecoder
from millrace.llm.words import Batches, iter_blocks, flatten_bytes, find_run_starts

# GPT-2 style pre-tokenisation pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points that became letters or numbers after Unicode 16, so tiktoken treats them as neither.
POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
MAX_CACHED_WORDS = 200_000
MAX_CACHED_WORD_LENGTH = 32
DECODE_CHUNK_TOKENS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a local ``.tiktoken`` file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode each document's text, returning ``doc_id`` and token ``ids`` without special tokens.

    Each match of ``SPLIT_PATTERN`` is encoded independently. Null or empty text yields no tokens; null and
    duplicate document ids are passed through unchanged.
    """
    # Each Python worker deserialises a broadcast once, so an encoder cached in it is reused across tasks.
    worker_cache = docs_df.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode_blocks(batches: Batches) -> Batches:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _Encoder(worker_cache.value["ranks"])
        for block in iter_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": worker_cache.value["encoder"].encode(block["text"]),
                }
            )

    return texts(docs_df).mapInArrow(encode_blocks, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the decoded ``text``.

    A null ``ids`` array decodes to an empty string. Null or out-of-vocabulary ids and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    token_bytes = pa.array(
        [tokens_by_rank.get(rank, "�".encode()) for rank in range(unknown_id + 1)],
        pa.large_binary(),
    )
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(token_bytes)

    def decode_ids(ids: pa.ListArray) -> Iterator[str]:
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = flatten_bytes(
            vocab_broadcast.value.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        )
        for row_start, row_end in pairwise(
            (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        ):
            decoder, chunk_offsets = (
                Utf8StreamDecoder(),
                byte_offsets[
                    [*range(row_start, row_end, DECODE_CHUNK_TOKENS), row_end]
                ],
            )
            yield "".join(
                decoder.feed(data[start:end].tobytes())
                for start, end in pairwise(chunk_offsets)
            ) + decoder.finish()

    def decode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(
                [
                    *find_run_starts(batch["ids"].offsets.to_numpy()[1:] >> 20),
                    len(batch),
                ]
            ):
                block = batch.slice(start, end - start)
                yield block.append_column(
                    "text", pa.array(decode_ids(block["ids"]), pa.string())
                )

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(cast(ids AS array<int>), array()) AS ids"
    )
    return input_df.mapInArrow(
        decode_blocks, "doc_id long, ids array<int>, text string"
    )


class _Encoder:
    """BPE encoder that encodes each distinct word in a block once and caches the results for short words."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._transducer = MergeTransducer(ranks)
        self._pieces = _build_pretokenizer()
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, block: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_before_spaces(block)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [
                self._recent.get(word) or self._packed_ids(word)
                for word in distinct_words
            ],
            pa.large_binary(),
        )
        ids, byte_offsets = flatten_bytes(packed.take(words.indices))
        return pa.ListArray.from_arrays(
            (byte_offsets[word_offsets] // 4).astype(np.int32), ids.view(np.int32)
        )

    def _packed_ids(self, word: str) -> bytes:
        packed = self._older.get(word)
        if packed is None:
            ids = array("i")
            for piece in self._pieces(word):
                ids.extend(self._transducer.encode(piece.encode()))
            packed = ids.tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self._recent) >= MAX_CACHED_WORDS:
                self._older, self._recent = self._recent, {}
            self._recent[word] = packed
        return packed


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a ``SPLIT_PATTERN`` matcher pinned to Unicode 16, although ``regex`` supports later versions."""
    excluded_ranges = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_RANGES
    )
    unicode16_pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{excluded_ranges}]]",
        SPLIT_PATTERN,
    )
    fast_regex = regex.compile(SPLIT_PATTERN)
    unicode16_regex = regex.compile(unicode16_pattern, regex.V1)
    return lambda word: (
        fast_regex
        if word.isascii() or max(word) < excluded_ranges[0]
        else unicode16_regex
    ).findall(word)


def _split_before_spaces(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words at pre-token boundaries, returning the words and each text's word offsets.

    A space that is not followed by whitespace always starts a pre-token. In UTF-8, a whitespace character
    can only begin with a byte up to 0x20, or with C2, E1, E2 or E3.
    """
    data, text_offsets = flatten_bytes(block)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_positions + 1]
    is_boundary[
        space_positions[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, [0xC2, 0xE1, 0xE2, 0xE3])
        ]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
