"""Streaming state machines for byte-level BPE: encoding bytes to tokens and decoding bytes to text."""

from collections.abc import Mapping
from os.path import commonprefix

Tokens = tuple[int, ...]

MAX_TRANSITIONS = 250_000
_SINGLE_BYTES = [bytes([value]) for value in range(256)]
_REPLACEMENT_CHAR = "�"
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Lead bytes with a restricted second-byte range, to reject overlong encodings, surrogates and values above U+10FFFF.
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


class MergeTransducer:
    """Byte-pair encoding as a deterministic transducer that reads each byte once.

    A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to itself
    (Berglund and van der Merwe, 2023). A nondeterministic transducer could therefore guess token boundaries
    and validate each pair. This one tracks all candidate tokenizations and emits their common prefix.

    A state holds the bytes that have been read but not emitted. A merge can only invalidate a boundary to
    its left through merges of decreasing rank, so the vocabulary bounds the lookahead. States and
    transitions are computed lazily and cached; the caches are cleared on reaching ``max_transitions``.
    """

    START = b""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spellings = {rank: token for token, rank in ranks.items()}
        splits = [
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(len(token))
        ]
        self._beginnings = {prefix for prefix, _, _ in splits}
        self._merges = {
            (ranks[a], ranks[b]): rank
            for a, b, rank in splits
            if a in ranks and b in ranks
        }
        self._transitions: dict[bytes, tuple[Tokens, bytes]] = {}
        self._encodings: dict[bytes, Tokens] = {}
        self._neighbours: dict[Tokens, bool] = {}

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` starting from ``state`` and return the finalized tokens and the new state."""
        emitted, transitions = [], self._transitions
        for byte in data:
            buffer = state + _SINGLE_BYTES[byte]
            tokens, state = transitions.get(buffer) or self._determinise(buffer)
            emitted += tokens
        return emitted, state

    def finish(self, state: bytes) -> Tokens:
        """Return the tokens for the bytes still buffered in ``state`` at the end of the input."""
        if not state or state in self._encodings:
            return self._encodings.get(state, ())
        for i in range(len(state)):
            if (last_token := self._ranks.get(state[i:])) is not None:
                tokens = (*self.finish(state[:i]), last_token)
                if self._stay_apart(tokens[-2:]):
                    self._encodings[state] = tokens
                    return tokens
        raise ValueError(f"the vocabulary cannot spell {state!r}")

    def encode(self, piece: bytes) -> list[int]:
        """Encode a complete piece of text. A piece that is in the vocabulary becomes a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        emitted, state = self.feed(self.START, piece)
        return [*emitted, *self.finish(state)]

    def _determinise(self, buffer: bytes) -> tuple[Tokens, bytes]:
        """Compute and cache a transition by subset construction, with one candidate per possible partial token."""
        if len(self._transitions) >= self._max_transitions:
            for cache in (self._transitions, self._encodings, self._neighbours):
                cache.clear()
        candidates = [
            self.finish(buffer[:i])
            for i in range(len(buffer) + 1)
            if buffer[i:] in self._beginnings
        ]
        common_tokens = commonprefix(candidates)
        self._transitions[buffer] = (
            common_tokens,
            buffer[sum(len(self._spellings[token]) for token in common_tokens) :],
        )
        return self._transitions[buffer]

    def _stay_apart(self, tokens: Tokens) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        if tokens not in self._neighbours:
            parts = [
                self._ranks[_SINGLE_BYTES[byte]]
                for token in tokens
                for byte in self._spellings[token]
            ]
            while candidate_merges := [
                (self._merges[pair], i)
                for i, pair in enumerate(zip(parts, parts[1:]))
                if pair in self._merges
            ]:
                rank, i = min(candidate_merges)
                parts[i : i + 2] = [rank]
            self._neighbours[tokens] = tuple(parts) == tokens
        return self._neighbours[tokens]


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles characters split across token boundaries.

    The state is the buffered incomplete character. Invalid bytes become U+FFFD, as with
    ``bytes.decode(errors="replace")``.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        # A non-continuation byte resets the state, so everything between the first and last one is decoded in bulk.
        reset_offsets = (
            i for i in range(len(data)) if data[i] not in _CONTINUATION_BYTES
        )
        first = next(reset_offsets, len(data))
        last = next(
            (
                i
                for i in range(len(data) - 1, first, -1)
                if data[i] not in _CONTINUATION_BYTES
            ),
            first,
        )
        text = "".join(map(self._step, data[:first]))
        if last > first:
            text += self.finish() + data[first:last].decode(errors="replace")
        return text + "".join(map(self._step, data[last:]))

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the input ended mid-character."""
        pending, self._unfinished = self._unfinished, b""
        return _REPLACEMENT_CHAR if pending else ""

    def _step(self, byte: int) -> str:
        if not self._unfinished:
            if 0xC2 <= byte <= 0xF4:
                self._unfinished = _SINGLE_BYTES[byte]
                return ""
            return chr(byte) if byte < 0x80 else _REPLACEMENT_CHAR
        lead_byte = self._unfinished[0]
        valid_range = (
            _SECOND_BYTE_RANGES.get(lead_byte, _CONTINUATION_BYTES)
            if len(self._unfinished) == 1
            else _CONTINUATION_BYTES
        )
        if byte not in valid_range:
            return self.finish() + self._step(byte)
        self._unfinished += _SINGLE_BYTES[byte]
        if len(self._unfinished) < 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0):
            return ""
        character, self._unfinished = self._unfinished.decode(), b""
        return character
