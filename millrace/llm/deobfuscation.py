"""Normalize leetspeak, spaced-out letters and repeated letters using noisy-channel decoding.

Each ambiguous character has several candidate decodings: itself, a letter it resembles, or the empty
string. The candidates form a lattice, and the Viterbi algorithm finds the most likely path: the one that
minimizes the character language model cost plus the channel cost of the obfuscations it assumes.
"""

from collections import Counter
from collections.abc import Mapping
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import count_char_ngrams, readable, texts, count_words
from millrace.llm.words import Batches, iter_blocks

NGRAM_ORDER = 4
# Maximum number of n-grams kept in the language model. Their counts are still computed over all documents.
MAX_NGRAMS = 300_000
# Maps each symbol to the letters it can substitute for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " .-_*/"
# Channel costs, in nats, of substituting a symbol for a letter and of inserting a character.
LOOKALIKE_COST = 2.5
INSERTION_COST = 1.0
MAX_CACHE_SIZE = 100_000

_WORD_START = " " * (NGRAM_ORDER - 1)
_LETTER, _LOOKALIKE, _SEPARATOR = 1, 2, 3


def train_character_model(docs: DataFrame) -> dict[str, int]:
    """Return counts of the ``MAX_NGRAMS`` most frequent within-word character n-grams across all documents."""
    word_counts = count_words(docs, readable("text")).withColumn(
        "word", F.lower("word")
    )
    ngram_counts = count_char_ngrams(word_counts, NGRAM_ORDER, NGRAM_ORDER - 1)
    return dict(
        ngram_counts.orderBy(F.desc("count"), "gram").limit(MAX_NGRAMS).collect()
    )


def restore(docs: DataFrame, model: Mapping[str, int]) -> DataFrame:
    """Return each row's ``doc_id`` and deobfuscated, lowercased ``text``, given a ``train_character_model`` result."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(dict(model))

    def restore_batches(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(broadcast_model.value)
        for block in iter_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text": deobfuscator.restore_all(block["text"]),
                }
            )

    return texts(docs).mapInArrow(restore_batches, "doc_id long, text string")


class Deobfuscator:
    """Noisy-channel decoder backed by a character n-gram language model with Witten-Bell interpolation."""

    def __init__(self, model: Mapping[str, int]):
        self._counts = Counter()
        self._totals = Counter()
        self._followers = Counter()
        for ngram, count in model.items():
            for start in range(NGRAM_ORDER):
                self._counts[ngram[start:]] += count
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._followers[ngram[:-1]] += 1
        self._kinds = np.array(
            [chr(codepoint).isalpha() * _LETTER for codepoint in range(0x10000)],
            np.uint8,
        )
        self._kinds[[ord(symbol) for symbol in LOOKALIKES]] = _LOOKALIKE
        self._kinds[[ord(symbol) for symbol in SEPARATORS]] = _SEPARATOR
        self._cost = lru_cache(MAX_CACHE_SIZE)(self._cost)
        self.best_reading = lru_cache(MAX_CACHE_SIZE)(self.best_reading)

    def restore_all(self, block: pa.Array) -> pa.Array:
        """Deobfuscate every text in an Arrow array."""
        return pa.array(map(self.restore, block.to_pylist()), pa.string())

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated form of ``text``, lowercased.

        All lattice paths converge after ``NGRAM_ORDER - 1`` unambiguous characters, so the spans between
        such runs are decoded independently and the rest of the text is copied through.
        """
        text = f"\n\n{_WORD_START}{text.lower()}{_WORD_START}\n\n"
        is_ambiguous, is_deletable = self._doubts(text)
        positions = np.flatnonzero(is_ambiguous)
        starts = positions[np.diff(positions, prepend=-NGRAM_ORDER) >= NGRAM_ORDER]
        ends = (
            positions[np.diff(positions, append=len(text) + NGRAM_ORDER) >= NGRAM_ORDER]
            + NGRAM_ORDER
        )
        ambiguity_levels = (is_ambiguous.view(np.uint8) + is_deletable).tobytes()
        parts = []
        prev_end = 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            context = text[start - NGRAM_ORDER + 1 : start]
            parts += [
                text[prev_end:start],
                self.best_reading(
                    context, text[start:end], ambiguity_levels[start:end]
                ),
            ]
            prev_end = end
        return ("".join(parts) + text[prev_end:])[NGRAM_ORDER + 1 : -NGRAM_ORDER - 1]

    def best_reading(self, context: str, span: str, ambiguity_levels: bytes) -> str:
        """Return the lowest-cost Viterbi decoding of ``span``, given the preceding ``context``.

        ``ambiguity_levels`` has one entry per character: 0 if unambiguous, 1 if it may be a lookalike, and 2
        if it may also be an insertion. A state is the last ``NGRAM_ORDER - 1`` characters of the current word.
        """
        state = _WORD_START
        for character in context:
            state = self._read(state, character)[0]
        paths = {state: (0.0, None)}
        for character, ambiguity_level in zip(span, ambiguity_levels):
            next_paths = {}
            for output, channel_cost in get_lattice_arcs(character, ambiguity_level):
                for state, (cost, backpointer) in paths.items():
                    next_state, model_cost = self._read(state, output)
                    if (
                        cost + channel_cost + model_cost
                        < next_paths.get(next_state, (inf,))[0]
                    ):
                        next_paths[next_state] = cost + channel_cost + model_cost, (
                            output,
                            backpointer,
                        )
            paths = next_paths
        reversed_outputs = []
        backpointer = min(paths.values(), key=lambda path: path[0])[1]
        while backpointer:
            output, backpointer = backpointer
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))

    def text_cost(self, text: str) -> float:
        """Return the negative log-likelihood of ``text`` under the language model, in nats."""
        state, total = _WORD_START, 0.0
        for character in text:
            state, cost = self._read(state, character)
            total += cost
        return total

    def _read(self, state: str, character: str) -> tuple[str, float]:
        if character.isspace():
            return _WORD_START, 0.0 if state == _WORD_START else self._cost(state + " ")
        return (
            (state[1:] + character, self._cost(state + character))
            if character
            else (state, 0.0)
        )

    def _cost(self, ngram: str) -> float:
        probability = 1 / (self._followers[""] + 1)
        for start in reversed(range(NGRAM_ORDER)):
            if num_successors := self._followers[ngram[start:-1]]:
                count = self._counts[ngram[start:]]
                probability = (count + num_successors * probability) / (
                    self._totals[ngram[start:-1]] + num_successors
                )
        return -log(probability)

    def _doubts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ambiguous and the deletable characters in a whitespace-padded text.

        A character is deletable if it is a separator in a run of three or more isolated letters, or a repeat
        in a run of three or more identical letters. Tokens with no letters, such as numbers, are left unchanged.
        """
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(codepoints, mode="clip")
        is_letter = char_classes == _LETTER
        is_lookalike = (char_classes == _LOOKALIKE) & (
            (codepoints != ord("!")) | _shift(is_letter, 1)
        )
        is_word_char = is_letter | is_lookalike
        is_isolated = (
            is_word_char & ~_shift(is_word_char, -1) & ~_shift(is_word_char, 1)
        )
        is_gap = (
            (char_classes == _SEPARATOR)
            & _shift(is_isolated, -1)
            & _shift(is_isolated, 1)
        )
        is_gap &= _shift(is_gap, -2) | _shift(is_gap, 2)
        is_repeat = is_word_char & (codepoints == _shift(codepoints, -1))
        is_repeat &= _shift(is_repeat, -1) | _shift(is_repeat, 1)
        is_ambiguous = is_lookalike | is_gap | is_repeat
        if is_ambiguous.any():
            word_ids = np.cumsum(~(is_word_char | is_gap))
            is_ambiguous &= np.bincount(word_ids, is_letter).astype(bool)[word_ids]
        return is_ambiguous, is_ambiguous & (is_gap | is_repeat)


def get_lattice_arcs(character: str, ambiguity_level: int) -> list[tuple[str, float]]:
    """Return the lattice arcs for one character as ``(output, channel_cost)`` pairs."""
    letters = LOOKALIKES.get(character, "") if ambiguity_level else ""
    epsilon_arcs = [("", INSERTION_COST)] if ambiguity_level == 2 else []
    return [
        (character, 0.0),
        *((letter, LOOKALIKE_COST) for letter in letters),
        *epsilon_arcs,
    ]


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift ``values`` left by ``offset`` positions, wrapping around at the ends."""
    return np.concatenate([values[offset:], values[:offset]])
