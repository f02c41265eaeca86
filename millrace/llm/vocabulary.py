"""Closed vocabulary for a word-level language model, with word-shape classes for out-of-vocabulary (OOV) words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import stored, count_words
from millrace.llm.words import split_words

# Special token ids: the start or end of a text, a word whose shape is absent from the trusted text, and a
# word repeated for the third or later time in a row, which would otherwise give a text very low perplexity.
BOUNDARY, UNSEEN_SHAPE, STUTTER = range(3)
MAX_SHAPES = 254
# Exclude words seen only once so that the shape classes can estimate the OOV rate.
MIN_WORD_COUNT = 2


@dataclass(frozen=True)
class Vocabulary:
    """The ``tokens`` indexed by id, their ``frequencies`` in the trusted text, and their ``spelling_costs``.

    A shape class represents many words, so its spelling cost is the log of the class size.
    Without this penalty, a text of OOV words would have the highest likelihood.
    """

    tokens: pa.Array
    frequencies: np.ndarray
    spelling_costs: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words in ``texts``, and each text's offset into it."""
        words = split_words(texts)
        ids = pc.coalesce(
            pc.index_in(words.distinct, self.tokens),
            pc.index_in(shapes(words.distinct), self.tokens),
        )
        ids = ids.fill_null(UNSEEN_SHAPE).to_numpy()[words.codes]
        codes = words.codes
        repeat_positions = (
            np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])) + 2
        )
        ids[np.setdiff1d(repeat_positions, [words.starts, words.starts + 1])] = STUTTER
        return ids, words.starts


def learn_vocabulary(trusted_df: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary of at most ``size`` tokens from the ``text`` column, preserving case and punctuation."""
    word_counts_df = stored(count_words(trusted_df, F.col("text")))
    shape_count = min(MAX_SHAPES, size // 2)
    frequent_df = word_counts_df.filter(f"count >= {MIN_WORD_COUNT}").orderBy(
        F.desc("count"), "word"
    )
    frequent_df = stored(frequent_df.limit(size - shape_count - 3))
    shape_classes = (
        word_counts_df.join(F.broadcast(frequent_df), "word", "left_anti")
        .groupBy(F.arrow_udf(shapes, "string")("word").alias("shape"))
        .agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .orderBy(F.desc("count"), "shape")
        .limit(shape_count)
        .collect()
    )
    entries = sorted(
        [*((*row, 1) for row in frequent_df.collect()), *shape_classes],
        key=lambda row: (-row[1], row[0]),
    )
    fallback_class_size = len(entries) + sum(row.words for row in shape_classes) + 1
    special_entries = [
        (" boundary", trusted_df.count(), 1),
        (" unseen", 0, fallback_class_size),
        (" stutter", 0, fallback_class_size),
    ]
    tokens, frequencies, class_sizes = zip(*special_entries, *entries)
    return Vocabulary(pa.array(tokens), np.array(frequencies), np.log(class_sizes))


def shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape: its casing, followed by its last character if that is not a letter.

    Shapes start with a space so that they cannot collide with real words.
    """
    words = words.cast(pa.string())
    case_flags = pc.make_struct(
        pc.utf8_is_lower(words), pc.utf8_is_title(words), pc.utf8_is_upper(words)
    )
    last_char = pc.utf8_slice_codeunits(words, -1)
    suffix = pc.if_else(pc.utf8_is_alpha(last_char), "", last_char)
    return pc.binary_join_element_wise(
        pc.case_when(case_flags, " lower", " title", " upper", " other"), suffix, ""
    )
