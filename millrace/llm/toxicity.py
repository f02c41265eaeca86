"""Toxicity scoring of deobfuscated text.

The classifier is a noisy-OR model: each feature (a word or word prefix) independently makes a text
toxic with its own probability. An insult therefore counts as much in a long text as in a short one,
and words that merely co-occur with insults are explained away during training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import stored, texts
from millrace.llm.deobfuscation import Deobfuscator, train_character_model
from millrace.llm.words import (
    Batches,
    Words,
    iter_blocks,
    offsets_to_group_ids,
    split_normalized_words,
    find_run_starts,
)
from millrace.tables.literal import literal_rows

# Features are prefixes of these lengths, taken from each word with a trailing space appended.
FEATURE_LENGTHS = (4, 5, 6, 7, 32)
MAX_FEATURES = 20_000
# Minimum count and fraction of a candidate feature's occurrences that must be in toxic examples.
MIN_TOXIC_COUNT = 2
MIN_TOXIC_FRACTION = 0.3
# Smoothing prior: each feature is counted in this many additional non-toxic examples.
NON_TOXIC_PSEUDOCOUNT = 1.0
EM_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``characters`` is the character model for deobfuscation, ``chances`` maps features to their
    probabilities, and ``background`` is the probability that a text with no features is toxic.
    """

    characters: dict[str, int]
    chances: dict[str, float]
    background: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Train the character model on all ``docs`` and the classifier on those with ``labels``.

        ``labels`` has columns ``(doc_id, toxic)``, where ``toxic`` is 0 or 1. At most ``max_examples``
        labeled documents are used, sampled by id hash. Label rows containing a null are ignored, and a
        document with conflicting labels is treated as toxic. Without toxic examples, every text scores 0.
        """
        char_model = train_character_model(docs)
        labels_df = labels.select(
            "doc_id", F.col("toxic").cast("int").alias("toxic")
        ).dropna()
        labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sample_df = stored(labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples))
        examples_df = stored(
            _with_features(
                texts(docs).join(F.broadcast(sample_df), "doc_id"), char_model
            )
        )
        return cls(char_model, *_fit(examples_df))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its deobfuscated text is toxic.

        The score depends only on the text. Texts that are null, empty or have no known features get the
        background probability.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.characters, self.chances)
        )
        background = self.background

        def score_batches(batches: Batches) -> Batches:
            char_model, feature_probs = broadcast_model.value
            deobfuscator = Deobfuscator(char_model)
            features = pa.array(list(feature_probs), pa.string())
            log_non_toxic = np.log1p(-np.fromiter(feature_probs.values(), float))
            for block in iter_blocks(batches):
                doc_idx, feature_idx = _find_feature_occurrences(
                    split_normalized_words(deobfuscator.restore_all(block["text"])),
                    features,
                )
                scores = 1 - (1 - background) * np.exp(
                    np.bincount(doc_idx, log_non_toxic[feature_idx], len(block))
                )
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _beginnings(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the word prefixes for each feature length, with null where a prefix would duplicate a shorter one."""
    padded_words = pc.binary_join_element_wise(words, " ", "")
    word_lengths = pc.utf8_length(words)
    for prev_length, length in pairwise((0, *FEATURE_LENGTHS)):
        yield pc.if_else(
            pc.greater_equal(word_lengths, prev_length),
            pc.utf8_slice_codeunits(padded_words, 0, length),
            None,
        )


def _find_feature_occurrences(
    words: Words, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of sorted document indices and ``features`` indices for each document's distinct words."""
    encoded_words = words.distinct.dictionary_encode()
    doc_word_pairs = np.sort(
        offsets_to_group_ids(words.starts) << 32
        | encoded_words.indices.to_numpy()[words.codes]
    )
    doc_idx, word_idx = np.divmod(
        doc_word_pairs[find_run_starts(doc_word_pairs)], 1 << 32
    )
    indices_by_length = [
        pc.index_in(prefixes, features).fill_null(-1)
        for prefixes in _beginnings(encoded_words.dictionary)
    ]
    feature_idx = np.column_stack(indices_by_length)[word_idx].ravel()
    return (
        np.repeat(doc_idx, len(FEATURE_LENGTHS))[feature_idx >= 0],
        feature_idx[feature_idx >= 0],
    )


def _with_features(examples_df: DataFrame, char_model: dict[str, int]) -> DataFrame:
    """Replace each example's text with a ``cues`` array of the features extracted after deobfuscation."""
    broadcast_char_model = examples_df.sparkSession.sparkContext.broadcast(char_model)

    def extract_features(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(broadcast_char_model.value)
        for block in iter_blocks(batches):
            words = split_normalized_words(deobfuscator.restore_all(block["text"]))
            features = (
                pa.concat_arrays(_beginnings(words.distinct)).unique().drop_null()
            )
            doc_idx, feature_idx = _find_feature_occurrences(words, features)
            offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1)).astype(
                np.int32
            )
            yield block.drop_columns("text").append_column(
                "cues", pa.ListArray.from_arrays(offsets, features.take(feature_idx))
            )

    return examples_df.mapInArrow(
        extract_features, "doc_id long, toxic int, cues array<string>"
    )


def _fit(examples_df: DataFrame) -> tuple[dict[str, float], float]:
    """Estimate the feature and background probabilities by expectation-maximization.

    Non-toxic examples contribute only feature counts, so only toxic examples are collected to the driver.
    """
    occurrences_df = examples_df.select(
        "toxic", F.monotonically_increasing_id().alias("example"), "cues"
    )
    occurrences_df = occurrences_df.select(
        "toxic", "example", F.explode("cues").alias("cue")
    )
    candidates = (
        occurrences_df.groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("seen"))
        .filter(f"toxic >= {MIN_TOXIC_COUNT} AND toxic >= {MIN_TOXIC_FRACTION} * seen")
        .orderBy(F.expr("toxic * toxic / seen").desc(), "cue")
        .limit(MAX_FEATURES)
        .collect()
    )
    index_rows = [(row.cue, i) for i, row in enumerate(candidates)]
    index_df = literal_rows(
        examples_df.sparkSession, index_rows, "cue string, number int"
    )
    toxic_features_df = (
        occurrences_df.filter("toxic = 1")
        .join(F.broadcast(index_df), "cue")
        .groupBy("example")
        .agg(F.collect_list("number"))
    )
    feature_lists = sorted(
        sorted(indices) for _, indices in toxic_features_df.collect()
    )
    n_examples, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()

    # Model the background (leak) probability as a final feature present in every example.
    feature_lists = [
        [*indices, len(candidates)]
        for indices in feature_lists + [[]] * (n_toxic - len(feature_lists))
    ]
    example_idx = np.repeat(
        np.arange(n_toxic), [len(indices) for indices in feature_lists]
    )
    feature_idx = np.array([i for indices in feature_lists for i in indices], np.int64)
    smoothed_counts = (
        np.array([*(row.seen for row in candidates), n_examples])
        + NON_TOXIC_PSEUDOCOUNT
    )
    feature_probs = np.full(len(smoothed_counts), 0.1)
    for _ in range(EM_ITERATIONS):
        toxic_probs = -np.expm1(
            np.bincount(example_idx, np.log1p(-feature_probs)[feature_idx], n_toxic)
        )
        feature_probs = (
            np.bincount(
                feature_idx,
                feature_probs[feature_idx] / toxic_probs[example_idx],
                len(smoothed_counts),
            )
            / smoothed_counts
        )
    return {
        row.cue: prob
        for row, prob in zip(candidates, feature_probs.tolist())
        if prob > 1e-4
    }, float(feature_probs[-1])
