import random
from collections import Counter, defaultdict
from math import exp, log

import pyarrow as pa
import pytest

from millrace.llm import jobs, kneser_ney
from millrace.llm.kneser_ney import KneserNeyModel
from millrace.llm.quality import compute_quality_scores, remove_low_quality
from millrace.llm.vocabulary import BOUNDARY
from tests.llm.made_up import random_text
from tests.support import to_multiset, connect_duckdb

DOCUMENT_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def zipf_text(seed, length, words=random_text(0, 600).split()):
    return " ".join(
        random.Random(seed).choices(
            words, [1 / rank for rank in range(1, len(words) + 1)], k=length
        )
    )


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney that follows the equations directly."""

    def __init__(self, texts, order, size):
        self.order, self.size = order, size
        counts_by_order = {
            order: Counter(
                ngram for token_ids in texts for ngram in self.grams(token_ids)
            )
        }
        for n in range(order - 1, 0, -1):
            counts_by_order[n] = Counter(ngram[1:] for ngram in counts_by_order[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts_by_order.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[n] = kneser_ney.FALLBACK_DISCOUNTS
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                if (
                    min(
                        estimated_discounts := [
                            k
                            - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                            for k in (1, 2, 3)
                        ]
                    )
                    > 0
                ):
                    self.discounts[n] = estimated_discounts

    def grams(self, token_ids):
        padded = [BOUNDARY] * (self.order - 1) + token_ids + [BOUNDARY]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(token_ids) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.size
        )
        next_word_counts = self.followers[ngram[:-1]]
        discount_by_word = {
            word: self.discounts[len(ngram)][min(count, 3) - 1]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - discount_by_word.get(
            ngram[-1], 0
        )
        return (
            (discounted_count + sum(discount_by_word.values()) * lower_order_prob)
            / sum(next_word_counts.values())
            if next_word_counts
            else lower_order_prob
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_reference_across_shards_lanes_and_replicas(
    documents, monkeypatch, as_if_large, order
):
    monkeypatch.setattr(kneser_ney, "SHARD_NGRAMS", 200)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(kneser_ney, "PROBE_FRACTION", 1.0)
    training_texts = [zipf_text(seed, seed) for seed in range(130)]
    model = KneserNeyModel.train(
        documents(enumerate(training_texts)), order, vocabulary_size=600
    )
    assert model.sharding.lanes.max() > 1

    def encode(text):
        return model.vocabulary.encode(pa.array([text]))[0].tolist()

    reference_model = ReferenceKneserNeyModel(
        map(encode, training_texts), order, len(model.vocabulary)
    )
    context = reference_model.grams(encode(training_texts[9]))[4][:-1]
    assert sum(
        reference_model.probability((*context, word))
        for word in range(reference_model.size)
    ) == pytest.approx(1)
    texts = [
        *training_texts[1:20],
        *(zipf_text(500 + seed, 40) for seed in range(30)),
        "Unseen WORDS, 42!",
        "same " * 3000,
    ]
    scores = model.perplexities(documents(enumerate(texts))).collect()
    assert len(scores) == len(texts)
    for doc_id, n_words, perplexity in scores:
        token_ids = encode(texts[doc_id])
        ngram_counts = Counter(reference_model.grams(token_ids))
        neg_log_likelihood = sum(model.vocabulary.spelling_costs[token_ids])
        neg_log_likelihood -= sum(
            count * log(reference_model.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        assert (n_words, perplexity) == (
            len(texts[doc_id].split()),
            pytest.approx(exp(neg_log_likelihood / (n_words + 1)), rel=1e-3),
        )


def test_applies_per_language_thresholds_and_handles_edge_case_rows(documents):
    small_vocabulary = random_text(1, 8, ["wo", "xa", "ye"]).split()
    good_docs = [(doc_id, zipf_text(doc_id, 80), "rich") for doc_id in range(150)]
    good_docs += [
        (doc_id, zipf_text(doc_id, 80, small_vocabulary), None)
        for doc_id in range(150, 300)
    ]
    expected_docs = [
        (None, zipf_text(1000, 80), "rich"),
        (301, zipf_text(1001, 200_000), "rare"),
        good_docs[0],
        *good_docs,
    ]
    # Synthetic low-quality documents, plus one that would pass another language's threshold.
    low_quality_docs = [
        (302, None, "rich"),
        (303, " ", None),
        (None, "$$$ ### " * 40, "rich"),
        (304, zipf_text(1002, 80), None),
    ]
    trusted_ids_df = documents(
        [(None,), (0,), *((doc_id,) for doc_id in range(300))], "doc_id long"
    )
    filtered_df = remove_low_quality(
        documents(expected_docs + low_quality_docs, DOCUMENT_WITH_LANG_SCHEMA),
        trusted_ids_df,
    )
    assert to_multiset(filtered_df) == to_multiset(
        documents(expected_docs, DOCUMENT_WITH_LANG_SCHEMA)
    )


@pytest.mark.parametrize("docs", [[], [(1, "some words", "en"), (2, "", "en")]])
def test_keeps_all_non_empty_texts_when_trusted_set_is_empty(documents, docs):
    scores_df = compute_quality_scores(
        documents(docs, DOCUMENT_WITH_LANG_SCHEMA), documents([], "doc_id long")
    )
    assert to_multiset(scores_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, bool(text)) for doc_id, text, _ in docs
    )


def test_keeps_held_out_good_documents_and_drops_most_low_quality_documents(
    spark, data_dir
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores_df = compute_quality_scores(
        docs_df, jobs.read_trusted_ids(spark, data_dir).filter("doc_id % 4 > 0")
    )
    kept_by_doc_id = dict(scores_df.select("doc_id", "kept").collect())
    labels = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, quality FROM labels WHERE quality = 0 OR doc_id % 4 = 0")
        .fetchall()
    )
    good_kept_flags, low_quality_kept_flags = (
        [kept_by_doc_id[doc_id] for doc_id, quality in labels if quality == label]
        for label in (1, 0)
    )
    assert sum(good_kept_flags) >= 0.97 * len(good_kept_flags)
    assert sum(low_quality_kept_flags) <= 0.3 * len(low_quality_kept_flags)
