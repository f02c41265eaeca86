"""Perplexity-based quality filtering with a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import (
    filter_by_keys,
    stored,
    text_hash,
    texts,
    get_texts_by_id,
)
from millrace.llm.kneser_ney import KneserNeyModel
from millrace.operators.skew import salted_lookup_join

# One in this many trusted texts is held out from training to calibrate the perplexity threshold.
HOLDOUT_INTERVAL = 4
# Languages with fewer holdout texts fall back to the global threshold.
MIN_HOLDOUT_DOCS = 20
# Exact quantiles use a histogram of log-perplexities; rounding to this many decimals keeps it small.
LOG_DECIMALS = 3


def compute_quality_scores(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 2.0,
    **model_options,
) -> DataFrame:
    """Compute each document's perplexity and flag whether it passes the quality threshold.

    ``docs`` must also have a ``lang`` column. The output columns are ``doc_id``, ``text_hash``, ``lang``,
    ``n_words``, ``perplexity``, ``max_perplexity`` and ``kept``. A ``KneserNeyModel`` is trained on the
    documents whose ``doc_id`` is in ``trusted_ids``, excluding a holdout set. ``max_perplexity`` is
    ``tolerance`` times the ``quantile`` of the language's holdout perplexities, so the retention rate
    for good text does not depend on how much low-quality text the corpus contains.

    A text without words has no perplexity and is rejected. A null language is treated as a separate
    language. If the holdout set is empty there is no threshold, and every text with words is kept. All
    rows are scored, including those with null or duplicate ids; a row with a null id is never trusted.
    """
    trusted_ids = stored(trusted_ids.select("doc_id").dropna().distinct())
    # Split by text hash rather than id so that duplicates of a holdout text cannot leak into training.
    is_holdout = F.pmod("text_hash", F.lit(HOLDOUT_INTERVAL)) == 0
    trusted_df = get_texts_by_id(docs, trusted_ids).select("text", text_hash())
    model = KneserNeyModel.train(trusted_df.filter(~is_holdout), **model_options)
    texts_df = texts(docs, text_hash(), F.col("lang").cast("string").alias("lang"))
    scores_df = stored(
        model.perplexities(texts_df, keep=("doc_id", "text_hash", "lang"))
    )

    holdout_df = filter_by_keys(
        scores_df.filter(is_holdout & F.col("perplexity").isNotNull()),
        [F.col("doc_id")],
        trusted_ids,
    )
    threshold = (
        tolerance
        * F.exp(F.percentile(F.round(F.log("perplexity"), LOG_DECIMALS), quantile))
    ).alias("limit")
    global_threshold = F.lit(holdout_df.agg(threshold).first().limit).cast("double")
    lang_key = F.struct("lang").alias("language")
    thresholds_df = (
        holdout_df.groupBy(lang_key)
        .agg(threshold, F.count("*").alias("texts"))
        .filter(f"texts >= {MIN_HOLDOUT_DOCS}")
    )
    return (
        salted_lookup_join(scores_df.select("*", lang_key), thresholds_df, ["language"])
        .select(
            *scores_df.columns,
            F.coalesce("limit", global_threshold).alias("max_perplexity"),
        )
        .withColumn(
            "kept",
            F.expr("coalesce(perplexity <= max_perplexity, perplexity IS NOT NULL)"),
        )
    )


def remove_low_quality(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """Return the documents that ``compute_quality_scores`` flags as ``kept``."""
    scores_df = compute_quality_scores(docs, trusted_ids, **options)
    rejected_df = stored(
        scores_df.filter("NOT kept").select(
            "doc_id", F.xxhash64("text_hash", "lang").alias("content")
        )
    )
    content_hash = F.xxhash64(text_hash(), F.col("lang").cast("string"))
    return filter_by_keys(
        docs, [F.col("doc_id"), content_hash], rejected_df, "left_anti"
    )
