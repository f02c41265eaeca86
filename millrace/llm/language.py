"""Bayesian language identification for web pages, combining three signals.

- *Text*: a naive Bayes likelihood over character trigrams.
- *Declared language* in the markup: how often pages in each language declare it, estimated from the input.
- *URL*: a prior from the other pages on the same host, smoothed hierarchically towards the domain, then
  the TLD (``suffix``), then the global distribution and the language of the TLD's country.

For long texts the text likelihood dominates. The other signals matter for pages with little or no text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import count_char_ngrams, readable, stored, count_words
from millrace.llm.words import (
    Batches,
    iter_blocks,
    lookup_sorted,
    offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_words,
)
from millrace.operators.skew import salted_lookup_join

MAX_LANGUAGES = 256
MAX_NGRAMS_PER_LANGUAGE = 5_000
# Probability assigned to a trigram that was never observed in a language.
UNSEEN_NGRAM_PROB = 1e-7
# Prior weights of a declared language and a country-code TLD, before any pages are counted.
DECLARED_LANG_WEIGHT = 0.9
COUNTRY_PRIOR_WEIGHT = 0.7
# Country-code TLDs, grouped by the majority language of their pages.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
# Matches the last two labels of a host, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted trigrams per language, with each one's log-likelihood ratio against an unseen trigram, in nats."""

    languages: list[str]
    grams: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def train(cls, examples: DataFrame) -> "LanguageProfiles":
        """Build trigram profiles from ``examples`` ``(lang, text)``, ignoring rows with a null language."""
        labelled_df = examples.select(F.lower("lang").alias("lang"), "text").filter(
            "lang IS NOT NULL"
        )
        words_df = count_words(labelled_df, readable("text"), "lang").withColumn(
            "word", F.lower("word")
        )
        counts_df = stored(
            count_char_ngrams(words_df, 3, 1, "lang").filter(
                F.col("gram").rlike(r"^[\p{L}\p{M} ]+\z")
            )
        )
        totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        totals_df = totals_df.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES)
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        )
        profiles = (
            counts_df.withColumn("rank", rank)
            .filter(f"rank <= {MAX_NGRAMS_PER_LANGUAGE}")
            .join(F.broadcast(totals_df), "lang")
            .groupBy("lang")
            .agg(
                F.expr(
                    "array_sort(collect_list(struct(gram, count / total AS share))) AS profile"
                )
            )
            .selectExpr(
                "lang",
                "array_join(profile.gram, '') AS grams",
                "profile.share AS shares",
            )
            .collect()
        )
        profiles.sort()
        return cls(
            [row.lang for row in profiles],
            [_encode_trigrams(row.grams)[::3].copy() for row in profiles],
            [np.log1p(np.array(row.shares) / UNSEEN_NGRAM_PROB) for row in profiles],
        )


def detect_page_languages(
    pages: DataFrame, profiles: LanguageProfiles, smoothing: float = 10.0
) -> DataFrame:
    """Return the most likely ``lang``, its ``confidence`` and the signals for each page ``(page_id, url, html)``.

    The signals are ``host``, ``declared_lang`` and ``text_lang`` (the prediction from the text alone).
    A missing signal is null and does not affect the result. At each level of the URL hierarchy, the
    parent level is weighted as ``smoothing`` pages, and a page is always excluded from its own prior.

    Ties are broken by language name, and the language is null if there are no profiles. Every row is
    treated as a separate page, even if its id is null or duplicated. Other columns are ignored.
    """
    languages = profiles.languages or [None]
    features_df = stored(_extract_features(pages, profiles))
    vote_sums = F.array(*(F.sum(F.col("votes")[i]) for i in range(len(languages))))
    group_cols = ["suffix", "domain", "host", "declared"]
    sites_df = stored(features_df.groupBy(*group_cols).agg(vote_sums.alias("votes")))
    site_totals_df = sites_df.select(*group_cols)
    for col_name in group_cols:
        site_totals_df = salted_lookup_join(
            site_totals_df,
            sites_df.groupBy(col_name).agg(vote_sums.alias(f"{col_name}_votes")),
            [col_name],
            probe=sites_df,
        )
    votes_by_is_declared = dict(
        sites_df.groupBy(F.expr("declared != ''")).agg(vote_sums).collect()
    )
    declared_totals, undeclared_totals = (
        np.array(votes_by_is_declared.get(is_declared, [0.0] * len(languages)))
        for is_declared in (True, False)
    )
    global_prior = (declared_totals + undeclared_totals + 1) / (
        declared_totals + undeclared_totals + 1
    ).sum()

    df = salted_lookup_join(features_df, site_totals_df, group_cols).withColumn(
        "prior", _country_prior(languages, global_prior)
    )
    for col_name in group_cols[:-1]:
        leave_one_out_votes = F.zip_with(
            f"{col_name}_votes",
            "votes",
            lambda total, own: F.greatest(total - own, F.lit(0.0)),
        )
        page_counts = F.when(F.col(col_name) != "", leave_one_out_votes).otherwise(
            F.array_repeat(F.lit(0.0), len(languages))
        )
        df = _with_normalized_weights(
            df,
            "prior",
            F.zip_with(
                page_counts,
                "prior",
                lambda n, parent_prior: n + smoothing * parent_prior,
            ),
        )
    declared_likelihoods = F.when(
        F.col("declared") != "",
        _declaration_likelihoods(languages, declared_totals, smoothing),
    )
    declared_likelihoods = declared_likelihoods.otherwise(
        F.array_repeat(F.lit(1.0), len(languages))
    )
    joint = _elementwise_product(
        _elementwise_product("prior", "likelihoods"), declared_likelihoods
    )

    def argmax_language(scores_col: str) -> Column:
        position = F.expr(f"int(array_position({scores_col}, array_max({scores_col})))")
        return F.element_at(F.lit(languages).cast("array<string>"), position)

    return _with_normalized_weights(df, "posterior", joint).select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        F.when(
            F.lit(bool(profiles.languages)), F.round(F.array_max("posterior"), 6)
        ).alias("confidence"),
        F.when(F.array_max("votes") > 0, argmax_language("votes")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def _encode_trigrams(text: str) -> np.ndarray:
    """Encode each character trigram as one integer, preserving sort order."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]


def _extract_features(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract each page's URL components, ``declared`` language, text ``likelihoods`` and ``votes``.

    Votes are soft counts: each language's probability given the text alone, or all zeros if no trigram is known.
    """
    broadcast_profiles = pages.sparkSession.sparkContext.broadcast(
        (profiles.grams, profiles.weights)
    )

    def score_texts(batches: Batches) -> Batches:
        profile_trigrams, weights = broadcast_profiles.value
        for block in iter_blocks(batches):
            words = split_words(pc.utf8_lower(block["text"]))
            lengths = pc.utf8_length(words.distinct).to_numpy()
            trigrams = _encode_trigrams(
                f" {' '.join(words.distinct.to_numpy(zero_copy_only=False))} "
            )
            trigrams = pa.array(
                trigrams[concat_ranges(offsets(lengths + 1)[:-1], lengths)]
            ).dictionary_encode()
            word_indices = offsets_to_group_ids(offsets(lengths))
            page_indices = offsets_to_group_ids(words.starts)
            scores = np.zeros((len(block), max(len(profile_trigrams), 1)))
            for lang_index, known_trigrams in enumerate(profile_trigrams):
                trigram_scores = np.append(weights[lang_index], 0.0)[
                    lookup_sorted(known_trigrams, trigrams.dictionary.to_numpy())
                ]
                word_scores = np.bincount(
                    word_indices,
                    trigram_scores[trigrams.indices.to_numpy()],
                    len(lengths),
                )
                # Each character appears in three trigrams, so divide by 3 to count it only once.
                scores[:, lang_index] = (
                    np.bincount(page_indices, word_scores[words.codes], len(block)) / 3
                )
            likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
            votes = (
                likelihoods
                / likelihoods.sum(axis=1, keepdims=True)
                * scores.any(axis=1, keepdims=True)
            )
            features = block.drop_columns("text").append_column(
                "likelihoods", pa.array(list(likelihoods))
            )
            yield features.append_column("votes", pa.array(list(votes)))

    declared_langs = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    host = F.regexp_extract(F.lower(readable("url")), _HOST_PATTERN, 1).alias("host")
    parsed_df = pages.select("page_id", host, readable("html").alias("html")).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_extract("host", r"\.([^.\d][^.]*)$", 1).alias("suffix"),
        F.regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        "host",
        F.lower(F.coalesce(*declared_langs, F.lit(""))).alias("declared"),
        F.regexp_replace("html", _NON_CONTENT_PATTERN, " ").alias("text"),
    )
    site_schema = "suffix string, domain string, host string, declared string"
    return parsed_df.mapInArrow(
        score_texts,
        f"page_id long, {site_schema}, likelihoods array<double>, votes array<double>",
    )


def _country_prior(languages: list[str], global_prior: np.ndarray) -> Column:
    """Return the global prior, blended towards the country's language for pages with a known country-code TLD."""
    prior = F.lit(global_prior.tolist())
    for i, language in enumerate(languages):
        if language in COUNTRY_TLDS_BY_LANGUAGE:
            blended_prior = (
                1 - COUNTRY_PRIOR_WEIGHT
            ) * global_prior + COUNTRY_PRIOR_WEIGHT * (np.arange(len(languages)) == i)
            is_country_tld = F.col("suffix").isin(
                COUNTRY_TLDS_BY_LANGUAGE[language].split()
            )
            prior = F.when(is_country_tld, F.lit(blended_prior.tolist())).otherwise(
                prior
            )
    return prior


def _declaration_likelihoods(
    languages: list[str], declared_totals: np.ndarray, smoothing: float
) -> Column:
    """Estimate P(this page's declaration | language) for each language from the other pages with a declaration."""
    likelihoods = []
    for i, language in enumerate(languages):
        own_votes = F.col("votes")[i]
        matching_votes = F.col("declared_votes")[i]
        match_prior = F.when(F.col("declared") == language, DECLARED_LANG_WEIGHT)
        pseudocount = smoothing * match_prior.otherwise(
            (1 - DECLARED_LANG_WEIGHT) / len(languages)
        )
        likelihoods.append(
            (matching_votes - own_votes + pseudocount)
            / (float(declared_totals[i]) - own_votes + smoothing)
        )
    return F.array(*likelihoods)


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _with_normalized_weights(
    df: DataFrame, col_name: str, weights: Column
) -> DataFrame:
    """Set the column ``col_name`` to ``weights``, normalized to sum to 1."""
    df = df.withColumn(col_name, weights).withColumn(
        "total", F.aggregate(col_name, F.lit(0.0), lambda acc, x: acc + x)
    )
    return df.withColumn(
        col_name, F.transform(col_name, lambda weight: weight / F.col("total"))
    )
