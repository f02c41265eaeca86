import pytest
from pyspark.sql import functions as F

from millrace.llm.language import LanguageProfiles, detect_page_languages
from tests.llm.made_up import random_text
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
EXAMPLE_SCHEMA = "lang string, text string"
# The languages and all URLs below are synthetic.
SYLLABLES_BY_LANGUAGE = {
    "de": ["sch", "ung", "ei", "ü"],
    "en": ["th", "ing", "wh", "ea"],
    "fr": ["eau", "oi", "é", "que"],
}


def make_page(lang, declared_lang=None, seed=0, length=40):
    lang_attribute = f" lang='{declared_lang}'" if declared_lang else ""
    return f"<html{lang_attribute}><p>{random_text(seed, length, SYLLABLES_BY_LANGUAGE[lang]) if lang else ''}</p></html>"


@pytest.fixture(scope="module")
def profiles(documents):
    examples = [
        (lang, random_text(1, 500, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]
    return LanguageProfiles.train(
        documents([*examples, (None, "unlabelled"), ("en", None)], EXAMPLE_SCHEMA)
    )


@pytest.fixture(scope="module")
def identified(documents, profiles):
    background_pages = [
        (None, "https://www.big.example/", make_page("en", "en", seed))
        for seed in range(600)
    ]
    background_pages += [
        (None, "https://shop.maison.example/", make_page("fr", seed=seed))
        for seed in range(60)
    ]
    html_with_boilerplate = f"<script>{make_page('en', length=500)}</script><!-- {make_page('en')} --><NAV>{make_page('en')}</NAV>{make_page('de')}"
    cases = [
        (1, "https://www.big.example/x", make_page("de", "en")),
        (2, "HTTP://user@Shop.Maison.example:80/x", make_page(None)),
        (3, "new.maison.example", make_page(None)),
        (4, "https://made-up.example.de/", make_page(None)),
        (5, None, make_page(None, "de-AT")),
        (6, None, None),
        (6, None, None),
        (7, "", html_with_boilerplate),
        (8, "https://10.0.0.1/", make_page("fr", length=200_000) + "<" * 50_000),
        (9, None, "<meta content='fr_FR' property='og:locale'>"),
    ]
    rows = detect_page_languages(
        documents(background_pages + cases, PAGE_SCHEMA), profiles
    ).collect()
    assert len(rows) == len(background_pages + cases)
    return {row.page_id: row for row in rows}


def test_unambiguous_text_overrides_declared_language_and_host_prior(identified):
    assert identified[1][1:] == ("de", 1.0, "de", "en", "www.big.example")


def test_page_without_text_falls_back_to_host_domain_or_country_tld(identified):
    assert [
        (identified[page_id].lang, identified[page_id].text_lang)
        for page_id in (2, 3, 4)
    ] == [
        ("fr", None),
        ("fr", None),
        ("de", None),
    ]


def test_host_prior_uses_hierarchical_smoothing(identified):
    global_prior = (61 + 1) / (663 + 3)
    suffix_prior = (60 + 10 * global_prior) / (661 + 10)
    domain_prior = (60 + 10 * suffix_prior) / (60 + 10)
    host_prior = (60 + 10 * domain_prior) / (60 + 10)
    assert (identified[3].confidence, identified[2].confidence) == pytest.approx(
        (domain_prior, host_prior), abs=1e-6
    )


def test_uses_declared_language_when_text_and_url_are_missing(identified):
    assert identified[5].lang == identified[5].declared_lang == "de"
    assert identified[9].lang == identified[9].declared_lang == "fr"


def test_handles_null_boilerplate_and_oversized_pages(identified):
    assert identified[6][1:] == (
        "en",
        pytest.approx(601 / 666, abs=1e-6),
        None,
        None,
        None,
    )
    assert (identified[7].lang, identified[8].lang) == ("de", "fr")


def test_handles_empty_pages_and_empty_training_data(documents, profiles):
    assert detect_page_languages(documents([], PAGE_SCHEMA), profiles).isEmpty()
    untrained_result_df = detect_page_languages(
        documents([(1, None, make_page("en"))], PAGE_SCHEMA),
        LanguageProfiles.train(documents([], EXAMPLE_SCHEMA)),
    )
    assert to_multiset(untrained_result_df) == to_multiset(
        [(1, None, None, None, None, None)]
    )


def test_predicts_held_out_declared_languages(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    declared_df = pages_df.select(
        "page_id", F.regexp_extract("html", '<html lang="(..)"', 1)
    )
    profiles = LanguageProfiles.train(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    detected_df = detect_page_languages(
        pages_df.withColumn("html", F.regexp_replace("html", "<html[^>]*>", "")),
        profiles,
    )
    assert (
        to_multiset(detected_df.select("page_id", "lang")) & to_multiset(declared_df)
    ).total() >= 0.97 * pages_df.count()
