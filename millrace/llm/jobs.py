"""Job entry points for the text operators. Each job is a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each
as ``<table>.parquet``. A ``<JOB>_SQL`` constant is a brute-force reference query for that job, in DuckDB SQL.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    bpe,
    decontamination,
    language,
    lines,
    near_duplicates,
    passages,
    quality,
    quotations,
    simhash,
)
from millrace.llm.corpus import stored, text_hash
from millrace.llm.toxicity import ToxicityModel
from millrace.sources.tables import ParquetFolder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of the documents labelled as high quality."""
    return (
        ParquetFolder(spark, data_dir)
        .read("labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a chat record, with messages in reply order and quoted text removed."""
    return quotations.conversations(
        ParquetFolder(spark, data_dir).read("conversations")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label, with a 20% ``held_out`` test split."""
    tables = ParquetFolder(spark, data_dir)
    docs = tables.read("documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = ToxicityModel.train(
        docs, tables.read("labels").filter(~is_held_out)
    ).score(docs)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of their three-word shingles and flag the first in each cluster."""
    docs = ParquetFolder(spark, data_dir).read("documents")
    return near_duplicates.near_duplicate_groups(docs, width=3, similarity=0.85)


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE spelt AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM spelt WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and benchmark item pairs where the document has at least 80% of the item's five-word shingles."""
    tables = ParquetFolder(spark, data_dir)
    return decontamination.find_benchmark_leaks(
        tables.read("documents"), tables.read("benchmark")
    ).drop("text_hash")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage of 50 or more words that is a near-duplicate of one in an earlier document, with its source."""
    return passages.repeated_passages(
        ParquetFolder(spark, data_dir).read("documents")
    ).drop("text_hash")


def identified_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each web page using language profiles trained on the documents."""
    tables = ParquetFolder(spark, data_dir)
    return language.detect_page_languages(
        tables.read("pages"), language.LanguageProfiles.train(tables.read("documents"))
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    ranks = load_default_ranks(tokenizer_dir)
    decoded = bpe.decode(
        bpe.encode(ParquetFolder(spark, data_dir).read("documents"), ranks), ranks
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return lines.deduplicate_lines(ParquetFolder(spark, data_dir).read("documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, near-duplicate count and near-duplicate cluster."""
    docs = (
        ParquetFolder(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", text_hash())
    )
    fingerprints = stored(
        simhash.compute_fingerprints(docs, keep=["doc_id", "text_hash"])
    )
    return simhash.cluster_fingerprints(
        simhash.with_second_fingerprints(fingerprints, docs)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it passes the quality filter for its language.

    Perplexity is measured under a trigram model trained on the trusted documents.
    """
    docs = ParquetFolder(spark, data_dir).read("documents")
    return quality.compute_quality_scores(docs, read_trusted_ids(spark, data_dir)).drop(
        "text_hash"
    )
