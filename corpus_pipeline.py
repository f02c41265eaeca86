"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels``
and ``benchmark`` as ``<table>.parquet``. All stages except the last preserve the input columns. Handling
of null, empty and duplicate rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe
from millrace.llm.corpus import stored_step
from millrace.llm.decontamination import remove_benchmark_leaks
from millrace.llm.jobs import load_default_ranks, read_trusted_ids
from millrace.llm.lines import remove_duplicate_lines
from millrace.llm.near_duplicates import remove_near_duplicates
from millrace.llm.quality import remove_low_quality
from millrace.sources.tables import ParquetFolder
from millrace.tables.scratch import unpin


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with a perplexity far above that of the trusted documents."""
    return remove_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, drop emptied documents and update ``n_chars``."""
    deduped_df = remove_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% five-word shingle overlap)."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's five-word shingles."""
    return remove_benchmark_leaks(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, load_default_ranks()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    After each stage, its scratch files and the previous stage's output are deleted, so only the token ids remain.
    """
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored_step(stage)(spark, docs, sf_dir)
        unpin(previous_docs)
    return docs
