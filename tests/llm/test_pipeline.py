from pathlib import Path

import pytest

import corpus_pipeline
from millrace.llm import bpe, jobs
from millrace.llm.corpus import stored
from tests.llm.made_up import replace_words
from tests.llm.test_quality import zipf_text
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(tmp_path, documents):
    def write_inputs(docs, labels, benchmark_items):
        documents(docs, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        documents(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        documents(benchmark_items, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_expected_documents_and_handles_edge_case_rows(
    spark, folder
):
    clean_docs = {doc_id: zipf_text(doc_id, 150) for doc_id in range(120)} | {
        None: zipf_text(200, 150),
        120: zipf_text(201, 50_000),
    }
    benchmark_text = zipf_text(300, 30)
    unique_line = zipf_text(301, 100)
    # Synthetic cases: low-quality text, duplicate documents and lines, a near duplicate and benchmark contamination.
    dirty_docs = {
        200: None,
        201: "",
        202: "$$$ ### " * 50,
        203: clean_docs[1],
        204: f"{clean_docs[2]}\n{unique_line}",
    }
    dirty_docs |= {
        205: replace_words(clean_docs[3], 70, mark="other"),
        206: f"{zipf_text(302, 100)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    sf_dir = folder(
        [*rows, rows[5]],
        [(doc_id, 1) for doc_id in range(120)] + [(None, None)],
        [(1, benchmark_text), (None, None)],
    )

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, sf_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(input_df.select("doc_id"))
                - to_multiset(docs_df.select("doc_id"))
            )
        )
    assert removed_ids_by_stage == [[200, 201, 202], [203], [5, 205], [206]]
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    decoded_df = bpe.decode(
        corpus_pipeline.tokenize(spark, docs_df, sf_dir), jobs.load_default_ranks()
    )
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        (clean_docs | {204: unique_line}).items()
    )


def test_empty_input_returns_empty_result_and_leaves_no_intermediate_checkpoints(
    spark, folder
):
    sf_dir = folder([], [], [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    result_df = corpus_pipeline.run(spark, sf_dir)
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
    assert len(set(checkpoint_dir.glob("*/*")) ^ checkpoints_before) == 1
    assert Path(sf_dir, "documents.parquet").exists()
