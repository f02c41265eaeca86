import pyarrow as pa
import pytest

from millrace.llm import decontamination, jobs
from millrace.llm.decontamination import find_benchmark_leaks, remove_benchmark_leaks
from millrace.llm.words import split_normalized_words
from tests.llm.made_up import replace_words, plain, random_text, shingles
from tests.support import to_multiset, connect_duckdb

ITEM_SCHEMA = "item_id long, text string"
SINGLE_TEXT_ROWS = [(1, random_text(1, 9))]


def brute_force_contamination(docs, items):
    benchmark = [(item_id, shingles(plain(text))) for item_id, text in set(items)]
    for doc_id, text in set(docs):
        doc_shingles = shingles(plain(text))
        for item_id, item_shingles in benchmark:
            if (
                item_shingles
                and (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                )
                >= 0.8
            ):
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), containment


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_leaks_match_brute_force_across_item_and_block_sizes(
    documents, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    items = [
        (length, random_text(length, length))
        for length in (4, 5, 6, 9, 20, 21, 37, 70, 300)
    ]
    items += [
        (1, None),
        (2, ""),
        (None, random_text(1, 12)),
        items[4],
        (3, "again and " * 30),
    ]
    docs = [
        (-1, None),
        (-2, ""),
        (None, items[4][1]),
        (-3, f"{random_text(0, 100_000)} {items[2][1]}"),
    ] * 2
    for _, item in items:
        words = (item or "").split()
        midpoint = len(words) // 2
        reordered = " ".join(
            [*words[midpoint:], random_text(2, 200), *words[: midpoint + 4]]
        )
        for variant in (
            f"“{item}”".upper(),
            replace_words(item or "", midpoint),
            " ".join(words[: len(words) * 4 // 5]),
            reordered,
        ):
            docs.append(
                (
                    len(docs),
                    f"{random_text(1000 + len(docs), len(docs))} {variant}\n{random_text(3, 40)}",
                )
            )
    expected = to_multiset(brute_force_contamination(docs, items))
    assert any(row[-1] < 1 for row in expected)
    assert (
        to_multiset(
            find_benchmark_leaks(documents(docs), documents(items, ITEM_SCHEMA)).drop(
                "text_hash"
            )
        )
        == expected
    )


def test_shared_template_alone_produces_no_candidates(documents):
    template = random_text(0, 30)
    items = [(n, f"{template} question{n} {random_text(n, 20)}") for n in range(1, 300)]
    sketches = (
        decontamination._build_sketches(documents(items, ITEM_SCHEMA), 0.8, 5, 1e-6)
        .toArrow()
        .sort_by("item_id")
    )
    docs = split_normalized_words(
        pa.array([f"{template} {random_text(1000, 50)}", items[7][1]])
    )
    assert set(
        decontamination._find_candidates(
            docs.shingles(5), decontamination._build_partitions(sketches)
        )
    ) == {(1, 7)}


def test_leaks_of_templated_items_match_brute_force(documents):
    template = random_text(0, 30)
    items = [(n, f"{template} {random_text(n + 1, n % 50)}") for n in range(150)]
    # Each document omits the end of its item, which is the part that distinguishes the items.
    docs = [
        (n, " ".join(text.split()[: -len(text.split()) // 5 + n % 4 or None]))
        for n, text in items
    ]
    expected = to_multiset(brute_force_contamination(docs, items))
    assert any(row[-1] == 0.8 for row in expected) and {(n, n) for n, _ in docs} - {
        row[:2] for row in expected
    }
    assert (
        to_multiset(
            find_benchmark_leaks(documents(docs), documents(items, ITEM_SCHEMA)).drop(
                "text_hash"
            )
        )
        == expected
    )


def test_removes_only_contaminated_rows_with_duplicate_or_null_ids(documents):
    item = random_text(1, 20)
    clean_rows = [(1, random_text(2, 50)), (None, "clean"), (2, None), (2, None)]
    result_df = remove_benchmark_leaks(
        documents([*clean_rows, (1, item), (None, item)]),
        documents([(0, item)], ITEM_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(documents(clean_rows))


@pytest.mark.parametrize(
    "docs, items",
    [([], SINGLE_TEXT_ROWS), (SINGLE_TEXT_ROWS, []), ([(1, "")], SINGLE_TEXT_ROWS)],
)
def test_handles_empty_tables_and_texts(documents, docs, items):
    assert find_benchmark_leaks(
        documents(docs), documents(items, ITEM_SCHEMA)
    ).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    conn = connect_duckdb(data_dir)
    docs = conn.sql("SELECT doc_id, text FROM documents").fetchall()
    items = conn.sql("FROM benchmark").fetchall()
    assert to_multiset(jobs.leaked_benchmark_items(spark, data_dir)) == to_multiset(
        brute_force_contamination(docs, items)
    )
