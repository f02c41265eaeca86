import random
from itertools import product

import numpy as np
import pytest

from millrace.llm.lines import (
    deduplicate_lines,
    generate_variant_keys,
    is_within_edit_distance,
    remove_duplicate_lines,
)
from tests.llm.made_up import random_text
from tests.support import to_multiset


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(docs, max_edits):
    seen_lines = []
    for doc_id, text in sorted(docs):
        kept_lines, non_blank_count = [], 0
        for line in text.split("\n"):
            if not line.strip() or all(
                distance(line.strip(), seen_line) > max_edits
                for seen_line in seen_lines
            ):
                kept_lines.append(line)
            if line.strip():
                seen_lines.append(line.strip())
                non_blank_count += 1
        yield doc_id, "\n".join(kept_lines), non_blank_count, text.count(
            "\n"
        ) + 1 - len(kept_lines)


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_share_variant_key_iff_within_edit_distance(edits):
    lines = [
        "".join(chars)
        for length in range(5)
        for chars in product("a\0😀", repeat=length)
    ]
    keys_by_line = {
        line: set(np.concatenate(list(generate_variant_keys(line, edits))))
        for line in lines
    }
    for left, right in product(lines, lines):
        assert (
            bool(keys_by_line[left] & keys_by_line[right])
            == is_within_edit_distance(left, right, edits)
            == (distance(left, right) <= edits)
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplicate_lines_matches_brute_force(documents, as_if_large, max_edits):
    rng = random.Random(max_edits)
    lines = [random_text(seed, seed % 4) for seed in range(30)]
    for _ in range(270):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", "é", "😀", " "])
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    doc_ids = rng.sample(range(99), 60)
    docs = [
        (doc_id, "\n".join(lines[5 * position : 5 * position + 5]))
        for position, doc_id in enumerate(doc_ids)
    ]
    assert to_multiset(deduplicate_lines(documents(docs), max_edits)) == to_multiset(
        brute_force_line_dedup(docs, max_edits)
    )


def test_handles_edge_case_rows(documents):
    long_text = random_text(1, 100_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "first\r\nfirst\r\nsecond"),
        (None, "second\nanonymous"),
    ]
    docs += [
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
        (7, f"{long_text[:999]}{long_text[1000:]}\nend"),
    ]
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "\n \n", 0, 0),
        (4, "first\r\nsecond", 3, 1),
    ]
    expected += [(None, "anonymous", 2, 1), (5, "twice", 1, 0), (5, "twice", 1, 0)]
    expected += [(6, long_text, 1, 0), (7, "end", 2, 1)]
    assert to_multiset(deduplicate_lines(documents(docs))) == to_multiset(expected)


def test_keeps_frequent_line_once_and_drops_emptied_documents(documents, as_if_large):
    docs = [
        (doc_id, f"Page {doc_id % 10} of the made-up footer") for doc_id in range(5000)
    ] + [(5000, None), (5001, " ")]
    deduplicated_df = remove_duplicate_lines(documents(docs))
    assert deduplicated_df.columns == documents([]).columns
    assert to_multiset(deduplicated_df) == to_multiset(documents([docs[0], *docs[-2:]]))


def test_keeps_shared_line_once_across_documents_with_same_id(documents):
    result_df = deduplicate_lines(
        documents([(1, "shared\nleft side"), (1, "shared\nright half")])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 1]


def test_duplicate_row_is_not_a_near_duplicate_of_itself(documents):
    docs = [(1, "a first line"), (1, "a first line"), (2, "a first lime")]
    assert to_multiset(
        deduplicate_lines(documents(docs)).select("doc_id", "text")
    ) == to_multiset([*docs[:2], (2, "")])


def test_handles_empty_input(documents):
    assert deduplicate_lines(documents([])).isEmpty()
