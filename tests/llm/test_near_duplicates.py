import random
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import hamming, jobs
from millrace.llm.hamming import HammingJoin, MultiIndex
from millrace.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from tests.llm.made_up import (
    replace_words,
    reference_connected_components,
    random_text,
    shingles,
)
from tests.support import assert_matches_sql, to_multiset

LONG_TEXT = random_text(2, 150_000)
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  two"),
        (5, "one\tTWO"),
        (6, "one"),
        (7, "É"),
        (8, "é"),
    ],
    *[
        (9, random_text(1, 30)),
        (9, random_text(1, 30)),
        (None, random_text(1, 30)),
        (10, LONG_TEXT),
        (11, replace_words(LONG_TEXT, 77)),
    ],
]


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1), MultiIndex(2, 6, 2), MultiIndex(6, 2, 0)]
)
def test_hamming_join_finds_all_pairs_within_radius_across_tiles(
    frame, monkeypatch, index
):
    monkeypatch.setattr(hamming, "TILE_ROWS", 8)
    signatures = np.random.default_rng(0).integers(0, 3, (120, index.symbols), np.uint8)
    join = HammingJoin(
        frame(enumerate(map(bytes, signatures)), "id long, signature binary"), index
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    known_components_df = frame(
        [(node, 0) for node in range(1, 40)], "id long, component long"
    )
    assert to_multiset(join.pairs_across(known_components_df)) == to_multiset(
        (a, b) for a, b in near_pairs if b >= 40
    )


def test_rejects_similarity_too_low_to_index():
    with pytest.raises(ValueError):
        MultiIndex.covering(0.7, 1e-5)


@pytest.mark.parametrize("bits", [1, 8])
def test_groups_match_brute_force_near_similarity_threshold(documents, bits):
    rng = random.Random(3)
    texts = [random_text(0, 150)]
    for variant_index in range(250):
        positions = rng.sample(range(150), rng.randint(0, 6))
        texts.append(
            replace_words(rng.choice(texts[:30]), *positions, mark=f"v{variant_index}")
        )
    rng.shuffle(texts)
    shingle_sets = [shingles(text.split()) for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_by_doc = reference_connected_components(range(len(texts)), edges)
    assert 10 < len(set(component_by_doc.values())) < 200
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_by_doc.items()
    ]
    assert to_multiset(
        near_duplicate_groups(documents(enumerate(texts)), bits=bits)
    ) == to_multiset(expected)


def test_handles_edge_case_rows(documents):
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [
        (9, 26, 9),
        (9, 26, 9),
        (None, 26, None),
        (10, 149_996, 10),
        (11, 149_996, 10),
    ]
    assert to_multiset(near_duplicate_groups(documents(EDGE_CASE_DOCS))) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    deduplicated_df = remove_near_duplicates(documents(EDGE_CASE_DOCS))
    assert deduplicated_df.columns == documents([]).columns
    assert to_multiset(deduplicated_df) == to_multiset(
        documents({row for row in EDGE_CASE_DOCS if row[0] not in (5, 11)})
    )


def test_handles_empty_input(documents):
    assert near_duplicate_groups(documents([])).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_duplicate_documents(spark, data_dir),
        jobs.NEAR_DUPLICATE_DOCUMENTS_SQL,
        data_dir,
    )
