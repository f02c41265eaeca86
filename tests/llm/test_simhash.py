import random
from itertools import combinations, pairwise

import pytest
import xxhash

from millrace.llm import jobs, simhash
from tests.llm.made_up import (
    replace_words,
    reference_connected_components,
    random_text,
    shingles,
)
from tests.support import to_multiset, get_physical_plan

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def signed(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(words):
    votes = [0] * 64
    for end_index in range(len(words) + 4):
        term, digest = words[max(end_index - 4, 0) : end_index + 1], 42
        for word in reversed(term):
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        weight = min(len("".join(term).encode()), simhash.MAX_TERM_WEIGHT)
        votes = [
            vote + (weight if digest >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_without_python_udfs(documents):
    docs = [(1, None), (2, ""), (3, "Één, twee!"), (None, "één twee")]
    docs += [(4, random_text(1, 300)), (4, random_text(1, 300)), (4, "x" * 99)]
    expected = [
        (1, 0),
        (2, 0),
        (3, reference_simhash(["één", "twee"])),
        (None, reference_simhash(["één", "twee"])),
    ]
    expected += [
        (4, reference_simhash(random_text(1, 300).split())),
        (4, reference_simhash(["x" * 99])),
    ]
    fingerprints_df = simhash.compute_fingerprints(documents(docs))
    assert to_multiset(fingerprints_df) == to_multiset(expected)
    assert not any(
        node in get_physical_plan(fingerprints_df)
        for node in ("Python", "Pandas", "Arrow")
    )


def test_hamming_distance_is_small_for_edited_text_and_large_for_unrelated_text(
    documents,
):
    long_text = random_text(1, 100_000)
    fingerprints = dict(
        simhash.compute_fingerprints(
            documents(
                enumerate(
                    [long_text, replace_words(long_text, 5, 999), random_text(2, 1000)]
                )
            )
        ).collect()
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1])
        <= 3
        < 16
        < hamming_distance(fingerprints[0], fingerprints[2])
    )


@pytest.mark.parametrize("radius, key_blocks", [(3, 3), (5, 1), (0, 1), (14, 1)])
def test_clusters_and_link_counts_match_brute_force_across_tiles(
    frame, monkeypatch, as_if_large, radius, key_blocks
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(radius)
    unsigned_fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(300):
        unsigned_fingerprints.append(
            rng.choice(unsigned_fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        )
    fingerprints = dict(enumerate(map(signed, unsigned_fingerprints)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    component_by_doc = reference_connected_components(fingerprints, edges)
    expected = [
        (
            doc_id,
            fingerprint,
            sum(doc_id in edge for edge in edges),
            component_by_doc[doc_id],
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    fingerprints_df = frame(
        [*fingerprints.items(), (None, fingerprints[0]), (999, None)],
        FINGERPRINT_SCHEMA,
    )
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, radius, key_blocks)
    assert to_multiset(clusters_df) == to_multiset(
        [*expected, (None, fingerprints[0], 0, None), (999, None, 0, 999)]
    )


def test_counts_links_in_large_cluster_without_materializing_all_pairs(
    frame, monkeypatch
):
    rng = random.Random(0)
    row_counts = []
    original_stored = simhash.stored

    def store_and_count(df):
        row_counts.append((df := original_stored(df)).count())
        return df

    fingerprints = {
        signed(sum(1 << bit for bit in rng.sample(range(64), 5))) for _ in range(1500)
    }
    monkeypatch.setattr(simhash, "stored", store_and_count)
    clusters_df = simhash.cluster_fingerprints(
        frame(list(enumerate(fingerprints)), FINGERPRINT_SCHEMA)
    )
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, fingerprint, len(fingerprints) - 1, 0)
        for doc_id, fingerprint in enumerate(fingerprints)
    )
    assert max(row_counts) <= 50 * len(fingerprints)


def test_near_pairs_match_brute_force_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_PAIRS", 50)
    rng = random.Random(0)
    fingerprints = sorted(
        {signed(sum(1 << bit for bit in rng.sample(range(64), 9))) for _ in range(200)}
    )
    pairs_df = simhash.find_near_pairs(
        frame(
            list(enumerate([*fingerprints, fingerprints[0], None])), FINGERPRINT_SCHEMA
        )
    )
    assert to_multiset(pairs_df) == to_multiset(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= simhash.RADIUS
    )


def test_search_uses_no_python_udfs_and_merges_components_linked_by_their_highest_ids(
    frame, monkeypatch
):
    plans, original_stored = [], simhash.stored
    monkeypatch.setattr(
        simhash,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or original_stored(df),
    )
    monkeypatch.setattr(simhash, "BLOCK_PAIRS", 2)
    chain = [
        (doc_id, 2 ** (10 * step) - 1)
        for step, doc_id in enumerate([1, 5, 6, 2, 7, 8, 3])
    ]
    clusters_df = simhash.cluster_fingerprints(frame(chain, FINGERPRINT_SCHEMA))
    pairs_df = simhash.find_near_pairs(frame(chain, FINGERPRINT_SCHEMA))
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, fingerprint, 1 if doc_id in (1, 3) else 2, 1)
        for doc_id, fingerprint in chain
    )
    assert to_multiset(pairs_df) == to_multiset(
        pairwise(fingerprint for _, fingerprint in chain)
    )
    plans += [get_physical_plan(clusters_df), get_physical_plan(pairs_df)]
    assert not any(
        node in plan for plan in plans for node in ("Python", "Pandas", "Arrow")
    )


def test_links_near_duplicates_at_80_percent_jaccard_without_false_positives(
    spark, documents, tmp_path
):
    docs = {doc_id: random_text(doc_id, 200) for doc_id in range(2000)}
    for doc_id in range(200):
        docs[2000 + doc_id] = replace_words(docs[doc_id], 30, 70, 110, 150)
        original_shingles = shingles(docs[doc_id].split())
        edited_shingles = shingles(docs[2000 + doc_id].split())
        assert (
            0.8
            <= len(original_shingles & edited_shingles)
            / len(original_shingles | edited_shingles)
            < 0.82
        )
    documents(docs.items()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_fingerprints(spark, str(tmp_path)).collect()
    duplicate_rows = [row for row in rows if row.class_id != row.doc_id]
    assert len(duplicate_rows) >= 0.93 * 200
    assert all(row.class_id == row.doc_id - 2000 for row in duplicate_rows)
    assert sum(row.n_links for row in rows) == 2 * len(duplicate_rows)


def test_second_fingerprint_verifies_candidate_links(frame):
    rows = [(1, 0, 0), (2, 0, 1), (3, 2**14 - 1, 2**15 - 1), (4, 1, -1), (5, 0, 0)]
    clusters_df = simhash.cluster_fingerprints(
        frame(rows, f"{FINGERPRINT_SCHEMA}, second long")
    )
    assert to_multiset(clusters_df.drop("fingerprint")) == to_multiset(
        [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 0, 4), (5, 2, 1)]
    )


def test_handles_empty_input(documents):
    assert simhash.cluster_fingerprints(
        simhash.compute_fingerprints(documents([]))
    ).isEmpty()
