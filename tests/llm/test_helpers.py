import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import corpus
from millrace.llm.collisions import find_key_collisions
from millrace.llm.components import connected_components
from millrace.llm.words import iter_blocks, split_normalized_words
from tests.llm.made_up import reference_connected_components, plain
from tests.support import to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_words_and_shingles_do_not_cross_text_boundaries():
    texts = [
        "",
        " “One,” two — THREE\x1cfour ",
        "...",
        "one two",
        "one two three\nfour five",
    ]
    words = split_normalized_words(pa.array(["sliced off", *texts])[1:])
    assert [words.of_text(index) for index in range(len(texts))] == [
        plain(text) for text in texts
    ]
    hashes, offsets = words.shingles(3)
    assert offsets.tolist() == [0, 0, 2, 2, 2, 5]
    assert hashes[:2].tolist() == hashes[2:4].tolist() and len(set(hashes)) == 3


def test_iter_blocks_limits_block_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 3000] * 50 + [""] * 500 + ["y" * 100_000]})
    blocks = list(iter_blocks([batch], size=10_000))
    assert pa.concat_batches(blocks) == batch
    assert max(map(len, blocks)) <= 20


def test_find_key_collisions_returns_duplicate_keys_and_spreads_hot_key_across_partitions(
    spark,
):
    df = spark.range(0, 60_000, 1, 5).selectExpr(
        "if(id % 3 = 0, -7, xxhash64(id) % 100000) AS key", "id"
    )
    key_counts = Counter(key for key, _ in df.collect())
    collisions_df = find_key_collisions(
        df, lambda batches: batches, "key long, id long"
    )
    assert to_multiset(collisions_df) == to_multiset(
        row for row in df.collect() if key_counts[row.key] > 1
    )
    assert (
        max(
            to_multiset(
                collisions_df.filter("key = -7").select(F.spark_partition_id())
            ).values()
        )
        < 0.6 * key_counts[-7]
    )


def test_connected_components_match_reference_on_chain_star_and_random_edges(frame):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, node) for node in range(1000, 3000)),
        (7000, 7000),
        (1, 0),
        (1, 0),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]
    component_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(
        connected_components(frame(edges, "a long, b long"))
    ) == to_multiset(pair for pair in component_by_node.items() if pair[0] != pair[1])


@pytest.mark.parametrize("bound", [2, 1])
def test_filter_by_keys_broadcasts_only_within_threshold(frame, monkeypatch, bound):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", bound)
    df = frame([(1,), (2,), (None,)], "id long")
    keys_df = frame([(2,), (None,)], "id long")
    matched_df = corpus.filter_by_keys(df, [F.col("id")], keys_df)
    assert ("Broadcast" in get_physical_plan(matched_df)) == (bound == 2)
    assert to_multiset(matched_df) == to_multiset(keys_df)


def test_stored_step_deletes_intermediate_checkpoints_and_keeps_input(spark):
    @corpus.stored_step
    def double_ids(df, times):
        df = corpus.stored(df.selectExpr("2 * id AS id"))
        return double_ids(df, times - 1) if times > 1 else df

    input_df = corpus.stored(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    result_df = double_ids(input_df, times=3)
    assert len(set(checkpoint_dir.glob("*/*")) ^ checkpoints_before) == 1
    assert (to_multiset(input_df), to_multiset(result_df)) == (
        to_multiset(zip([0, 1, 2])),
        to_multiset(zip([0, 8, 16])),
    )
