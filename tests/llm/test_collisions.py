from collections import Counter, defaultdict

import numpy as np

from millrace.llm import collisions
from millrace.llm.collisions import shared_by_holder


def test_returns_count_and_min_record_per_document_for_rare_and_hot_keys(frame):
    records = [(7, i % 500 - 9, 6000 - i) for i in range(6000)]
    records += [(100 + i // 3, 900 - i, i) for i in range(301)]
    schema = "key long, doc_id long, place int"
    fields = ["key", "place", "count", "source_doc_id", "source_place"]
    dtype = np.dtype([(name, np.int64) for name in fields])
    counts = Counter(key for key, *_ in records)
    min_by_key = {}
    expected = defaultdict(list)
    for key, doc_id, position in sorted(records):
        if counts[key] > 1:
            expected[doc_id].append(
                (
                    key,
                    position,
                    counts[key],
                    *min_by_key.setdefault(key, (doc_id, position)),
                )
            )
    result_df = shared_by_holder(
        frame(records, schema),
        lambda batch: batch,
        schema,
        ["doc_id"],
        fields,
        lambda matches: matches[fields].astype(dtype),
    )
    assert {
        doc_id: sorted(np.frombuffer(payload, dtype).tolist())
        for doc_id, payload in result_df.collect()
    } == expected


def test_packed_row_count_is_not_quadratic_in_shuffle_partitions(spark, monkeypatch):
    row_counts = []
    original_stored = collisions.stored

    def store_and_count(df):
        row_counts.append((df := original_stored(df)).count())
        return df

    monkeypatch.setattr(collisions, "stored", store_and_count)
    monkeypatch.setattr(collisions, "shuffle_width", lambda _: 200)
    records_df = spark.range(50_000).selectExpr("id DIV 2 AS key", "id AS doc_id")
    result_df = shared_by_holder(
        records_df,
        lambda batch: batch,
        "key long, doc_id long",
        ["doc_id"],
        ["key"],
        lambda matches: matches["key"],
    )
    assert dict(result_df.collect()) == {
        doc_id: np.int64(doc_id // 2).tobytes() for doc_id in range(50_000)
    }
    assert max(row_counts) <= 5000
