import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace.operators import vault
from millrace.operators.protection import tokenize_columns
from tests.support import KEYS, to_multiset

VAULT_SCHEMA = "token_value string, data_class string, clear_value string"


@pytest.fixture
def rows(frame):
    return frame(
        [("a", "a", 1), ("a", "b", 1), ("A", None, 2), ("", "", None)],
        "home string, work string, id int",
    )


def test_attach_tokens_matches_on_exact_value_and_data_class(rows, frame):
    vault_df = frame(
        [
            ("t1", "email", "a"),
            ("t2", "phone", "A"),
            ("t3", "email", ""),
            ("t4", "email", "a"),
        ],
        VAULT_SCHEMA,
    )
    tokenized_df = vault.attach_tokens(rows, {"home": "email"}, vault_df)
    assert tokenized_df.columns == [*rows.columns, "home_tokenized"]
    assert to_multiset(tokenized_df.select("home", "home_tokenized")) == to_multiset(
        [("a", "t1"), ("a", "t1"), ("A", None), ("", "t3")]
    )


def test_tokens_are_issued_only_for_values_missing_from_vault(rows, frame):
    value_counts_df = vault.count_sensitive_values(
        [(rows, {"home": "email", "work": "email"}), (rows, {"id": "number"})]
    )
    assert ("email", "a", 3) in value_counts_df.collect()
    missing_df = vault.find_missing_entries(
        value_counts_df,
        frame([("t1", "email", "a"), ("t2", "number", "b")], VAULT_SCHEMA),
    )
    assert to_multiset(missing_df) == to_multiset(
        [
            ("email", "b"),
            ("email", "A"),
            ("email", ""),
            ("number", "1"),
            ("number", "2"),
        ]
    )
    issued_df = vault.issue_tokens_with_key(
        missing_df, ["email", "number"], KEYS.token
    ).filter("data_class = 'number'")
    expected_df = tokenize_columns(
        rows.dropna(subset="id"), {"id": "number"}, KEYS.token
    )
    assert to_multiset(issued_df.select("token_value")) == to_multiset(
        expected_df.select("id_tokenized").distinct()
    )


def test_each_distinct_value_is_sent_to_service_once(rows, tmp_path):
    def fake_tokenize(data_class, values):
        (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps([[data_class, value] for value in values])
        )
        return [f"{data_class}:{value}" for value in values]

    tokenized_df = vault.tokenize_by_service(
        rows, {"home": "e", "work": "e", "id": "n"}, lambda: fake_tokenize
    )
    expected = [
        ("e:a", "e:a", "n:1"),
        ("e:a", "e:b", "n:1"),
        ("e:A", None, "n:2"),
        ("e:", "e:", None),
    ]
    for _ in range(2):
        assert to_multiset(tokenized_df.drop(*rows.columns)) == to_multiset(expected)
    requested_entries = [
        entry
        for request_file in tmp_path.iterdir()
        for entry in json.loads(request_file.read_text())
    ]
    assert to_multiset(requested_entries) == to_multiset(
        [("e", "a"), ("e", "A"), ("e", "b"), ("e", ""), ("n", "1"), ("n", "2")]
    )


def test_service_requests_respect_batch_size(frame):
    entries_df = frame(
        [("e", str(n)) for n in range(25)], "data_class string, clear_value string"
    ).coalesce(1)
    issued_df = vault.issue_tokens_with_service(
        entries_df, lambda: lambda _, values: [str(len(values))] * len(values), 10
    )
    assert to_multiset(issued_df.groupBy("token_value").count()) == to_multiset(
        [("10", 20), ("5", 5)]
    )


def test_incomplete_service_response_raises(rows):
    with pytest.raises((PySparkException, Py4JJavaError), match="unanswered"):
        vault.tokenize_by_service(
            rows, {"home": "e"}, lambda: lambda _, values: values[1:]
        )
