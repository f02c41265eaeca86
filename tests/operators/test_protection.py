import hmac
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.errors import ConfigurationError
from millrace.functions.crypto import decrypt
from millrace.operators.protection import (
    encrypt_columns,
    parse_encrypted_columns,
    tokenize_columns,
)
from tests.support import KEYS, to_multiset, get_physical_plan

# These email addresses are synthetic test data.
VALUES = [
    "ann@example.org",
    "ann@example.org",
    "Ann@example.org",
    " ann@example.org",
    "",
    "größe\n" * 500,
    None,
]


@pytest.fixture
def rows(frame):
    values = [(n, value, Decimal(n) / 2) for n, value in enumerate(VALUES)]
    return frame(values, "id int, email string, fee decimal(14,2)")


def reference_token(value, data_class):
    class_key = hmac.digest(KEYS.token, data_class.encode(), "sha256")
    return (
        None
        if value is None
        else hmac.digest(class_key, str(value).encode(), "sha256").hex()
    )


def test_tokens_are_hmacs_of_exact_value(rows):
    tokenized_df = tokenize_columns(
        rows, {"email": "email", "id": "number"}, KEYS.token
    )
    expected = [
        (n, value, reference_token(value, "email"), reference_token(n, "number"))
        for n, value in enumerate(VALUES)
    ]
    assert to_multiset(tokenized_df.drop("fee")) == to_multiset(expected)


def test_token_columns_replace_plaintext_columns_on_empty_input(rows):
    tokenized_df = tokenize_columns(
        rows.limit(0), {"email": "email"}, KEYS.token, drop_clear=True
    )
    assert tokenized_df.dtypes == [
        ("id", "int"),
        ("fee", "decimal(14,2)"),
        ("email_tokenized", "string"),
    ]


def test_encryption_round_trips_any_type_as_string(rows):
    encrypted_df = encrypt_columns(rows, ["fee", "email"], KEYS.column)
    decrypted_df = encrypted_df.withColumns(
        {column: decrypt(F.col(column), KEYS.column) for column in ("email", "fee")}
    )
    assert encrypted_df.columns == rows.columns
    assert to_multiset(decrypted_df) == to_multiset(
        (n, value, f"{n / 2:.2f}") for n, value in enumerate(VALUES)
    )


def test_ciphertext_is_single_line_and_nondeterministic(rows):
    ciphertexts = [
        row.email
        for row in encrypt_columns(rows, ["email"], KEYS.column).orderBy("id").collect()
    ]
    assert ciphertexts.pop() is None
    assert len(set(ciphertexts) - set(VALUES)) == len(ciphertexts)
    assert all(text.isprintable() for text in ciphertexts)


def test_decrypt_with_wrong_key_raises(rows):
    encrypted_df = encrypt_columns(rows, ["email"], KEYS.column)
    with pytest.raises(PySparkException):
        encrypted_df.select(decrypt(F.col("email"), KEYS.file)).collect()


def test_only_exact_na_parses_to_no_columns():
    assert parse_encrypted_columns("NA") == ()
    assert parse_encrypted_columns("NA, b,") == ("NA", " b", "")


@pytest.mark.parametrize(
    "protect",
    [
        lambda df: encrypt_columns(df, parse_encrypted_columns(None), KEYS.column),
        lambda df: encrypt_columns(
            df, parse_encrypted_columns("email,EMAIL"), KEYS.column
        ),
        lambda df: encrypt_columns(df, ["email"], b"too short"),
        lambda df: encrypt_columns(df, ["email"], None),
        lambda df: tokenize_columns(df, {"phone": "phone"}, KEYS.token),
        lambda df: tokenize_columns(df, {"email": None}, KEYS.token),
        lambda df: tokenize_columns(df, {"email": "email"}, None),
    ],
)
def test_invalid_settings_raise_configuration_error(rows, protect):
    with pytest.raises(ConfigurationError):
        protect(rows)


def test_protection_avoids_shuffles_and_python_udfs_and_hides_keys(spark):
    plan = get_physical_plan(
        encrypt_columns(
            tokenize_columns(spark.range(9), {"id": "n"}, KEYS.token),
            ["id"],
            KEYS.column,
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert KEYS.column.hex().upper() not in plan
    assert repr(KEYS) == "Keys()"
