"""Check the tokenization and encryption jobs: decrypted output matches the source and tokens match their values."""

import hmac

from pyspark.sql import functions as F

from millrace.functions.crypto import decrypt
from millrace.jobs import large_loads, loads, protection, streams
from millrace.jobs.workspace import SAMPLE_KEYS
from tests.support import assert_matches_sql, to_multiset


def verify_and_drop_tokens(df, data_classes):
    """Assert that each token is the HMAC of its plaintext value, then return ``df`` without the token columns."""
    for column, data_class in data_classes.items():
        class_key = hmac.digest(SAMPLE_KEYS.token, data_class.encode(), "sha256")
        for value, token in to_multiset(df.select(column, f"{column}_tokenized")):
            assert token == (
                None
                if value is None
                else hmac.digest(class_key, str(value).encode(), "sha256").hex()
            )
    return df.drop(*[f"{column}_tokenized" for column in data_classes])


def decrypt_and_verify(df, column, plaintext_column=None):
    """Return ``df`` with ``column`` decrypted. If given, ``plaintext_column`` must match it and is dropped."""
    decrypted = decrypt(F.col(column), SAMPLE_KEYS.column)
    if plaintext_column is None:
        return df.withColumn(column, decrypted)
    assert df.filter(
        ~decrypted.eqNullSafe(F.col(plaintext_column).cast("string"))
    ).isEmpty()
    return df.withColumn(column, F.col(plaintext_column)).drop(plaintext_column)


def test_tokenize_columns_and_token_service_tokenize(spark, data_dir):
    for job in (protection.tokenize_columns, protection.token_service_tokenize):
        df = verify_and_drop_tokens(
            job(spark, data_dir), protection.ORDER_LINE_TOKEN_CLASSES
        )
        assert_matches_sql(
            df,
            "SELECT order_id, line_no, ship_to_email, customer_id FROM src_order_lines",
            data_dir,
        )


def test_encrypt_columns(spark, data_dir):
    df = decrypt_and_verify(
        protection.encrypt_columns(spark, data_dir),
        "payer_account",
        "account_decrypted",
    )
    assert_matches_sql(
        decrypt_and_verify(df, "amount", "amount_decrypted"),
        "FROM src_payments",
        data_dir,
    )


def test_full_refresh_load(spark, data_dir):
    df = verify_and_drop_tokens(
        loads.full_refresh_load(spark, data_dir),
        protection.SENSITIVE_COLUMNS["src_customers"],
    )
    sql = """SELECT * REPLACE (credit_limit::VARCHAR AS credit_limit), string_split(cust_hier5_name, '@')[-1] AS domain,
             TIMESTAMPTZ '2024-06-30 20:45:00+00' AS delta_insert_timestamp FROM src_customers"""
    assert_matches_sql(
        decrypt_and_verify(decrypt_and_verify(df, "tax_id"), "credit_limit"),
        sql,
        data_dir,
    )


def test_protected_merge_load(spark, data_dir):
    df = decrypt_and_verify(
        loads.protected_merge_load(spark, data_dir), "owner_email", "email_decrypted"
    )
    sql = f"""SELECT serial_no, change_id, extract_no, unit_status, owner_email
              FROM ({loads.EXTRACT_MERGE_LOAD_SQL}) WHERE serial_no IS NOT NULL"""
    assert_matches_sql(
        verify_and_drop_tokens(df, {"owner_email": "email"}), sql, data_dir
    )


def test_batched_protected_load(spark, data_dir):
    df = decrypt_and_verify(
        large_loads.batched_protected_load(spark, data_dir),
        "remarks",
        "remarks_decrypted",
    )
    sql = "SELECT order_id, line_no, insert_dt, ship_to_email, remarks FROM src_order_lines"
    assert_matches_sql(
        verify_and_drop_tokens(df, {"ship_to_email": "email"}), sql, data_dir
    )


def test_stream_table_protect(spark, data_dir):
    df = decrypt_and_verify(
        streams.stream_table_protect(spark, data_dir),
        "payer_account",
        "account_decrypted",
    )
    sql = """SELECT *, strftime(insert_dt, '%Y%m') AS year_month_code,
                    (SELECT min(token_value) FROM token_vault WHERE data_class = 'email' AND clear_value = payer_email)
                    AS payer_email_tokenized FROM src_payments"""
    assert_matches_sql(df, sql, data_dir)


def test_token_vault_extend(spark, data_dir):
    df = protection.token_vault_extend(spark, data_dir)
    values_sql = " UNION ALL ".join(
        f"SELECT '{data_class}' AS data_class, {column} AS clear_value FROM {table} WHERE {column} IS NOT NULL"
        for table, data_classes in protection.SENSITIVE_COLUMNS.items()
        for column, data_class in data_classes.items()
    )
    sql = f"""SELECT data_class, clear_value, min(token_value) AS token_value, count(token_value) = 0 AS is_new,
                     coalesce(min(uses), 0) AS use_count
              FROM token_vault FULL JOIN (SELECT *, count(*) AS uses FROM ({values_sql}) GROUP BY ALL)
              USING (data_class, clear_value) GROUP BY 1, 2"""
    assert_matches_sql(
        df.withColumn("token_value", F.expr("if(is_new, NULL, token_value)")),
        sql,
        data_dir,
    )
    assert (
        df.filter("token_value != clear_value").select("token_value").distinct().count()
        == df.count()
    )
