"""Jobs that enrich rows, add load metadata, and tokenise and encrypt columns."""

import hmac
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.crypto import SecretKeys, decrypt
from millrace.jobs.workspace import (
    NIGHT_RUN_TIME,
    SAMPLE_KEYS,
    LOAD_METADATA_COLUMNS_SQL,
    Workspace,
)
from millrace.operators import protection, vault
from millrace.operators.columns import apply_enrichment, add_load_metadata
from millrace.operators.skew import salted_lookup_join
from millrace.sources.tables import ParquetFolder
from millrace.tables.scratch import pin

# The sensitive columns of each source table, with their data classes.
SENSITIVE_COLUMNS = {
    "src_customers": {"cust_hier5_name": "email", "phone": "phone"},
    "src_order_lines": {"ship_to_email": "email"},
    "src_payments": {"payer_email": "email"},
    "serial_extracts": {"owner_email": "email"},
}
ORDER_LINE_TOKEN_CLASSES = {"ship_to_email": "email", "customer_id": "customer_number"}


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each customer's email domain using the configurable ``add_domain_field`` enrichment.

    The domain is the text after the last '@', or the whole value if there is none. It is not normalised.
    """
    customers_df = ParquetFolder(spark, data_dir).read("src_customers")
    return apply_enrichment(customers_df, "add_domain_field").select(
        "customer_id", "cust_hier5_name", "domain"
    )


EMAIL_DOMAIN_SQL = """
SELECT customer_id, cust_hier5_name, string_split(cust_hier5_name, '@')[-1] AS domain FROM src_customers"""


def load_stamp_columns(
    spark: SparkSession, data_dir: str, load_time: datetime = NIGHT_RUN_TIME
) -> DataFrame:
    """Add the load metadata columns to the payments: a month code and a constant load timestamp.

    The month code is the partition column, and the load timestamp identifies the load that wrote the row.
    """
    return add_load_metadata(
        ParquetFolder(spark, data_dir).read("src_payments"),
        load_time,
        month_from="insert_dt",
    )


LOAD_STAMP_COLUMNS_SQL = f"SELECT *, {LOAD_METADATA_COLUMNS_SQL} FROM src_payments"


def tokenize_columns(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Tokenise each order line's email and customer number without a shuffle.

    Tokens are deterministic for a given data class and key, so they match across tables and loads. The
    plaintext columns are kept.
    """
    lines_df = (
        ParquetFolder(spark, data_dir)
        .read("src_order_lines")
        .select("order_id", "line_no", *ORDER_LINE_TOKEN_CLASSES)
    )
    return protection.tokenize_columns(lines_df, ORDER_LINE_TOKEN_CLASSES, keys.token)


def encrypt_columns(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Encrypt each payment's account and amount in place, and add the decrypted values alongside.

    Encryption is non-deterministic, so use tokens for join keys.
    """
    payments_df = ParquetFolder(spark, data_dir).read("src_payments")
    encrypted_df = protection.encrypt_columns(
        payments_df,
        protection.parse_encrypted_columns("payer_account,amount"),
        keys.column,
    )
    return encrypted_df.select(
        "*",
        decrypt(F.col("payer_account"), keys.column).alias("account_decrypted"),
        decrypt(F.col("amount"), keys.column)
        .cast(payments_df.schema["amount"].dataType)
        .alias("amount_decrypted"),
    )


def token_vault_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vault token, if any, for each order line's email.

    ``token_state`` distinguishes a missing token from a null email. The vault is not modified.
    """
    tables = ParquetFolder(spark, data_dir)
    lines_df = tables.read("src_order_lines").select(
        "order_id", "line_no", "ship_to_email"
    )
    token_state = (
        F.when(F.col("ship_to_email").isNull(), "no_value")
        .when(F.col("ship_to_email_tokenized").isNull(), "missing")
        .otherwise("found")
    )
    tokenized_df = vault.attach_tokens(
        lines_df, SENSITIVE_COLUMNS["src_order_lines"], tables.read("token_vault")
    )
    return tokenized_df.withColumn("token_state", token_state)


TOKEN_VAULT_LOOKUP_SQL = """
SELECT order_id, line_no, ship_to_email, token AS ship_to_email_tokenized,
       CASE WHEN ship_to_email IS NULL THEN 'no_value' WHEN token IS NULL THEN 'missing' ELSE 'found' END AS token_state
FROM src_order_lines LEFT JOIN (
    SELECT clear_value, min(token_value) AS token FROM token_vault WHERE data_class = 'email' GROUP BY 1
) ON ship_to_email = clear_value"""


def token_vault_extend(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Issue tokens for source values missing from the vault, and return the vault with usage counts.

    A value gets one token per data class, however many tables contain it. Existing tokens never change.
    """
    workspace = Workspace(spark, data_dir)
    usage_df = pin(
        vault.count_sensitive_values(
            (workspace.inputs.read(table), columns)
            for table, columns in SENSITIVE_COLUMNS.items()
        )
    )
    workspace.control.stage("token_vault", workspace.inputs.read("token_vault"))
    existing_df = workspace.control.read("token_vault")
    issued_df = pin(
        vault.issue_tokens_with_key(
            vault.find_missing_entries(usage_df, existing_df),
            ["email", "phone"],
            keys.token,
        )
    )
    workspace.control.append(
        "token_vault", issued_df.withColumn("issued_at", F.lit(NIGHT_RUN_TIME))
    )
    return (
        workspace.control.read("token_vault")
        .groupBy(vault.ENTRY_KEY_COLUMNS)
        .agg(F.min("token_value").alias("token_value"))
        .join(
            issued_df.select(*vault.ENTRY_KEY_COLUMNS, F.lit(True).alias("is_new")),
            vault.ENTRY_KEY_COLUMNS,
            "left",
        )
        .join(usage_df, vault.ENTRY_KEY_COLUMNS, "left")
        .fillna({"is_new": False, "use_count": 0})
    )


def tokenized_join(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Join customers to their order line totals on stored tokens, without using plaintext emails.

    The two tables are tokenised and written separately. Lines are aggregated per token before the join, so
    an address shared by many customers does not cause a many-to-many fan-out.
    """
    workspace = Workspace(spark, data_dir)

    def tokenize_and_store(table: str, column: str) -> DataFrame:
        tokenized_df = protection.tokenize_columns(
            workspace.inputs.read(table), {column: "email"}, keys.token, drop_clear=True
        )
        workspace.raw.overwrite(table, tokenized_df)
        return workspace.raw.read(table).withColumnRenamed(
            column + protection.TOKEN_SUFFIX, "token"
        )

    token_totals_df = (
        tokenize_and_store("src_order_lines", "ship_to_email")
        .groupBy("token")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("net_amount").alias("net_total"),
            F.max("insert_dt").alias("last_insert_dt"),
        )
    )
    customers_df = tokenize_and_store("src_customers", "cust_hier5_name").select(
        "customer_id", "token"
    )
    return (
        salted_lookup_join(customers_df, token_totals_df, ["token"])
        .drop("token")
        .fillna({"line_count": 0})
    )


TOKENIZED_JOIN_SQL = """
SELECT c.customer_id, count(order_id) AS line_count, sum(net_amount)::DECIMAL(24, 2) AS net_total,
       max(l.insert_dt) AS last_insert_dt
FROM src_customers c LEFT JOIN src_order_lines l ON cust_hier5_name = ship_to_email GROUP BY 1"""


def token_service_tokenize(
    spark: SparkSession,
    data_dir: str,
    keys: SecretKeys = SAMPLE_KEYS,
    connect: Callable[[], vault.TokenClient] | None = None,
) -> DataFrame:
    """Tokenise the order lines through a token service, sending each distinct value only once.

    If ``connect`` is omitted, an offline client derives the tokens from the token key.
    """
    lines_df = (
        ParquetFolder(spark, data_dir)
        .read("src_order_lines")
        .select("order_id", "line_no", *ORDER_LINE_TOKEN_CLASSES)
    )
    return vault.tokenize_by_service(
        lines_df,
        ORDER_LINE_TOKEN_CLASSES,
        connect or _make_offline_client_factory(keys.token),
    )


def _make_offline_client_factory(key: bytes) -> Callable[[], vault.TokenClient]:
    def tokenize_values(data_class: str, values: list[str]) -> list[str]:
        class_key = hmac.digest(key, data_class.encode(), "sha256")
        return [
            hmac.digest(class_key, value.encode(), "sha256").hex() for value in values
        ]

    return lambda: tokenize_values
