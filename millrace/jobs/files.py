"""Landing zone jobs: streaming ingestion of claim files, and reports on delivered files."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.crypto import SecretKeys, decrypt
from millrace.jobs.workspace import SAMPLE_KEYS, Workspace
from millrace.loads.configuration import ENTITIES_TABLE
from millrace.sources import landing
from millrace.sources.archives import PLAIN, ZIP, aes_zip_packaging, summarize_archives
from millrace.sources.delimited import (
    LINE_COLUMN,
    extract_numbered_lines,
    find_rejected_lines,
)
from millrace.sources.tables import ParquetFolder
from millrace.streaming.files import FileFeed, load_validated_files, load_files

CLAIM_FOLDER = "/landing/claims"
CLAIM_PATTERN = "CLAIM"
TYPED_CLAIM_SCHEMA = StructType(
    [
        StructField(
            "claim_id", LongType(), nullable=False, metadata={"pattern": "[0-9]{1,18}"}
        ),
        StructField("serial_no", StringType()),
        StructField("customer_email", StringType()),
        StructField("country_code", StringType()),
        StructField("amount", DecimalType(14, 2)),
        StructField("opened_at", TimestampType()),
        StructField("description", StringType()),
    ]
)
TEXT_CLAIM_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TYPED_CLAIM_SCHEMA.names]
)

CLAIM_LINES_CTE = r"""files AS (
    SELECT file_path, modified_at, regexp_split_to_array(decode(file_bytes), '\r?\n') AS texts FROM landing_files
    WHERE regexp_full_match(file_path, '/landing/claims/[^/]*CLAIM[^/]*[.]dat')),
lines AS (
    SELECT *, string_split(line_text, chr(28)) AS f
    FROM (SELECT file_path, modified_at, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line_text
          FROM files)
    WHERE line_text <> ''),
judged AS (
    SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count'
                   WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'claim_id'
                   WHEN NOT regexp_full_match(f[5], '(-?[0-9]{1,12}([.][0-9]{1,2})?)?') THEN 'amount'
                   WHEN f[6] <> coalesce(strftime(try_cast(f[6] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')
                   THEN 'opened_at' END AS reason
    FROM lines)"""


def build_claim_feed(work: Workspace, **settings) -> FileFeed:
    """Build the claim feed for a workspace's landing zone, with string columns unless overridden by ``settings``."""
    return replace(
        FileFeed(work.landing_root, CLAIM_FOLDER, CLAIM_PATTERN, TEXT_CLAIM_SCHEMA),
        **settings,
    )


def dat_file_stream(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Stream the delimited claim files into a bronze table, encrypting the email column.

    Fields are loaded as strings without validation. Returns the table with an added decrypted email
    column.
    """
    return _with_decrypted_email(
        _stream_claims(spark, data_dir, keys, encrypt=("customer_email",)), keys
    )


def zip_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the zipped claim files into a bronze table, skipping corrupt archives.

    A redelivered archive has the same member names, so deduplicating by member name prevents duplicate
    claims. Returns the table.
    """
    return _stream_claims(spark, data_dir, SecretKeys(), packaging=ZIP)


def encrypted_zip_file_stream(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Stream the encrypted claim archives: decrypt, unzip, parse, and re-encrypt the email column.

    Files that fail authentication are recorded and produce no rows. Returns the table with an added
    decrypted email column.
    """
    claims_df = _stream_claims(
        spark,
        data_dir,
        keys,
        packaging=aes_zip_packaging(keys.file),
        encrypt=("customer_email",),
    )
    return _with_decrypted_email(claims_df, keys)


def file_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the claim stream three times as files arrive, and report which run loaded each file.

    The first run sees the first quarter's files, the second sees all files, and the third sees no new
    files. Each run relies only on the checkpoint to skip files that were already processed.
    """
    workspace = Workspace(spark, data_dir)
    sink = workspace.sink("claims")
    is_first_quarter = F.col("modified_at") < datetime(2024, 4, 1, tzinfo=UTC)
    for run_no, file_filter in enumerate(
        [is_first_quarter, ~is_first_quarter, None], start=1
    ):
        if file_filter is not None:
            _stage_claim_files(workspace, file_filter)
        load_files(build_claim_feed(workspace), sink, labels={"run_no": F.lit(run_no)})
    return (
        sink.read()
        .groupBy("file_path", "run_no")
        .agg(F.count("*").alias("rows_loaded"))
    )


FILE_STREAM_RESTART_SQL = f"""
WITH {CLAIM_LINES_CTE}
SELECT file_path, if(modified_at < TIMESTAMPTZ '2024-04-01 00:00:00+00', 1, 2) AS run_no, count(*) AS rows_loaded
FROM lines GROUP BY ALL"""


def typed_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delimited claim files into a typed table, quarantining lines that fail schema validation.

    Every non-empty line is either loaded or quarantined, never both. Returns the typed table.
    """
    workspace = Workspace(spark, data_dir)
    _stage_claim_files(workspace, F.lit(True))
    load_validated_files(
        build_claim_feed(workspace, schema=TYPED_CLAIM_SCHEMA), workspace.sink("claims")
    )
    return workspace.sink("claims").read()


TYPED_CLAIMS_STREAM_SQL = f"""
WITH {CLAIM_LINES_CTE}
SELECT file_path, f[1]::BIGINT AS claim_id, nullif(f[2], '') AS serial_no, nullif(f[3], '') AS customer_email,
       nullif(f[4], '') AS country_code, nullif(f[5], '')::DECIMAL(14, 2) AS amount,
       nullif(f[6], '')::TIMESTAMP AT TIME ZONE 'UTC' AS opened_at, nullif(f[7], '') AS description
FROM judged WHERE reason IS NULL"""


def rejected_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine claim lines that fail schema validation, with location and reason for the sender to correct.

    Line numbers count empty lines, so they match those in a text editor. Returns the quarantine table.
    """
    workspace = Workspace(spark, data_dir)
    files_df = workspace.inputs.read("landing_files").filter(
        landing.matches_file_filter(CLAIM_FOLDER, CLAIM_PATTERN, PLAIN.suffix)
    )
    rejected_df = find_rejected_lines(
        extract_numbered_lines(files_df), TYPED_CLAIM_SCHEMA
    )
    workspace.bronze.overwrite(
        "claims_quarantine",
        rejected_df.select("file_path", "line_no", "reason", LINE_COLUMN),
    )
    return workspace.bronze.read("claims_quarantine")


REJECTED_CLAIM_LINES_SQL = f"""
WITH {CLAIM_LINES_CTE} SELECT file_path, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""


def landing_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match landing files to the entities that would load them, by folder, pattern and suffix.

    Returns one row per match. Unmatched files are omitted, and a file can match several entities.
    """
    tables = ParquetFolder(spark, data_dir)
    return landing.match_files_to_entities(
        tables.read(ENTITIES_TABLE), tables.read("landing_files")
    )


LANDING_FILE_SELECTION_SQL = """
WITH rules AS (
    SELECT job_id, volume_details['working_dir'] AS folder, volume_details['file_pattern'] AS pattern,
           CASE WHEN volume_details['is_encrypted'] = 'Y' THEN 'decrypt'
                WHEN volume_details['is_zipped'] = 'Y' THEN 'unzip' ELSE 'plain' END AS handling,
           CASE handling WHEN 'decrypt' THEN '.zip.aes' WHEN 'unzip' THEN '.zip' ELSE '.dat' END AS suffix
    FROM load_entities)
SELECT job_id, file_path, handling, octet_length(file_bytes) AS size_bytes
FROM rules JOIN landing_files ON regexp_extract(file_path, '^(.*)/', 1) = folder
WHERE contains(string_split(file_path, '/')[-1], pattern) AND ends_with(file_path, suffix)"""


def archive_inventory(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Summarize the state and contents of every delivered archive, plain or encrypted.

    The state is 'undecryptable', 'corrupt', 'empty' or 'ok'. Archives in the first two states need to be
    redelivered by the sender.
    """
    files_df = ParquetFolder(spark, data_dir).read("landing_files")
    return summarize_archives(
        aes_zip_packaging(keys.file).decrypt(
            files_df.filter(landing.handling().isin("unzip", "decrypt"))
        )
    )


def redelivered_files(
    spark: SparkSession, data_dir: str, keys: SecretKeys = SAMPLE_KEYS
) -> DataFrame:
    """Find files that duplicate an earlier file's payload under a different path.

    Plain files are tracked by path, so these duplicates would be loaded twice. Encrypted files are
    compared after decryption because the ciphertext differs for each delivery.
    """
    files_df = ParquetFolder(spark, data_dir).read("landing_files")
    return landing.find_duplicate_files(
        aes_zip_packaging(keys.file).decrypt(
            files_df.filter(landing.handling().isNotNull())
        )
    )


def _stage_claim_files(work: Workspace, file_filter: Column) -> None:
    """Stage the claim folder's files that match ``file_filter``; file name filtering is left to the stream."""
    files_df = work.inputs.read("landing_files").filter(
        F.col("file_path").startswith(f"{CLAIM_FOLDER}/")
    )
    landing.write_landing_files(files_df.filter(file_filter), work.landing_root)


def _stream_claims(
    spark: SparkSession, data_dir: str, keys: SecretKeys, **settings
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    _stage_claim_files(workspace, F.lit(True))
    load_files(
        build_claim_feed(workspace, **settings), workspace.sink("claims"), keys.column
    )
    return workspace.sink("claims").read()


def _with_decrypted_email(claims_df: DataFrame, keys: SecretKeys) -> DataFrame:
    return claims_df.withColumn(
        "email_decrypted", decrypt(F.col("customer_email"), keys.column)
    )
