"""Check the archive and encrypted file jobs against a file-by-file reference implementation."""

from collections import defaultdict

import pytest

from millrace.jobs import files as jobs
from tests.jobs import by_hand
from tests.support import to_multiset


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return by_hand.read_deliveries(spark, data_dir)


def test_zip_file_stream(spark, data_dir, files):
    assert to_multiset(jobs.zip_file_stream(spark, data_dir)) == to_multiset(
        by_hand.claims(files, ".zip")
    )


@pytest.mark.parametrize(
    "job, suffix",
    [(jobs.dat_file_stream, ".dat"), (jobs.encrypted_zip_file_stream, ".zip.aes")],
)
def test_file_streams_encrypt_customer_email(spark, data_dir, files, job, suffix):
    df = job(spark, data_dir)
    assert df.filter("customer_email = email_decrypted").isEmpty()
    decrypted_df = df.withColumn("customer_email", df.email_decrypted).drop(
        "email_decrypted"
    )
    assert to_multiset(decrypted_df) == to_multiset(by_hand.claims(files, suffix))


def test_archive_inventory(spark, data_dir, files):
    def summarize_archive(file):
        members = file.members()
        if members is None:
            return (
                file.path,
                "undecryptable" if file.payload is None else "corrupt",
                None,
                None,
                None,
            )
        totals = sum(map(len, members.values())), sum(
            len(by_hand.records(member)) for member in members.values()
        )
        return file.path, "ok" if members else "empty", len(members), *totals

    expected = [
        summarize_archive(file)
        for file in files
        if file.path.endswith((".zip", ".zip.aes"))
    ]
    assert to_multiset(jobs.archive_inventory(spark, data_dir)) == to_multiset(expected)


def test_redelivered_files(spark, data_dir, files):
    files_by_payload = defaultdict(list)
    for file in sorted(files, key=lambda file: (file.micros, file.path)):
        if file.payload and file.path.endswith((".dat", ".zip", ".zip.aes")):
            files_by_payload[file.payload].append(file)
    expected = [
        (
            duplicate.path,
            original.path,
            (duplicate.micros - original.micros) // 1_000_000,
            len(duplicates) + 1,
        )
        for original, *duplicates in files_by_payload.values()
        for duplicate in duplicates
    ]
    assert expected
    assert to_multiset(jobs.redelivered_files(spark, data_dir)) == to_multiset(expected)
