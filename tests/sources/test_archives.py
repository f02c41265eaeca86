import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.errors import ConfigurationError
from millrace.sources import archives
from millrace.sources.openpgp import openpgp_zip_packaging
from tests.support import KEYS, to_multiset, zipped

FILE_SCHEMA = "file_path string, file_bytes binary"
VALID_ARCHIVE = zipped(
    {"folder/": "", "folder/a.dat": "1\r\n\r\n2\n3", "nothing.dat": ""}
)


def corrupt_byte(content, offset):
    """Deliberately corrupt the content by flipping one bit of the byte at ``offset``."""
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def test_archive_is_valid_only_if_all_members_extract(frame):
    two_member_archive = zipped({"good": "1", "bad": "2" * 99})
    files = {
        "sound": VALID_ARCHIVE,
        "folders only": zipped({"folder/": ""}),
        "cut off": VALID_ARCHIVE[:-30],
        "no bytes": b"",
        "one bad member": corrupt_byte(
            two_member_archive, two_member_archive.index(b"bad") + 4
        ),
    }
    assert to_multiset(
        archives.summarize_archives(frame(files.items(), FILE_SCHEMA))
    ) == to_multiset(
        [
            ("sound", "ok", 2, 8, 3),
            ("folders only", "empty", 0, 0, 0),
            *[
                (name, "corrupt", None, None, None)
                for name in ("cut off", "no bytes", "one bad member")
            ],
        ]
    )


def test_corrupt_byte_at_any_offset_does_not_fail_job(frame):
    files_df = frame(
        [
            (str(offset), corrupt_byte(VALID_ARCHIVE, offset))
            for offset in range(len(VALID_ARCHIVE))
        ],
        FILE_SCHEMA,
    )
    assert archives.summarize_archives(files_df).count() == len(VALID_ARCHIVE)


def test_storage_error_is_not_reported_as_corrupt_archive(frame, tmp_path):
    def get_archive_state(name):
        files_df = frame(
            [(name, str(tmp_path / name))], "file_path string, location string"
        )
        return archives.summarize_archives(files_df).first().archive_state

    (tmp_path / "sound").write_bytes(VALID_ARCHIVE)
    (tmp_path / "unreachable").symlink_to(tmp_path / "unreachable")
    assert (get_archive_state("sound"), get_archive_state("gone")) == ("ok", "missing")
    with pytest.raises(PythonException, match="StorageError"):
        get_archive_state("unreachable")


def test_only_authenticated_files_are_decrypted(spark, frame):
    (ciphertext,) = (
        spark.range(1)
        .select(F.aes_encrypt(F.lit(VALID_ARCHIVE), F.lit(KEYS.file)))
        .first()
    )
    files = {
        "a.zip.aes": ciphertext,
        "bad.zip.aes": corrupt_byte(ciphertext, 20),
        "short.zip.aes": ciphertext[:5],
        "plain.zip": VALID_ARCHIVE,
    }
    decrypted_df = archives.aes_zip_packaging(KEYS.file).decrypt(
        frame(files.items(), FILE_SCHEMA)
    )
    assert to_multiset(decrypted_df) == to_multiset(
        zip(files, [VALID_ARCHIVE, None, None, VALID_ARCHIVE])
    )


def test_large_member_is_split_into_blocks_at_line_boundaries(frame):
    content = b"a line of some length\n" * (archives.BLOCK_BYTES // 10)
    archive_df = frame(
        [(zipped({"skipped": "x", "large": content}), [1])],
        "file_bytes binary, member_nos array<int>",
    )
    blocks = [row.block for row in archives.read_member_blocks(archive_df).collect()]
    assert len(blocks) == 3
    assert all(block.endswith(b"\n") for block in blocks)
    assert b"".join(blocks) == content


@pytest.mark.parametrize("key, passphrase", [("abcd", "")])
def test_invalid_private_key_fails_fast(spark, key, passphrase):
    with pytest.raises(ConfigurationError):
        openpgp_zip_packaging(spark, key, passphrase)
