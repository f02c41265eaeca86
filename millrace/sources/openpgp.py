"""Decrypt OpenPGP files (RFC 4880) on the executors without an external program.

Supports version 4 RSA keys and integrity-protected AES messages. Python only parses packets
and unwraps the session key; Spark runs the AES operations. Signatures are skipped, not verified.
"""

import base64
import bz2
import hashlib
import hmac
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import ConfigurationError
from millrace.sources.archives import MAX_ENCRYPTED_BYTES, Packaging

# Packet tags, algorithm IDs and sizes from RFC 4880.
SESSION_KEY = 1
SECRET_KEY = 5
SECRET_SUBKEY = 7
COMPRESSED = 8
LITERAL = 11
PROTECTED_DATA = 18
RSA_ALGORITHM_IDS = (1, 2)
AES_KEY_BYTES = {7: 16, 8: 24, 9: 32}
HASH_ALGORITHMS = {2: "sha1", 8: "sha256", 9: "sha384", 10: "sha512", 11: "sha224"}
DECOMPRESSORS = {
    1: lambda: zlib.decompressobj(-15),
    2: zlib.decompressobj,
    3: bz2.BZ2Decompressor,
}
UNPROTECTED = 0
PROTECTED_WITH_SHA1 = 254
ITERATED_AND_SALTED = 3
AES_BLOCK, SHA1_BYTES = 16, 20
WILDCARD_KEY_ID = bytes(8)

MALFORMED_MESSAGE_ERRORS = (ValueError, LookupError, OSError, zlib.error)


@dataclass(frozen=True, repr=False)
class RsaKey:
    """An unlocked RSA private key."""

    key_id: bytes
    d: int
    p: int
    q: int

    def decrypt(self, ciphertext: int) -> bytes:
        """Perform raw RSA decryption using the Chinese remainder theorem."""
        m_p, m_q = (
            pow(ciphertext, self.d % (prime - 1), prime) for prime in (self.p, self.q)
        )
        message = m_p + self.p * ((m_q - m_p) * pow(self.p, -1, self.q) % self.q)
        return message.to_bytes(((self.p * self.q).bit_length() + 7) // 8)


def openpgp_zip_packaging(
    spark: SparkSession, private_key: str, passphrase: str
) -> Packaging:
    """Return the packaging for '.zip.gpg' files, given an armored private key. Fails fast on a wrong passphrase."""
    try:
        secret_key_packets = [
            body
            for tag, body in _iter_packets(_dearmor(private_key))
            if tag in (SECRET_KEY, SECRET_SUBKEY)
        ]
        keys = [
            _unlock_private_key(spark, body, passphrase)
            for body in secret_key_packets
            if body[0] == 4 and body[5] in RSA_ALGORITHM_IDS
        ]
    except MALFORMED_MESSAGE_ERRORS as error:
        raise ConfigurationError("the OpenPGP private key cannot be read") from error
    if not keys:
        raise ConfigurationError("the OpenPGP key block holds no private RSA key")
    return Packaging(
        ".zip.gpg", zipped=True, decrypt=lambda files: decrypt_messages(files, keys)
    )


def decrypt_messages(files_df: DataFrame, keys: Sequence[RsaKey]) -> DataFrame:
    """Replace ``file_bytes`` with the decrypted payload; null if the message is corrupt or for another recipient."""

    @F.pandas_udf("session_key binary, ciphertext binary")
    def parse_message_udf(messages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_parse_message(message, keys) for message in messages],
            columns=["session_key", "ciphertext"],
        )

    @F.pandas_udf("binary")
    def extract_payload_udf(ciphertexts: pd.Series, keystreams: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(_extract_payload, ciphertexts, keystreams)), dtype=object
        )

    ciphertext = F.col("_envelope.ciphertext")
    return (
        files_df.withColumn("_envelope", parse_message_udf("file_bytes"))
        .withColumn(
            "file_bytes",
            extract_payload_udf(
                ciphertext, _cfb_keystream(ciphertext, F.col("_envelope.session_key"))
            ),
        )
        .drop("_envelope")
    )


def _cfb_keystream(
    ciphertext: Column, key: Column, iv: bytes = bytes(AES_BLOCK)
) -> Column:
    """Compute the CFB keystream: each block is the encryption of the previous ciphertext block, starting with the IV."""
    return F.aes_encrypt(F.concat(F.lit(iv), ciphertext), key, F.lit("ECB"))


def _decrypt_and_verify(ciphertext: bytes, keystream: bytes) -> bytes:
    """Return the plaintext after verifying and stripping its trailing SHA-1 digest."""
    keystream_array = np.frombuffer(keystream, np.uint8, len(ciphertext))
    plaintext = (np.frombuffer(ciphertext, np.uint8) ^ keystream_array).tobytes()
    body = plaintext[:-SHA1_BYTES]
    digest = plaintext[-SHA1_BYTES:]
    if not hmac.compare_digest(hashlib.sha1(body).digest(), digest):
        raise ValueError("wrong key or altered data")
    return body


def _parse_message(
    message: bytes, keys: Sequence[RsaKey]
) -> tuple[bytes | None, bytes | None]:
    try:
        packets = list(_iter_packets(message))
        session_key_packets = [
            body
            for tag, body in packets
            if tag == SESSION_KEY and body[9] in RSA_ALGORITHM_IDS
        ]
        candidates = [
            (body, key)
            for body in session_key_packets
            for key in keys
            if body[1:9] in (key.key_id, WILDCARD_KEY_ID)
        ]
        session_keys = (_decrypt_session_key(body, key) for body, key in candidates)
        return next(filter(None, session_keys), None), dict(packets)[PROTECTED_DATA][1:]
    except MALFORMED_MESSAGE_ERRORS:
        return None, None


def _decrypt_session_key(packet: bytes, key: RsaKey) -> bytes | None:
    padded = key.decrypt(_read_mpi(io.BytesIO(packet[10:])))
    unpadded = padded[2:].partition(b"\0")[2]
    session_key = unpadded[1:-2]
    checksum = int.from_bytes(unpadded[-2:])
    is_well_formed = (
        padded[:2] == b"\0\2"
        and unpadded
        and AES_KEY_BYTES.get(unpadded[0]) == len(session_key)
    )
    return session_key if is_well_formed and sum(session_key) == checksum else None


def _extract_payload(ciphertext: bytes | None, keystream: bytes | None) -> bytes | None:
    if keystream is None:
        return None
    try:
        # Strip the leading random block and two check bytes, and the digest packet's trailing two-byte header.
        packets = dict(
            _iter_packets(
                _decrypt_and_verify(ciphertext, keystream)[AES_BLOCK + 2 : -2]
            )
        )
        if COMPRESSED in packets:
            packets = dict(
                _iter_packets(
                    _decompress(packets[COMPRESSED][0], packets[COMPRESSED][1:])
                )
            )
        literal_packet = packets[LITERAL]
        # Skip the format byte, the length-prefixed file name and the four-byte timestamp.
        return literal_packet[2 + literal_packet[1] + 4 :]
    except MALFORMED_MESSAGE_ERRORS:
        return None


def _decompress(algorithm_id: int, data: bytes) -> bytes:
    if algorithm_id == 0:
        return data
    decompressor = DECOMPRESSORS[algorithm_id]()
    content = decompressor.decompress(data, MAX_ENCRYPTED_BYTES)
    if not decompressor.eof:
        raise ValueError("cut off, or too large to hold")
    return content


def _unlock_private_key(spark: SparkSession, packet: bytes, passphrase: str) -> RsaKey:
    stream = io.BytesIO(packet)
    # Skip the public key fields: version, creation time and algorithm, then the modulus and exponent.
    stream.seek(6)
    _read_mpi(stream)
    _read_mpi(stream)
    public_key = packet[: stream.tell()]
    key_id = hashlib.sha1(b"\x99" + len(public_key).to_bytes(2) + public_key).digest()[
        -8:
    ]
    (s2k_usage,) = _read_exact(stream, 1)
    if s2k_usage != UNPROTECTED:
        cipher_id, s2k_type, hash_id = _read_exact(stream, 3)
        if (s2k_usage, s2k_type) != (PROTECTED_WITH_SHA1, ITERATED_AND_SALTED):
            raise ValueError("unsupported protection of the private key")
        salt, (coded_count,), iv, ciphertext = (
            _read_exact(stream, 8),
            _read_exact(stream, 1),
            _read_exact(stream, AES_BLOCK),
            stream.read(),
        )
        key = _derive_s2k_key(
            salt + passphrase.encode(), coded_count, HASH_ALGORITHMS[hash_id]
        )[: AES_KEY_BYTES[cipher_id]]
        (keystream,) = (
            spark.range(1)
            .select(_cfb_keystream(F.lit(ciphertext), F.lit(key), iv))
            .first()
        )
        stream = io.BytesIO(_decrypt_and_verify(ciphertext, keystream))
    return RsaKey(key_id, d=_read_mpi(stream), p=_read_mpi(stream), q=_read_mpi(stream))


def _derive_s2k_key(
    salted_passphrase: bytes, coded_count: int, hash_name: str
) -> bytes:
    byte_count = max(
        (16 + (coded_count & 15)) << ((coded_count >> 4) + 6), len(salted_passphrase)
    )
    hash_input = (salted_passphrase * (byte_count // len(salted_passphrase) + 1))[
        :byte_count
    ]
    return b"".join(
        hashlib.new(hash_name, prefix + hash_input).digest() for prefix in (b"", b"\0")
    )


def _dearmor(text: str) -> bytes:
    """Decode the base64 body of an ASCII-armored block, skipping the BEGIN/END lines, headers and checksum."""
    lines = (line.strip() for line in text.splitlines())
    return base64.b64decode(
        "".join(line for line in lines if re.fullmatch("[A-Za-z0-9+/]*=*", line))
    )


def _iter_packets(data: bytes) -> Iterator[tuple[int, bytes]]:
    stream = io.BytesIO(data)
    while header := stream.read(1):
        if header[0] < 0x80:
            raise ValueError("not an OpenPGP packet")
        if header[0] & 0x40:
            yield header[0] & 0x3F, b"".join(_iter_body_chunks(stream))
        else:
            tag = header[0] >> 2 & 0x0F
            length_type = header[0] & 3
            yield tag, (
                stream.read()
                if length_type == 3
                else _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 1 << length_type))
                )
            )


def _iter_body_chunks(stream: io.BytesIO) -> Iterator[bytes]:
    while 224 <= (length := _read_exact(stream, 1)[0]) < 255:
        yield _read_exact(stream, 1 << (length & 0x1F))
    if length == 255:
        length = int.from_bytes(_read_exact(stream, 4))
    elif length >= 192:
        length = ((length - 192) << 8) + _read_exact(stream, 1)[0] + 192
    yield _read_exact(stream, length)


def _read_mpi(stream: io.BytesIO) -> int:
    bit_length = int.from_bytes(_read_exact(stream, 2))
    return int.from_bytes(_read_exact(stream, (bit_length + 7) // 8))


def _read_exact(stream: io.BytesIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("the packet is cut off")
    return data
