"""Tokens and ciphertext as native expressions, so protecting a column needs no shuffle or Python."""

import hmac
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.errors import ConfigurationError

AES_KEY_BYTES = (16, 24, 32)

# Block size of SHA-256 and the inner and outer pads of HMAC (RFC 2104).
HMAC_BLOCK_BYTES = 64
HMAC_INNER_PAD = 0x36
HMAC_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class SecretKeys:
    """The caller's secrets. One that is left out only stops the loads that need it."""

    token: bytes | None = field(default=None, repr=False)
    column: bytes | None = field(default=None, repr=False)
    file: bytes | None = field(default=None, repr=False)


def token(value: Column, data_class: str, key: bytes | None) -> Column:
    """A stable one-way token: HMAC-SHA256 of the value's text, in hexadecimal; null for null.

    Each data class has its own key, derived from ``key``, so tokens of one class can be joined
    across tables and loads while those of different classes cannot.
    """
    if not key:
        raise ConfigurationError("tokenising needs a token key")
    class_key = hmac.digest(key, data_class.encode(), "sha256").ljust(
        HMAC_BLOCK_BYTES, b"\0"
    )

    def keyed_hash(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in class_key)), message), 256
        )

    return keyed_hash(
        HMAC_OUTER_PAD, F.unhex(keyed_hash(HMAC_INNER_PAD, _to_utf8_bytes(value)))
    )


def encrypt(value: Column, key: bytes | None) -> Column:
    """The value's text under AES-GCM with a fresh nonce, as one line of base64; null for null."""
    sealed = F.base64(
        F.aes_encrypt(_to_utf8_bytes(value), _aes_key_literal(key), F.lit("GCM"))
    )
    return F.replace(sealed, F.lit("\r\n"))


def decrypt(ciphertext: Column, key: bytes | None) -> Column:
    """The text that ``encrypt`` was given. A wrong key or altered ciphertext fails the query."""
    return F.aes_decrypt(
        F.unbase64(ciphertext), _aes_key_literal(key), F.lit("GCM")
    ).cast("string")


def try_decrypt_file(content: Column, key: bytes | None) -> Column:
    """The payload of an AES-GCM file (nonce, ciphertext, tag); null if it is not authentic."""
    return F.try_aes_decrypt(content, _aes_key_literal(key), F.lit("GCM"))


def _to_utf8_bytes(value: Column) -> Column:
    return value.cast("string").cast("binary")


def _aes_key_literal(key: bytes | None) -> Column:
    if key is None or len(key) not in AES_KEY_BYTES:
        raise ConfigurationError("an encryption key must have 16, 24 or 32 bytes")
    return F.lit(key)
