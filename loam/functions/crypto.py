"""Cryptographic column functions: AES, SHA-256, HMAC-SHA256 and base64 without line breaks.

Keys are derived once on the driver (PBKDF2 or scrypt from ``hashlib``) and
enter the plan as binary literals; :func:`hide_keys` makes Spark redact such
values from plan text and logs. Everything per row runs in Spark's built-in
``aes_encrypt``/``aes_decrypt`` and ``sha2`` expressions.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Key derivation parameters: PBKDF2-HMAC-SHA256 rounds, key and salt sizes in bytes.
PBKDF2_ROUNDS = 100_000
KEY_BYTES = 32
SALT_BYTES = 16
# scrypt cost parameters (n, r, p).
SCRYPT_N, SCRYPT_R, SCRYPT_P = 16384, 8, 1
# HMAC-SHA256 block size and pads.
HMAC_BLOCK = 64
IPAD, OPAD = 0x36, 0x5C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hide_keys(spark: SparkSession) -> None:
    """Redact long hex runs (binary key literals) from plan text, logs and the UI."""
    spark.conf.set("spark.sql.redaction.string.regex", "(?i)[0-9a-f]{32,}")


def new_salt() -> bytes:
    """A random salt."""
    return os.urandom(SALT_BYTES)


def derive_key(password: str | bytes, salt: bytes, method: str = "pbkdf2") -> bytes:
    """A 256-bit key from a password: PBKDF2-HMAC-SHA256 (100,000 rounds) or scrypt."""
    secret = password.encode("utf-8") if isinstance(password, str) else password
    if method == "pbkdf2":
        return hashlib.pbkdf2_hmac("sha256", secret, salt, PBKDF2_ROUNDS, KEY_BYTES)
    if method == "scrypt":
        return hashlib.scrypt(secret, salt=salt, n=SCRYPT_N, r=SCRYPT_R, p=SCRYPT_P, dklen=KEY_BYTES)
    raise ValueError(f"unknown key derivation: {method}")


def b64(c) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(_col(c)), "[\r\n]", "")


def from_b64(c) -> Column:
    """Base64 text to bytes; malformed text gives NULL instead of failing."""
    return F.try_to_binary(_col(c), F.lit("base64"))


def utf8(c) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(_col(c), "UTF-8")


def aes_cbc_encrypt(c, key: bytes) -> Column:
    """AES-CBC with PKCS7 padding and a random IV; the IV leads the ciphertext bytes."""
    return F.aes_encrypt(utf8(c), F.lit(key), F.lit("CBC"), F.lit("PKCS"))


def aes_cbc_decrypt(c, key: bytes | Column) -> Column:
    """Inverse of :func:`aes_cbc_encrypt` on bytes; a failure (bad padding) gives NULL.

    CBC does not authenticate, so a wrong key can still decrypt to garbage;
    pair it with an HMAC when tampering must be detected.
    """
    return F.try_aes_decrypt(_col(c), key if isinstance(key, Column) else F.lit(key), F.lit("CBC"), F.lit("PKCS"))


def aes_gcm_encrypt(c, key: bytes) -> Column:
    """AES-GCM with a random nonce leading the ciphertext and tag bytes."""
    return F.aes_encrypt(utf8(c), F.lit(key), F.lit("GCM"))


def aes_gcm_decrypt(c, key: bytes) -> Column:
    """Authenticated decryption; a wrong key or altered bytes give NULL."""
    return F.try_aes_decrypt(_col(c), F.lit(key), F.lit("GCM"))


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text (NULL stays NULL)."""
    return F.sha2(utf8(c), 256)


def hmac_sha256(c, key: bytes) -> Column:
    """HMAC-SHA256 of bytes under ``key``, as bytes.

    HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)) with K' the key
    zero-padded to the 64-byte block (hashed first when longer), built from
    two nested ``sha2`` calls.
    """
    if len(key) > HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK, b"\0")
    inner_pad = bytes(b ^ IPAD for b in key)
    outer_pad = bytes(b ^ OPAD for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), _col(c)), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def hmac_sign(c, key: bytes) -> Column:
    """Base64 HMAC-SHA256 signature of the UTF-8 text."""
    return b64(hmac_sha256(utf8(c), key))


def hmac_verify(c, signature, key: bytes) -> Column:
    """Whether a base64 signature matches the text; malformed signatures verify as false."""
    expected = hmac_sha256(utf8(c), key)
    return F.coalesce(from_b64(signature) == expected, F.lit(False))
