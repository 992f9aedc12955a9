"""Authenticated encryption of export payloads with Spark's built-in AES-GCM.

``aes_encrypt`` in GCM mode prefixes a random 12-byte IV and appends a
16-byte authentication tag; ``try_aes_decrypt`` returns NULL when the tag does
not verify, so a tampered or truncated payload is detected rather than
decrypted to garbage.  Both run inside the JVM's generated code, row by row
without a Python round trip.  Keys are 16, 24 or 32 bytes; callers pass them
in (from a secret store), never from code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return F.unhex(F.lit(key.hex()))


def encrypt(col: Column | str, key: bytes) -> Column:
    """AES-GCM ciphertext (IV, ciphertext, tag) of a text or binary column; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.aes_encrypt(c.cast("binary"), _key(key), F.lit("GCM"), F.lit("DEFAULT"))


def decrypt(col: Column | str, key: bytes) -> Column:
    """Plain bytes of an AES-GCM payload; NULL when it is NULL or fails authentication."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_aes_decrypt(c, _key(key), F.lit("GCM"), F.lit("DEFAULT"))


def authentic(col: Column | str, key: bytes) -> Column:
    """Whether a payload verifies under ``key``; a NULL payload counts as authentic."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | decrypt(c, key).isNotNull()


def encrypt_columns(df: DataFrame, columns: list[str], key: bytes) -> DataFrame:
    """``df`` with each listed column replaced by its AES-GCM payload."""
    return df.withColumns({c: encrypt(c, key) for c in columns})


def decrypt_text(df: DataFrame, column: str, key: bytes, keep: list[str]) -> DataFrame:
    """``keep`` columns, the decrypted text of ``column`` and whether it was authentic."""
    return df.select(
        *keep,
        decrypt(column, key).cast("string").alias(column),
        authentic(column, key).alias("authentic"),
    )
