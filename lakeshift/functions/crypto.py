"""Column encryption with AES-GCM, stored as base64 text.

GCM output is random, so the same clear text encrypts differently each time:
never join, group or break ties on ciphertext. A key is kept in a file of its
own, and a query reads it there with a scalar subquery. It therefore stands in
no plan, setting or event log; keep its folder apart from the data, readable by
the jobs alone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VALID_KEY_LENGTHS = (16, 24, 32)


def store_key(spark: SparkSession, path: str, key: bytes) -> None:
    """Write a key as a table of one row; an existing one is never replaced."""
    if len(key) not in VALID_KEY_LENGTHS:
        raise ValueError(f"AES keys are 16, 24 or 32 bytes, got {len(key)}")
    spark.createDataFrame([(bytearray(key),)], "key binary").write.parquet(path)


def stored_key(spark: SparkSession, path: str) -> Column:
    """The key at ``path``, read when the query that uses it runs."""
    return spark.read.schema("key binary").parquet(path).scalar()


def encrypt(c: Column, key: Column) -> Column:
    """Base64 AES-GCM ciphertext of ``c`` without line breaks; NULL stays NULL."""
    cipher = F.aes_encrypt(c.cast("binary"), key, F.lit("GCM"))
    return F.regexp_replace(F.base64(cipher), r"[\r\n]", "")


def decrypt(c: Column, key: Column) -> Column:
    """Clear text of ``encrypt``'s output; a wrong key or altered text fails the query."""
    return F.aes_decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")


def try_decrypt(c: Column, key: Column) -> Column:
    """Like ``decrypt`` but NULL where the value does not decrypt."""
    return F.try_aes_decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")


def rekey(c: Column, old_key: Column, new_key: Column) -> Column:
    """Decrypt under ``old_key`` and encrypt under ``new_key`` in one expression."""
    return encrypt(decrypt(c, old_key), new_key)
