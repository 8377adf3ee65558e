"""Keyed one-way tokens (HMAC-SHA256) as Spark column expressions.

HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)) with H = SHA-256 and
K' the key padded to the 64-byte block.  Both padded keys depend only on the
secret, so they are computed once on the driver and enter the plan as
binary literals; the two hashes are Spark's built-in ``sha2``.  The whole
token is therefore computed in the JVM, vectorized with the rest of the
projection, with no Python worker.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes

# How a padded key reads in a printed plan.
PADDED_KEY_TEXT = rf"[0-9A-Fa-f]{{{2 * _BLOCK}}}"


def _padded_keys(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(value: Column, secret: str) -> Column:
    """Hex HMAC-SHA256 of a string column's UTF-8 bytes under ``secret``."""
    inner, outer = _padded_keys(secret)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_hash), 256)


def keyed_token(value: Column, secret: str, field: str) -> Column:
    """Stable pseudonym of ``value`` for one field; null stays null.

    The field name is part of the hashed message, so the same text in two
    different fields (say a name and an e-mail) gives unrelated tokens.
    """
    message = F.concat(F.lit(field + "\x1f"), value)
    return F.when(value.isNotNull(), hmac_sha256_hex(message, secret))
