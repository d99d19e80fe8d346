"""Digest, size and storage-key expressions over byte and digest columns.

All are built-in Spark expressions, so they run inside whole-stage code
generation in the scan stage; no Python touches the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of an object key's last segment:
# space, tab, newline, carriage return, vertical tab and form feed.
KEY_WHITESPACE = " \t\n\r\x0b\x0c"
_STRIP = "^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$"
SHA256_PATTERN = "^[0-9a-f]{64}\\z"
SHA1_PATTERN = "^[0-9a-f]{40}\\z"
MD5_PATTERN = "^[0-9a-f]{32}\\z"


def md5_hex(content: Column) -> Column:
    return F.md5(content)


def sha1_hex(content: Column) -> Column:
    return F.sha1(content)


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def n_bytes(content: Column) -> Column:
    """Length in bytes (not characters); NULL for NULL content."""
    return F.octet_length(content).cast("long")


def shard_key(sha256: Column) -> Column:
    """``h[0:3]/h[3:6]/h[6:9]/h``; NULL for a NULL digest."""
    return F.concat(
        F.substring(sha256, 1, 3),
        F.lit("/"),
        F.substring(sha256, 4, 3),
        F.lit("/"),
        F.substring(sha256, 7, 3),
        F.lit("/"),
        sha256,
    )


def digest_from_key(key: Column) -> Column:
    """The SHA-256 named by an object key, or NULL if the key names none.

    Takes the part after the last '/', strips white space from both ends,
    lower-cases it and accepts exactly 64 hex digits.  The prefix is not
    checked, so ``legacy/<digest>`` and ``<digest>`` both count.
    """
    segment = F.lower(F.regexp_replace(F.substring_index(key, "/", -1), _STRIP, ""))
    return F.when(segment.rlike(SHA256_PATTERN), segment)
