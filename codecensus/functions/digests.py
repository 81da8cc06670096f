"""Hashes and compact keys for strings that are only compared for equality."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

_DIGEST_BYTES = 32
_COMPACT_BYTES = 16


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text as bytes. SHA-256 has no known collisions."""
    return unhex(sha2(text, 8 * _DIGEST_BYTES))


def short_key(text: Column) -> Column:
    """Return a key of at most 32 bytes: the text itself if shorter, otherwise its digest."""
    return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest(text)
    )


def compact_key(text: Column) -> Column:
    """Return a key of at most 16 bytes: the text if it fits, otherwise its truncated digest."""
    truncated = substring(digest(text), 1, _COMPACT_BYTES)
    return when(octet_length(text) <= _COMPACT_BYTES, text.cast("binary")).otherwise(
        truncated
    )


def as_compact_key(key: Column) -> Column:
    """Convert a ``short_key`` to a ``compact_key``; a key that is already compact is unchanged."""
    truncated = substring(key, 1, _COMPACT_BYTES)
    return when(octet_length(key) == _DIGEST_BYTES, truncated).otherwise(
        compact_key(key)
    )


def hash128(value: Column) -> Column:
    """Return a 128-bit hash as a ``(high, low)`` struct, for when a digest per line is too slow.

    The chance of an accidental collision among a trillion values is below one in 10**14.
    """
    return struct(
        *(xxhash64(lit(field), value).alias(field) for field in ("high", "low"))
    )
