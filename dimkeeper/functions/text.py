"""Decoding of message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-8 encoding of U+FFFD, seen one byte per character after a Latin-1
# decode.  A raw message may already hold valid U+FFFD characters; those are
# not decoding errors and must not be counted as such.
_REPLACEMENT_AS_LATIN1 = "ï¿½"
_REPLACEMENT = "�"


def decode_utf8(value: Column) -> Column:
    """Bytes to text, each maximal invalid subpart replaced by U+FFFD.

    ``make_valid_utf8`` follows the same replacement rule as the Unicode
    standard's recommended practice (one U+FFFD per maximal subpart).
    """
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def _count(text: Column, needle: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast("int")


def invalid_utf8_count(value: Column) -> Column:
    """Number of invalid byte sequences in ``value`` (maximal subparts).

    Every replacement character in the repaired text is either an invalid
    subpart or a valid U+FFFD that was already in the bytes; the latter are
    counted exactly on a byte-per-character (Latin-1) view of the bytes, where
    EF BF BD can only start at a character boundary.
    """
    repaired = decode_utf8(value)
    latin1 = F.decode(value, "ISO-8859-1")
    return _count(repaired, _REPLACEMENT) - _count(latin1, _REPLACEMENT_AS_LATIN1)


def byte_length(value: Column) -> Column:
    return F.octet_length(value)
