"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    when,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, preserving order. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def byte_count(text: Column | str) -> Column:
    return octet_length(null_to_empty(text)).cast("long")


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or deduplication key."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)


def indexes(size: Column) -> Column:
    """Return the array ``[0, 1, ..., size - 1]``, or an empty array if ``size`` is not positive."""
    return when(size > 0, sequence(lit(0), size - 1)).otherwise(
        array().cast("array<int>")
    )


def between(items: Column, start: Column, end: Column) -> Column:
    """Slice an array from ``start`` (inclusive) to ``end`` (exclusive), using zero-based indexes."""
    return F.slice(items, start + 1, greatest(end - start, lit(0)))
