"""Tokenize text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalized words."""
    return text.translate(_NORMALIZATION_TABLE).split()


def tokenize_words_column(text: Column) -> Column:
    """Split a text column into arrays of normalized words."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    # Java matches this character class several times faster than a negated class of separators.
    return regexp_extract_all(lowercased, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)
