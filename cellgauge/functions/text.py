"""Text expressions. Tokens are character bigrams because Japanese has no spaces between words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

# A lookahead finds overlapping bigrams in one pass. Neither pattern matches half a surrogate pair.
CHAR_BIGRAM_PATTERN = r"(?=(\P{Cs}{2}))"
ALPHANUMERIC_BIGRAM_PATTERN = r"(?=([\p{L}\p{N}]{2}))"


def character_bigrams(text: Column) -> Column:
    """Extract all code point bigrams in order, including duplicates."""
    return regexp_extract_all(text, lit(CHAR_BIGRAM_PATTERN), 1)


def search_terms(text: Column) -> Column:
    """Extract all alphanumeric bigrams from the lowercased text, including duplicates."""
    return regexp_extract_all(lower(text), lit(ALPHANUMERIC_BIGRAM_PATTERN), 1)


def concat_text(*columns: str) -> Column:
    """Concatenate columns with spaces; nulls become empty strings and keep their separator."""
    return concat_ws(" ", *[coalesce(column, lit("")) for column in columns])


def strip(text: Column) -> Column:
    """Trim spaces, ideographic spaces, tabs and line endings; ``trim`` only removes spaces."""
    return btrim(text, lit(" \u3000\t\r\n"))
