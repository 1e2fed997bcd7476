"""Tag and term extraction from post content. Each function scans the full text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD instead of failing the job."""
    return F.make_valid_utf8(payload.cast("string"))


def extract_lowercase_matches(content: Column | str, pattern: str) -> Column:
    """Extract and lowercase the first capture group of every match of `pattern`.

    Lowercasing runs after matching because it can map non-ASCII letters to ASCII.
    """
    return F.transform(
        F.regexp_extract_all(content, F.lit(pattern), 1), lambda token: F.lower(token)
    )


def extract_hashtags(content: Column | str) -> Column:
    """Extract the distinct hashtags, without the `#` prefix."""
    return F.array_distinct(extract_lowercase_matches(content, r"#([A-Za-z0-9_]+)"))


def extract_cashtags(content: Column | str) -> Column:
    """Extract the distinct cashtag symbols, without the `$` prefix."""
    return F.array_distinct(
        extract_lowercase_matches(content, r"\$([A-Za-z][A-Za-z0-9]*)")
    )


def extract_terms(content: Column | str) -> Column:
    """Extract all tokens of three or more ASCII letters, including duplicates."""
    return extract_lowercase_matches(content, r"([A-Za-z]{3,})")


def strip_markup(content: Column | str) -> Column:
    """Replace URLs, cashtags, hashtags and handles with spaces."""
    return F.regexp_replace(content, r"(?i:https?)://\S+|[$#@]\w+", " ")
