"""Regular expressions and token expressions for text and raw lines.

All patterns are Java regular expressions evaluated inside the JVM. ``\\s`` in
Java means exactly space, tab, line feed, carriage return, form feed and
vertical tab, the whitespace set these jobs split on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters or digits, or any other single non-space character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
# A term is a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Only letters.
ALPHA_PATTERN = r"^\p{L}+$"
# Decimal number text: optional sign, digits, optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove whitespace at both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ws_tokens(c: Column) -> Column:
    """Whitespace-separated tokens; an empty or blank line has none.

    Splitting on runs of whitespace and dropping the empty pieces (which only
    leading or trailing whitespace makes) equals stripping first, in one pass.
    """
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"\s+"), lambda t: t != "")


def word_count_words(c: Column) -> Column:
    """Batch word-count words of a text: split on whitespace, lower-case, keep a-z only."""
    cleaned = F.transform(F.split(F.coalesce(c, F.lit("")), r"\s+"),
                          lambda t: F.regexp_replace(F.lower(t), "[^a-z]", ""))
    return F.filter(cleaned, lambda t: t != "")


def tokens(c: Column) -> Column:
    """Word and punctuation tokens of a text, in order."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def terms(c: Column) -> Column:
    """Lower-cased terms of a text for counting and TF-IDF."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TERM_PATTERN), 0)


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)
