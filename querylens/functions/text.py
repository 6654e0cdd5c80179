"""Query text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, newline, U+00A0, U+3000, ...) plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"
_WORD = r"(?U)\S+"


def normalize_text(text: Column) -> Column:
    """Lower-case with the full Unicode mapping, then strip white space at both ends."""
    return F.regexp_replace(F.lower(text), _EDGE_SPACE, "")


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters that are not Unicode white space; NULL for NULL text."""
    return F.size(F.regexp_extract_all(text, F.lit(_WORD), 0)).cast("int")
