"""Normalize and compare user-entered text."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks of accented Latin letters, and letters with no decomposition, such as those with a stroke.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_NON_DECOMPOSABLE_LETTERS = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}


def _build_ascii_folding_map() -> dict[str, str]:
    accented = (chr(code_point) for block in _LATIN_BLOCKS for code_point in block)
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in accented}
    return {
        letter: base for letter, base in bases.items() if base in string.ascii_lowercase
    } | _NON_DECOMPOSABLE_LETTERS


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_code(text: Column, code: str) -> Column:
    """Check whether ``text`` equals the uppercase ``code``, ignoring case and surrounding spaces."""
    return F.upper(F.trim(text)) == code


def plain_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words and numbers with accents stripped. Handles both NFC and NFD input."""
    folding_map = _build_ascii_folding_map()
    without_marks = F.regexp_replace(F.lower(text), r"[\u0300-\u036f]", "")
    normalized = F.translate(
        without_marks, "".join(folding_map), "".join(folding_map.values())
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
