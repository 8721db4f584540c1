"""Language-agnostic text statistics covering characters, words, lines and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadstone.llm.arrays import changes, offsets_to_row_indices, row_sums
from loadstone.llm.words import Words, encode_words, split_words

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "letterless_words",
    "shouted_words",
    "marked_words",
    "stuttered_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)

# Ordinary prose punctuation, in addition to brackets, dashes and quotes. Any other punctuation counts as a symbol.
PROSE_PUNCTUATION = ".,;:!?'\"¿¡…。、，！？"

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = _KINDS = range(6)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Counts and lengths are log-scaled; the rest are ratios in [0, 1]."""
    words = split_words(texts)
    lines = _split_lines(texts)
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)
    class_counts = _count_chars_by_class(words.vocabulary)
    letters, capitals, digits, punctuation, symbols = (
        words.totals(class_counts[char_class]) for char_class in _KINDS[:_SPACE]
    )
    char_count = letters + capitals + digits + punctuation + symbols

    text_indices = offsets_to_row_indices(words.offsets)
    previous_codes = np.where(changes(text_indices), -1, np.roll(words.codes, 1))
    distinct_words, top_word_count = _count_distinct_and_mode(
        words.codes, words.offsets
    )
    bigram_codes = (
        pa.array(previous_codes.astype(np.int64) << 32 | words.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    statistics = {
        "words": np.log1p(word_count),
        "word_length": np.log1p(_safe_ratio(char_count, word_count)),
        "words_per_line": np.log1p(_safe_ratio(word_count, line_count)),
        "capitals": _safe_ratio(capitals, char_count),
        "digits": _safe_ratio(digits, char_count),
        "punctuation": _safe_ratio(punctuation, char_count),
        "symbols": _safe_ratio(symbols, char_count),
        "letterless_words": _safe_ratio(
            words.totals(class_counts[_LETTER] + class_counts[_CAPITAL] == 0),
            word_count,
        ),
        "shouted_words": _safe_ratio(
            words.totals((class_counts[_CAPITAL] > 1) & (class_counts[_LETTER] == 0)),
            word_count,
        ),
        "marked_words": _safe_ratio(
            words.totals(2 * class_counts[_SYMBOL] + class_counts[_PUNCTUATION] > 1),
            word_count,
        ),
        "stuttered_words": _safe_ratio(
            row_sums(previous_codes == words.codes, words.offsets), word_count
        ),
        "commonest_word": _safe_ratio(np.maximum(top_word_count - 1, 0), word_count),
        "repeated_words": _safe_ratio(word_count - distinct_words, word_count),
        "repeated_pairs": _safe_ratio(
            word_count - _count_distinct_and_mode(bigram_codes, words.offsets)[0],
            word_count,
        ),
        "repeated_lines": _safe_ratio(
            line_count - _count_distinct_and_mode(lines.codes, lines.offsets)[0],
            line_count,
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _split_lines(texts: pa.Array) -> Words:
    """Split texts into non-blank lines, treating each line as a single token."""
    raw_lines = pc.split_pattern(texts, "\n")
    encoded = raw_lines.flatten().dictionary_encode()
    lines = Words(
        encoded.dictionary, encoded.indices.to_numpy(), raw_lines.offsets.to_numpy()
    )
    return lines.respelled(pc.ascii_trim_whitespace(encoded.dictionary))


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in PROSE_PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return _PUNCTUATION
    return _SPACE if category[0] == "Z" else _SYMBOL


def _count_chars_by_class(vocabulary: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per word."""
    encoded = encode_words(vocabulary)
    char_classes = np.array(
        [_classify_char(character) for character in encoded.alphabet]
    )[encoded.codes]
    flat_indices = char_classes * len(vocabulary) + offsets_to_row_indices(
        encoded.offsets
    )
    return np.bincount(flat_indices, minlength=len(_KINDS) * len(vocabulary)).reshape(
        len(_KINDS), -1
    )


def _count_distinct_and_mode(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    keys = np.sort(offsets_to_row_indices(offsets) << 32 | codes)
    group_starts = np.flatnonzero(changes(keys))
    row_indices = keys[group_starts] >> 32
    mode_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(mode_counts, row_indices, np.diff(group_starts, append=len(keys)))
    return np.bincount(row_indices, minlength=len(mode_counts)), mode_counts
