"""Deobfuscate words such as "1d10t", "i d i o t", "id iot" or "idiooot" with a noisy-channel model.

Each observed character has several candidate decodings: itself, a letter it resembles, or a deletion
if it is a repeat or a separator within a word. The candidates form a lattice. Viterbi decoding finds
the minimum-cost path, where the cost is the channel cost of the obfuscations plus the cost of the
decoded word under a character language model fitted on the corpus. Costs are negative natural logarithms.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from loadstone.llm.arrays import (
    changes,
    chunk_slices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    sizes_to_offsets,
)
from loadstone.llm.tasks import (
    split_batches,
    apply_text_udf,
    sum_over_partitions,
    sanitise_text,
)
from loadstone.llm.words import EncodedWords, Words, encode_words, split_words

# Maps digits, symbols, and Cyrillic and Greek look-alikes to the letters they may represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e"},
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
        "ο": "o",
    },
}
# Separators that may be inserted between letters. The no-break space marks the gaps in spaced-out words.
GAP_MARKER = "\N{NO-BREAK SPACE}"
FILLERS = (
    ".-_*~/|+"
    + GAP_MARKER
    + "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
)

# Channel model: the cost of each way a character can be written.
HOMOGLYPH_COST = 2.5
FILLER_COST = 3.5
BREAK_COST = 6.0
FIRST_REPEAT_COST = 6.0
FURTHER_REPEAT_COST = 0.5
DIGIT_COST = 2.3
PUNCTUATION_COST = 3.0
SYMBOL_COST = 7.0

# Language model symbols: end-of-word, a to z, any digit, and twelve buckets for all other letters.
NUM_SYMBOLS = 40
NGRAM_ORDER = 4
_END, _DIGIT = 0, 27
_NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Long words are split into segments, which are decoded in vectorised batches. Both sizes are in characters.
SEGMENT_LENGTH = 96
DECODE_BATCH_SIZE = 200_000

_EPSILON_SYMBOL = 0
_SPACED_CHARS_PATTERN = re.compile(r"(?<!\S)\S(?: \S(?!\w)){2,}")


class _Lattice(NamedTuple):
    """Candidate decodings and their costs per alphabet character, plus the skip cost per input position."""

    codes: np.ndarray
    points: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray
    skip_costs: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. ``costs[context, symbol]`` is a symbol's cost given the previous three in the word."""

    costs: np.ndarray

    def restored(self, column: str = "text") -> Column:
        """Return the deobfuscated text as lowercase, single-spaced words. Null becomes an empty string."""
        return apply_text_udf(self.restore, "string", column)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate an Arrow array of texts, decoding each distinct word once."""
        words = self._tie_fragments(split_words(_join_spaced_chars(texts)))
        encoded = encode_words(words.vocabulary)
        lattice = _build_lattice(encoded)
        code_points = lattice.points[encoded.codes, 0]
        starts, sizes = _find_ambiguous_segments(encoded, lattice)
        for batch_slice in chunk_slices(sizes, DECODE_BATCH_SIZE):
            for positions, decoded_points in self._best_paths(
                lattice, starts[batch_slice], sizes[batch_slice]
            ):
                code_points[positions] = decoded_points

        code_points[encoded.offsets[1:] - 1] = ord("\n")
        decoded_text = (
            code_points[code_points != _EPSILON_SYMBOL]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        vocabulary = pc.ascii_trim_whitespace(
            pa.array(re.sub("  +", " ", decoded_text).split("\n")[:-1], texts.type)
        )
        return words.respelled(vocabulary).joined()

    def _tie_fragments(self, words: Words) -> Words:
        """Merge each fragment and both its neighbours into one token, so the lattice includes the spaces between them.

        A word is a possible fragment if its end-of-word cost exceeds ``BREAK_COST``.
        """
        encoded = encode_words(words.vocabulary)
        ngrams = _encode_ngrams(encoded)
        is_unlikely_end = (ngrams % NUM_SYMBOLS == _END) & (
            self.costs.ravel()[ngrams] > BREAK_COST
        )
        is_fragment = (row_sums(is_unlikely_end, encoded.offsets) > 0)[words.codes]
        is_group_start = changes(offsets_to_row_indices(words.offsets)) | ~(
            is_fragment | np.roll(is_fragment, 1)
        )

        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=len(is_group_start))
        codes = words.codes[starts]
        merge_indices = np.flatnonzero(sizes > 1)
        groups = Words(
            words.vocabulary,
            words.codes[concat_ranges(starts[merge_indices], sizes[merge_indices])],
            sizes_to_offsets(sizes[merge_indices]),
        )
        merged_tokens = groups.joined().dictionary_encode()
        codes[merge_indices] = len(words.vocabulary) + merged_tokens.indices.to_numpy()
        vocabulary = pa.concat_arrays([words.vocabulary, merged_tokens.dictionary])
        return Words(vocabulary, codes, sizes_to_offsets(is_group_start)[words.offsets])

    def _best_paths(
        self, lattice: _Lattice, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Viterbi-decode a batch of segments, yielding positions and their decoded code points in reverse order."""
        segment = np.arange(len(starts))
        context = np.zeros(len(starts), int)
        cost = np.zeros(len(starts))
        trellis, active = [], np.arange(len(starts))
        for step in range(sizes.max()):
            position = starts[segment[active]] + step
            arc_costs = np.column_stack(
                [lattice.costs[lattice.codes[position]], lattice.skip_costs[position]]
            )
            state, arc = np.nonzero(np.isfinite(arc_costs))
            parent, position = active[state], position[state]
            code_point, symbol = (
                table[lattice.codes[position], arc]
                for table in (lattice.points, lattice.symbols)
            )

            segment = segment[parent]
            prev_context = context[parent]
            is_skip = code_point == _EPSILON_SYMBOL
            cost = (
                cost[parent]
                + arc_costs[state, arc]
                + np.where(is_skip, 0, self.costs[prev_context, symbol])
            )
            is_last = sizes[segment] == step + 1
            context = (
                np.where(
                    is_skip,
                    prev_context,
                    (prev_context * NUM_SYMBOLS + symbol)
                    % _NUM_CONTEXTS
                    * (symbol != _END),
                )
                * ~is_last
            )

            best = _argmin_per_key(segment * _NUM_CONTEXTS + context, cost)
            segment = segment[best]
            context = context[best]
            cost = cost[best]
            active = np.flatnonzero(~is_last[best])
            trellis.append(
                (
                    parent[best],
                    position[best],
                    code_point[best],
                    np.flatnonzero(is_last[best]),
                )
            )

        path = np.empty(0, int)
        for backpointers, positions, code_points, final_states in reversed(trellis):
            path = np.concatenate([path, final_states])
            yield positions[path], code_points[path]
            path = backpointers[path]


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character n-gram model with Witten-Bell smoothing on the words in the ``text`` column."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            encoded = encode_words(words.vocabulary)
            weights = words.frequencies()[offsets_to_row_indices(encoded.offsets)]
            yield np.bincount(
                _encode_ngrams(encoded), weights, NUM_SYMBOLS**NGRAM_ORDER
            )

    counts = sum_over_partitions(
        documents.select(sanitise_text()), count_ngrams, (NUM_SYMBOLS**NGRAM_ORDER,)
    )
    # A repeated end-of-word symbol is just an extra separator, so both its count and its cost are zero.
    counts[_END] = 0
    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        num_continuations = np.maximum(
            (order_counts > 0).sum(axis=-1, keepdims=True), 1
        )
        probabilities = (order_counts + num_continuations * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    costs = (
        -np.log(probabilities).astype(np.float32).reshape(_NUM_CONTEXTS, NUM_SYMBOLS)
    )
    costs[_END, _END] = 0
    return CharacterModel(costs)


def _normalise_char(character: str) -> str:
    """NFKC-normalise and lowercase a character. Anything but a letter, mark or number becomes a space."""
    normalised = unicodedata.normalize("NFKC", character).lower()[0]
    return normalised if unicodedata.category(normalised)[0] in "LMN" else " "


def _encode_char(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    if character == " ":
        return _END
    return (
        _DIGIT
        if character.isdigit()
        else _DIGIT + 1 + ord(character) % (NUM_SYMBOLS - _DIGIT - 1)
    )


def _encode_ngrams(encoded: EncodedWords) -> np.ndarray:
    """Return the id of the n-gram ending at each observed character, without crossing word boundaries."""
    symbols = np.array(
        [_encode_char(_normalise_char(character)) for character in encoded.alphabet]
    )[encoded.codes]
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _END
        ngrams += in_word * prev_symbols * NUM_SYMBOLS**lag
    return ngrams


def _join_spaced_chars(texts: pa.Array) -> pa.Array:
    """Join runs of three or more single characters with ``GAP_MARKER``, so the decoder can keep or drop each gap."""
    has_spaced_chars = pc.match_substring_regex(texts, r"(^|\s)\S \S \S([^\pL\pN]|$)")
    joined = [
        _SPACED_CHARS_PATTERN.sub(lambda match: match[0].replace(" ", GAP_MARKER), text)
        for text in texts.filter(has_spaced_chars).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_spaced_chars, pa.array(joined, texts.type))


def _get_char_candidates(character: str) -> list[tuple[str, float]]:
    """Return the (candidate, cost) pairs for a character, starting with its normalised form."""
    normalised = _normalise_char(character)
    if normalised != " " or character == " ":
        cost = DIGIT_COST if normalised.isdigit() else 0
    else:
        cost = PUNCTUATION_COST if character in ",;:!?()'\"" + FILLERS else SYMBOL_COST
    return [
        (normalised, cost),
        *((letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(character.lower(), "")),
    ]


def _build_lattice(encoded: EncodedWords) -> _Lattice:
    """Build the decoding lattice. The last candidate column is the skip (epsilon) arc, which emits nothing."""
    shape = (len(encoded.alphabet), 2 + max(map(len, HOMOGLYPHS.values())))
    code_points = np.full(shape, _EPSILON_SYMBOL, np.int32)
    symbols = np.zeros(shape, int)
    costs = np.full(shape, np.inf)
    for code, character in enumerate(encoded.alphabet):
        for arc, (candidate, cost) in enumerate(_get_char_candidates(character)):
            code_points[code, arc], symbols[code, arc], costs[code, arc] = (
                ord(candidate),
                _encode_char(candidate),
                cost,
            )

    observed = np.array([ord(character.lower()[0]) for character in encoded.alphabet])[
        encoded.codes
    ]
    may_be_letter = ((symbols != _END) & (symbols != _DIGIT)).any(axis=1)[encoded.codes]
    is_repeat = may_be_letter & ~changes(observed)
    is_interior = (np.roll(observed, 1) != ord(" ")) & (
        np.roll(observed, -1) != ord(" ")
    )
    is_filler = (
        is_interior
        & np.array([character in FILLERS for character in encoded.alphabet])[
            encoded.codes
        ]
    )
    is_break = observed == ord(" ")
    is_break[encoded.offsets[1:] - 1] = False
    conditions = [is_repeat & np.roll(is_repeat, 1), is_filler, is_repeat, is_break]
    skip_costs = np.select(
        conditions,
        [FURTHER_REPEAT_COST, FILLER_COST, FIRST_REPEAT_COST, BREAK_COST],
        np.inf,
    )
    return _Lattice(encoded.codes, code_points, symbols, costs[:, :-1], skip_costs)


def _find_ambiguous_segments(
    encoded: EncodedWords, lattice: _Lattice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and sizes of segments with more than one path through the lattice."""
    segment_counts = -(-np.diff(encoded.offsets) // SEGMENT_LENGTH)
    starts = np.repeat(
        encoded.offsets[:-1], segment_counts
    ) + SEGMENT_LENGTH * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    offsets = np.append(starts, len(encoded.codes))
    has_alternatives = np.isfinite(lattice.costs[:, 1])[encoded.codes] | np.isfinite(
        lattice.skip_costs
    )
    is_ambiguous = row_sums(has_alternatives, offsets) > 0
    return starts[is_ambiguous], np.diff(offsets)[is_ambiguous]


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(changes(keys[order]))
    min_costs = np.repeat(
        np.minimum.reduceat(costs[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    min_indices = order[costs[order] == min_costs]
    return min_indices[changes(keys[min_indices])]
