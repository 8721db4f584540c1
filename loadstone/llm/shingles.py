"""Word shingles as 64-bit hashes, and the random permutations that MinHash applies to them."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from loadstone.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    concat_ranges,
    sizes_to_offsets,
    mix64,
)
from loadstone.llm.words import Words

SHINGLE_WORDS = 5


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts. Those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each text."""
        return np.diff(self.offsets)

    def of_texts(self, text_indices: np.ndarray) -> "Shingles":
        """Select the shingles of the texts at the given indices."""
        sizes = self.offsets[text_indices + 1] - self.offsets[text_indices]
        return Shingles(
            self.hashes[concat_ranges(self.offsets[text_indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def as_sets(self) -> "Shingles":
        """Return each text's shingles, sorted and deduplicated."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        is_first = changes(hashes)
        is_first[self.offsets[:-1][self.sizes() > 0]] = True
        return Shingles(hashes[is_first], sizes_to_offsets(is_first)[self.offsets])


def shingle(words: Words, width: int = SHINGLE_WORDS) -> Shingles:
    """Hash each window of ``width`` words, in order. A shorter text yields one shingle, or none if it has no words."""
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad short texts to the shingle width.
    word_counts = np.diff(words.offsets)
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = sizes_to_offsets(padded_lengths)[:-1]
    total_length = padded_lengths.sum()
    padded = np.zeros(total_length + width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes[words.codes]

    hashes = np.zeros(total_length, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + total_length]
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    return Shingles(
        mix64(hashes[concat_ranges(starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )


def iter_permuted_hashes(
    shingles: Shingles, num_permutations: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield the 32-bit shingle hashes under each random permutation. Every iteration overwrites the same buffer."""
    hashes = shingles.hashes.astype(np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, increment in np.random.default_rng(seed).integers(
        1 << 32, size=(num_permutations, 2), dtype=np.uint32
    ):
        np.multiply(hashes, multiplier | np.uint32(1), out=permuted)
        permuted += increment
        yield permuted
