"""Content-defined anchors: one q-gram per fixed-length substring, selected from its content alone.

Identical substrings therefore have the same anchor wherever they occur, and adjacent substrings usually
share one. Anchors are selected by mod-sampling (Groot Koerkamp and Pibiri, "The Mod-Minimizer", 2024):
for 50-byte substrings, this yields one 29-byte anchor per 14 bytes of text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadstone.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    changes,
    concat_ranges,
    sizes_to_offsets,
    mix64,
)
from loadstone.llm.suffix_array import GRAM_BYTES, gram_offsets, pack_grams

# Maximum substrings per run, so that a bitmask with one bit per substring fits in a 32-bit integer.
MAX_RUN_LENGTH = 31

# Substrings per chunk during anchor selection, small enough for positions to fit in 16 bits.
_CHUNK_SIZE = 60_000


class Runs(NamedTuple):
    """Runs of consecutive substrings: run ``i`` has ``sizes[i]`` from ``starts[i]``, with anchor hash ``anchors[i]``."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    def where(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[selector] for column in self))

    def singled(self, mask: np.ndarray) -> "Runs":
        """Split the runs selected by ``mask`` into one run per substring, leaving the others unchanged."""
        repeats = np.where(mask, self.sizes, 1)
        sizes = np.where(mask, 1, self.sizes)
        return Runs(
            concat_ranges(self.starts, repeats),
            *(np.repeat(column, repeats) for column in (sizes, *self[2:])),
        )


def find_anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Group all ``length``-byte substrings within each text into runs that share an anchor."""
    window_size = min((length - GRAM_BYTES + 1) // 2, MAX_RUN_LENGTH)
    grams = _padded_grams(data, length)
    positions = np.empty(len(data), np.int32)
    for start in range(0, len(data), _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, len(data))
        positions[start:end] = start + _select_anchors(
            grams[start : end + 2 * window_size - 1], window_size
        )

    is_run_start = changes(positions)
    is_run_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    sizes = np.minimum(
        np.diff(starts, append=len(data)),
        offsets[text_indices + 1] - length + 1 - starts,
    )
    starts = starts[sizes > 0]
    text_indices = text_indices[sizes > 0]
    sizes = sizes[sizes > 0]
    return Runs(
        starts,
        sizes,
        _hash_grams(grams, positions[starts], GRAM_BYTES + window_size),
        text_indices,
    )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each start offset."""
    return _hash_grams(_padded_grams(data, length), starts, length)


def extract_excerpts(data: np.ndarray, runs: Runs, length: int) -> pa.Array:
    """Extract the bytes spanned by each run's substrings."""
    widths = runs.sizes + length - 1
    max_width = widths.max(initial=length)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(max_width, np.uint8)]), max_width
    )[runs.starts]
    return to_binary_array(
        windows[np.arange(max_width) < widths[:, None]], sizes_to_offsets(widths)
    )


def _padded_grams(data: np.ndarray, length: int) -> np.ndarray:
    return pack_grams(np.concatenate([data, np.zeros(length, np.uint8)]))


def _hash_grams(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in gram_offsets(length):
        hashes = mix64(hashes + grams[starts + offset])
    return hashes


def _select_anchors(grams: np.ndarray, window_size: int) -> np.ndarray:
    """Anchor each substring at the argmin of its first ``2 * window_size`` gram hashes, modulo ``window_size``."""
    positions = np.arange(len(grams), dtype=np.uint32)
    minima = ((grams * GOLDEN_RATIO_64) >> np.uint64(48)).astype(
        np.uint32
    ) << 16 | positions
    span = 1
    while step := min(span, 2 * window_size - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    minima &= 0xFFFF
    return minima - np.uint32(window_size) * (
        minima - positions[: len(minima)] >= window_size
    )
