"""Suffix sorting by bucket-pointer refinement.

Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2005). Suffixes
are first bucketed by their leading q bytes, and each suffix points to its bucket. A bucket with a
common prefix of ``offset`` bytes is sorted by the pointers of the suffixes ``offset`` bytes later.
Pointers are updated immediately so that subsequent sorts benefit, and the resulting sub-buckets
are refined recursively, q bytes deeper. This implementation sorts a batch of buckets in one step.
"""

import numpy as np

from loadstone.llm.arrays import changes, chunk_slices, concat_ranges

GRAM_BYTES = 8
BATCH_SUFFIXES = 1 << 15


def pack_grams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Pack the ``GRAM_BYTES`` bytes starting at each position into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u{GRAM_BYTES}", padded, strides=(1,))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``data``, sorted by at least the first ``depth`` bytes of each suffix."""
    first_grams = pack_grams(data, ">").astype(np.uint64)
    suffixes = np.argsort(first_grams)
    # Positions past the end keep the sentinel -1, which sorts before the first bucket.
    pointers = np.full(len(data) + depth, -1, np.int32)
    refinement_offsets = range(GRAM_BYTES, depth, GRAM_BYTES)
    _refine_buckets(
        suffixes,
        pointers,
        np.arange(len(data)),
        changes(first_grams[suffixes]),
        refinement_offsets,
    )
    return suffixes


def group_equal_strings(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``is_start`` positions in suffix order, and the offset of each group of equal ``length``-byte substrings."""
    suffixes = build_suffix_array(data, length)
    starts = suffixes[is_start[suffixes]]
    grams = pack_grams(data)
    is_group_start = np.zeros(len(starts), bool)
    for offset in gram_offsets(length):
        is_group_start |= changes(grams[starts + offset])
    return starts, np.flatnonzero(is_group_start)


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of q-grams that cover exactly ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    places: np.ndarray,
    is_bucket_start: np.ndarray,
    offsets: range,
) -> None:
    """Point ``suffixes[places]`` to the new buckets marked by ``is_bucket_start``, then refine those recursively."""
    boundaries = np.flatnonzero(is_bucket_start)
    starts = places[boundaries]
    sizes = np.diff(boundaries, append=len(places))
    pointers[suffixes[places]] = np.repeat(starts, sizes)
    if not offsets:
        return
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for batch in chunk_slices(sizes, BATCH_SUFFIXES):
        places = concat_ranges(starts[batch], sizes[batch])
        batch_suffixes = suffixes[places]
        sort_keys = (
            np.repeat(starts[batch] << 32, sizes[batch])
            + pointers[batch_suffixes + offsets[0]]
        )
        order = np.argsort(sort_keys)
        suffixes[places] = batch_suffixes[order]
        _refine_buckets(
            suffixes, pointers, places, changes(sort_keys[order]), offsets[1:]
        )
