"""Finding benchmark items inside training documents by size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even
if the document contains it. As in Zhu et al., "LSH Ensemble" (2016), sets are therefore partitioned
by size, so that a containment threshold turns into a useful Jaccard bound for each partition. Items
of up to ``u`` shingles meet the documents' windows of ``2u`` shingles, one starting every ``u``, so
that some window holds the whole item, and get as many permutations as their bound calls for. A
shared minimum makes a candidate, which is verified against all shingles of the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loadstone.llm.arrays import changes, concat_ranges, row_sums
from loadstone.llm.shingles import (
    SHINGLE_WORDS,
    Shingles,
    iter_permuted_hashes,
    shingle,
)
from loadstone.llm.tasks import split_batches, sanitise_text
from loadstone.llm.words import split_words
from loadstone.operators.joins import union_by_name

# The corpus is read once for each block of the benchmark, whose index goes to every task.
BLOCK_BYTES = 16 << 20
_INDEX_BYTES_PER_ITEM = 256

MIN_PARTITION_SIZE = 4
MISS_PROBABILITY = 1e-6


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` wherever a document has ``threshold`` of an item's shingles.

    Shingles are runs of ``width`` words, in lower case and without punctuation. A text with fewer
    words is one shingle, so such an item matches only a document of just these words. Containment
    is exact. An item that stands in one piece is missed with ``MISS_PROBABILITY`` at most.

    Texts without words, null ones included, match nothing. Null ids are reported as null. A
    repeated benchmark row counts once; a repeated document row is reported each time. If either
    table is empty, so is the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be a share above 0, not {threshold}")
    texts = documents.select("doc_id", sanitise_text())
    items = benchmark.select("item_id", sanitise_text()).distinct()
    index_bytes = (
        items.agg(F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    blocks = math.ceil(index_bytes / block_bytes)
    fields = [
        texts.schema["doc_id"],
        items.schema["item_id"],
        StructField("containment", DoubleType()),
    ]

    leaks = []
    for block in range(blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        ).toArrow()
        leaks.append(
            texts.mapInArrow(
                _BenchmarkIndex(block_items, threshold, width, seed).search,
                StructType(fields),
            )
        )
    return union_by_name(leaks)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows, with all columns, of the documents without a leak. Rows without an id cannot be cleared and go."""
    leaked = (
        find_contamination(documents, benchmark, **options).select("doc_id").distinct()
    )
    return (
        documents.where(F.col("doc_id").isNotNull())
        .join(leaked, "doc_id", "left_anti")
        .select(documents["*"])
    )


def _build_normalised_shingles(texts: pa.Array, width: int) -> Shingles:
    words = split_words(texts)
    lower = pc.utf8_lower(words.vocabulary)
    marked = pc.invert(pc.utf8_is_alnum(lower))
    stripped = pc.replace_substring_regex(lower.filter(marked), r"[^\pL\pM\pN]+", "")
    return shingle(
        words.respelled(pc.replace_with_mask(lower, marked, stripped)), width
    )


class _BenchmarkIndex:
    """One block of the benchmark: its shingle sets, and their signatures by size."""

    def __init__(self, items: pa.Table, threshold: float, width: int, seed: int):
        self.ids = items["item_id"].combine_chunks()
        self.threshold = threshold
        self.width = width
        self.sets = _build_normalised_shingles(
            items["text"].combine_chunks(), width
        ).as_sets()
        sizes = self.sets.sizes()
        bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, MIN_PARTITION_SIZE))).astype(
            int
        ) * (sizes > 0)
        self.partitions = [
            _Partition.of(
                self.sets, np.flatnonzero(bounds == bound), bound, threshold, seed
            )
            for bound in np.unique(bounds[bounds > 0]).tolist()
        ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaks in a partition of the documents."""
        for batch in split_batches(batches):
            shingles = _build_normalised_shingles(batch["text"], self.width)
            found = [
                pairs
                for partition in self.partitions
                for pairs in partition.candidates(shingles)
            ]
            if not found:
                continue
            texts, items = np.unique(np.concatenate(found), axis=0).T
            containment = self._containment(shingles, texts, items)
            leaks = {
                "doc_id": batch["doc_id"].take(texts),
                "item_id": self.ids.take(items),
                "containment": containment,
            }
            yield pa.record_batch(leaks).filter(containment >= self.threshold)

    def _containment(
        self, shingles: Shingles, texts: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """The share of the item's shingles that the text has, for pairs sorted by text."""
        firsts = np.flatnonzero(changes(texts))
        shares = []
        for text, candidates in zip(texts[firsts], np.split(items, firsts[1:])):
            own = np.sort(
                shingles.hashes[shingles.offsets[text] : shingles.offsets[text + 1]]
            )
            wanted = self.sets.of_texts(candidates)
            present = (
                own.take(np.searchsorted(own, wanted.hashes), mode="clip")
                == wanted.hashes
            )
            shares.append(row_sums(present, wanted.offsets) / wanted.sizes())
        return np.concatenate(shares)


@dataclass(frozen=True)
class _Partition:
    """The items of at most ``bound`` shingles: per permutation, their sorted ``minima`` and whose those are."""

    bound: int
    minima: np.ndarray
    items: np.ndarray
    seed: int

    @classmethod
    def of(
        cls, sets: Shingles, items: np.ndarray, bound: int, threshold: float, seed: int
    ) -> "_Partition":
        sets = sets.of_texts(items)
        smallest = sets.sizes().min()
        least_jaccard = threshold * smallest / (2 * bound + (1 - threshold) * smallest)
        permutations = math.ceil(
            math.log(MISS_PROBABILITY) / math.log1p(-least_jaccard)
        )
        starts = sets.offsets[:-1]
        minima = np.array(
            [
                np.minimum.reduceat(ranks, starts)
                for ranks in iter_permuted_hashes(sets, permutations, seed)
            ]
        )
        order = np.argsort(minima)
        return cls(
            bound,
            np.take_along_axis(minima, order, 1),
            items[order].astype(np.int32),
            seed,
        )

    def candidates(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """Rows of a text and an item that has a minimum in common with one of the text's windows."""
        halves = -(-shingles.sizes() // self.bound)
        texts = np.repeat(np.arange(len(halves)), halves)
        starts = shingles.offsets[texts] + self.bound * concat_ranges(
            np.zeros_like(halves), halves
        )
        second_half = np.arange(len(texts)) + ~np.roll(changes(texts), -1)

        # A sparse table of the items' minima rules out most windows without a search.
        slot_mask = np.uint32((64 << self.items.shape[1].bit_length()) - 1)
        for ranks, minima, items in zip(
            iter_permuted_hashes(shingles, len(self.minima), self.seed),
            self.minima,
            self.items,
        ):
            half_minima = np.minimum.reduceat(ranks, starts)
            window_minima = np.minimum(half_minima, half_minima[second_half])
            occupied = np.zeros(slot_mask + 1, bool)
            occupied[minima & slot_mask] = True
            windows = np.flatnonzero(occupied[window_minima & slot_mask])
            first, last = (
                np.searchsorted(minima, window_minima[windows], side)
                for side in ("left", "right")
            )
            if (last > first).any():
                yield np.column_stack(
                    [
                        np.repeat(texts[windows], last - first),
                        items[concat_ranges(first, last - first)],
                    ]
                )
