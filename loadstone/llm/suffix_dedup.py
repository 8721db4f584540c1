"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are first bucketed by their anchor q-grams (see ``anchors``) and hash-partitioned into shards.
Documents are partitioned into blocks of a few megabytes, and blocks and shards exchange packed arrays:

1. Each block emits its anchors and gets back those shared with another block. An unshared bucket
   that holds a single document needs no further work, so its text is not sent to a shard.
2. For the remaining buckets, each block sends every distinct excerpt once. Even a passage shared by
   a third of all documents thus reaches its shard only once per block. Excerpts at its boundaries
   vary by document, so such a hot bucket is spread over all shards by substring to avoid skew.
3. Each shard sorts its excerpts' suffixes by bucket-pointer refinement (see ``suffix_array``) to
   group equal substrings, and reports which of them also occur in an earlier document.
4. The blocks remove those substrings.

Hashes are used only for routing; substring equality is checked on the actual bytes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.functions.names import columns_by_name
from loadstone.llm.anchors import (
    Runs,
    find_anchored_runs,
    extract_excerpts,
    hash_substrings,
)
from loadstone.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    from_binary_array,
    concat_ranges,
    offsets_to_row_indices,
    sizes_to_offsets,
)
from loadstone.llm.suffix_array import GRAM_BYTES, group_equal_strings
from loadstone.session import get_shuffle_partitions
from loadstone.workspace import scratch_tables, materialize_as_parquet

BLOCK_BYTES = 3 << 20

# An anchor is hot if any block has more than this many distinct excerpts for it. This does not affect the result.
HOT_ANCHOR_THRESHOLD = 16

# Per-row overhead excluding the text, and the approximate size of a shard's sort batches, which never split a bucket.
_ROW_BYTES = 64
_SORT_BATCH_BYTES = 1 << 19

_MAX_DOC_ID = 2**63 - 1
_ALL_STRINGS = -1
_MAX_UTF8_CHAR_BYTES = 4

# A hot anchor is flagged by listing it twice, and an individually sent substring by the bitwise NOT of its start.
_ANCHORS_SCHEMA = "recipient int, sender int, anchor array<int>"
_EXCERPTS_SCHEMA = (
    f"{_ANCHORS_SCHEMA}, start array<int>, doc_id array<bigint>, excerpt array<binary>"
)
_MATCH_RESULTS_SCHEMA = (
    "recipient int, sender int, start array<int>, repeated array<int>"
)
_REPEATS_SCHEMA = "repeats array<struct<start: bigint, end: bigint>>, remaining binary"


def find_repeats(
    documents: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with ``text`` replaced by its duplicate spans (``repeats``) and ``remaining`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs in a
    document with a smaller ``doc_id``. Substrings never cross documents and are matched against the
    original input, before any removal. ``repeats`` lists the maximal removed spans as zero-based
    byte offsets, ``start`` inclusive and ``end`` exclusive. With ``whole_characters``, spans are
    expanded to character boundaries.

    Null text is treated as empty. Duplicates within a document are kept, so rows that share an id
    are not deduplicated against each other. Each input row yields one output row, and null ids sort
    last. Empty input yields empty output.
    """
    if length <= GRAM_BYTES:
        raise ValueError(
            f"repeats must be longer than {GRAM_BYTES} bytes, not {length}"
        )
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    corpus_bytes = (
        documents.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0] or 0
    )
    finder = _RepeatFinder(
        length,
        max(math.ceil(corpus_bytes / block_bytes), get_shuffle_partitions(spark)),
        whole_characters,
    )

    blocks = documents.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(finder.parts))
        .cast("int")
        .alias("block"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        text.alias("text"),
        F.struct(
            *columns_by_name(documents.drop("text", "repeats", "remaining").columns)
        ).alias("others"),
    )
    texts_by_block = blocks.drop("others").groupBy("block")
    with scratch_tables(spark) as materialize:
        anchors = texts_by_block.applyInArrow(
            lambda rows: finder.name_anchors(rows), _ANCHORS_SCHEMA
        ).groupBy("recipient")
        shared_anchors = materialize(
            anchors.applyInArrow(_find_shared_anchors, _ANCHORS_SCHEMA)
        ).groupBy("recipient")
        excerpts = texts_by_block.cogroup(shared_anchors).applyInArrow(
            lambda rows, mail: finder.send_excerpts(rows, mail), _EXCERPTS_SCHEMA
        )
        match_results = materialize_as_parquet(
            excerpts.groupBy("recipient").applyInArrow(
                lambda mail: finder.judge(mail), _MATCH_RESULTS_SCHEMA
            ),
            "repeats",
        )

    output_schema = StructType(
        [blocks.schema["others"], *StructType.fromDDL(_REPEATS_SCHEMA)]
    )
    blocks_with_matches = blocks.groupBy("block").cogroup(
        match_results.groupBy("recipient")
    )
    deduplicated = blocks_with_matches.applyInArrow(
        lambda rows, mail: finder.cut(rows, mail), output_schema
    )
    return deduplicated.select("others.*", "repeats", "remaining")


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeats`` at character boundaries, preserving the input columns.

    Documents left empty or whitespace-only by the removal are dropped. Null text becomes empty.
    """
    conflicting_columns = [
        name for name in documents.columns if name.lower() in ("repeats", "remaining")
    ]
    temp_names = {name: f"{name} of the input" for name in conflicting_columns}
    deduplicated = find_repeats(
        documents.withColumnsRenamed(temp_names), length, whole_characters=True
    )
    deduplicated = deduplicated.withColumn("text", F.col("remaining").cast("string"))
    filtered = deduplicated.where(
        (F.array_size("repeats") == 0) | F.col("text").rlike(r"\S")
    ).drop("repeats", "remaining")
    return filtered.withColumnsRenamed(
        {new: old for old, new in temp_names.items()}
    ).select(*columns_by_name(documents.columns))


@dataclass(frozen=True)
class _Block:
    """A block's rows, text bytes and anchored runs. Rows are sorted by id, in the same order at every stage."""

    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    runs: Runs

    @property
    def number(self) -> int:
        return self.rows["block"][0].as_py()

    def ids_of(self, runs: Runs) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[runs.texts]


@dataclass(frozen=True)
class _RepeatFinder:
    """The deduplication stages that run on executors. ``parts`` is the number of blocks and also of shards."""

    length: int
    parts: int
    whole_characters: bool

    def name_anchors(self, rows: pa.Table) -> pa.Table:
        """Send a block's distinct anchors to their shards, flagging the hot ones."""
        block = self._open(rows)
        anchors, anchor_counts = np.unique(block.runs.anchors, return_counts=True)
        frequent_runs, _, _, first_indices = self._excerpts(
            block, anchors[anchor_counts > HOT_ANCHOR_THRESHOLD], anchors[:0]
        )
        frequent_anchors, excerpt_counts = np.unique(
            frequent_runs.anchors[first_indices], return_counts=True
        )
        hot_anchors = frequent_anchors[excerpt_counts > HOT_ANCHOR_THRESHOLD]
        return _route_to_shards(
            block.number,
            np.insert(anchors, np.searchsorted(anchors, hot_anchors), hot_anchors),
            {},
        )

    def send_excerpts(self, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Send the first occurrence of each distinct excerpt whose anchor is in several documents."""
        block, (shard_ids, responses) = self._open(rows), _unpack_messages(mail)
        cross_block_anchors = np.sort(
            shard_ids.astype(np.int64) << 32
            | responses["anchor"].to_numpy().view(np.uint32)
        )
        hot_anchors = cross_block_anchors[~changes(cross_block_anchors)]
        order = np.argsort(block.runs.anchors)
        anchors = block.runs.anchors[order]
        doc_ids = block.ids_of(block.runs)[order]
        cross_doc_anchors = anchors[~changes(anchors) & changes(doc_ids)]

        runs, distinct_excerpts, _, first_indices = self._excerpts(
            block, np.append(cross_block_anchors, cross_doc_anchors), hot_anchors
        )
        first_runs = runs.where(first_indices)
        is_hot = _is_in(first_runs.anchors, hot_anchors)
        bucket_keys = first_runs.anchors.copy()
        bucket_keys[is_hot] = self._reduced(
            hash_substrings(block.data, first_runs.starts[is_hot], self.length)
        )
        encoded_starts = np.where(is_hot, ~first_runs.starts, first_runs.starts).astype(
            np.int32
        )
        return _route_to_shards(
            block.number,
            bucket_keys,
            {
                "start": encoded_starts,
                "doc_id": block.ids_of(first_runs),
                "excerpt": distinct_excerpts,
            },
        )

    def judge(self, mail: pa.Table) -> pa.Table:
        """Return a bitmask per excerpt marking the substrings that also occur in an earlier document."""
        block_ids, records = _unpack_messages(mail)
        doc_ids = records["doc_id"].to_numpy()
        encoded = records["excerpt"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
        anchors = np.empty(len(encoded.dictionary), np.int32)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        anchors[codes] = records["anchor"].to_numpy()

        # Buckets with a single distinct excerpt need no sorting.
        _, bucket_ids, bucket_sizes = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(bucket_sizes[bucket_ids] > 1)
        excerpt_masks = np.zeros(len(anchors), np.int32)
        num_batches = math.ceil(len(candidates) * self.length / _SORT_BATCH_BYTES)
        for batch_id in range(num_batches):
            batch_indices = candidates[bucket_ids[candidates] % num_batches == batch_id]
            excerpt_masks[batch_indices] = self._earlier_strings(
                encoded.dictionary.take(batch_indices), min_doc_ids[batch_indices]
            )
        match_masks = np.where(
            doc_ids > min_doc_ids[codes], np.int32(_ALL_STRINGS), excerpt_masks[codes]
        )
        return _pack_messages(
            mail["recipient"][0].as_py(),
            block_ids,
            {"start": records["start"], "repeated": match_masks},
        )

    def cut(self, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Remove duplicate spans by applying the match results to every occurrence of the excerpts the block sent."""
        block = self._open(rows)
        starts, text_indices = self._repeated_strings(block, _unpack_messages(mail)[1])
        ends = starts + self.length
        if self.whole_characters:
            is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation_byte[block.offsets] = False
            for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
                starts, ends = (
                    starts - is_continuation_byte[starts],
                    ends + is_continuation_byte[ends],
                )

        is_span_start = changes(text_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts, text_indices, ends = (
            starts[is_span_start],
            text_indices[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(block.offsets)))
        spans = pa.StructArray.from_arrays(
            [bounds - block.offsets[text_indices] for bounds in (starts, ends)],
            ["start", "end"],
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        remaining = to_binary_array(
            block.data[keep_mask],
            block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        repeats = to_list_array(spans, span_offsets)
        return pa.table(
            {"others": block.rows["others"], "repeats": repeats, "remaining": remaining}
        )

    def _open(self, rows: pa.Table) -> _Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, offsets = from_binary_array(rows["text"])
        runs = find_anchored_runs(data, offsets, self.length)
        return _Block(
            rows, data, offsets, runs._replace(anchors=self._reduced(runs.anchors))
        )

    def _reduced(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to a shard id in the high 32 bits and a key within that shard in the low 32 bits."""
        return (hashes % np.uint64(self.parts << 32)).astype(np.int64)

    def _excerpts(
        self, block: _Block, anchors: np.ndarray, hot_anchors: np.ndarray
    ) -> tuple[Runs, pa.Array, np.ndarray, np.ndarray]:
        """Return the runs for ``anchors``, their distinct excerpts, each run's excerpt index and each excerpt's first run index."""
        runs = block.runs.where(_is_in(block.runs.anchors, anchors))
        runs = runs.singled(_is_in(runs.anchors, hot_anchors))
        encoded = extract_excerpts(block.data, runs, self.length).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return runs, encoded.dictionary, codes, np.unique(codes, return_index=True)[1]

    def _earlier_strings(
        self, distinct_excerpts: pa.Array, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per excerpt marking the substrings that also occur in an excerpt with a smaller document id."""
        data, offsets = from_binary_array(distinct_excerpts)
        is_start = np.zeros(len(data), bool)
        is_start[concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)] = True
        starts, group_offsets = group_equal_strings(data, is_start, self.length)

        excerpt_indices = offsets_to_row_indices(offsets)[starts]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[excerpt_indices], group_offsets),
            np.diff(group_offsets, append=len(starts)),
        )
        bits = (min_doc_ids < doc_ids[excerpt_indices]) << (
            starts - offsets[excerpt_indices]
        )
        return np.bincount(excerpt_indices, bits, len(doc_ids)).astype(np.int32)

    def _repeated_strings(
        self, block: _Block, match_results: Mapping[str, pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted block offsets of the substrings to remove, and the text index of each."""
        encoded_starts = match_results["start"].to_numpy()
        excerpt_starts, order = np.unique(
            np.maximum(encoded_starts, ~encoded_starts), return_index=True
        )
        anchors = block.runs.anchors[
            np.searchsorted(block.runs.starts, excerpt_starts, "right") - 1
        ]
        runs, _, codes, first_indices = self._excerpts(
            block, anchors, anchors[encoded_starts[order] < 0]
        )
        match_masks = match_results["repeated"].to_numpy()[order]
        doc_ids = block.ids_of(runs)
        first_run = first_indices[codes]
        run_masks = np.where(
            doc_ids > doc_ids[first_run],
            _ALL_STRINGS,
            match_masks[np.searchsorted(excerpt_starts, runs.starts[first_run])],
        )
        run_masks = (run_masks & ((1 << runs.sizes) - 1)).astype("<u4")
        run_indices, substring_offsets = np.divmod(
            np.flatnonzero(np.unpackbits(run_masks.view(np.uint8), bitorder="little")),
            32,
        )
        return runs.starts[run_indices] + substring_offsets, runs.texts[run_indices]


def _find_shared_anchors(mail: pa.Table) -> pa.Table:
    """Send each block its anchors in this shard that also occur in another block, flagging the hot ones."""
    block_ids, records = _unpack_messages(mail)
    anchors = records["anchor"].to_numpy()
    is_first = changes(block_ids) | changes(anchors)
    block_ids, anchors, hot_anchors = (
        block_ids[is_first],
        anchors[is_first],
        anchors[~is_first],
    )
    _, codes, block_counts = np.unique(anchors, return_inverse=True, return_counts=True)
    emit_counts = (block_counts[codes] > 1) * (1 + _is_in(anchors, hot_anchors))
    return _pack_messages(
        mail["recipient"][0].as_py(),
        np.repeat(block_ids, emit_counts),
        {"anchor": np.repeat(anchors, emit_counts)},
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _route_to_shards(
    block_id: int, anchors: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    return _pack_messages(
        block_id, anchors >> 32, {"anchor": anchors.astype(np.int32), **columns}
    )


def _pack_messages(
    sender: int, recipients: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Pack records into one row of arrays per recipient, to avoid shuffling one row per record."""
    order = np.argsort(recipients, kind="stable")
    sorted_recipients = recipients[order].astype(np.int32)
    group_starts = np.flatnonzero(changes(sorted_recipients))
    offsets = np.append(group_starts, len(order))
    packed = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {
            "recipient": sorted_recipients[group_starts],
            "sender": np.full(len(group_starts), sender, np.int32),
            **packed,
        }
    )


def _unpack_messages(mail: pa.Table) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Flatten packed rows, returning each record's sender and the payload columns."""
    list_columns = {name: mail[name].combine_chunks() for name in mail.column_names[2:]}
    senders = np.repeat(
        mail["sender"].to_numpy(),
        next(iter(list_columns.values())).value_lengths().to_numpy(),
    )
    return senders, {name: values.flatten() for name, values in list_columns.items()}
