"""Tests for exact substring deduplication against a brute-force lookup of all fixed-length substrings."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries, suffix_array, suffix_dedup
from loadstone.llm.anchors import find_anchored_runs
from loadstone.llm.suffix_dedup import find_repeats, remove_repeats
from loadstone.sources.parquet_files import load_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_prose


def deduplicate_brute_force(rows, length):
    """Return the document ID, removed byte spans and remaining bytes for each row."""
    seen, results = set(), []
    for _, doc_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        doc_substrings = set()
        for doc_id, text in doc_rows:
            data = (text or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - length + 1):
                doc_substrings.add(substring := data[start : start + length])
                if substring in seen:
                    removal_mask[start : start + length] = b"x" * length
            spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
            results.append(
                (
                    doc_id,
                    spans,
                    bytes(
                        byte
                        for byte, is_removed in zip(data, removal_mask)
                        if not is_removed
                    ),
                )
            )
        seen |= doc_substrings
    return results


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 20, b"\xff"]), max_size=40),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_given_depth(fragments, depth):
    data = b"".join(fragments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "BATCH_SUFFIXES", 5)
        suffixes = suffix_array.build_suffix_array(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    assert [data[start : start + depth] for start in suffixes] == sorted(
        data[s : s + depth] for s in range(len(data))
    )


def test_equal_substrings_have_equal_anchors_regardless_of_offset():
    data = (generate_prose(1, 9_000) + "x" + generate_prose(1, 9_000)).encode()
    runs = find_anchored_runs(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), 50
    )
    anchors = {}
    for start, size, anchor in zip(runs.starts, runs.sizes, runs.anchors):
        for position in range(start, start + size):
            assert anchors.setdefault(data[position : position + 50], anchor) == anchor
    assert runs.sizes.sum() == len(data) - 49
    assert len(runs.starts) < len(data) / 13


@pytest.mark.parametrize("length", [9, 50, 120])
def test_repeats_in_concatenated_excerpts_and_edge_cases_match_brute_force(
    spark, length
):
    rng = random.Random(length)
    sources = [generate_prose(seed, 120).replace("a", "ä") for seed in range(5)]

    def sample_excerpt():
        start = rng.randrange(500)
        return rng.choice(sources)[
            start : start + rng.choice([5, 40, 45, 50, 51, 130, 300])
        ]

    boundary_text = generate_prose("edge", 40)
    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 6))) for _ in range(80)
    ]
    texts += [
        None,
        "",
        "a" * 500,
        "a" * 49,
        "a" * 50,
        "ab" * 200,
        "ba" * 90,
        "\0" * 200,
        "\0" * 130,
    ]
    texts += [generate_prose("twice", 30) * 2] * 2 + [generate_prose("copy", 30)] * 40
    texts += [
        generate_prose("long", 20_000),
        generate_prose("other", 15_000) + generate_prose("long", 20_000)[-200:],
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 300, text) for i, text in enumerate(texts)]
    rows += [
        (-999, boundary_text[:30]),
        (-998, boundary_text[30:60]),
        (2**62, boundary_text[:60]),
        (None, sources[0]),
        (None, boundary_text),
        (None, boundary_text),
    ]
    rows += [(-997, generate_prose("same id", 40))] * 2 + [
        (-997, generate_prose("same id", 60))
    ]

    result_rows = find_repeats(
        documents(spark, *rows), length, block_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeats)), bytes(row.remaining))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(rows, length), key=repr
    )


def make_rows_with_shared_passage(num_rows):
    """Return rows that share one passage, each with different surrounding text."""
    return [
        (
            doc_id,
            f"{generate_prose(doc_id, 9)} {generate_prose('shared', 20)} {generate_prose(-1 - doc_id, 9)}",
        )
        for doc_id in range(num_rows)
    ]


@pytest.mark.parametrize(
    "count", [130, 2_000], ids=["crowded in some blocks", "crowded in all blocks"]
)
def test_repeats_of_shared_passage_in_distinct_contexts_match_brute_force(spark, count):
    rows = make_rows_with_shared_passage(count)
    rows += [(None, rows[3][1]), rows[0], (count, rows[5][1] * 2)]
    result_rows = find_repeats(documents(spark, *rows)).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeats)), bytes(row.remaining))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(rows, 50), key=repr
    )


def test_bucket_size_is_bounded_when_many_documents_share_a_passage():
    def shuffle(message_tables):
        all_messages = pa.concat_tables(message_tables)
        return [
            all_messages.filter(pc.field("recipient") == partition_id)
            for partition_id in range(finder.parts)
        ]

    finder = suffix_dedup._RepeatFinder(length=50, parts=4, whole_characters=False)
    rows = [
        {"block": doc_id % 4, "doc_id": doc_id, "text": text.encode()}
        for doc_id, text in make_rows_with_shared_passage(4_000)
    ]
    blocks = [pa.Table.from_pylist(rows[partition_id::4]) for partition_id in range(4)]
    shared_anchors = shuffle(
        map(
            suffix_dedup._find_shared_anchors, shuffle(map(finder.name_anchors, blocks))
        )
    )
    for messages in shuffle(map(finder.send_excerpts, blocks, shared_anchors)):
        _, bucket_sizes = np.unique(
            pc.list_flatten(messages["anchor"]), return_counts=True
        )
        assert bucket_sizes.max() <= suffix_dedup.HOT_ANCHOR_THRESHOLD * finder.parts


def test_sample_document_repeats_match_brute_force(spark, data_dir):
    rows = load_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, spans, remaining in deduplicate_brute_force(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                num_removed + len(remaining),
                num_removed,
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = generate_prose(1, 20)
    docs_df = documents(
        spark,
        (1, f"ä{passage}é"),
        (2, f"one Ĥ{passage}è two"),
        (3, f"{passage}\n"),
        (4, None),
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, f"ä{passage}é"), (2, "one  two"), (4, "")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "repeats", "block"),
        [(*row, "extra", "extra") for row in expected],
    )


def test_empty_input_and_short_texts_have_no_repeats(spark):
    assert find_repeats(documents(spark)).isEmpty()
    assert_rows_equal(
        remove_repeats(documents(spark, (1, None), (2, "short"))).select("text"),
        [("",), ("short",)],
    )
