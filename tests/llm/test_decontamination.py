"""Tests for benchmark decontamination against a brute-force containment check of every document-item pair."""

import random
import re

import pytest

from loadstone.llm import queries
from loadstone.llm.decontamination import decontaminate, find_contamination
from loadstone.sources.parquet_files import load_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    generate_prose,
    shingle_set,
    split,
    with_conflicting_columns,
    words,
)
from tests.samples import table


def benchmark(spark, *rows):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", *rows))


def find_contamination_brute_force(doc_rows, item_rows):
    def to_shingle_sets(rows):
        return [
            (key, shingle_set(split(re.sub(r"[^\w\s]|_", "", (text or "").lower()))))
            for key, text in rows
        ]

    item_sets = [item for item in to_shingle_sets(set(item_rows)) if item[1]]
    containments = (
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in to_shingle_sets(doc_rows)
        for item_id, item in item_sets
    )
    return [candidate for candidate in containments if candidate[2] >= 0.75]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_full_and_partial_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [
        words(f"item {size}", size) for size in (3, 5, 6, 9, 14, 20, 21, 37, 70, 400)
    ]
    texts = [
        None,
        "",
        "?!",
        " ".join(items[0]).upper(),
        generate_prose("huge", 40_000) + " " + " ".join(items[3]),
    ]
    for seed in range(120):
        item = rng.choice(items)
        doc_words = words(seed, rng.choice([0, 10, 300, 2_000]))
        offset = rng.randint(0, len(doc_words))
        prefix = item[: round(len(item) * rng.choice([0.5, 0.75, 0.8, 0.9, 1]))]
        texts.append(
            " ".join(
                [
                    *doc_words[:offset],
                    f'"{rng.choice([" ", ", ", " - "]).join(prefix).title()}"',
                    *doc_words[offset:],
                ]
            )
        )
    rows = [*enumerate(texts), (None, " ".join(items[5])), (4, texts[4])]
    item_rows = [
        *enumerate(map(" ".join, items)),
        (5, " ".join(items[5])),
        (None, " ".join(items[4])),
        (50, None),
    ]

    result_df = find_contamination(
        documents(spark, *rows), benchmark(spark, *item_rows), block_bytes=block_bytes
    )
    assert_rows_equal(result_df, find_contamination_brute_force(rows, item_rows))


def test_sample_document_contamination_matches_brute_force(spark, data_dir):
    doc_rows = (
        load_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = find_contamination_brute_force(
        doc_rows, load_table(spark, data_dir, "benchmark").collect()
    )
    result_rows = queries.benchmark_leaks(spark, data_dir).collect()
    assert len(result_rows) == len(doc_rows)
    assert (
        sorted((row.doc_id, *leak) for row in result_rows for leak in row.leaks)
        == sorted(expected)
        != []
    )
    assert {row.doc_id for row in result_rows if row.contaminated} == {
        doc_id for doc_id, _, _ in expected
    }


def test_decontaminate_preserves_clean_rows(spark):
    item = generate_prose("item", 20)
    clean_text = generate_prose("clean", 50)
    docs_df = documents(
        spark,
        (1, f"{clean_text} {item}"),
        (2, clean_text),
        (2, clean_text),
        (3, None),
        (None, clean_text),
    )
    clean_df = decontaminate(docs_df, benchmark(spark, (1, item)))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(2, clean_text), (2, clean_text), (3, None)]
    )


def test_empty_inputs_return_no_contamination(spark):
    assert find_contamination(
        documents(spark), benchmark(spark, (1, generate_prose(1, 20)))
    ).isEmpty()
    assert find_contamination(
        documents(spark, (1, generate_prose(1, 20))), benchmark(spark)
    ).isEmpty()
