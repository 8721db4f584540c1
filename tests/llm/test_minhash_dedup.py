"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from loadstone.llm import minhash_dedup, queries
from loadstone.llm.minhash_dedup import (
    drop_near_duplicates,
    min_max_signatures,
    near_duplicates,
)
from loadstone.llm.shingles import shingle
from loadstone.llm.words import split_words
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    corpus,
    documents,
    find_connected_components,
    generate_prose,
    shingle_set,
    split,
    words,
)


def find_duplicates_brute_force(texts):
    shingle_sets = [
        shingle_set(split((text or "").encode().lower().decode())) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(sequence, num_edits, rng):
    edited = list(sequence)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def test_sample_document_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        data_dir,
    )


def test_grouping_of_chains_clusters_and_edge_cases_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 3_000)
    rng = random.Random(1)
    long_doc = words("long", 30_000)
    chain = [words("chain", 100)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    near_threshold_docs = [
        apply_random_edits(words("crowd", 100), rng.randint(1, 3), rng)
        for _ in range(90)
    ]
    shared_passage_docs = [
        words("passage", 60) + words(seed, rng.randint(5, 30)) for seed in range(60)
    ]
    boundary_docs = [
        words("edge", 16),
        words("edge", 16)[:13],
        words("miss", 105),
        words("miss", 105)[:79],
    ]
    sequences = [
        *chain,
        *near_threshold_docs,
        *shared_passage_docs,
        *boundary_docs,
        long_doc,
        long_doc[:26_000],
        long_doc[:15_000],
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "a b c d",
        "x " * 9,
        "x " * 50,
    ]
    texts = [*map(" ".join, sequences), *edge_cases, *[generate_prose("copy", 40)] * 70]
    rng.shuffle(texts)
    assert_rows_equal(
        near_duplicates(corpus(spark, texts)), find_duplicates_brute_force(texts)
    )


def test_finds_pairs_not_involving_lowest_id_in_bucket(spark, monkeypatch):
    # With band_size=0, all documents share one bucket, whose lowest-ID document has no near-duplicates.
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 1_000)
    rng = random.Random(2)
    texts = [
        generate_prose("alone", 80),
        *(
            " ".join(apply_random_edits(words(n % 7, 100), 1 + n % 2, rng))
            for n in range(40)
        ),
    ]
    assert_rows_equal(
        near_duplicates(corpus(spark, texts), bands=1, band_size=0),
        find_duplicates_brute_force(texts),
    )


def test_texts_sharing_only_a_template_are_not_compared_pairwise(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = minhash_dedup._tiles

    def spy_tiles(candidates_df):
        tile_row_counts.append(original_tiles(candidates_df).count())
        return original_tiles(candidates_df)

    monkeypatch.setattr(minhash_dedup, "_tiles", spy_tiles)
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 8_000)
    forms = [words("form", 104) + words(seed, 18 + seed % 25) for seed in range(300)]
    # These documents are connected only through the last one, which is the template itself.
    letters = [
        *(words("letter", 104) + words(-seed, 30 + seed) for seed in range(1, 7)),
        words("letter", 104),
    ]
    texts = [*map(" ".join, forms + letters)]
    assert_rows_equal(
        near_duplicates(corpus(spark, texts), bands=1, band_size=0),
        find_duplicates_brute_force(texts),
    )
    assert tile_row_counts[0] <= 2 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 50)
    other_text = generate_prose(2, 50)
    docs_df = documents(
        spark,
        (-4, text),
        (-4, text),
        (9, text),
        (None, other_text),
        (2**62, other_text),
        (5, None),
        (6, None),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(-4, text), (5, None), (6, None), (2**62, other_text)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark)).isEmpty()


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    sequence = words("pair", 404)
    shingle_sets = shingle(
        split_words(pa.array([" ".join(sequence[:304]), " ".join(sequence[100:])]))
    ).as_sets()
    left_signature, right_signature = min_max_signatures(shingle_sets, 8_000, seed=0)
    assert np.allclose(
        (left_signature == right_signature).reshape(2, -1).mean(axis=1), 0.5, atol=0.03
    )
