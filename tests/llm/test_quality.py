"""Tests for the quality classifier, using held-out accuracy and synthetic low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from loadstone.llm import queries
from loadstone.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    filter_by_quality,
)
from loadstone.llm.text_statistics import STATISTICS, text_statistics
from loadstone.sources.parquet_files import load_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import corpus, documents, generate_prose, words
from tests.samples import table


def generate_low_quality_text(seed, num_words):
    tokens = words(seed, num_words)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        f"{tokens[0]} " * num_words,
    ][seed % 3]


def make_labels_df(spark, *rows):
    return table(spark, "doc_id bigint, quality int", *rows)


def test_computes_statistics_for_short_text():
    empty_row, row = text_statistics(pa.array(["", "GO GO 42 $x,\n\nGO GO 42 $x,"]))
    stats = dict(zip(STATISTICS, row))
    assert not empty_row.any()
    assert np.expm1([stats["words"], stats["words_per_line"]]) == pytest.approx([8, 4])
    assert [
        stats[name] * 18 for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([8, 4, 2])
    assert [
        stats[name] * 8
        for name in ("shouted_words", "stuttered_words", "repeated_words")
    ] == [4, 2, 5]
    assert stats["repeated_lines"] == 0.5


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = FourierFeatures(
        0, 1, rng.standard_normal((3, 20_000)) / 2, rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.standard_normal((5, 3))
    features = feature_map.of(points)[:, :-1]
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8),
        atol=0.03,
    )


def test_isotonic_fit_pools_violators_by_weight():
    fitted = isotonic_fit(np.array([0.0, 1, 1, 0, 2]), np.array([1.0, 2, 1, 5, 2]))
    assert fitted.tolist() == [0, 0.25, 0.25, 0.25, 1]


def test_scores_full_text_of_unseen_edge_case_and_long_documents(spark):
    texts = (
        [
            (
                generate_low_quality_text(n, 20 + 3 * n)
                if n % 4 == 0
                else generate_prose(n, 20 + 3 * n)
            )
            for n in range(240)
        ]
        + [""] * 5
        + ["?"] * 5
    )
    labels = [(n, int(n % 4 > 0 and n < 240)) for n in range(250)] + [
        (None, 1),
        (4, None),
        (1, 1),
        (999, 0),
    ]
    model = fit_quality_model(corpus(spark, texts), make_labels_df(spark, *labels))

    high_quality_rows = [
        (1, generate_prose("new", 200)),
        (1, generate_prose("new", 200)),
        (None, generate_prose("other", 90)),
        (2, generate_prose("long", 3_000)),
    ]
    low_quality_rows = [
        (3, generate_low_quality_text(1_000, 300)),
        (4, generate_prose("start", 500) + generate_low_quality_text(1_001, 5_000)),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, *high_quality_rows, *low_quality_rows)
    assert filter_by_quality(docs_df, model).dtypes == docs_df.dtypes
    assert_rows_equal(
        filter_by_quality(docs_df, model).select("doc_id", "text"), high_quality_rows
    )
    edge_cases_df = corpus(
        spark, [None, "", "\n", "x" * 500_000, generate_prose(1, 100_000), "字" * 40]
    )
    assert all(
        0 <= score <= 1 for (score,) in edge_cases_df.select(model.score()).collect()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([(0, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = corpus(spark, [generate_prose(1, 30), None])
    model = fit_quality_model(
        docs_df if labels else documents(spark), make_labels_df(spark, *labels)
    )
    assert_rows_equal(docs_df.select(model.score()), [(score,), (score,)])


def test_per_class_recall_on_held_out_sample_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    rows = scored_df.join(load_table(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
