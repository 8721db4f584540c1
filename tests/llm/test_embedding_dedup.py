"""Tests for embedding deduplication against the full cosine similarity matrix."""

import numpy as np

from loadstone.llm import embedding_dedup
from loadstone.llm.embedding_dedup import similar_embeddings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.samples import INF, NAN, table


def embeddings(spark, *rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", *rows)
    )


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Rotate unit ``vectors`` in random directions to the given cosine similarities with the originals."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def build_adjacency_matrix(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_grouping_of_clusters_chains_and_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, 32)))
    cluster = rotate_vectors(base_vectors[[0] * 150], np.full(150, 0.99), rng)
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                chain,
                cluster[[3] * 40],
                base_vectors[[5] * 9],
                7 * base_vectors[6:9],
            ]
        )
    )

    adjacency = build_adjacency_matrix(vectors)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = similar_embeddings(
        embeddings(spark, *enumerate(vectors.tolist())), block_rows=40
    )
    assert_rows_equal(
        result_df,
        [
            (i, int(adjacency[i].sum()), component_ids[i], i == component_ids[i])
            for i in component_ids
        ],
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((6_000, 64)))
    cosines = np.concatenate(
        [rng.uniform(0.9000001, 0.91, 3_000), rng.uniform(0.89, 0.8999999, 3_000)]
    )
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors, cosines, rng)])
    result_df = similar_embeddings(
        embeddings(spark, *enumerate(vectors.tolist())), sample_size=4_000
    ).orderBy("vec_id")
    link_counts = np.array([row.n_links for row in result_df.collect()])[:6_000]
    assert link_counts[3_000:].sum() == 0
    assert link_counts.max() == 1
    assert link_counts[:3_000].mean() >= 0.98


def test_finds_all_links_in_cluster_with_one_third_of_vectors(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((4_000, 64)))
    vectors = np.vstack(
        [
            rotate_vectors(base_vectors[[0] * 2_000], np.full(2_000, 0.9999), rng),
            base_vectors[1:],
        ]
    )
    result_df = similar_embeddings(embeddings(spark, *enumerate(vectors.tolist())))
    assert_rows_equal(
        result_df.groupBy("n_links").count(), [(1_999, 2_000), (0, 3_999)]
    )


def test_cluster_core_and_boundary_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((30, 6)))
    cluster = rotate_vectors(base_vectors[[0] * 300], rng.uniform(0.95, 1, 300), rng)
    vectors = rng.permutation(np.vstack([base_vectors, cluster, cluster[:20]]))

    adjacency = build_adjacency_matrix(vectors)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    padded_row = (len(vectors), [*base_vectors[0].tolist(), 0.0])
    result_df = similar_embeddings(
        embeddings(spark, *enumerate(vectors.tolist()), padded_row), block_rows=30
    )
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], i == component_ids[i])
        for i in component_ids
    ]
    assert_rows_equal(result_df, [*expected, (len(vectors), 0, len(vectors), True)])


def test_dense_cluster_is_replicated_once_per_cell(spark, monkeypatch):
    tile_row_counts = []
    original_links_in_tiles = embedding_dedup._links_in_tiles

    def spy_links_in_tiles(tiles_df, threshold):
        tile_row_counts.append(tiles_df.count())
        return original_links_in_tiles(tiles_df, threshold)

    monkeypatch.setattr(embedding_dedup, "_links_in_tiles", spy_links_in_tiles)
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.standard_normal((11, 64)))
    vectors = np.vstack(
        [
            rotate_vectors(base_vectors[[0] * 2_000], np.full(2_000, 0.99), rng),
            base_vectors[1:],
        ]
    )
    result_df = similar_embeddings(
        embeddings(spark, *enumerate(vectors.tolist())), probes=2, block_rows=50
    )
    assert_rows_equal(result_df.groupBy("n_links").count(), [(1_999, 2_000), (0, 10)])
    assert tile_row_counts[0] <= 2 * (2_000 + 10 * 41)


def test_invalid_vectors_and_mismatched_dimensions_are_not_linked(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [INF, 1.0],
    ]
    rows_2d = [
        (20, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows_3d = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.0, 0.1])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows_equal(
        similar_embeddings(
            embeddings(spark, *enumerate(invalid_vectors), *rows_2d, *rows_3d)
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert similar_embeddings(embeddings(spark)).isEmpty()
