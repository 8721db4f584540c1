"""Detect near-duplicate embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the vectors into cells. Each vector is assigned to several of its nearest
cells, so that pairs across a cell boundary are still compared, and similarities are computed within
cells by matrix multiplication. A pair is counted only in its lowest-numbered shared cell. Identical
vectors are deduplicated first, large cells are split into tiles, and each tile emits one row per
vector rather than one per pair.

A centroid's core is the set of vectors within half the threshold angle of it. By the triangle
inequality, any two of them are linked, so their link counts follow from the core's size, and a dense
cluster of near-duplicates costs no more than the same number of other vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import (
    from_list_array,
    matrix_to_list_array,
    matrix_from_list_array,
    concat_ranges,
)
from loadstone.llm.training import bounded_sample
from loadstone.operators.graph import connected_components
from loadstone.operators.skew import lookup_join
from loadstone.session import get_shuffle_partitions
from loadstone.workspace import scratch_tables, materialize_as_parquet

KMEANS_ROUNDS = 8
MIN_SAMPLES_PER_CELL = 8

# Number of left-hand rows per matrix multiplication batch.
MATMUL_BATCH_ROWS = 512

_TILE_KEYS = ("cell", "dimension", "low_block", "high_block")
_NO_CORE = -1

# Safety margin added to the core's cosine threshold, well above floating-point rounding error.
_CORE_MARGIN = 1e-9


def similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    probes: int = 5,
    sample_size: int = 32_768,
    block_rows: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked if their ``embedding``s share a cell and their double-precision cosine
    similarity is at least ``threshold``. Each connected component is labelled with its minimum id,
    and that vector is kept. Centroids are fitted on at most ``sample_size`` vectors, and each vector
    is assigned to ``probes`` cells; more probes improve recall near the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the greatest valid vector. Empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"the threshold must lie strictly between 0 and 1, not {threshold}"
        )
    with scratch_tables(vectors.sparkSession) as materialize:
        records_df = materialize(_deduplicate_by_id(vectors))
        by_fingerprint = records_df.where(F.col("vector").isNotNull()).groupBy(
            "fingerprint"
        )
        agg_exprs = (
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        distinct_df = materialize(by_fingerprint.agg(*agg_exprs))

        centroids = _fit_centroids(distinct_df, threshold, probes, sample_size, seed)
        assigned_df = distinct_df.withColumn(
            "place", _assign_cells(centroids, probes, threshold)
        )
        assigned_df = materialize(
            assigned_df.select("node", "copies", "vector", "place.*")
        )
        links_df = materialize(
            _links_in_tiles(_tiles(assigned_df, block_rows), threshold).unionByName(
                _compute_core_links(assigned_df)
            )
        )

        link_counts_df = links_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        node_stats_df = distinct_df.drop("vector").join(link_counts_df, "node", "left")
        node_stats_df = node_stats_df.join(
            connected_components(links_df.select("node", "leader")), "node", "left"
        )
        result_df = lookup_join(
            records_df.drop("vector"), node_stats_df, ["fingerprint"]
        ).select(
            "vec_id",
            (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            F.coalesce("component", "node", "vec_id").alias("component_id"),
        )
        return materialize_as_parquet(
            result_df.withColumn("kept", F.col("vec_id") == F.col("component_id")),
            "similar-embeddings",
        )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its greatest valid ``vector`` (or null) and that vector's 128-bit fingerprint."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    by_id = vectors.where(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    return by_id.agg(F.max(F.when(is_valid, vector)).alias("vector")).withColumn(
        "fingerprint", fingerprint
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return unit vectors of size ``dimension``. For cell assignment, zero-pad shorter vectors and wrap and sum longer ones."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * dimension, lengths)
        + concat_ranges(0 * lengths, lengths) % dimension
    )
    return _l2_normalise(
        np.bincount(flat_indices, values, len(lengths) * dimension).reshape(
            -1, dimension
        )
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(matrix.dtype).tiny
    )


def _fit_centroids(
    distinct_df: DataFrame, threshold: float, probes: int, sample_size: int, seed: int
) -> np.ndarray:
    """Fit spherical k-means with Lloyd's algorithm. The cell count balances assignment and within-cell comparison costs."""
    sample = (
        bounded_sample(distinct_df, "node", sample_size, seed)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.ones((1, 1), np.float32)
    unit_vectors = _to_unit_vectors(
        sample, int(np.median(np.diff(from_list_array(sample)[1])))
    ).astype(np.float32)
    num_cells = max(
        min(
            int(probes * math.sqrt(distinct_df.count() / 2)),
            len(unit_vectors) // MIN_SAMPLES_PER_CELL,
        ),
        1,
    )
    centroids = _deduplicate_centroids(unit_vectors[:num_cells], threshold)
    for _ in range(KMEANS_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
            unit_vectors,
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalise(sums), centroids
        )
    return _deduplicate_centroids(centroids, threshold)


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids. With many centroids in a dense cluster, some pairs would share no cell."""
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest centroids, sorted by index."""
    nearest = np.empty((len(unit_vectors), count), np.int32)
    for start in range(0, len(unit_vectors), MATMUL_BATCH_ROWS):
        similarities = unit_vectors[start : start + MATMUL_BATCH_ROWS] @ centroids.T
        for centroid_ids in nearest[start : start + MATMUL_BATCH_ROWS].T:
            centroid_ids[:] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), centroid_ids] = -np.inf
    return np.sort(nearest)


def _assign_cells(centroids: np.ndarray, probes: int, threshold: float) -> Column:
    """Return a struct column with each vector's nearest ``cells`` and the ``core`` it belongs to, if any."""
    centroids, dimension = _l2_normalise(centroids.astype(float)), centroids.shape[1]
    core_threshold = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN

    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, dimension)
        cells = _find_nearest_centroids(
            unit_vectors, centroids, min(probes, len(centroids))
        )
        cores = np.full(len(unit_vectors), _NO_CORE, np.int32)
        same_dimension = vectors.value_lengths().to_numpy() == dimension
        for centroid_ids in cells.T:
            in_core = same_dimension & (
                (unit_vectors * centroids[centroid_ids]).sum(axis=1) >= core_threshold
            )
            cores[in_core] = centroid_ids[in_core]
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(cells), pa.array(cores)], ["cells", "core"]
        )

    return F.arrow_udf(assign_batch, "cells array<int>, core int")("vector")


def _compute_core_links(assigned_df: DataFrame) -> DataFrame:
    """For each core member, return the total row count of the other members and the core's minimum node id."""
    members_df = assigned_df.where(F.col("core") != _NO_CORE)
    # Safe to broadcast: at most one row per cell, and there are fewer cells than sampled vectors.
    core_stats_df = F.broadcast(
        members_df.groupBy("core").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("leader")
        )
    )
    return members_df.join(core_stats_df, "core").select(
        "node", (F.col("rows") - F.col("copies")).alias("partners"), "leader"
    )


def _tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Explode the vectors into one row per (vector, tile).

    A cell's dense core (the ``crowd`` column) is its largest core, provided it fills a block. Other
    vectors are hashed into the cell's first blocks and the dense core into the rest. Each pair of
    blocks, including a block with itself, forms a tile unless both belong to the dense core.
    """
    exploded_df = assigned_df.withColumn("cell", F.explode("cells"))
    dense_core = F.max(
        F.when(
            (F.col("core") != _NO_CORE) & (F.col("count") >= block_rows),
            F.struct("count", "core"),
        )
    )
    dense_core_size = F.zeroifnull(dense_core["count"])
    core_counts_df = exploded_df.groupBy("cell", "core").count()
    layouts_df = core_counts_df.groupBy("cell").agg(
        dense_core["core"].alias("crowd"),
        F.ceil(dense_core_size / block_rows).alias("inside"),
        F.ceil((F.sum("count") - dense_core_size) / block_rows).alias("outside"),
    )

    num_core_blocks = F.col("inside")
    num_other_blocks = F.col("outside")
    node_hash = F.xxhash64("node")
    in_dense_core = F.col("core") == F.col("crowd")
    block = F.when(
        in_dense_core, num_other_blocks + F.pmod(node_hash, num_core_blocks)
    ).otherwise(F.pmod(node_hash, num_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_dense_core, num_other_blocks).otherwise(
            num_other_blocks + num_core_blocks
        )
        - 1,
    )
    # Safe to broadcast: one row per cell, and there are fewer cells than sampled vectors.
    blocks_df = exploded_df.join(
        F.broadcast(layouts_df.where(num_other_blocks > 0)), "cell"
    )
    blocks_df = blocks_df.select(
        *exploded_df.columns,
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_columns = {
        "dimension": F.array_size("vector"),
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return blocks_df.withColumns(tile_columns).drop("partner")


def _links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    # Tiles are compute-heavy for their size in bytes, so set the partition count rather than leave it to AQE.
    repartitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return repartitioned_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "node bigint, partners bigint, leader bigint",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """For each vector with links outside its core, return the linked row count and its local component's minimum node id."""
    tile = tile.sort_by("node")
    nodes, copies, cores, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "core", "block")
    )
    cell, dimension, low_block, high_block = (
        tile[name][0].as_py() for name in _TILE_KEYS
    )
    unit_vectors = _to_unit_vectors(tile["vector"], dimension)
    cells = matrix_from_list_array(tile["cells"])
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    right_vectors = unit_vectors[right].T

    link_counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for start in range(0, len(left), MATMUL_BATCH_ROWS):
        left_batch = left[start : start + MATMUL_BATCH_ROWS]
        is_linked = unit_vectors[left_batch] @ right_vectors >= threshold
        is_linked &= (cores[left_batch, None] != cores[right]) | (
            cores[right] == _NO_CORE
        )
        if low_block == high_block:
            is_linked &= left_batch[:, None] < right
        if is_linked.any():
            row, column = np.nonzero(
                is_linked & ~_share_earlier_cell(cells[left_batch], cells[right], cell)
            )
            src, dst = left_batch[row], right[column]
            link_counts += np.bincount(src, copies[dst], len(nodes)) + np.bincount(
                dst, copies[src], len(nodes)
            )
            roots = _merge_components(roots, src, dst)
    links = pa.table(
        {
            "node": nodes,
            "partners": link_counts.astype(np.int64),
            "leader": nodes[roots],
        }
    )
    return links.filter(link_counts > 0)


def _share_earlier_cell(left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    shares_cell = np.zeros((len(left), len(right)), bool)
    for earlier_cells in np.where(left < cell, left, -1).T:
        for right_cells in right.T:
            shares_cell |= earlier_cells[:, None] == right_cells
    return shares_cell


def _merge_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges ``(one[i], other[i])`` and return the minimum row index in each row's component."""
    while (is_unmerged := roots[one] != roots[other]).any():
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
