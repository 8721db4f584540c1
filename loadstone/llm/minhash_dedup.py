"""Near-duplicate detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Each permutation of the shingles gives two signature values, its minimum and its maximum. Each
matches between two documents with probability equal to their Jaccard similarity, so a signature
needs half the hashing of standard MinHash. Documents that match on a whole band share an LSH bucket.

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated, and each member
is compared only with the bucket's lowest-id document. This resolves a bucket of near-duplicates of
any size. If a bucket still spans several connected components, the documents outside the largest
are compared with all others, in tiles of bounded size that emit only edges which merge components.

Only shingles that occur in several components can contribute to such an edge. Their count is used to
bound a document's similarity to all others, so texts that merely share a template are never paired.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    from_list_array,
    matrix_to_list_array,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from loadstone.llm.shingles import (
    SHINGLE_WORDS,
    Shingles,
    iter_permuted_hashes,
    shingle,
)
from loadstone.llm.tasks import apply_text_udf
from loadstone.llm.words import split_words
from loadstone.operators.graph import connected_components
from loadstone.operators.skew import lookup_join, row_hash
from loadstone.workspace import scratch_tables, materialize_as_parquet

# A tile is two blocks of about BLOCK_SHINGLES shingles each. Its cost is its document count times its shingle count,
# so a short document counts as MIN_DOCUMENT_COST shingles. Neither value affects the result.
BLOCK_SHINGLES = 200_000
MIN_DOCUMENT_COST = 800

# Bucket member roles, in block order; see ``_with_roles``.
_ROLES = ("strong", "weak", "inside")


def near_duplicates(
    documents: DataFrame,
    min_percent: int = 75,
    width: int = SHINGLE_WORDS,
    bands: int = 40,
    band_size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each document is represented by its set of ``width``-word shingles, after ASCII lowercasing; a
    shorter text forms a single shingle. Two documents share an edge if the exact Jaccard similarity
    of their sets is at least ``min_percent``. Each connected component is identified by its lowest id,
    and that document is kept. With the default bands, the chance that a pair shares no bucket is 1 in
    50,000 at exactly 75% similarity, and 1 in ten billion at 85%.

    Null, empty and blank texts have no shingles, never match and are kept. Rows with a null id are
    dropped. Rows that share an id produce one result row, with their combined edges and the maximum
    shingle count. Empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"the similarity must be a percentage above 0, not {min_percent}"
        )
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        sketched = texts.select(
            "doc_id", _sketch_column(width, bands, band_size, seed).alias("sketch")
        )
        sketches = materialize(sketched.select("doc_id", "sketch.*"))
        unique_sketches = materialize(_deduplicate_by_fingerprint(sketches))
        members = materialize(_get_bucket_members(unique_sketches))
        candidate_texts = texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        shingle_sets = materialize(
            candidate_texts.select(
                "doc_id", _shingle_set_column(width).alias("shingles")
            )
        )
        mappings = _build_component_mappings(
            members, shingle_sets, min_percent, materialize
        )

        fingerprint_components = _with_component(
            unique_sketches.select("fingerprint", "doc_id"), mappings
        ).drop("doc_id")
        document_components = lookup_join(
            sketches.drop("buckets"), fingerprint_components, ["fingerprint"]
        )
        result = document_components.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("component", "doc_id")).alias("component_id"),
        )
        return materialize_as_parquet(
            result.withColumn("kept", F.col("doc_id") == F.col("component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return one row, with all input columns, for each document that ``near_duplicates`` keeps."""
    retained = documents.join(
        near_duplicates(documents, **options).where("kept").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(row_hash(documents))
    )
    ranked = retained.select(
        F.struct(documents["*"]).alias("document"), row_number.alias("copy_no")
    )
    return ranked.where(F.col("copy_no") == 1).select("document.*")


def min_max_signatures(shingle_sets: Shingles, size: int, seed: int) -> np.ndarray:
    """Return ``size`` signature values per set: its minima under half as many permutations, then its maxima."""
    is_non_empty = shingle_sets.sizes() > 0
    num_permutations = (size + 1) // 2
    starts = shingle_sets.offsets[:-1][is_non_empty]
    signatures = np.zeros((len(is_non_empty), 2 * num_permutations), np.uint32)
    for index, hashes in enumerate(
        iter_permuted_hashes(shingle_sets, num_permutations, seed)
    ):
        signatures[is_non_empty, index] = np.minimum.reduceat(hashes, starts)
        signatures[is_non_empty, num_permutations + index] = np.maximum.reduceat(
            hashes, starts
        )
    return signatures[:, :size]


def _build_shingle_sets(texts: pa.Array, width: int) -> Shingles:
    return shingle(split_words(pc.ascii_lower(texts)), width).as_sets()


def _shingle_set_column(width: int) -> Column:
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_shingle_sets(texts, width)
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets)

    return apply_text_udf(compute_shingle_sets, "array<bigint>")


def _sketch_column(width: int, bands: int, band_size: int, seed: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_shingle_sets(texts, width)
        signatures = min_max_signatures(shingle_sets, bands * band_size, seed).reshape(
            len(texts), bands, band_size
        )
        buckets = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
        for position in range(band_size):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + signatures[:, :, position])
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
            for start, end in pairwise(shingle_sets.offsets)
        ]
        columns = [
            pa.array(shingle_sets.sizes()),
            pa.array(fingerprints),
            matrix_to_list_array(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    return apply_text_udf(
        compute_sketches, "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    invariant_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets")
    )
    non_empty = sketches.where(F.col("n_shingles") > 0)
    return non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *invariant_columns
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with the bucket's size and lowest id (``least``)."""
    entries = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("members")
    )
    return lookup_join(
        entries, buckets.where(F.col("members") > 1), ["bucket"], "inner"
    )


def _build_component_mappings(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    keep: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return two mappings to apply in order: document to initial component, then initial to final component.

    ``keep`` materializes intermediate results.
    """
    initial_components = keep(
        connected_components(_link_to_bucket_min(members, shingle_sets, min_percent))
    )
    candidates = keep(
        _with_roles(
            keep(_find_unresolved_members(members, initial_components)),
            shingle_sets,
            min_percent,
        )
    )
    tiles = lookup_join(_tiles(candidates), shingle_sets, ["doc_id"], "inner")
    spanning_edges = tiles.groupBy("bucket", "low_block", "high_block").applyInArrow(
        lambda tile: _find_spanning_edges(tile, min_percent), "one bigint, other bigint"
    )
    return [initial_components, connected_components(spanning_edges)]


def _with_component(df: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    df = df.withColumn("component", F.col("doc_id"))
    for mapping in mappings:
        df = lookup_join(df, mapping.toDF("component", "merged"), ["component"])
        df = df.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    return df


def _link_to_bucket_min(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = (
        members.select("doc_id", "least")
        .where(F.col("doc_id") != F.col("least"))
        .distinct()
    )
    pairs = lookup_join(
        pairs, shingle_sets.toDF("least", "least_shingles"), ["least"], "inner"
    ).join(shingle_sets, "doc_id")
    overlap = F.array_size(F.array_intersect("shingles", "least_shingles")).cast(
        "bigint"
    )
    size_sum = F.array_size("shingles").cast("bigint") + F.array_size("least_shingles")
    return pairs.where(_meets_jaccard_threshold(overlap, size_sum, min_percent)).select(
        "doc_id", "least"
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check whether the intersection is at least ``min_percent`` of the union, using integer arithmetic."""
    return (100 + min_percent) * overlap >= min_percent * size_sum


def _estimate_document_cost() -> Column:
    return F.greatest("n_shingles", F.lit(MIN_DOCUMENT_COST))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still span several components, flagging those ``inside`` the largest.

    Buckets with identical members are deduplicated.
    """
    # Skip two-member buckets, whose only pair has already been compared.
    member_components = _with_component(
        members.where(F.col("members") > 2), [components]
    )
    component_stats = member_components.groupBy("bucket", "component").agg(
        F.sum(_estimate_document_cost()).alias("load"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roll"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.count("*").alias("parts"),
        F.bit_xor("roll").alias("roll"),
    )
    min_bucket = F.min(F.struct("bucket", "largest")).alias("first")
    unresolved_buckets = (
        bucket_stats.where(F.col("parts") > 1)
        .groupBy("roll")
        .agg(min_bucket)
        .select("first.*")
    )
    return lookup_join(
        member_components, unresolved_buckets, ["bucket"], "inner"
    ).select(
        "bucket",
        "doc_id",
        "n_shingles",
        "component",
        (F.col("component") == F.col("largest")).alias("inside"),
    )


def _with_roles(
    unresolved_members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members that may still match another component, each with its ``role``.

    A member outside the largest component is ``strong`` if it shares enough shingles with other
    components to match a document of its own size, and ``weak`` if only enough to match a smaller one.
    Two weak documents therefore never match.
    """
    documents = unresolved_members.groupBy("doc_id", "component").agg(
        F.bool_and("inside").alias("inside")
    )
    document_shingles = documents.join(shingle_sets, "doc_id").withColumn(
        "shingle", F.explode("shingles")
    )
    shingle_flags = document_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = lookup_join(
        document_shingles.where(~F.col("inside")),
        shingle_flags.where("several"),
        ["shingle"],
        "inner",
    )
    member_overlaps = lookup_join(
        unresolved_members,
        shared_shingles.groupBy("doc_id").agg(F.count("*").alias("shared")),
        ["doc_id"],
    )

    overlap = F.col("shared")
    size = F.col("n_shingles")
    role = (
        F.when(F.col("inside"), "inside")
        .when(_meets_jaccard_threshold(overlap, 2 * size, min_percent), "strong")
        .when(_meets_jaccard_threshold(overlap, size + overlap, min_percent), "weak")
    )
    return member_overlaps.select(
        "bucket", "doc_id", "n_shingles", "component", role.alias("role")
    ).dropna(subset="role")


def _tiles(contenders: DataFrame) -> DataFrame:
    """Assign members to blocks and return one row per member and tile.

    Any two blocks in a bucket form a tile, unless both are ``weak`` or both are ``inside``.
    """
    costs = {
        role: F.sum(
            F.when(F.col("role") == role, _estimate_document_cost()).otherwise(0)
        )
        for role in _ROLES
    }
    block_counts = contenders.groupBy("bucket").agg(
        *(F.ceil(costs[role] / BLOCK_SHINGLES).alias(role) for role in _ROLES)
    )
    num_strong, num_weak, num_inside = map(F.col, _ROLES)
    is_strong = F.col("role") == "strong"
    is_weak = F.col("role") == "weak"
    role_offset = (
        F.when(is_strong, 0).when(is_weak, num_strong).otherwise(num_strong + num_weak)
    )
    num_role_blocks = (
        F.when(is_strong, num_strong).when(is_weak, num_weak).otherwise(num_inside)
    )

    num_skipped = F.when(is_strong, 0).otherwise(num_role_blocks)
    indices = F.sequence(F.lit(0), num_strong + num_weak + num_inside - num_skipped - 1)
    paired_blocks = F.transform(
        indices,
        lambda index: F.when(index < role_offset, index).otherwise(index + num_skipped),
    )
    block = role_offset + F.pmod(F.xxhash64("doc_id"), num_role_blocks)
    assignments = lookup_join(
        contenders, block_counts.where(num_strong + num_weak > 0), ["bucket"], "inner"
    ).select(
        "bucket",
        "doc_id",
        "component",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_keys = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        assignments.where(F.col("block") != F.col("partner"))
        .withColumns(tile_keys)
        .drop("block", "partner")
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by the tile's similar documents."""
    hashes, offsets = from_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    doc_indices = offsets_to_row_indices(offsets)
    _, shingle_ids, doc_frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )

    # Prune documents that have too many unshared shingles to reach the threshold.
    is_shared = doc_frequencies[shingle_ids] > 1
    is_candidate = 100 * row_sums(is_shared, offsets) >= min_percent * sizes
    is_relevant = is_shared & is_candidate[doc_indices]
    shingle_ids = shingle_ids[is_relevant]
    doc_indices = doc_indices[is_relevant]

    components = tile["component"].to_numpy().copy()
    component_ids, component_sizes = np.unique(components, return_counts=True)
    edges = []
    for doc_index in np.flatnonzero(
        is_candidate & (components != component_ids[component_sizes.argmax()])
    ):
        has_shingle = np.zeros(len(doc_frequencies), bool)
        has_shingle[
            shingle_ids[
                slice(*np.searchsorted(doc_indices, [doc_index, doc_index + 1]))
            ]
        ] = True
        overlaps = np.bincount(
            doc_indices[has_shingle[shingle_ids]], minlength=len(sizes)
        )
        component = components[doc_index]
        neighbours = np.unique(
            components[
                _meets_jaccard_threshold(
                    overlaps, sizes + sizes[doc_index], min_percent
                )
                & (components != component)
            ]
        )
        edges += [(component, neighbour) for neighbour in neighbours]
        components[np.isin(components, neighbours)] = component
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
