"""Similarity self-join that compares items within each bucket to avoid an all-pairs comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators.skew import lookup_join
from loadstone.session import get_shuffle_partitions
from loadstone.workspace import truncate_lineage

BLOCK_SIZE = 1_000
MAX_BROADCAST_BUCKETS = 1_000_000


def find_matching_pairs(
    entries: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the item pairs ``a`` and ``b``, with ``a.id < b.id``, that share a bucket and satisfy ``predicate``.

    ``entries`` has a ``bucket`` and an ``item`` struct with an ``id``; it is scanned three times. The
    predicate is evaluated inside the join, so only matches are emitted, once per shared bucket.
    Oversized buckets are split into blocks rather than dropped or processed by a single task, and
    each pair of blocks gets its own join key.
    """
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    oversized_buckets = truncate_lineage(block_counts.where(F.col("blocks") > 1))
    if oversized_buckets.count() <= MAX_BROADCAST_BUCKETS:
        sized_df = entries.join(F.broadcast(oversized_buckets), "bucket", "left")
    else:
        sized_df = lookup_join(entries, oversized_buckets, ["bucket"])

    num_blocks = F.coalesce("blocks", F.lit(1))
    item_block = F.pmod(F.xxhash64("item.id"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = ["bucket", "a_block", "b_block"]
    a = sized_df.select(
        "bucket",
        item_block.alias("a_block"),
        all_blocks.alias("b_block"),
        F.col("item").alias("a"),
    )
    b = sized_df.select(
        "bucket",
        all_blocks.alias("a_block"),
        item_block.alias("b_block"),
        F.col("item").alias("b"),
    )

    # Block pairs cost far more to process than their byte size suggests, so do not let AQE pick the partition count.
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    pairs_df = a.repartition(num_partitions, *join_keys).join(
        b.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs_df.where(
        (F.col("a.id") < F.col("b.id")) & predicate(F.col("a"), F.col("b"))
    ).select("a", "b")
