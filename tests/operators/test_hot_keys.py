"""Skew-aware operators match the standard operators' results and spread hot keys across partitions."""

import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadstone.operators import buckets, skew
from loadstone.operators.graph import connected_components, find_roots
from loadstone.operators.joins import left_join
from loadstone.operators.ordered import add_window_columns
from loadstone.session import session_settings
from tests.comparison import assert_rows_equal
from tests.samples import get_physical_plan, table

ROW_COUNT = 60_000


@pytest.fixture
def fixed_shuffles(spark):
    """Disable broadcast joins and adaptive query execution (AQE) so they cannot mask shuffle skew."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def adaptive_shuffles(spark):
    """Disable broadcast joins and scale the AQE skew thresholds down to fit the test data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key, id_col="id"):
    """Build a DataFrame where half the rows have the hot key and the rest form small groups."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key).cast("bigint")).otherwise(
        F.col("id") % 20_000 + 100
    )
    return spark.range(ROW_COUNT, numPartitions=8).select(
        key.alias("k"), F.col("id").alias(id_col)
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def assert_dataframes_equal(actual, expected):
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_left_join_spreads_hot_key_across_partitions(
    spark, fixed_shuffles, hot_key
):
    left = make_skewed_df(spark, hot_key)
    right = spark.range(5_000).select(F.col("id").alias("k"), F.col("id").alias("v"))
    joined = left_join(left, right, ["k"], salted=True)
    assert_dataframes_equal(joined, left.join(right, "k", "left"))
    assert (
        get_max_partition_fraction(joined)
        < 0.25
        < get_max_partition_fraction(left.join(right, "k", "left"))
    )


def test_unsalted_left_join_and_aggregate_lookup_split_hot_key(
    spark, adaptive_shuffles
):
    left = make_skewed_df(spark, 1)
    assert (
        get_max_partition_fraction(left_join(left, spark.range(5_000).toDF("k"), ["k"]))
        < 0.25
    )
    key_counts = left.groupBy("k").count()
    assert_dataframes_equal(
        skew.lookup_join(left, key_counts, ["k"], "inner"), left.join(key_counts, "k")
    )
    assert (
        get_max_partition_fraction(skew.lookup_join(left, key_counts, ["k"], "inner"))
        < 0.25
        < get_max_partition_fraction(left.join(key_counts, "k"))
    )


def test_left_join_is_lazy_and_allows_predicate_pushdown(spark, folder):
    make_skewed_df(spark, 1).write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    joined = left_join(left, spark.range(5).toDF("k"), ["k"])
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert "EqualTo(id,77)" in get_physical_plan(joined.where("id = 77"))


def test_salts_all_hot_keys_regardless_of_count(spark):
    df = spark.range(2_000_000).select((F.col("id") % 200).alias("k"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "150"}):
        salt_count = skew._build_salt_counts({"right": df}, F.xxhash64("k"))["right"]
    assert spark.range(200).toDF("k").where(salt_count > 1).count() == 200


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, adaptive_shuffles):
    duplicates = spark.range(ROW_COUNT, numPartitions=64).select(
        (F.col("id") * 0).alias("k"), F.lit(7).alias("message_id")
    )
    assert (
        get_max_partition_fraction(
            skew.lookup_join(duplicates, spark.range(3).toDF("k"), ["k"])
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_different_hot_keys_on_each_side(
    spark, fixed_shuffles, how
):
    left = make_skewed_df(spark, 1).union(
        table(spark, "k bigint, id bigint", (2, -1), (3, -2), (None, -3))
    )
    right = make_skewed_df(spark, 2, "other").union(
        table(spark, "k bigint, other bigint", (1, -1), (None, -2))
    )
    joined = skew.salted_join(left, right, ["k"], how)
    assert_dataframes_equal(joined, left.join(right, "k", how))
    assert get_max_partition_fraction(joined) < 0.2


def test_right_duplicates_sharing_a_salt_add_no_spurious_unmatched_rows(spark):
    right = spark.range(ROW_COUNT, numPartitions=1).select(
        (F.col("id") * 0).alias("k"), F.lit("same").alias("v")
    )
    left = table(spark, "k bigint", (0,), (5,))
    assert_dataframes_equal(
        skew.salted_join(left, right, ["k"], "left"), left.join(right, "k", "left")
    )


def test_salted_join_is_deterministic_when_lost_map_output_is_recomputed(
    spark, fixed_shuffles
):
    joined = skew.salted_join(
        make_skewed_df(spark, 1), spark.range(5).toDF("k"), ["k"], "left"
    )
    expected = joined.collect()
    context = spark.sparkContext._jsc.sc()
    shuffle_statuses = context.env().mapOutputTracker().shuffleStatuses()
    next_shuffle_id = context.newShuffleId()
    for shuffle_id in (next_shuffle_id - 2, next_shuffle_id - 1):
        shuffle_statuses.apply(shuffle_id).removeMapOutput(
            0, context.env().blockManager().blockManagerId()
        )
        assert shuffle_statuses.apply(shuffle_id).findMissingPartitions().size() == 1
    assert_rows_equal(joined, expected)


def test_salted_join_skips_salting_for_uniform_keys(spark):
    uniform_df = spark.range(ROW_COUNT).toDF("k")
    assert "salt" not in get_physical_plan(
        skew.salted_join(uniform_df, uniform_df, ["k"])
    )


@pytest.mark.parametrize(
    ("kind", "one", "salted"),
    [("int", 1, True), ("decimal(22,2)", Decimal(1), True), ("string", "01", False)],
)
def test_salted_join_matches_keys_of_different_types(spark, kind, one, salted):
    joined = skew.salted_join(
        make_skewed_df(spark, 1), table(spark, f"k {kind}", (one,)), ["k"]
    )
    assert joined.count() == ROW_COUNT // 2
    assert ("salt" in get_physical_plan(joined)) == salted


@pytest.mark.parametrize("hot_key", [1, None])
def test_window_columns_on_hot_key_match_native_window(spark, fixed_shuffles, hot_key):
    timestamp = F.expr(
        "timestampadd(MICROSECOND, id * 7919 % 1000, timestamp_ntz'2024-03-10 02:30:00')"
    )
    value = F.when(F.col("id") % 3 != 0, F.col("id"))
    df = make_skewed_df(spark, hot_key).withColumns(
        {"t": F.when(F.col("id") % 11 != 0, timestamp), "v": value}
    )
    window_kwargs = {
        "previous": {"before": F.col("v")},
        "following": {"after": F.col("v")},
        "running_sums": {"sum": F.col("v")},
    }
    actual = add_window_columns(df, ["k"], ["t", "id"], **window_kwargs)

    window = Window.partitionBy("k").orderBy("t", "id")
    lag_lead_cols = {
        "before": F.lag("v").over(window),
        "after": F.lead("v").over(window),
    }
    assert_dataframes_equal(
        actual,
        df.withColumns(
            {**lag_lead_cols, "sum": F.coalesce(F.sum("v").over(window), F.lit(0))}
        ),
    )
    assert get_max_partition_fraction(actual.where(F.col("sum") >= 0)) < 0.25


def test_window_columns_avoid_join_for_small_groups(spark):
    df = spark.range(ROW_COUNT).withColumn("k", F.col("id") % 10_000)
    actual = add_window_columns(df, ["k"], ["id"], running_sums={"n": F.lit(1)})
    assert "Join" not in get_physical_plan(actual)
    assert actual.where(F.col("n") != F.floor(F.col("id") / 10_000) + 1).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_finds_all_matching_pairs_in_oversized_bucket(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(buckets, "BLOCK_SIZE", 10)
    monkeypatch.setattr(buckets, "MAX_BROADCAST_BUCKETS", broadcast_limit)
    ids_by_bucket = {"crowded": range(95), "small": range(200, 206), "alone": [300]}
    entries = table(
        spark,
        "bucket string, item struct<id: int>",
        *((name, {"id": n}) for name, ids in ids_by_bucket.items() for n in ids),
    )
    actual = buckets.find_matching_pairs(
        entries, lambda a, b: (b["id"] - a["id"]) % 5 == 0
    ).select("a.id", "b.id")
    assert_rows_equal(
        actual,
        [
            (a, b)
            for ids in ids_by_bucket.values()
            for a, b in combinations(ids, 2)
            if (b - a) % 5 == 0
        ],
    )


def test_find_roots_matches_reference_traversal(spark):
    rng = random.Random(1)
    parents = {0: None} | {node: node - 1 for node in range(1, 150)}
    parents |= {
        node: rng.choice([None, node, 999, *rng.sample(range(100, 260), 8)])
        for node in range(150, 260)
    }
    parents |= {300: 301, 301: 302, 302: 300, 303: 300}

    def traverse_to_root(node):
        root, depth = node, 0
        while parents[root] in parents:
            root, depth = parents[root], depth + 1
            if depth > len(parents):
                return node, None, None, None
        return node, root, depth, f"#{root}"

    nodes = table(
        spark,
        "node bigint, parent bigint, label string",
        *((n, p, f"#{n}") for n, p in parents.items()),
    )
    assert_rows_equal(find_roots(nodes), [traverse_to_root(node) for node in parents])


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(120)
    ]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_rows_equal(
        connected_components(table(spark, "a bigint, b bigint", *edges)), expected
    )
    assert connected_components(table(spark, "a bigint, b bigint")).isEmpty()
