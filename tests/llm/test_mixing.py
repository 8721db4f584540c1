"""Tests that corpus mixing meets each source's word budget exactly."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadstone.llm.mixing import assign_cyclic_weights, build_mixed_corpus, plan_mix
from loadstone.session import session_settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import generate_prose, split, with_conflicting_columns
from tests.samples import get_physical_plan, table


def make_documents_df(spark, *rows):
    return with_conflicting_columns(
        table(spark, "doc_id bigint, source string, text string", *rows)
    )


def make_weights_df(spark, weights):
    return table(spark, "source string, weight double", *weights.items())


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["src2", None, "src10", "Z", "\U0001f600", "～", "", "src2"]
    weights_df = assign_cyclic_weights(
        make_documents_df(spark, *((1, source, "") for source in sources)), (3, 1, 2)
    )
    expected_order = ["", "Z", "src10", "src2", "～", "\U0001f600", None]
    assert_rows_equal(weights_df, list(zip(expected_order, [3.0, 1.0, 2.0] * 3)))


def test_redistributes_excess_budget_until_no_source_exceeds_two_epochs(spark):
    # 1,500 words at weights 3, 1, 2, 3: "a" hits the epoch cap immediately, and "c" only after redistribution.
    sizes = {"a": 50, "b": 400, "c": 200, None: 350, "empty": 0}
    docs_df = make_documents_df(
        spark,
        *(
            (doc_id, source, "w " * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ),
    )
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, {"a": 3, "b": 1, "c": 2, None: 3, "empty": 5})
    )
    expected = [
        ("a", 50, 100),
        ("b", 400, 300),
        ("c", 200, 400),
        (None, 350, 700),
        ("empty", 0, 0),
    ]
    result_df = plan_df.select("source", "source_size", "target", "taken")
    assert_rows_equal(
        result_df,
        [(source, size, float(budget), budget) for source, size, budget in expected],
    )


def test_allocation_matches_per_source_running_sum_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 4 + ["cold", None]),
            generate_prose(n, rng.randrange(40)),
        )
        for n in range(600)
    ]
    weights_df = make_weights_df(spark, {"hot": 1, "cold": 1, None: 0.25})
    plan_df = plan_mix(make_documents_df(spark, *rows), weights_df, total_share=0.6)

    source_window = Window.partitionBy("source").orderBy(
        F.xxhash64(F.lit(0), "doc_id", "text")
    )
    budget = F.round("target").cast("bigint")
    preceding_words = F.sum("size").over(source_window) - F.col("size")
    last_epoch_words = F.least(
        F.greatest(budget % F.col("source_size") - preceding_words, F.lit(0)), "size"
    )
    expected = plan_df.select(
        "doc_id",
        F.floor(budget / F.col("source_size")) * F.col("size") + last_epoch_words,
    ).collect()
    assert_rows_equal(plan_df.select("doc_id", "taken"), expected)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows_equal(
            plan_mix(make_documents_df(spark, *reversed(rows)), weights_df, 0.6).select(
                "doc_id", "taken"
            ),
            expected,
        )


def test_mixed_corpus_word_counts_match_budget(spark):
    long_text = " \n" + generate_prose("long", 50_000)
    rows = [
        (1, "long", long_text),
        (2, "odd", None),
        (3, "odd", ""),
        (9, "unweighted", "never taken"),
    ]
    rows += [(4, "odd", "a\xa0b\x0bc d")] * 3 + [(None, "odd", "no id at all")] * 2
    mixed_rows = build_mixed_corpus(
        plan_mix(
            make_documents_df(spark, *rows),
            make_weights_df(spark, {"long": 3_000, "odd": 1}),
        )
    ).collect()

    words_by_source = Counter()
    for row in mixed_rows:
        assert len(split(row.text)) == row.n_words
        assert row.weight == "extra"
        words_by_source[row.source] += row.n_words
    assert words_by_source == {"long": 75_003, "odd": 25}
    assert sorted(
        (row.epoch, long_text.startswith(row.text))
        for row in mixed_rows
        if row.doc_id == 1
    ) == [(0, True), (1, True)]


@pytest.mark.parametrize(
    ("planned", "adaptive"), [("-1", "-1"), ("-1", "10m"), ("10m", "10m")]
)
def test_text_column_is_shuffled_once_regardless_of_broadcast_thresholds(
    spark, planned, adaptive
):
    docs_df = make_documents_df(
        spark,
        *(
            (doc_id, f"src{doc_id % 3}", generate_prose(doc_id, 20))
            for doc_id in range(90)
        ),
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": planned}
    broadcast_conf["spark.sql.adaptive.autoBroadcastJoinThreshold"] = adaptive
    with session_settings(spark, broadcast_conf):
        plan_df = plan_mix(docs_df, make_weights_df(spark, {"src0": 1, "src1": 2}))
        plan_df.collect()
    final_plan, _, details = get_physical_plan(plan_df).partition("== Initial Plan ==")
    exchange_ids = re.findall(r" Exchange \((\d+)", final_plan)
    exchange_inputs = (
        re.search(rf"\n\({exchange_id}\) Exchange\n(.*)", details)[1]
        for exchange_id in exchange_ids
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_empty_input_returns_empty_mix_plan(spark):
    assert plan_mix(
        make_documents_df(spark), assign_cyclic_weights(make_documents_df(spark), (1,))
    ).isEmpty()
