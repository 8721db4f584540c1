"""Tests for data quality rules and partition count validation."""

import pytest
from loadstone.operators.distribution import repartition
from loadstone.operators.quality import (
    check_quality,
    max_bytes,
    not_null,
    split_by_rules,
)
from tests.comparison import assert_rows_equal
from tests.samples import at, table


def test_split_by_rules_separates_valid_rows_and_lists_all_violations(spark):
    df = table(spark, "k int, t string", (1, None), (None, "long"), (2, "long"))
    valid_df, invalid_df = split_by_rules(df, [not_null("k"), max_bytes("t", 3)])
    assert_rows_equal(valid_df, [(1, None)])
    assert_rows_equal(
        invalid_df,
        [(None, "long", "k:not_null,t:max_3_bytes"), (2, "long", "t:max_3_bytes")],
    )


def test_repartition_rejects_zero_partitions(spark):
    with pytest.raises(ValueError, match="at least 1"):
        repartition(spark.range(100), 0)
