"""Mix data sources according to target weights.

Each document gets a pseudo-random hash key. Each source is range-partitioned and sorted by that key,
and documents are taken until the prefix sum of their word counts across the ranges reaches the
source's budget. If the budget exceeds the source's size, the source is first repeated for whole
epochs. The keys are uniform, so even a source with most of the corpus is spread evenly over all tasks.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.operators.ordered import add_window_columns
from loadstone.operators.skew import lookup_join
from loadstone.session import get_shuffle_partitions
from loadstone.workspace import materialize_as_parquet


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = materialize_as_parquet(documents.select("source").distinct(), "sources")
    keyed = sources.withColumns(
        {"corpus": F.lit(0), "unnamed": F.col("source").isNull()}
    )
    ranked = add_window_columns(
        keyed, ["corpus"], ["unnamed", "source"], running_sums={"rank": F.lit(1)}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        F.get(weights, ((F.col("rank") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of words to sample (``taken``) to each document.

    Sizes are word counts, split on ASCII whitespace. A budget of ``total_share`` times the corpus size
    is allocated to the sources by ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. Each source
    contributes exactly its rounded target, so at most one of its documents is truncated.

    A null source is treated like any other, and a source without a positive weight contributes nothing.
    Null and empty texts have size 0. All rows count, including duplicates and rows with a null id. The
    result does not depend on row order or partitioning. Empty input returns no rows.
    """
    sort_col, source_col, range_col, offset_col, cutoff_col = (
        f"_{uuid.uuid4().hex}" for _ in range(5)
    )
    range_bits = get_shuffle_partitions(documents.sparkSession).bit_length()
    keyed = documents.withColumns(
        {"size": _word_count(), sort_col: F.xxhash64(F.lit(seed), "doc_id", "text")}
    )
    keyed = keyed.withColumns(
        {
            source_col: _null_safe_source_key(),
            range_col: F.shiftright(sort_col, 64 - range_bits),
        }
    )

    range_sizes = materialize_as_parquet(
        keyed.groupBy(source_col, range_col)
        .sum("size")
        .toDF("origin", "number", "size"),
        "range-sizes",
    )
    cutoffs = _compute_range_cutoffs(
        range_sizes,
        _compute_source_targets(range_sizes, weights, total_share, max_epochs),
    ).toDF(source_col, range_col, cutoff_col)

    # Apply the window first, so the join does not shuffle the texts again regardless of the join strategy.
    range_window = (
        Window.partitionBy(source_col, range_col)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = keyed.withColumn(
        offset_col, F.sum("size").over(range_window) - F.col("size")
    )
    remaining_words = F.col(cutoff_col)["words_left"] - F.col(offset_col)
    sampled_words = F.col(cutoff_col)["epochs"] * F.col("size") + F.least(
        F.greatest(remaining_words, F.lit(0)), "size"
    )
    plan_columns = {
        "source_size": F.col(cutoff_col)["source_size"],
        "target": F.col(cutoff_col)["target"],
        "taken": sampled_words,
    }
    return (
        with_offsets.join(cutoffs, [source_col, range_col])
        .withColumns(plan_columns)
        .drop(sort_col, source_col, range_col, offset_col, cutoff_col)
    )


def build_mixed_corpus(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per document and zero-based ``epoch``, each with ``n_words`` words.

    The document at a source's cutoff is truncated after its last sampled word.
    """
    last_epoch = F.expr("(taken - 1) div size")
    epoch_rows = plan.withColumn(
        "epoch", F.explode(F.when(F.col("taken") > 0, F.sequence(F.lit(0), last_epoch)))
    )
    epoch_rows = epoch_rows.withColumn(
        "n_words", F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    )
    truncated_text = F.regexp_substr(
        "text", F.format_string(r"^(?:\s*\S+){%d}+", "n_words")
    )
    text = F.when(F.col("n_words") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    return epoch_rows.withColumn("text", text).drop(
        "size", "source_size", "target", "taken"
    )


def _null_safe_source_key() -> Column:
    """Return a non-null join key for ``source``, so that a null source joins like any other."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit(""))


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _compute_source_targets(
    range_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the remaining budget.
    """
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_null_safe_source_key().alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize_as_parquet(
        sources.join(source_weights, "origin", "left").fillna(0, "weight"),
        "source-sizes",
    )

    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(max_words, words_per_weight * F.col("weight")).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_range_cutoffs(range_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per range, the source's full epoch count and the last epoch's remaining word budget at the range start."""
    source_window = (
        Window.partitionBy("origin")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranges = range_sizes.withColumn(
        "words_before", F.sum("size").over(source_window) - F.col("size")
    )
    ranges = lookup_join(ranges, targets, ["origin"], "inner").withColumn(
        "budget", F.round("target").cast("bigint")
    )
    full_epochs = F.expr("budget div greatest(source_size, 1)")
    remaining_words = (
        F.col("budget") - full_epochs * F.col("source_size") - F.col("words_before")
    )
    cutoff = F.struct(
        "source_size",
        "target",
        full_epochs.alias("epochs"),
        remaining_words.alias("words_left"),
    )
    return ranges.select("origin", "number", cutoff)
