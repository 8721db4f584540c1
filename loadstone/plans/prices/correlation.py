"""Find symbols with correlated daily returns, using locality-sensitive hashing (LSH) to avoid a cross join.

The correlation of two series is the cosine of the angle between their mean-centered vectors, and a
random hyperplane separates them with probability angle / pi (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Symbols that hash to the same bucket in any band of
hyperplanes become candidate pairs. A short signature prunes most candidates during the join, and
the exact correlation is computed for the rest.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators.buckets import find_matching_pairs
from loadstone.operators.periods import Calendar
from loadstone.operators.skew import lookup_join
from loadstone.plans.prices.analytics import symbol_window
from loadstone.plans.prices.bars import get_daily_bars, filter_priced_bars
from loadstone.workspace import truncate_lineage

SIGNATURE_WORDS = 4
SIGNATURE_SIGMAS = 4
MIN_BAND_BITS = 6


def find_correlated_pairs(
    bars: DataFrame,
    threshold: float = 0.8,
    min_bars: int = 100,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs whose log returns over all market days have a correlation of at least ``threshold``.

    Days without a bar count as zero returns. Reported correlations are exact. A pair exactly at the
    threshold is found with probability ``recall``, and that probability rises with the correlation.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold and the recall must lie strictly between 0 and 1"
        )
    market_days = Calendar(filter_priced_bars(bars), "trade_day")
    series = truncate_lineage(_build_return_series(bars, min_bars))
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    num_bands, band_bits = _choose_lsh_params(series.count(), bit_match_prob, recall)
    sketch = _make_sketch_function(market_days.epoch_days, num_bands, band_bits, seed)(
        "moves.day", "moves.change"
    )
    sketches = truncate_lineage(
        series.withColumn("sketch", sketch).select("symbol", "sketch.*")
    )

    bucket_entries = sketches.select(
        F.explode("buckets").alias("bucket"),
        F.struct(F.col("symbol").alias("id"), "signature").alias("item"),
    )
    candidates = find_matching_pairs(
        bucket_entries,
        lambda a, b: _signatures_agree(a["signature"], b["signature"], bit_match_prob),
    )
    pairs = truncate_lineage(
        candidates.select(
            F.col("a.id").alias("symbol_a"), F.col("b.id").alias("symbol_b")
        ).distinct()
    )

    for side in ("a", "b"):
        unit_vectors = sketches.select(
            F.col("symbol").alias(f"symbol_{side}"), F.col("unit").alias(f"unit_{side}")
        )
        pairs = lookup_join(pairs, unit_vectors, [f"symbol_{side}"], "inner")
    cosine = F.aggregate(
        F.zip_with("unit_a", "unit_b", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    correlations = pairs.select(
        "symbol_a", "symbol_b", F.least(cosine, F.lit(1.0)).alias("correlation")
    )
    return correlations.where(F.col("correlation") >= threshold)


def _build_return_series(bars: DataFrame, min_bars: int) -> DataFrame:
    """Collect each symbol's nonzero log returns into ``moves``, at most one per market day.

    The first bar's return counts as 0. Symbols with a constant close or fewer than ``min_bars`` bars are dropped.
    """
    log_return = F.ln("close") - F.lag(F.ln("close")).over(symbol_window())
    nonzero_return = F.when(
        F.col("change") != 0, F.struct(F.unix_date("trade_day").alias("day"), "change")
    )
    return (
        get_daily_bars(bars)
        .withColumn("change", log_return)
        .groupBy("symbol")
        .agg(F.count("*").alias("bars"), F.collect_list(nonzero_return).alias("moves"))
        .where((F.col("bars") >= min_bars) & (F.array_size("moves") > 0))
    )


def _choose_lsh_params(
    symbol_count: int, bit_match_prob: float, recall: float
) -> tuple[int, int]:
    """Choose enough bands to reach ``recall`` and enough bits per band for one bucket per symbol.

    Collisions per symbol still grow sublinearly with the symbol count: longer bands require more
    bands, and symbols driven by a common market factor collide more often than by chance.
    """
    band_bits = max(MIN_BAND_BITS, symbol_count.bit_length() + 1)
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-(bit_match_prob**band_bits))),
        band_bits,
    )


def _make_sketch_function(
    epoch_days: list[int], num_bands: int, band_bits: int, seed: int
):
    """Build a pandas UDF that maps a symbol's returns to its centered ``unit`` vector, ``signature`` and ``buckets``."""
    signature_bits = 64 * SIGNATURE_WORDS

    @F.pandas_udf("unit array<double>, signature array<bigint>, buckets array<bigint>")
    def compute_sketch(days: pd.Series, log_returns: pd.Series) -> pd.DataFrame:
        returns = np.zeros((len(days), len(epoch_days)))
        row_indices = np.repeat(np.arange(len(days)), days.map(len))
        returns[
            row_indices, np.searchsorted(epoch_days, np.concatenate(days.values))
        ] = np.concatenate(log_returns.values)
        returns -= returns.mean(axis=1, keepdims=True)
        unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)

        # Every task generates the same hyperplanes from the seed, so they don't need to be broadcast.
        rng = np.random.default_rng(seed)

        def compute_hash_bits(num_planes: int) -> np.ndarray:
            return unit_vectors @ rng.standard_normal((len(epoch_days), num_planes)) > 0

        signatures = np.packbits(compute_hash_bits(signature_bits), axis=1).view(
            np.int64
        )
        buckets = np.column_stack(
            [
                compute_hash_bits(band_bits) @ (1 << np.arange(band_bits))
                + (band << band_bits)
                for band in range(num_bands)
            ]
        )
        return pd.DataFrame(
            {
                "unit": list(unit_vectors),
                "signature": list(signatures),
                "buckets": list(buckets),
            }
        )

    return compute_sketch


def _signatures_agree(a: Column, b: Column, bit_match_prob: float) -> Column:
    """Check that the signatures' Hamming distance is within the plausible limit for a pair at the threshold."""
    signature_bits = 64 * SIGNATURE_WORDS
    max_distance = signature_bits * (1 - bit_match_prob) + SIGNATURE_SIGMAS * math.sqrt(
        signature_bits * bit_match_prob * (1 - bit_match_prob)
    )
    return (
        sum(F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(SIGNATURE_WORDS))
        <= max_distance
    )
