"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate a Gaussian kernel. The normal equations then have a fixed size and can be summed across
partitions, so training uses every labelled document. They are aggregated per fold to produce
out-of-fold scores, which isotonic regression maps to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import matrix_to_list_array, matrix_from_list_array
from loadstone.llm.tasks import apply_text_udf, sum_over_partitions
from loadstone.llm.text_statistics import STATISTICS, text_statistics
from loadstone.llm.training import prepare_binary_labels
from loadstone.workspace import scratch_tables

QUALITY_THRESHOLD = 0.7
NUM_FOLDS = 5

# When standardising, floor the standard deviation so near-constant statistics are not amplified, and clip outliers.
MIN_STDDEV = 0.1
MAX_Z_SCORE = 4

# Ridge score bins used to count labels for calibration. The regression targets are 0 and 1.
SCORE_BINS = np.linspace(-0.5, 1.5, 201)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose inner products approximate a Gaussian kernel, plus an intercept term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        z_scores = np.clip(
            (statistics - self.means) / self.deviations, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve that maps ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as empty, never as null."""

        def score_batch(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features.of(text_statistics(texts)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(9)
            )

        return apply_text_udf(score_batch, "double", column)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that ``labels`` (``doc_id``, ``quality``) marks as good (1) or bad (0).

    Features come from the text only. ``bandwidth`` is the kernel width in standard deviations. Rows
    without an id or label are ignored, and duplicate document rows each count as an example. With a
    single class, every score equals that label; with no labels, every score is 1, so nothing is rejected.
    """
    statistics = apply_text_udf(
        lambda texts: matrix_to_list_array(text_statistics(texts)), "array<double>"
    )
    # Compute the statistics before the join to avoid shuffling the text.
    statistics_df = documents.select("doc_id", statistics.alias("statistics"))
    fold = F.pmod(F.xxhash64("statistics"), F.lit(NUM_FOLDS)).alias("fold")
    with scratch_tables(documents.sparkSession) as materialize:
        examples = materialize(
            statistics_df.join(
                prepare_binary_labels(labels, "quality"), "doc_id"
            ).select("statistics", "label", fold)
        )
        features = _sample_fourier_features(examples, num_features, bandwidth, seed)
        equations = _build_normal_equations(examples, features)
        fold_weights = np.array(
            [
                _solve_ridge(equations.sum(axis=0) - fold_equations, reg_param)
                for fold_equations in equations
            ]
        )
        label_counts = _count_labels_by_score_bin(examples, features, fold_weights)
    return QualityModel(
        features,
        _solve_ridge(equations.sum(axis=0), reg_param),
        *_calibrate(label_counts)
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns."""
    return documents.where(model.score() >= threshold)


def isotonic_fit(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to ``totals / weights`` with the pool adjacent violators algorithm."""
    pools = []
    for total, weight in zip(totals, weights):
        size = 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, size = np.add(pools.pop(), (total, weight, size))
        pools.append((total, weight, size))
    return np.concatenate(
        [np.full(int(size), total / weight) for total, weight, size in pools]
    )


def _sample_fourier_features(
    examples: DataFrame, num_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        F.array(*(F.zeroifnull(agg_func(column)) for column in columns))
        for agg_func in (F.avg, F.stddev_pop)
    )
    means, stddevs = np.array(examples.agg(*moments).first())
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(STATISTICS), num_features)) / bandwidth
    phases = rng.uniform(0, 2 * np.pi, num_features)
    return FourierFeatures(means, np.maximum(stddevs, MIN_STDDEV), frequencies, phases)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` of each fold, for features ``X`` and labels ``y``."""
    num_weights = len(features.phases) + 1

    def compute_batch_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            rows = np.column_stack(
                [
                    features.of(matrix_from_list_array(batch["statistics"])),
                    batch["label"].to_numpy(),
                ]
            )
            rows_by_fold = (
                rows[batch["fold"].to_numpy() == fold] for fold in range(NUM_FOLDS)
            )
            yield np.array(
                [fold_rows[:, :num_weights].T @ fold_rows for fold_rows in rows_by_fold]
            )

    return sum_over_partitions(
        examples, compute_batch_equations, (NUM_FOLDS, num_weights, num_weights + 1)
    )


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _count_labels_by_score_bin(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    """Count the negative and positive examples in each out-of-fold score bin."""
    shape = (2, len(SCORE_BINS))

    def count_batch_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            scores = (
                features.of(matrix_from_list_array(batch["statistics"]))
                * fold_weights[batch["fold"]]
            ).sum(axis=1)
            bins = (
                np.interp(scores, SCORE_BINS, np.arange(len(SCORE_BINS)))
                .round()
                .astype(int)
            )
            histogram = np.zeros(shape)
            np.add.at(histogram, (batch["label"].to_numpy(), bins), 1)
            yield histogram

    return sum_over_partitions(examples, count_batch_labels, shape)


def _calibrate(label_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positives = label_counts[1]
    totals = label_counts.sum(axis=0)
    if not totals.any():
        return np.zeros(1), np.ones(1)
    return SCORE_BINS[totals > 0], isotonic_fit(
        positives[totals > 0], totals[totals > 0]
    )
