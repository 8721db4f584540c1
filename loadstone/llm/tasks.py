"""Helpers for running vectorised text processing inside Spark tasks, in size-bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import chunk_slices

# Vectorised code needs about 30x the text size in memory. An oversized text gets its own batch and is never split.
BATCH_BYTES = 3 << 20


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most roughly ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), BATCH_BYTES):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives an array of full texts and returns one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in chunk_slices(byte_lengths(texts), BATCH_BYTES)
            ]
        )

    return F.arrow_udf(apply, return_type)(sanitise_text(column))


def sum_over_partitions(
    df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``map_func`` to each partition and sum the arrays it yields, all of the given ``shape``.

    Each task computes a partial sum and Spark aggregates those, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for term in map_func(batches):
            total += term
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(math.prod(shape))
    result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)
