"""Training data preparation: holdout split, label cleaning and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def prepare_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    labels_df = labels.select("doc_id", F.col(column).try_cast("int").alias("label"))
    labels_df = labels_df.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by a unique ``key``; keep all rows if within the limit."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(max(df.count(), 1)))
    return df.where(hash_bucket < max_rows).orderBy(hash_bucket, key).limit(max_rows)
