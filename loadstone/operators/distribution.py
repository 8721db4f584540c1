"""Distributing rows across partitions."""

from pyspark.sql import DataFrame


def repartition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition round-robin into exactly ``num_partitions`` evenly sized partitions, regardless of key skew."""
    if num_partitions < 1:
        raise ValueError(
            f"the number of partitions must be at least 1, not {num_partitions}"
        )
    return df.repartition(num_partitions)
