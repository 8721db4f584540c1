"""Key-based deduplication and upserts for idempotent loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import columns_by_name, any_null, named


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle. ``count_as`` names an optional column with each key's row count.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*columns_by_name(keys)).agg(
        F.max_by(
            F.struct(*columns_by_name(value_columns)),
            F.struct(*columns_by_name(order_by)),
        ).alias("_row"),
        F.count("*").alias("_rows"),
    )
    columns = [
        named(name) if name in keys else F.col("_row")[name].alias(name)
        for name in df.columns
    ]
    return latest_df.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], check_keys: bool = True
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing whole rows for matching keys and inserting new keys.

    Null or duplicate keys in ``changes`` are ambiguous and raise an error. Disable
    ``check_keys`` when the changes are unique by construction.
    """
    if check_keys:
        key_counts = changes.groupBy(*columns_by_name(keys)).agg(
            F.count("*").alias("_rows")
        )
        invalid_key = (
            key_counts.where((F.col("_rows") > 1) | any_null(keys))
            .drop("_rows")
            .first()
        )
        if invalid_key is not None:
            raise ValueError(
                f"the changes hold a null or repeated key: {invalid_key.asDict()}"
            )
    unchanged_df = target.join(changes, list(keys), "left_anti").select(
        *columns_by_name(target.columns)
    )
    return unchanged_df.unionByName(changes)
