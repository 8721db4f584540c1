"""Reference columns by their literal names, as they appear in a source table's schema."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_by_name(names: Iterable[str]) -> list[Column]:
    """Return the columns with these exact names, in order."""
    return [named(name) for name in names]


def any_null(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return reduce(or_, (column.isNull() for column in columns_by_name(names)))
