"""Row-level data quality rules for counting violations and quarantining invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import named

_RULE_RESULTS_SCHEMA = (
    "array<struct<column_name:string,rule_name:string,violations:bigint>>"
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check. A row fails when ``violated`` is true; false and null both pass."""

    name: str
    violated: Column
    column: str | None = None

    @property
    def label(self) -> str:
        """The rule's identifier in the ``reasons`` column."""
        return f"{self.column}:{self.name}" if self.column else self.name


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule("not_null", named(column).isNull(), column)


def max_bytes(column: str, limit: int) -> Rule:
    """Require the string to be at most ``limit`` bytes in UTF-8."""
    return Rule(f"max_{limit}_bytes", F.octet_length(named(column)) > limit, column)


def fits_decimal(column: str, precision: int, scale: int) -> Rule:
    """Require the value to fit ``decimal(precision, scale)``. NaN fails because Spark orders it above all numbers."""
    return Rule(
        f"fits_{precision}_{scale}",
        F.abs(named(column)) >= 10.0 ** (precision - scale),
        column,
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one rule; never null."""
    return reduce(
        lambda acc, rule: acc | rule.violated, rules, F.lit(False)
    ).eqNullSafe(True)


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows get ``reasons``: the violated rules in order, comma-separated."""
    reasons = F.concat_ws(",", *(F.when(rule.violated, rule.label) for rule in rules))
    return df.where(~violates_any(rules)), df.where(violates_any(rules)).withColumn(
        "reasons", reasons
    )


def check_quality(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass."""
    rule_results = F.array(
        *(
            F.struct(
                F.lit(rule.column).cast("string"),
                F.lit(rule.name),
                F.count_if(rule.violated),
            )
            for rule in rules
        )
    )
    return (
        df.agg(
            F.count("*").alias("checked_rows"),
            rule_results.cast(_RULE_RESULTS_SCHEMA).alias("outcomes"),
        )
        .select("checked_rows", F.inline("outcomes"))
        .select(
            "column_name",
            "rule_name",
            "checked_rows",
            "violations",
            (F.col("violations") == 0).alias("passed"),
        )
    )
