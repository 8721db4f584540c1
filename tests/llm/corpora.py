"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import table

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block bucket component copy_no count document kept label others remaining repeats score size weight".split()


def words(seed: object, word_count: int) -> list[str]:
    """Generate synthetic words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(word_count)
    ]


def generate_prose(seed: object, word_count: int) -> str:
    """Generate synthetic text in sentences of up to nine words."""
    tokens = words(seed, word_count)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return documents(spark, *enumerate(texts))


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", *rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens: list[str]) -> set[tuple]:
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
