"""Licence detection with the Dice coefficient over word bigrams, using only built-in Spark functions.

A licence may be a whole file, a header paragraph or one sentence in a long text, so all three kinds
of passage are compared with the templates. Dice is ``2 |A and B| / (|A| + |B|)``, so a passage can
reach a threshold ``t`` only with templates between ``t / (2 - t)`` and ``(2 - t) / t`` times its size.
Candidate pairs therefore come from a broadcast equi-join on size, and the texts are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.arrays import collection_literal
from loadstone.llm.license_templates import build_standard_templates

# Limit the total template length, because the templates are broadcast to every task.
MAX_TEMPLATE_CHARACTERS = 8_000_000

_SENTENCE_BREAK_PATTERN = r"\n|[.!?;]\s"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_ROUNDING_TOLERANCE = 1e-9


def find_license_matches(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``dice`` for each distinct passage that scores at least ``threshold``.

    ``templates`` are ``(license_id, text)`` pairs and default to ``build_standard_templates()``. Matching
    ignores case, punctuation, comment markers and the licence/license spelling difference. Each passage
    is assigned its best-scoring template, with ties going to the first licence by name. Passages of
    fewer than two words, including null and empty texts, never match.
    """
    templates = build_standard_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be a share above 0, not {threshold}")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters"
        )
    min_size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    template_bigrams = _build_template_bigrams(documents.sparkSession, templates)

    # Prune passages with too few bigrams in the combined template vocabulary: they cannot match any one template.
    vocabulary = sorted(
        {
            bigram
            for template in template_bigrams.collect()
            for bigram in template.wording
        }
    )
    vocabulary_hits = F.array_size(
        F.filter("bigrams", lambda bigram: bigram.isin(vocabulary))
    )
    passages = _extract_passages(documents).withColumn("size", F.array_size("bigrams"))
    passages = passages.where(
        (F.col("size") > 0) & (vocabulary_hits >= min_size_ratio * F.col("size"))
    )

    # Join on log-scale size buckets, so each template explodes into only a few rows regardless of its length.
    def get_size_bucket(size: Column) -> Column:
        return F.floor(F.log2(size) * 4)

    min_size = F.array_size("wording") * min_size_ratio
    max_size = F.array_size("wording") / min_size_ratio
    templates_by_size = template_bigrams.withColumn(
        "size_class",
        F.explode(F.sequence(get_size_bucket(min_size), get_size_bucket(max_size))),
    )
    candidates = passages.withColumn("size_class", get_size_bucket(F.col("size"))).join(
        F.broadcast(templates_by_size), "size_class"
    )
    dice = (
        2
        * F.array_size(F.array_intersect("bigrams", "wording"))
        / (F.col("size") + F.array_size("wording"))
    )
    matches = candidates.where(
        F.col("size").between(min_size, max_size) & (dice >= threshold)
    ).withColumn("dice", dice)
    return (
        matches.groupBy("doc_id", F.xxhash64("bigrams"))
        .agg(*_best_match_aggregates())
        .select("doc_id", "license", "dice")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the best-matching ``license``, its ``dice`` coefficient and all ``licenses`` found per ``doc_id``.

    Unmatched documents get null, 0 and an empty array. Rows with the same id, including a null id, are
    reported as one document. Empty input returns no rows. See ``find_license_matches`` for details.
    """
    default_rows = documents.select(
        "doc_id", F.lit(None).cast("string").alias("license"), F.lit(0.0).alias("dice")
    )
    matches = find_license_matches(documents, templates, threshold).union(default_rows)
    return matches.groupBy("doc_id").agg(
        *_best_match_aggregates(),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )


def _best_match_aggregates() -> tuple[Column, Column]:
    return F.min(F.struct(-F.col("dice"), "license"))["license"].alias(
        "license"
    ), F.max("dice").alias("dice")


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _tokenise(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(r"[\p{L}\p{N}]+"), 0)


def _hash_bigrams(words: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes."""
    next_words = F.slice(words, 2, F.array_size(words))
    return F.array_distinct(
        F.transform(
            next_words, lambda word, index: F.xxhash64(F.get(words, index), word)
        )
    )


def _extract_passages(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``bigrams`` of each sentence, each paragraph and the whole text."""
    texts = documents.select("doc_id", _normalise_text(F.col("text")).alias("text"))
    passages = F.concat(
        F.split("text", _SENTENCE_BREAK_PATTERN),
        F.split("text", _PARAGRAPH_BREAK_PATTERN),
        F.array("text"),
    )
    # Compute the bigrams inside explode so they are evaluated once, however often later steps reference them.
    bigrams = F.transform(
        F.transform(F.array_distinct(passages), _tokenise), _hash_bigrams
    )
    return texts.select("doc_id", F.explode(bigrams).alias("bigrams"))


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's ``license``, with its hashed bigrams in ``wording``."""
    pairs = collection_literal(list(templates), "array<array<string>>")
    template_rows = spark.range(1, numPartitions=1).select(
        F.explode(pairs).alias("pair")
    )
    tokenised = template_rows.select(
        F.col("pair")[0].alias("license"),
        _tokenise(_normalise_text(F.col("pair")[1])).alias("words"),
    )
    return tokenised.where(F.array_size("words") > 1).select(
        "license", _hash_bigrams(F.col("words")).alias("wording")
    )
