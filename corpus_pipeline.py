"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage passes through extra columns, processes texts
without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.decontamination import decontaminate
from loadstone.llm.minhash_dedup import drop_near_duplicates
from loadstone.llm.mixing import assign_cyclic_weights, build_mixed_corpus, plan_mix
from loadstone.llm.quality import fit_quality_model, filter_by_quality
from loadstone.llm.queries import SOURCE_WEIGHTS, training_labels
from loadstone.llm.suffix_dedup import remove_repeats
from loadstone.sources.parquet_files import load_table
from loadstone.workspace import scratch_tables, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Only the text is scored, and null is treated as empty."""
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Keep texts with no words; drop null ids."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop fully duplicated documents. Null text becomes empty."""
    return _refresh_char_count(remove_repeats(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id. Texts with no words are kept."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_words``. Texts with no words are excluded."""
    return _refresh_char_count(
        build_mixed_corpus(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_parquet(last_stage(spark, docs, sf_dir), last_name)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
