"""Queries that run the corpus operators with their production parameters on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.decontamination import find_contamination
from loadstone.llm.embedding_dedup import similar_embeddings
from loadstone.llm.html_extraction import extract_main_text
from loadstone.llm.language import fit_language_model
from loadstone.llm.licenses import scan_licenses
from loadstone.llm.minhash_dedup import near_duplicates
from loadstone.llm.mixing import assign_cyclic_weights, plan_mix
from loadstone.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from loadstone.llm.suffix_dedup import find_repeats
from loadstone.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from loadstone.llm.training import held_out
from loadstone.sources.parquet_files import load_table

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding held-out documents."""
    return load_table(spark, data_dir, "labels").where(~held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 1.5x the corpus size, capped at two epochs."""
    documents = load_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether it is the representative."""
    return similar_embeddings(load_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = load_table(spark, data_dir, "documents")
    return _predict_with_threshold(
        documents,
        fit_toxicity_model(documents, training_labels(spark, data_dir)).score(),
        TOXICITY_THRESHOLD,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with earlier ones in 50-byte substrings, and hash the remaining bytes."""
    deduplicated = find_repeats(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (removed_bytes + F.octet_length("remaining")).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.array_size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items and their containment scores."""
    documents = load_table(spark, data_dir, "documents")
    matches = find_contamination(documents, load_table(spark, data_dir, "benchmark"))
    leak = F.when(F.col("containment").isNotNull(), F.struct("item_id", "containment"))
    by_document = (
        documents.select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    return by_document.agg(
        (F.count("containment") > 0).alias("contaminated"),
        F.zeroifnull(F.max("containment")).alias("containment"),
        F.sort_array(F.collect_set(leak)).alias("leaks"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    documents = load_table(spark, data_dir, "documents")
    return _predict_with_threshold(
        documents,
        fit_quality_model(documents, training_labels(spark, data_dir)).score(),
        QUALITY_THRESHOLD,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates (Jaccard similarity >= 0.75 on five-word shingles) and flag the documents to keep."""
    return near_duplicates(load_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS run
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    documents = load_table(spark, data_dir, "documents")
    prediction = fit_language_model(documents.where(~held_out())).predict()
    return documents.select("doc_id", held_out(), prediction.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def _predict_with_threshold(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
