"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. Every slot stores one bit per
language, so the bitwise AND of an n-gram's slots is a bitmask of all languages that contain it
(as in Bradley et al., "Ultrafast search of all deposited bacterial and viral genomic data", 2019).
A text is scored by its n-gram hit rate per language, corrected for each filter's false positive
rate, and the language with the highest score is predicted.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.functions.arrays import collection_literal
from loadstone.llm.arrays import GOLDEN_RATIO_64, offsets_to_row_indices, mix64
from loadstone.llm.tasks import split_batches, apply_text_udf, sanitise_text
from loadstone.llm.words import encode_words, split_words
from loadstone.workspace import scratch_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Each Bloom hash uses a separate bit range of an n-gram's 64-bit hash. A filter takes 128 kB per language.
SLOT_BITS = 20
NUM_BLOOM_HASHES = 3
MAX_LANGUAGES = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters for ``languages``, which are sorted by descending frequency.

    ``slots[byte, slot]`` holds one bit for each of eight languages.
    """

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, column: str = "text") -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its ``score``.

        The score is the fraction of the whole text's n-grams that are characteristic of the language.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
        no languages. Ties go to the language with more training text, then to the first by name.
        """
        return apply_text_udf(self._predict, "lang_pred string, score double", column)

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes, word_indices = _hash_ngrams(words.vocabulary)
        ngram_counts = np.maximum(
            words.totals(np.bincount(word_indices, minlength=len(words.vocabulary))), 1
        )
        slot_indices = [
            (hashes >> SLOT_BITS * probe) & ((1 << SLOT_BITS) - 1)
            for probe in range(NUM_BLOOM_HASHES)
        ]

        best_indices = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -1.0)
        for language_index, false_positive_rate in enumerate(self.false_positive_rates):
            byte, bit = divmod(language_index, 8)
            if bit == 0:
                masks = np.bitwise_and.reduce(
                    [self.slots[byte][slots] for slots in slot_indices]
                )
            hits = words.totals(
                np.bincount(
                    word_indices[masks & (1 << bit) > 0],
                    minlength=len(words.vocabulary),
                )
            )
            scores = np.clip(
                (hits / ngram_counts - false_positive_rate) / (1 - false_positive_rate),
                0,
                1,
            )
            best_indices[scores > best_scores] = language_index
            best_scores = np.maximum(scores, best_scores)

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letter, best_indices, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [labels, np.maximum(best_scores, 0) * has_letter], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame, min_share: float = 1e-5, min_share_ratio: float = 0.3
) -> LanguageModel:
    """Fit a model on the ``text`` of all documents with a non-null ``lang``, including duplicate rows.

    An n-gram is characteristic of a language if it makes up at least ``min_share`` of the language's
    n-grams, which bounds the filter's fill ratio, and if that share is at least ``min_share_ratio``
    times its highest share in any language, which filters out quotations and mislabelled texts.
    Languages whose texts contain no letters are omitted.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitise_text()
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            row.lang
            for row in totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")

        shares = counts.join(F.broadcast(totals), "lang").withColumn(
            "share", F.col("count") / F.col("total")
        )
        frequent_ngrams = shares.where(F.col("share") >= min_share)
        candidates = frequent_ngrams.withColumn(
            "top", F.max("share").over(Window.partitionBy("gram"))
        )
        return _build_bloom_filters(
            candidates.where(F.col("share") >= min_share_ratio * F.col("top")),
            languages,
        )


def _build_bloom_filters(ngrams: DataFrame, languages: list[str]) -> LanguageModel:
    """Build a model with one Bloom filter per language.

    Spark packs 64 slots into each row, so the data collected to the driver is bounded by the filters' size.
    """
    probes = (
        F.shiftright("gram", SLOT_BITS * probe).bitwiseAND((1 << SLOT_BITS) - 1)
        for probe in range(NUM_BLOOM_HASHES)
    )
    language_index = (
        F.array_position(collection_literal(languages, "array<string>"), F.col("lang"))
        - 1
    ).cast("smallint")
    language_slots = ngrams.select(
        language_index.alias("language"), F.explode(F.array(*probes)).alias("slot")
    )
    grouped_slots = language_slots.groupBy(
        "language", F.shiftright("slot", 6).cast("int").alias("word")
    )
    packed_bits = grouped_slots.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    ).toArrow()
    language_indices, bitmask_indices, bitmasks = (
        column.to_numpy() for column in packed_bits.columns
    )

    filters = np.zeros((len(languages), (1 << SLOT_BITS) // 64), "<i8")
    filters[language_indices, bitmask_indices] = bitmasks
    slots = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, bloom_filter in enumerate(filters):
        bits = np.unpackbits(bloom_filter.view(np.uint8), bitorder="little")
        slots[index // 8] |= bits << index % 8
        fill_ratios[index] = bits.mean()
    return LanguageModel(languages, slots, fill_ratios**NUM_BLOOM_HASHES)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each character n-gram in the vocabulary.

    N-grams are taken from lowercased runs of letters, padded with spaces.
    """
    encoded = encode_words(vocabulary)
    letters = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in encoded.alphabet
    ]
    code_points = np.array(letters, np.uint64)[encoded.codes]
    word_indices = offsets_to_row_indices(encoded.offsets)

    # Extend each n-gram backwards from its last character. Spaces are only allowed at either end.
    rolling_hashes = code_points * GOLDEN_RATIO_64
    is_letter = code_points > 0
    hashes = [rolling_hashes[is_letter]]
    ngram_word_indices = [word_indices[is_letter]]
    is_valid = is_letter | np.roll(is_letter, 1)
    for shift in range(1, MAX_NGRAM_LENGTH):
        rolling_hashes = (
            rolling_hashes + np.roll(code_points, shift) + np.uint64(1)
        ) * GOLDEN_RATIO_64
        hashes.append(rolling_hashes[is_valid])
        ngram_word_indices.append(word_indices[is_valid])
        is_valid &= np.roll(is_letter, shift)
    return mix64(np.concatenate(hashes)).view(np.int64), np.concatenate(
        ngram_word_indices
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            hashes, word_indices = _hash_ngrams(words.vocabulary)
            encoded = pa.array(hashes).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), words.frequencies()[word_indices]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "gram": encoded.dictionary,
                    "count": counts,
                }
            )
