"""Toxicity scoring that is robust to obfuscated spelling.

Text is first deobfuscated (see ``deobfuscation``) and then scored by a sparse logistic regression on
word stem densities. Stems are learned from the labelled data, in whichever languages it covers. A
long text gets the score of its most toxic passage, so surrounding clean text cannot dilute abuse.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import changes, offsets_to_row_indices, sizes_to_offsets
from loadstone.llm.deobfuscation import CharacterModel, fit_character_model
from loadstone.llm.tasks import split_batches, apply_text_udf
from loadstone.llm.training import prepare_binary_labels, bounded_sample
from loadstone.llm.words import Words, split_words
from loadstone.workspace import scratch_tables

TOXICITY_THRESHOLD = 0.3

# A word's stems are its prefixes of these lengths, plus the whole word with a trailing space.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Density is matches per 100 words of a passage. The word count is padded so that one word cannot dominate the score.
PASSAGE_WORDS = 300
PADDING_WORDS = 100

NUM_SWEEPS = 150


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus logistic regression ``weights`` and ``bias`` over ``stems``."""

    characters: CharacterModel
    stems: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text is toxic. Null and empty texts get the minimum score, never null."""
        return apply_text_udf(
            lambda texts: pa.array(self._probabilities(texts)), "double", column
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        words = split_words(self.characters.restore(texts))
        # Quantize weights to integer thousandths so that sums do not depend on the other texts in the batch.
        weights = np.append(np.round(1000 * self.weights), 0).astype(np.int64)
        stem_ids = (
            pc.index_in(stems, self.stems).fill_null(-1).to_numpy()
            for stems in _extract_stems(words.vocabulary)
        )
        prefix_sums = sizes_to_offsets(
            sum(weights[ids] for ids in stem_ids)[words.codes]
        )

        passage_starts = np.flatnonzero(np.diff(prefix_sums))
        text_indices = np.searchsorted(words.offsets, passage_starts, "right") - 1
        passage_ends = np.minimum(
            passage_starts + PASSAGE_WORDS, words.offsets[text_indices + 1]
        )
        max_scores = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_scores,
            text_indices,
            prefix_sums[passage_ends] - prefix_sums[passage_starts],
        )
        return _sigmoid(
            self.bias
            + _density(
                max_scores / 1000, np.minimum(np.diff(words.offsets), PASSAGE_WORDS)
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 2_000,
    penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as toxic (1) or clean (0).

    The character model is fitted on all documents. The classifier is fitted on at most ``max_examples``
    labelled documents, using the ``max_stems`` stems most associated with toxicity as candidate
    features. ``penalty`` is the L1 regularization strength. Features come from the text only.

    Rows without an id or label are ignored, and examples are deduplicated by id. If there are no
    toxic examples, as with an empty table, every score is below ``TOXICITY_THRESHOLD``.
    """
    char_model = fit_character_model(documents)
    labelled_df = prepare_binary_labels(labels, "toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        sample_df = F.broadcast(
            bounded_sample(materialize(labelled_df), "doc_id", max_examples, seed)
        )
        grouped = (
            documents.select("doc_id", "text")
            .join(sample_df, "doc_id")
            .groupBy("doc_id", "label")
        )
        examples = materialize(
            grouped.agg(F.max("text").alias("text")).withColumn(
                "text", char_model.restored()
            )
        )
        label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        is_toxic = label_table["label"].to_numpy()
        stems = _select_discriminative_stems(
            examples, int(is_toxic.sum()), int((1 - is_toxic).sum()), max_stems
        )
        densities = _compute_stem_densities(examples, stems).sort_by(
            [("stem", "ascending"), ("doc_id", "ascending")]
        )

    row_indices = pc.index_in(
        densities["doc_id"], label_table["doc_id"].combine_chunks()
    ).to_numpy()
    offsets = np.searchsorted(densities["stem"].to_numpy(), np.arange(len(stems) + 1))
    weights, bias = _fit_weights(
        row_indices, densities["density"].to_numpy(), offsets, is_toxic, penalty
    )
    return ToxicityModel(
        char_model, stems.filter(weights > 0), weights[weights > 0], bias
    )


def _extract_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word stems, then one array per prefix length, with null where the word is too short."""
    empty, space, null = (pa.scalar(text, vocabulary.type) for text in ("", " ", None))
    yield pc.binary_join_element_wise(vocabulary, empty, space)
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            null,
        )


def _density(match_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return 100 * match_counts / (word_counts + PADDING_WORDS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _count_stem_occurrences(
    words: Words, vocab_stem_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, stem ids and occurrence counts, given each vocabulary entry's stem id or null."""
    stem_ids = vocab_stem_ids.fill_null(-1).to_numpy()[words.codes]
    keys = np.sort(
        (offsets_to_row_indices(words.offsets) << 32 | stem_ids)[stem_ids >= 0]
    )
    run_starts = np.flatnonzero(changes(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _select_discriminative_stems(
    examples: DataFrame, toxic_count: int, clean_count: int, max_stems: int
) -> pa.Array:
    """Select stems at least twice as likely to occur in toxic as in clean examples, most discriminative first."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            labels = batch["label"].to_numpy()
            for encoded in map(pc.dictionary_encode, _extract_stems(words.vocabulary)):
                text_indices, stem_ids, _ = _count_stem_occurrences(
                    words, encoded.indices
                )
                counts = np.bincount(
                    2 * stem_ids + labels[text_indices],
                    minlength=2 * len(encoded.dictionary),
                )
                yield pa.record_batch(
                    {
                        "stem": encoded.dictionary,
                        "clean": counts[0::2],
                        "toxic": counts[1::2],
                    }
                )

    grouped = examples.mapInArrow(
        count_document_frequencies, "stem string, clean bigint, toxic bigint"
    ).groupBy("stem")
    counts_df = grouped.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = (
        F.col("toxic")
        / max(toxic_count, 1)
        / ((F.col("clean") + 0.5) / (clean_count + 0.5))
    )
    ranked_df = counts_df.where((F.col("toxic") >= 2) & (ratio >= 2)).orderBy(
        F.desc(F.col("toxic") * F.ln(ratio)), "stem"
    )
    return ranked_df.limit(max_stems).select("stem").toArrow()["stem"].combine_chunks()


def _compute_stem_densities(examples: DataFrame, stems: pa.Array) -> pa.Table:
    """Return the non-zero stem densities as a table of ``doc_id``, ``stem`` index and ``density``."""

    def compute_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            for vocab_stems in _extract_stems(words.vocabulary):
                text_indices, stem_ids, counts = _count_stem_occurrences(
                    words, pc.index_in(vocab_stems, stems)
                )
                density = _density(counts, np.diff(words.offsets)[text_indices])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_indices),
                        "stem": stem_ids,
                        "density": density,
                    }
                )

    id_type = examples.schema["doc_id"].dataType.simpleString()
    return examples.mapInArrow(
        compute_densities, f"doc_id {id_type}, stem bigint, density double"
    ).toArrow()


def _fit_weights(
    row_indices: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative L1-regularized logistic regression by sparse coordinate descent with damped Newton steps."""
    # Append an empty example labelled clean, so the bias is defined even with no other examples.
    labels, column_indices = np.append(labels, 0), offsets_to_row_indices(offsets)
    weights, margins = np.zeros(len(offsets) - 1), np.zeros(len(labels))

    def compute_newton_step(
        indices: np.ndarray, inputs: np.ndarray, l1_penalty: float
    ) -> float:
        probs = _sigmoid(margins[indices])
        gradient = (labels[indices] - probs) @ inputs - l1_penalty
        hessian = (probs * (1 - probs)) @ inputs**2
        return float(np.clip(gradient / (hessian + penalty), -1, 1))

    for _ in range(NUM_SWEEPS):
        margins += compute_newton_step(np.arange(len(labels)), np.ones(len(labels)), 0)
        gradients = np.bincount(
            column_indices,
            (labels - _sigmoid(margins))[row_indices] * values,
            len(weights),
        )
        for column in np.flatnonzero((weights > 0) | (gradients > penalty)):
            indices, inputs = (
                array[offsets[column] : offsets[column + 1]]
                for array in (row_indices, values)
            )
            delta = max(compute_newton_step(indices, inputs, penalty), -weights[column])
            weights[column] += delta
            margins[indices] += delta * inputs
    return weights, float(margins[-1])
