"""Dictionary-encoded texts, so that spelling operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadstone.llm.arrays import to_list_array, row_sums, sizes_to_offsets
from loadstone.llm.tasks import byte_lengths


class Words(NamedTuple):
    """Tokenized texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Replace each word with its entry in ``vocabulary``, dropping words that become empty."""
        non_empty = (byte_lengths(vocabulary) > 0)[self.codes]
        return Words(
            vocabulary, self.codes[non_empty], sizes_to_offsets(non_empty)[self.offsets]
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per vocabulary entry, over the words of each text."""
        return row_sums(word_values[self.codes], self.offsets)

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        space = pa.scalar(" ", self.vocabulary.type)
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes), self.offsets), space
        )


class EncodedWords(NamedTuple):
    """Words as character codes. Word ``i`` plus a trailing space is ``alphabet[codes[offsets[i]:offsets[i + 1]]]``."""

    alphabet: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    ).respelled(encoded.dictionary)


def encode_words(vocabulary: pa.Array) -> EncodedWords:
    """Encode words as character codes. The alphabet contains only the characters that occur, plus the space."""
    text = " ".join([*vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    seen = np.bincount(code_points, minlength=ord(" ") + 1) > 0
    seen[ord(" ")] = True
    alphabet = [chr(code_point) for code_point in np.flatnonzero(seen)]
    return EncodedWords(
        alphabet,
        sizes_to_offsets(seen)[code_points],
        sizes_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1),
    )
