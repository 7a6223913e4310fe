"""Word vectors from random indexing (Kanerva et al., 2000), pooled into one vector per text.

Each word is hashed to a sparse index vector with a few +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors over the whole corpus, which takes one pass and no
factorisation. Words hash to a fixed number of slots, so the table does not grow with the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatpulse.llm.arrays import TokenizedTexts, hash_strings, split_words
from chatpulse.llm.counters import count_over_texts

SLOT_BITS = 16

_DIMENSION_BITS = 5
_DIMENSIONS = 2**_DIMENSION_BITS
_NONZEROS = 4
_PRIOR_WORDS = 10
_SHAPE_RULES = ((r"[^\P{L}\p{Lu}]+", "x"), (r"\p{Lu}+", "X"), (r"\p{N}+", "0"))

NUM_FEATURES = 2 * _DIMENSIONS + 3


def learn_context_vectors(docs: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """Learn context vectors for the words in `text`, as one L2-normalized column per hash slot."""
    sums = count_over_texts(
        docs.select("text"), slot_bits + _DIMENSION_BITS, _accumulate_neighbour_vectors
    )
    vectors = sums.reshape(-1, _DIMENSIONS).T
    norms = np.maximum(np.linalg.norm(vectors, axis=0), 1)
    return np.ascontiguousarray(vectors / norms, np.float32)


def pool_word_vectors(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one row of `NUM_FEATURES` values per text, or zeros if it is null or has no words.

    A word's vector concatenates its context vector and the index vector of its shape (`Hello!` is
    `Xx!`), which also gives a signal for out-of-vocabulary words. The row holds the mean of these,
    the norm of the mean context, the mean cosine similarity of adjacent contexts, and the log word
    count. Means are shrunk towards zero so that very short texts do not become outliers.
    """
    words = split_words(texts)
    slots = (hash_strings(words.vocabulary) % context_vectors.shape[1]).astype(np.int64)
    has_words = words.counts > 0
    starts = words.offsets[:-1][has_words]

    def smoothed_mean(word_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(texts))
        totals[has_words] = np.add.reduceat(word_values, starts)
        return totals / (words.counts + _PRIOR_WORDS)

    mean_context = []
    cosines = np.zeros(len(words.ids), np.float32)
    for dimension in context_vectors:
        values = dimension[slots][words.ids]
        mean_context.append(smoothed_mean(values))
        cosines[1:] += values[1:] * values[:-1]
    cosines[starts] = 0
    mean_shape = [
        smoothed_mean(dimension[words.ids]) for dimension in _build_shape_vectors(words)
    ]
    summary = [
        np.linalg.norm(mean_context, axis=0),
        smoothed_mean(cosines),
        np.log1p(words.counts),
    ]
    return np.column_stack([*mean_context, *mean_shape, *summary])


def _build_index_vectors(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Derive the dimension and sign of each non-zero entry from the upper bytes of the hashes."""
    shifted_hashes = [
        (hashes >> (56 - 8 * entry)).astype(np.int64) for entry in range(_NONZEROS)
    ]
    return [(bits % _DIMENSIONS, 2 * (bits >> 7 & 1) - 1) for bits in shifted_hashes]


def _accumulate_neighbour_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)
    slot_offsets = (hashes % (len(sums) // _DIMENSIONS)).astype(np.int64) * _DIMENSIONS
    is_same_text = np.diff(words.owners()) == 0
    left = words.ids[:-1][is_same_text]
    right = words.ids[1:][is_same_text]
    for target_offsets, neighbours in (
        (slot_offsets[left], right),
        (slot_offsets[right], left),
    ):
        for dimensions, signs in _build_index_vectors(hashes):
            np.add.at(sums, target_offsets + dimensions[neighbours], signs[neighbours])


def _build_shape_vectors(words: TokenizedTexts) -> np.ndarray:
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    vectors = np.zeros((_DIMENSIONS, len(shapes)), np.float32)
    for dimensions, signs in _build_index_vectors(hash_strings(shapes)):
        vectors[dimensions, np.arange(len(shapes))] += signs / _NONZEROS**0.5
    return vectors
