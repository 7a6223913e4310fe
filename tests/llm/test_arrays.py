"""Test split_words and hash_words against Python's bytes.split."""

import pyarrow as pa

from chatpulse.llm.arrays import hash_words, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SIMILAR_WORDS_TEXT = " ".join(
    "a" * length + suffix for length in range(42) for suffix in ("a", "b", "\x00")
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ends",
    "touch",
    SIMILAR_WORDS_TEXT,
    generate_text(20_000, 1),
    SIMILAR_WORDS_TEXT,
]
WORDS = [(text or "").encode().split() for text in TEXTS]


def test_split_words_matches_python_split():
    words = split_words(pa.array(["not in the slice", *TEXTS])[1:])
    assert words.counts.tolist() == [len(text_words) for text_words in WORDS]
    assert words.vocabulary.take(words.ids).cast(pa.binary()).to_pylist() == sum(
        WORDS, []
    )


def test_hashes_are_equal_iff_words_are_equal():
    counts, hashes = hash_words(pa.array(["not in the slice", *TEXTS])[1:])
    all_words = sum(WORDS, [])
    assert counts.tolist() == [len(text_words) for text_words in WORDS]
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )
