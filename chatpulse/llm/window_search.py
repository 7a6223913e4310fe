"""Find passages in texts that are near-duplicates of any item in a bounded set.

Each sliding window with the length of some item gets a SimHash of its words. Multi-index hashing
returns all items within a Hamming radius (Norouzi et al., CVPR 2012), and candidates are verified
by weighted Jaccard similarity. A shingle's weight is its character count times its frequency.

The fraction of a window's weight that occurs in any item is an upper bound on that similarity, so
windows below the threshold are pruned before fingerprinting. Pruning adds no false negatives.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatpulse.llm.arrays import (
    GOLDEN_RATIO,
    expand_ranges,
    hash_strings,
    simhash_ranges,
    lengths_to_offsets,
    slice_by_cost,
    split_words,
)

_NON_WORD_PATTERN = re.compile(r"[^\w ]+")
_PREFILTER_BITS = 22
_WINDOWS_PER_STEP = 2**19

Shingles = tuple[np.ndarray, np.ndarray]


class Passages(NamedTuple):
    """Tokenized texts: flat word `hashes` and character `lengths`, delimited by `offsets`."""

    offsets: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Passages":
        """Tokenize texts into alphanumeric words after NFKC normalization and case folding."""
        normalized = (unicodedata.normalize("NFKC", text).casefold() for text in texts)
        cleaned = [
            _NON_WORD_PATTERN.sub(" ", text).replace("_", " ") for text in normalized
        ]
        words = split_words(pa.array(cleaned, pa.large_string()))
        lengths = pc.utf8_length(words.vocabulary).to_numpy()
        return cls(
            words.offsets, hash_strings(words.vocabulary)[words.ids], lengths[words.ids]
        )

    def shingles(self, width: int) -> Shingles:
        """Return the shingle hash and weight at each word, including across text boundaries."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count].copy()
        weights = self.lengths[:count].copy()
        for shift in range(1, width):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes[shift : shift + count]
            weights += self.lengths[shift : shift + count]
        return hashes, weights


class Match(NamedTuple):
    """A match between an item and words [`first_word`, `end_word`) of the text at index `text`."""

    text: int
    item: int
    first_word: int
    end_word: int
    distance: int
    similarity: float

    def beats(self, other: "Match | None") -> bool:
        """Return whether this match ranks above `other` by similarity, then by earliest start."""
        if other is None:
            return True
        return (self.similarity, other.first_word) > (other.similarity, self.first_word)


class HammingIndex:
    """An index of fingerprints, queried by group ID and Hamming distance.

    With `radius // 2 + 1` blocks, a fingerprint within the radius differs in at most one bit of
    some block. Each is therefore indexed by every block's value and its one-bit variants.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._groups = groups
        self._radius = radius
        self._tables = []
        bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for block_bits in np.array_split(bit_masks, radius // 2 + 1):
            flips = np.append(block_bits, np.uint64(0))
            mask = block_bits.sum()
            keys = self._keys(
                (fingerprints & mask)[:, None] ^ flips, groups[:, None]
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(flips)).astype(np.int32))
            )

    @staticmethod
    def _keys(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return values ^ (groups.astype(np.uint64) * GOLDEN_RATIO)

    def near(self, queries: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (distance, query index, entry index) rows, possibly with duplicates."""
        for mask, keys, entries in self._tables:
            query_keys = self._keys(queries & mask, groups)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            for batch in slice_by_cost(counts, _WINDOWS_PER_STEP):
                range_ids, positions = expand_ranges(starts[batch], counts[batch])
                query = range_ids + batch.start
                entry = entries[positions]
                distance = np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                is_near = (distance <= self._radius) & (
                    groups[query] == self._groups[entry]
                )
                yield np.column_stack([distance, query, entry])[is_near]


class ItemIndex:
    """A near-duplicate search index over items of at least `shingle_words` words."""

    def __init__(
        self, items: Passages, shingle_words: int, radius: int, min_similarity: float
    ):
        self._width = shingle_words
        self._min_similarity = min_similarity
        self._offsets = items.offsets
        self._shingles = items.shingles(shingle_words)
        starts = items.offsets[:-1]
        sizes = np.diff(items.offsets)
        self._sizes = np.unique(sizes)
        fingerprints = simhash_ranges(items.hashes, starts, starts + sizes)
        self._hamming = HammingIndex(fingerprints, sizes, radius)

        _, valid_starts = expand_ranges(starts, sizes - shingle_words + 1)
        self._known = np.unique(self._shingles[0][valid_starts])
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True

    def search(self, texts: Passages) -> list[Match]:
        """Return the best window per matching (text, item) pair; ties go to the earliest."""
        shingles = texts.shingles(self._width)
        best_matches = {}
        for text, item, start, end, distance in self._candidates(texts, shingles):
            offset = int(texts.offsets[text])
            current_best = best_matches.get((text, item))
            match = Match(
                text, item, start - offset, end - offset, distance, similarity=1.0
            )
            if match.beats(current_best):
                match = match._replace(
                    similarity=self._similarity(shingles, start, end, item)
                )
                if match.similarity >= self._min_similarity and match.beats(
                    current_best
                ):
                    best_matches[text, item] = match
        return list(best_matches.values())

    def _candidates(self, texts: Passages, shingles: Shingles) -> Iterator[list[int]]:
        """Yield [text, item, start, end, distance] for windows within an item's Hamming radius."""
        for text, start, end, size in self._windows(texts, *shingles):
            fingerprints = _compute_window_fingerprints(texts.hashes, start, end)
            for pairs in self._hamming.near(fingerprints, size):
                distance, window, item = pairs[np.argsort(pairs[:, 0], kind="stable")].T
                rows = np.column_stack(
                    [text[window], item, start[window], end[window], distance]
                )
                yield from rows.tolist()

    def _windows(
        self, texts: Passages, hashes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text, start, end, item size) arrays for windows that could meet the threshold.

        A text shorter than an item is treated as a single window.
        """
        candidates = np.flatnonzero(
            self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        positions = np.searchsorted(self._known, hashes[candidates]) % len(self._known)
        hits = candidates[self._known[positions] == hashes[candidates]]
        hit_cumsum = lengths_to_offsets(weights[hits])
        total_cumsum = lengths_to_offsets(weights)

        # A window containing an indexed shingle starts at most this many words before it.
        lookback = np.minimum(
            np.diff(hits, prepend=-1), self._sizes[-1] - self._width + 1
        )
        _, starts = expand_ranges(hits - lookback + 1, lookback)
        for batch in slice_by_cost(
            np.full(len(starts), len(self._sizes)), _WINDOWS_PER_STEP
        ):
            start = starts[batch, None]
            text = np.searchsorted(texts.offsets, start, "right") - 1
            end = np.minimum(start + self._sizes, texts.offsets[text + 1])
            is_valid = (end - start == self._sizes) | (start == texts.offsets[text])
            shingle_end = np.maximum(end - self._width + 1, start)
            hit_weight = hit_cumsum[np.searchsorted(hits, shingle_end)]
            hit_weight = hit_weight - hit_cumsum[np.searchsorted(hits, start)]
            hit_ratio = hit_weight / np.maximum(
                total_cumsum[shingle_end] - total_cumsum[start], 1
            )
            row, column = np.nonzero(is_valid & (hit_ratio >= self._min_similarity))
            if len(row):
                yield text[row, 0], start[row, 0], end[row, column], self._sizes[column]

    def _similarity(self, shingles: Shingles, start: int, end: int, item: int) -> float:
        window_bag = self._bag(shingles, start, end)
        item_bag = self._bag(self._shingles, *self._offsets[item : item + 2])
        return (window_bag & item_bag).total() / (window_bag | item_bag).total()

    def _bag(self, shingles: Shingles, start: int, end: int) -> Counter:
        bag = Counter()
        hashes, weights = (
            array[start : end - self._width + 1].tolist() for array in shingles
        )
        for shingle, weight in zip(hashes, weights):
            bag[shingle] += weight
        return bag


def _compute_window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Apply `simhash_ranges` to windows sorted by start, reading only the words they cover."""
    max_ends = np.maximum.accumulate(ends)
    disjoint_starts = np.maximum(starts, np.append(0, max_ends[:-1]))
    _, covered = expand_ranges(disjoint_starts, max_ends - disjoint_starts)
    remapped_starts = np.searchsorted(covered, starts)
    return simhash_ranges(
        hashes[covered], remapped_starts, remapped_starts + ends - starts
    )
