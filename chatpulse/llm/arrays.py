"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20
GOLDEN_RATIO = 0x9E37_79B9_7F4A_7C15

_SHORT_WORD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every index in the ranges `[start, start + length)`: its range's number, and itself."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that cost at most `limit`; a row that costs more stands alone."""
    spent, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch of texts into runs that keep a task's working memory small."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """The Arrow lists into which `offsets` cut `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of Arrow lists within `lists.flatten()`."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts(NamedTuple):
    """The words of several texts: text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space; a null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    # White space at either end of a text leaves an empty piece.
    blanks = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    offsets = get_list_offsets(pieces)
    offsets -= np.searchsorted(blanks, offsets)
    return TokenizedTexts(offsets, np.delete(ids, blanks), encoded.dictionary)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the UTF-8 bytes of strings that are not null, without copying the bytes."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words in each text, and a 64-bit hash of every word, straight from the bytes.

    The words are those of `split_words`; this is several times faster where no strings are needed.
    """
    bounds, data = get_string_buffers(texts.fill_null(""))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    return np.diff(np.searchsorted(starts, bounds)), _hash_spans(
        data, starts, ends - starts
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all spans together, eight bytes at a time, and the few long ones one by one."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight_bytes_from = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def block(spans: np.ndarray | slice, done: int) -> np.ndarray:
        surplus_bits = 64 - 8 * np.minimum(lengths[spans] - done, 8)
        return eight_bytes_from[starts[spans] + done] << surplus_bits.view(np.uint64)

    hashes = _splitmix64_finalize(
        block(slice(None), 0) ^ (lengths.view(np.uint64) * GOLDEN_RATIO)
    )
    for done in range(8, _SHORT_WORD_BYTES, 8):
        longer = np.flatnonzero(lengths > done)
        hashes[longer] = _splitmix64_finalize(hashes[longer] ^ block(longer, done))
    for span in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: lengths[span]])
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64 (Steele et al., OOPSLA 2014), applied in place."""
    for shift, factor in ((30, 0xBF58_476D_1CE4_E5B9), (27, 0x94D0_49BB_1331_11EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def simhash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The SimHash of each range of `hashes`: the bits that are set in over half of them."""
    halves = ((ends - starts) // 2).astype(np.uint64)
    fingerprints = np.zeros(len(starts), np.uint64)
    totals = np.zeros(len(hashes) + 1, np.uint64)
    for bit in range(32):
        # One running sum counts two bit positions, in its lower and its upper half.
        np.cumsum((hashes >> bit) & 0x1_0000_0001, out=totals[1:])
        counts = totals[ends] - totals[starts]
        fingerprints |= ((counts & 0xFFFF_FFFF) > halves).astype(np.uint64) << bit
        fingerprints |= ((counts >> 32) > halves).astype(np.uint64) << (bit + 32)
    return fingerprints
