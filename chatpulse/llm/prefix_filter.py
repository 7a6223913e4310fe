"""Candidate generation for a Jaccard similarity self-join of lines, with no false negatives.

With tokens globally ordered by ascending frequency, two similar lines share a prefix token
(prefix filter), have similar sizes (length filter), and have enough tokens remaining after their
first shared token (positional filter); see Xiao et al., WWW 2008. A per-line bitmap, in which each
token flips one bit, also bounds how many tokens differ (Sandes et al., Inf. Syst. 2020).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatpulse.llm.arrays import (
    expand_ranges,
    hash_words,
    build_list_array,
    get_list_offsets,
    lengths_to_offsets,
    slice_by_cost,
)
from chatpulse.llm.columns import get_range_bucket_count
from chatpulse.sources.workspace import materialize_lookup_table, materialize_with_count

TILE_SIZE = 20_000

# The line index, token frequency level and token hash are packed into a single sort key.
_LINE_BITS, _RARITY_BITS, _HASH_BITS = 10, 7, 46
LINES_PER_SORT = 2**_LINE_BITS

SIGNATURE_SCHEMA = (
    "size int, low bigint, high bigint, n_unique int, n_rare int, prefix array<int>"
)

_PAIR_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "line": pa.int32(),
        "match_doc": pa.int64(),
        "match_line": pa.int32(),
    }
)
_LINE_FIELDS = {"doc": "<i8", "low": "<i8", "high": "<i8", "line": "<i4", "size": "<i4"}
_ENTRY_DTYPE = np.dtype(
    [*_LINE_FIELDS.items(), ("position", "<i4"), ("tile", "<i4"), ("role", "i1")]
)
_ENTRIES_PER_BUCKET = 250_000
_INDEXED, _PROBING = 1, 2
_FIRST_STRIDE, _LAST_STRIDE = 32, 4096
_PAIRS_PER_STEP = 2**18


def quantize_word_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize word counts to log-scale frequency levels; level 0 means at most one occurrence."""
    levels = 3 * np.log2(np.maximum(counts, 1))
    return np.minimum(levels, 2**_RARITY_BITS - 1).astype(np.uint8)


def compute_signatures(
    lines: pa.Array, frequency_levels: np.ndarray, threshold: Fraction, tile_size: int
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `SIGNATURE_SCHEMA` columns for up to `LINES_PER_SORT` lines.

    `frequency_levels` is `quantize_word_counts` applied to hashed word counts. `size` is the
    distinct token count. The first `n_unique` tokens occur nowhere else and are omitted from
    `prefix`, whose first `n_rare` tokens are too rare to overflow a tile.
    """
    counts, hashes = hash_words(lines)
    line_keys = np.arange(len(lines)) << (_RARITY_BITS + _HASH_BITS)
    keys = (
        frequency_levels[hashes.view(np.int64) & (len(frequency_levels) - 1)].astype(
            np.int64
        )
        << _HASH_BITS
    )
    keys |= np.repeat(line_keys, counts) | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    keys.sort()
    tokens = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.append(np.searchsorted(tokens, line_keys), len(tokens))
    sizes = np.diff(offsets)

    def build_bitmap(is_in_half: np.ndarray) -> np.ndarray:
        cumulative_xor = np.zeros(len(tokens) + 1, np.int64)
        np.bitwise_xor.accumulate(is_in_half << (tokens & 63), out=cumulative_xor[1:])
        return cumulative_xor[offsets[1:]] ^ cumulative_xor[offsets[:-1]]

    prefix_sizes = np.minimum(sizes, sizes - _multiply_ceil(sizes, threshold) + 1)
    line_indices, token_indices = expand_ranges(offsets[:-1], prefix_sizes)
    prefixes = tokens[token_indices]
    is_high = tokens >> 6 & 1
    level = prefixes >> _HASH_BITS & (2**_RARITY_BITS - 1)

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices[mask], minlength=len(sizes)).astype(np.int32)

    return {
        "size": sizes.astype(np.int32),
        "low": build_bitmap(1 - is_high),
        "high": build_bitmap(is_high),
        "n_unique": count_per_line(level == 0),
        "n_rare": count_per_line(
            (level > 0) & (level < quantize_word_counts(tile_size))
        ),
        "prefix": build_list_array(
            lengths_to_offsets(count_per_line(level > 0)),
            prefixes[level > 0].astype(np.int32),
        ),
    }


class PrefixIndex:
    """Inverted index that partitions lines (`doc`, `line`, signature) into tiles by prefix token.

    A token with more than `tile_size` lines is salted across several tiles to bound task size.
    Candidate pairs have columns `doc`, `line`, `match_doc` and `match_line`; the match never
    comes after the probe line.
    """

    def __init__(
        self, lines: DataFrame, threshold: Fraction, tile_size: int = TILE_SIZE
    ):
        self._lines = lines
        self._threshold = threshold
        self._tile_size = tile_size
        self._frequent_uses = _explode_prefix_tokens(lines, skipped=col("n_rare"))
        tile_counts = self._frequent_uses.groupBy("token").agg(
            self._tile_count().alias("tiles")
        )
        self._split = materialize_lookup_table(tile_counts.where(col("tiles") > 1))

    def first_candidates(self) -> DataFrame:
        """Return at most one candidate per line and token, searching only the line's own tile."""
        role = _INDEXED | _PROBING
        rare = self._lines.withColumn("position", col("n_unique"))
        rare = rare.select(
            _build_entry_columns(F.slice("prefix", 1, col("n_rare")), role)
        )
        frequent = self._with_tiles(self._frequent_uses)
        frequent = frequent.select(
            _build_entry_columns(_hash_tile_pair(_assign_tile("tiles"), lit(0)), role)
        )
        upper_bound = F.sum(ceil(col("size") * float(1 - self._threshold)) + 1)
        max_entries = self._lines.agg(upper_bound).first()[0] or 0
        return self._search(rare.union(frequent), max_entries, stop_early=True)

    def split_lines(self) -> DataFrame:
        """Return `doc` and `line` for lines that `first_candidates` only partially compares."""
        return self._frequent_uses.join(self._split, "token", "left_semi").select(
            "doc", "line"
        )

    def all_candidates(self, probes: DataFrame) -> DataFrame:
        """Return all candidates for `probes` by searching every tile of each prefix token."""
        probe_tokens = self._with_tiles(_explode_prefix_tokens(probes, skipped=lit(0)))
        probe_stats = materialize_lookup_table(
            probe_tokens.groupBy("token").agg(
                self._tile_count().alias("probe_tiles"),
                floor(F.min("size") * float(self._threshold)).alias("smallest"),
                ceil(F.max("size") / float(self._threshold)).alias("largest"),
            )
        )

        def replicate_across_tiles(
            entries: DataFrame, tile_count_col: str
        ) -> DataFrame:
            tile_id = explode(sequence(lit(0), col(tile_count_col) - 1))
            in_size_range = col("size").between(col("smallest"), col("largest"))
            return (
                entries.join(probe_stats, "token")
                .where(in_size_range)
                .withColumn("other", tile_id)
            )

        index_entries = replicate_across_tiles(
            self._with_tiles(_explode_prefix_tokens(self._lines, skipped=lit(0))),
            "probe_tiles",
        )
        index_entries = index_entries.select(
            _build_entry_columns(
                _hash_tile_pair(_assign_tile("tiles"), col("other")), _INDEXED
            )
        )
        probe_entries = replicate_across_tiles(probe_tokens, "tiles")
        probe_entries = probe_entries.select(
            _build_entry_columns(
                _hash_tile_pair(col("other"), _assign_tile("probe_tiles")), _PROBING
            )
        )
        return self._search(
            *materialize_with_count(index_entries.union(probe_entries)),
            stop_early=False,
        )

    def _tile_count(self) -> Column:
        return ceil(count("*") / self._tile_size)

    def _with_tiles(self, postings: DataFrame) -> DataFrame:
        return postings.join(self._split, "token", "left").fillna(1, "tiles")

    def _search(
        self, entries_df: DataFrame, num_entries: int, stop_early: bool
    ) -> DataFrame:
        """Hash-partition tiles into buckets (`lane`) of bounded size and search each bucket.

        The bucket count scales with `num_entries`. Entries are small, so those from the same batch
        and bucket are packed into a single row for the shuffle.
        """
        num_buckets = max(
            num_entries // _ENTRIES_PER_BUCKET,
            get_range_bucket_count(entries_df.sparkSession),
        )
        packed_df = entries_df.mapInArrow(
            partial(_pack_entries, num_buckets), "lane bigint, entries binary"
        )
        threshold = self._threshold

        def search_bucket(bucket: pa.Table) -> pa.Table:
            unpacked = np.frombuffer(
                b"".join(bucket["entries"].to_pylist()), _ENTRY_DTYPE
            )
            return pa.Table.from_batches(
                _candidates(unpacked, threshold, stop_early), _PAIR_SCHEMA
            )

        return (
            packed_df.groupBy("lane")
            .applyInArrow(search_bucket, from_arrow_schema(_PAIR_SCHEMA))
            .distinct()
        )


def _explode_prefix_tokens(lines: DataFrame, skipped: Column) -> DataFrame:
    """Explode `prefix` into `token` and its `position` in the line, omitting the first `skipped`."""
    tokens = posexplode(F.slice("prefix", skipped + 1, F.size("prefix"))).alias(
        "place", "token"
    )
    position = col("n_unique") + skipped + col("place")
    return lines.select("*", tokens).withColumn("position", position)


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("doc", "line", "low"), tile_count_col)


def _hash_tile_pair(index_tile: Column, probe_tile: Column) -> Column:
    return array(F.hash("token", index_tile.cast("bigint"), probe_tile.cast("bigint")))


def _build_entry_columns(tiles: Column, role: int) -> list[Column | str]:
    """Return a line's entry columns, where `tiles` has one tile per token from `position` on."""
    return [*_LINE_FIELDS, "position", lit(role).alias("role"), tiles.alias("tiles")]


def _multiply_ceil(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _pack_entries(
    lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.diff(get_list_offsets(batch["tiles"]))
        row_indices, token_offsets = expand_ranges(np.zeros_like(counts), counts)
        tiles = batch["tiles"].flatten().to_numpy()
        order = np.argsort(tiles % lanes)
        row_indices, entries = row_indices[order], np.empty(len(order), _ENTRY_DTYPE)
        for name in (*_LINE_FIELDS, "position", "role"):
            entries[name] = batch[name].to_numpy()[row_indices]
        entries["position"] += token_offsets[order]
        entries["tile"] = tiles[order]

        bucket_ids, starts = np.unique(entries["tile"] % lanes, return_index=True)
        payloads = [chunk.tobytes() for chunk in np.split(entries, starts)[1:]]
        yield pa.record_batch(
            {
                "lane": pa.array(bucket_ids, pa.int64()),
                "entries": pa.array(payloads, pa.binary()),
            }
        )


def _candidates(
    entries: np.ndarray, threshold: Fraction, stop_early: bool
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs, scanning each probe's tile for compatible sizes in growing strides."""
    key = entries["tile"].astype(np.int64) << 32 | entries["size"]
    order = np.argsort(key)
    doc, line, position, role = (
        entries[n][order] for n in ("doc", "line", "position", "role")
    )
    low, high = (entries[half][order].view(np.uint64) for half in ("low", "high"))
    key = key[order]
    size = key & 0xFFFF_FFFF
    overlap_ratio = threshold / (1 + threshold)
    remaining_tokens = size - position

    max_size = (
        remaining_tokens * overlap_ratio.denominator // overlap_ratio.numerator - size
    )
    start = np.searchsorted(key, key - size + _multiply_ceil(size, threshold))
    stop = np.searchsorted(key, key - size + max_size, "right")
    max_distance = _multiply_ceil(size + max_size, 1 - 2 * overlap_ratio)

    def filter_pairs(
        probe: np.ndarray, candidate: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        distance = np.bitwise_count(low[probe] ^ low[candidate])
        distance += np.bitwise_count(high[probe] ^ high[candidate])
        close_indices = np.flatnonzero(distance <= max_distance[probe])
        probe = probe[close_indices]
        candidate = candidate[close_indices]
        distance = distance[close_indices]

        total_size = size[probe] + size[candidate]
        min_overlap = _multiply_ceil(total_size, overlap_ratio)
        mask = (distance <= total_size - 2 * min_overlap) & (
            remaining_tokens[candidate] >= min_overlap
        )
        mask &= (role[candidate] & _INDEXED > 0) & (candidate != probe)
        is_not_later_in_doc = (doc[candidate] == doc[probe]) & (
            line[candidate] <= line[probe]
        )
        mask &= (doc[candidate] < doc[probe]) | is_not_later_in_doc
        return probe[mask], candidate[mask], distance[mask]

    stride = _FIRST_STRIDE
    while len(active_probes := np.flatnonzero((role & _PROBING > 0) & (start < stop))):
        lengths = np.minimum(stop[active_probes] - start[active_probes], stride)
        for rows in slice_by_cost(lengths, _PAIRS_PER_STEP):
            probe_indices, candidate_indices = expand_ranges(
                start[active_probes[rows]], lengths[rows]
            )
            probe, candidate, distance = filter_pairs(
                active_probes[rows][probe_indices], candidate_indices
            )
            if stop_early:
                distance_order = np.lexsort((distance, probe))
                nearest = distance_order[
                    np.diff(probe[distance_order], prepend=-1) != 0
                ]
                probe, candidate = probe[nearest], candidate[nearest]
                stop[probe] = 0
            if len(probe):
                pairs = (doc[probe], line[probe], doc[candidate], line[candidate])
                yield pa.record_batch(list(pairs), schema=_PAIR_SCHEMA)
        start[active_probes] += lengths
        stride = min(4 * stride, _LAST_STRIDE)
