"""Join a corpus to a lookup table that matches only some rows, with minimal shuffling.

A table of rejected documents or duplicate lines quickly exceeds the broadcast limit, and a regular
join would then shuffle every text. A Bloom filter holds far more keys in the same space, and only
rows that pass it need to be shuffled. Each key sets a few bits in one 64-bit word (Putze et al.,
WEA 2007), so the filter is an ordinary table that is probed with a single broadcast join.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chatpulse.functions.epoch import as_column
from chatpulse.llm.columns import join_lookup, get_unused_column_name
from chatpulse.sources.workspace import MAX_BROADCAST_BYTES, materialize, size_bytes

_BYTES_PER_WORD = 24
_BITS_PER_KEY = 3
# Above this load the false positive rate is about 50%, which no longer justifies a second scan.
_MAX_KEYS_PER_WORD = 32


def join_sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Run a `left`, `inner` or `left_anti` join like `join_lookup`, but shuffle fewer rows.

    `lookup_df` is materialized once and broadcast if it is small enough. Otherwise a Bloom filter
    of its keys is broadcast, at the cost of scanning `df` twice. If neither fits the broadcast
    limit, both sides are shuffled.
    """
    if how not in ("left", "inner", "left_anti"):
        raise ValueError(f"unsupported kind of join: {how}")
    lookup_df = materialize(lookup_df)
    if size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return join_lookup(df, broadcast(lookup_df), on, how)
    words = MAX_BROADCAST_BYTES // _BYTES_PER_WORD
    if lookup_df.count() > words * _MAX_KEYS_PER_WORD:
        return join_lookup(df, lookup_df, on, how)

    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_df, on, words)
    joined_df = join_lookup(candidates_df, lookup_df, on, how)
    if how == "inner":
        return joined_df
    null_cols = {
        f.name: lit(None).cast(f.dataType) for f in lookup_df.schema if f.name not in on
    }
    return joined_df.union(unmatched_df.withColumns(null_cols))


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column | str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_df` and rows whose key definitely is not."""
    lookup_hash = xxhash64(*on)
    # Cast to the lookup key types, since equal numbers of different widths hash differently.
    probe_hash = xxhash64(
        *(as_column(on[key]).cast(lookup_df.schema[key].dataType) for key in on)
    )
    bits_col = get_unused_column_name(df)
    bloom_filter = (
        lookup_df.groupBy(pmod(lookup_hash, words))
        .agg(bit_or(_build_bloom_mask(lookup_hash)))
        .toDF("word", bits_col)
    )
    probed_df = join_lookup(
        df, broadcast(materialize(bloom_filter)), {"word": pmod(probe_hash, words)}
    )
    might_match = (
        col(bits_col)
        .bitwiseAND(_build_bloom_mask(probe_hash))
        .eqNullSafe(_build_bloom_mask(probe_hash))
    )
    return probed_df.filter(might_match).drop(bits_col), probed_df.filter(
        ~might_match
    ).drop(bits_col)


def _build_bloom_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit mask, deriving each bit position from six upper bits of its hash."""
    bit_positions = (
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
