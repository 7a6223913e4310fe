"""Find and remove the documents that contain an item of an evaluation benchmark."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    explode,
    pmod,
    sha2,
    size,
    sort_array,
)

from chatpulse.llm.arrays import iter_text_slices
from chatpulse.llm.columns import null_safe_hash, null_to_empty, get_unused_column_name
from chatpulse.llm.sparse_join import join_sparse_lookup
from chatpulse.llm.window_search import ItemIndex, Passages
from chatpulse.sources.workspace import materialize, size_bytes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 11
BLOCK_BYTES = 8 * 2**20

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, first_word: bigint, end_word: bigint, "
    "distance: int, similarity: double>>"
)
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "end_word": pa.int64(),
    "distance": pa.int32(),
    "similarity": pa.float64(),
}


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_distance: int = MAX_DISTANCE,
    block_bytes: int = BLOCK_BYTES,
    output_col: str = "matches",
) -> DataFrame:
    """Add an array column of the `benchmark` items (`item_id`, `text`) found in each `text`.

    An item matches if a window with the same word count is within `max_distance` bits of it and
    reaches `min_similarity`; see `window_search`. Case and punctuation are ignored. Each match has
    the `item_id` and its best window's `first_word`, `end_word`, `distance` and `similarity`.

    The benchmark is broadcast in blocks of about `block_bytes`. A single block needs no shuffle.
    Each additional block costs another scan of the texts, and only its matches are materialised.

    Items shorter than a shingle require an exact match. Texts and items that are null or have no
    words never match. Duplicate items count once, duplicate documents get identical matches, and
    an existing `output_col` column is overwritten.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words, min_similarity or max_distance is out of range"
        )
    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    num_blocks = size_bytes(items) // block_bytes + 1

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(null_safe_hash("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        indexes = _build_serialized_indexes(
            block_items, shingle_words, max_distance, min_similarity
        )
        return docs.sparkSession.sparkContext.broadcast(indexes)

    other_matches = array().cast(_MATCHES_TYPE)
    if num_blocks > 1:
        docs = _with_block_matches(
            docs, map(broadcast_block, range(1, num_blocks)), output_col
        )
        other_matches = coalesce(output_col, other_matches)
    matches = sort_array(concat(other_matches, _find_matches(broadcast_block(0))))
    return docs.withColumn(output_col, matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents in which `with_benchmark_matches` finds a match, preserving the schema."""
    matches_col = get_unused_column_name(docs)
    annotated = with_benchmark_matches(
        docs, benchmark, output_col=matches_col, **options
    )
    return annotated.filter(size(matches_col) == 0).drop(matches_col)


def _with_block_matches(
    docs: DataFrame, blocks: Iterable[Broadcast], output_col: str
) -> DataFrame:
    """Add the matches from all `blocks`, or null if none. Executors hold one block at a time."""
    digest = sha2("text", 256)
    join_key = f"{output_col}_digest"
    block_matches = []
    for block in blocks:
        matches = docs.select(
            digest.alias(join_key), explode(_find_matches(block)).alias("match")
        )
        block_matches.append(materialize(matches.distinct()))
        block.destroy()
    lookup = (
        reduce(DataFrame.union, block_matches)
        .groupBy(join_key)
        .agg(collect_list("match").alias(output_col))
    )
    return join_sparse_lookup(docs, lookup, {join_key: digest})


def _build_serialized_indexes(
    items: pa.Table, shingle_words: int, radius: int, min_similarity: float
) -> bytes:
    """Build and serialise an (item ids, index) pair for each shingle width the items need."""
    widths = np.minimum(
        np.diff(Passages.of(items["text"].to_pylist()).offsets), shingle_words
    )
    indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        item_ids, texts = items.filter(pa.array(widths == width)).to_pydict().values()
        indexes.append(
            (item_ids, ItemIndex(Passages.of(texts), width, radius, min_similarity))
        )
    return cloudpickle.dumps(indexes)


def _find_matches(broadcast_indexes: Broadcast) -> Column:
    @arrow_udf(_MATCHES_TYPE)
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = cloudpickle.loads(broadcast_indexes.value)
        for texts in batches:
            matches = [[] for _ in range(len(texts))]
            for row_slice in iter_text_slices(texts):
                passages = Passages.of(texts[row_slice].to_pylist())
                for item_ids, index in indexes:
                    for text_idx, item_idx, *window in index.search(passages):
                        matches[row_slice.start + text_idx].append(
                            (item_ids[item_idx], *window)
                        )
            yield pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    return match_batches(null_to_empty("text"))
