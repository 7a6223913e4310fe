"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from chatpulse.llm.arrays import simhash_ranges, lengths_to_offsets, iter_text_slices
from chatpulse.llm.columns import (
    hash_row,
    null_safe_hash,
    null_to_empty,
    get_unused_column_name,
)
from chatpulse.llm.hamming_links import find_hamming_edges
from chatpulse.llm.sparse_join import join_sparse_lookup
from chatpulse.operators.graph import connected_components
from chatpulse.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a whole text as a bigint.

    The features are the XXH64 hashes of all shingles of `shingle_words` words, with A-Z lower-cased
    and duplicates included. A shorter text is one feature. A text that is null or has no words
    hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.uint64)
        for row_slice in iter_text_slices(texts):
            features = [
                _hash_shingles(text, shingle_words)
                for text in texts[row_slice].to_pylist()
            ]
            offsets = lengths_to_offsets([len(hashes) for hashes in features])
            result[row_slice] = simhash_ranges(
                np.concatenate(features), offsets[:-1], offsets[1:]
            )
        return pa.array(result.view(np.int64))

    return fingerprint(null_to_empty(text).cast("binary"))


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts that are null or have no
    words share the fingerprint 0 and are linked like any others. `component_id` is null only if all
    ids in the group are null. Columns other than `doc_id` and `text` are ignored.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each group, preserving all columns.

    Groups are defined by `find_near_duplicate_groups`. Ties between equal or null ids are broken by
    a hash of the text, then by a hash of the whole row. Identical rows are deduplicated to a single
    row.
    """
    join_keys = {"doc_id": "doc_id", "text_hash": null_safe_hash("text")}
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(
            *join_keys, (col("first") == _build_dedup_sort_key()).alias("is_first")
        )
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    retained_docs = join_sparse_lookup(
        docs, duplicate_keys.select(*join_keys), join_keys, "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_first").select(*join_keys)
    if tied_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        _deduplicate_by_key(
            join_sparse_lookup(docs, tied_keys, join_keys, "inner"), *join_keys.values()
        )
    )


def _deduplicate_by_key(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Keep the row with the smallest hash per key. Each task shuffles only its local minimum."""
    row_number_col = get_unused_column_name(df)
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(hash_row(df))
    )
    return (
        df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _build_dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `fingerprint` and canonical key (`first`)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", null_safe_hash("text").alias("text_hash"), fingerprint)
    )

    # Deduplicate fingerprints so that each is searched once, however many documents share it.
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(_build_dedup_sort_key()).alias("first")
        )
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    component_keys = materialize(
        component_members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    component_key_lookup = component_members.join(component_keys, "component").select(
        "fingerprint", "leader"
    )
    canonical_keys = distinct_fingerprints.join(
        component_key_lookup, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("first"))
    # Materialise both sides so that AQE can split a skewed fingerprint across tasks.
    return doc_fingerprints.join(materialize(canonical_keys), "fingerprint")
