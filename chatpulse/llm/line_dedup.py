"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Lines are compared as sets of words using an exact set-similarity join. One earlier match is enough
to remove a line, so the join runs in two passes. The first verifies only the most promising
candidates, which resolves a large cluster of similar lines in linear time. The second verifies all
candidates for the lines that are still unresolved.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chatpulse.llm.arrays import (
    CHUNK_BYTES,
    expand_ranges,
    hash_words,
    get_list_offsets,
    iter_text_slices,
)
from chatpulse.llm.columns import null_safe_hash, let, null_to_empty, extract_words
from chatpulse.llm.counters import count_over_texts
from chatpulse.llm.prefix_filter import (
    LINES_PER_SORT,
    SIGNATURE_SCHEMA,
    TILE_SIZE,
    PrefixIndex,
    quantize_word_counts,
    compute_signatures,
)
from chatpulse.llm.sparse_join import join_sparse_lookup
from chatpulse.sources.workspace import (
    materialize_lookup_table,
    materialize,
    scratch_table,
)

MIN_SIMILARITY = 0.8
FREQUENCY_BITS = 22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_POSITION = ["doc", "line", "text_hash"]
_LINE_SCHEMA = (
    f"doc bigint, line int, text_hash bigint, digest binary, {SIGNATURE_SCHEMA}"
)


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from each `text`, forwarding `options` to `find_duplicate_lines`.

    Adds or overwrites `removed_lines` with their zero-based line numbers. All rows and other
    columns are preserved. Null texts stay null, and a text with all lines removed becomes empty.
    """
    line_numbers = sort_array(collect_set("line")).alias("removed_lines")
    removals = (
        find_duplicate_lines(docs, **options)
        .groupBy("doc", "text_hash")
        .agg(line_numbers)
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    deduplicated_text = let(split("text", "\n"), join_remaining_lines)
    return join_sparse_lookup(docs, removals, _build_document_key()).withColumns(
        {
            "text": when(isnotnull("removed_lines"), deduplicated_text).otherwise(
                col("text")
            ),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )


def find_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    frequency_bits: int = FREQUENCY_BITS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find lines whose word-set Jaccard similarity to an earlier line is at least `min_similarity`.

    Returns each duplicate's `doc`, `line` and `text_hash`, plus the `match_doc` and `match_line` of
    one earlier match, which may itself be a duplicate. Lines are split on line feeds and ordered by
    `doc_id`, then line number; lines without words never match. Words are compared exactly and
    ranked by frequency using `2**frequency_bits` hashed counters. Both `frequency_bits` and
    `tile_size` affect only performance.

    A hash of the text replaces a null id and breaks ties between rows with the same id. Rows with
    the same id and text are treated as one document.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    keyed_docs = docs.withColumns(_build_document_key())
    texts = keyed_docs.select("doc", "text_hash", null_to_empty("text").alias("text"))
    with _limit_arrow_batch_size(docs.sparkSession):
        with scratch_table(
            _compute_line_signatures(texts, threshold, frequency_bits, tile_size)
        ) as lines:
            return materialize(_similarity_join(lines, texts, threshold, tile_size))


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches to fit the Python chunk size, unless a limit is already set."""
    is_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES // 2)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def _similarity_join(
    lines: DataFrame, texts: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    # Handle exact duplicates up front so that only first occurrences enter the similarity join.
    position = struct(*_POSITION)
    digest_stats = lines.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    annotated = lines.join(
        materialize_lookup_table(digest_stats.filter(col("n") > 1).drop("n")),
        "digest",
        "left",
    )
    is_exact_duplicate = coalesce(col("first") < position, lit(False))
    exact_duplicates = annotated.filter(is_exact_duplicate).select(
        *_POSITION,
        col("first.doc").alias("match_doc"),
        col("first.line").alias("match_line"),
    )
    distinct_lines = annotated.filter(~is_exact_duplicate)

    index = PrefixIndex(distinct_lines, threshold, tile_size)
    first_pass_candidates = materialize(index.first_candidates())
    first_pass_matches = materialize(_verified(first_pass_candidates, texts, threshold))
    possible_duplicates = first_pass_candidates.select("doc", "line").union(
        index.split_lines()
    )
    unresolved_lines = materialize(
        distinct_lines.join(
            materialize_lookup_table(possible_duplicates.distinct()),
            ["doc", "line"],
            "left_semi",
        ).join(first_pass_matches, _POSITION, "left_anti")
    )
    if unresolved_lines.isEmpty():
        return exact_duplicates.union(first_pass_matches)
    second_pass_candidates = materialize(index.all_candidates(unresolved_lines))
    return exact_duplicates.union(first_pass_matches).union(
        _verified(second_pass_candidates, texts, threshold)
    )


def _build_document_key() -> dict[str, Column]:
    return {
        "doc": coalesce("doc_id", null_safe_hash("text")),
        "text_hash": null_safe_hash("text"),
    }


def _count_words(counters: np.ndarray, texts: pa.Array) -> None:
    _, hashes = hash_words(texts)
    np.add.at(counters, hashes.view(np.int64) & (len(counters) - 1), 1)


def _compute_line_signatures(
    texts: DataFrame, threshold: Fraction, frequency_bits: int, tile_size: int
) -> DataFrame:
    """Return the position, `digest` and signature of each line with at least one word."""
    word_counts = count_over_texts(texts.select("text"), frequency_bits, _count_words)
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        quantize_word_counts(word_counts)
    )

    def build_signature_batch(lines: pa.RecordBatch) -> pa.RecordBatch:
        digests = map(
            xxhash.xxh3_128_digest, lines["content"].cast(pa.large_binary()).to_pylist()
        )
        return pa.record_batch(
            {name: lines[name] for name in _POSITION}
            | {"digest": pa.array(digests, pa.binary())}
            | compute_signatures(
                lines["content"], frequency_levels.value, threshold, tile_size
            )
        )

    def iter_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            line_batches = _split_lines(docs).to_batches(LINES_PER_SORT)
            lines = pa.concat_batches(
                [build_signature_batch(line_batch) for line_batch in line_batches]
            )
            yield lines.filter(pc.greater(lines["size"], 0))

    return texts.mapInArrow(iter_signature_batches, _LINE_SCHEMA)


def _split_lines(docs: pa.RecordBatch) -> pa.Table:
    lines = pc.split_pattern(docs["text"], "\n")
    line_counts = np.diff(get_list_offsets(lines))
    doc_indices, line_numbers = expand_ranges(np.zeros_like(line_counts), line_counts)
    keys = {name: docs[name].take(doc_indices) for name in ("doc", "text_hash")}
    return pa.table(
        keys | {"line": line_numbers.astype(np.int32), "content": lines.flatten()}
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs against their text and return the earliest match for each line."""
    line_keys = candidates.select("doc", "line").union(
        candidates.select("match_doc", "match_line")
    )
    line_numbers_by_doc = line_keys.groupBy("doc").agg(
        collect_set("line").alias("wanted")
    )
    candidate_docs = join_sparse_lookup(
        texts, line_numbers_by_doc, {"doc": "doc"}, "inner"
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda n: struct(n.alias("line"), lines[n].alias("content"))
        )

    exploded_lines = inline(let(split("text", "\n"), select_candidate_lines))
    lines = materialize(candidate_docs.select("doc", "text_hash", exploded_lines))
    match_lines = lines.toDF(*(f"match_{name}" for name in lines.columns))
    match_position = struct(*(col(f"match_{name}").alias(name) for name in _POSITION))

    def is_similar(sets: Column) -> Column:
        intersection_size = size(array_intersect(sets[0], sets[1])).cast("bigint")
        union_size = size(sets[0]) + size(sets[1]) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    content_cols = ("content", "match_content")
    word_sets = array(
        *(array_distinct(extract_words(column)) for column in content_cols)
    )
    return (
        candidates.join(lines, ["doc", "line"])
        .join(match_lines, ["match_doc", "match_line"])
        .filter((match_position < struct(*_POSITION)) & let(word_sets, is_similar))
        .groupBy(*_POSITION)
        .agg(F.min(struct("match_doc", "match_line")).alias("match"))
        .select(*_POSITION, "match.*")
    )
