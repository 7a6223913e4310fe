"""Mix sources to target weights by upsampling and downsampling, without sorting any documents.

Each source is repeated for as many full epochs as fit into its target. To fill the remainder, a
document is included once more if its seeded hash is below the source's threshold. The threshold
comes from a histogram of word counts by hash bucket, refining only the bucket where the budget runs
out. Samples are nested: with the same seed, a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from chatpulse.llm.columns import join_lookup, get_unused_column_name, extract_words
from chatpulse.sources.workspace import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)

MAX_EPOCHS = 3

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_SOURCE_JOIN_KEYS = {"source": "source"}


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in cycle]), source_idx % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts. The budget is `budget_share` of all words, allocated to sources by
    `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed to the other sources. The sampled word count differs from the
    rounded target by at most half a document, including its duplicate rows.

    A null source is treated as its own source, and a null text has no words. Sources without a
    positive weight are excluded, and multiple weights for a source are summed. Rows with the same
    id and text get the same number of copies. Other columns are ignored.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    quotas = _compute_source_quotas(doc_sizes, weights, budget_share, max_epochs)
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    return join_lookup(
        doc_sizes, materialize_lookup_table(quotas), _SOURCE_JOIN_KEYS
    ).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    quotas = _compute_source_quotas(
        _compute_document_sizes(docs, seed), weights, budget_share, max_epochs
    )
    full_epoch_thresholds = array_repeat(
        lit(2**_SAMPLE_HASH_BITS), col("epochs").cast("int")
    )
    threshold_col = get_unused_column_name(docs)
    thresholds = array_append(full_epoch_thresholds, col("threshold"))
    source_epochs = quotas.select("source", explode(thresholds).alias(threshold_col))
    replicated_docs = join_lookup(
        docs, materialize_lookup_table(source_epochs), _SOURCE_JOIN_KEYS, "inner"
    )
    return replicated_docs.filter(_compute_sample_hash(seed) < col(threshold_col)).drop(
        threshold_col
    )


def _compute_sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = size(extract_words("text")).cast("bigint")
    sample_hash = _compute_sample_hash(seed).alias("draw")
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size"), sample_hash)
    )


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's `source_size`, `target`, full `epochs` and partial-epoch `threshold`."""
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be at least 1"
        )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_lookup(source_sizes, source_weights, _SOURCE_JOIN_KEYS).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    target = _compute_capped_share(sources, budget_share, max_epochs)
    target_words = F.round(target).cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", target_words, epoch_size)
    targets = sources.withColumns({"target": target, "epochs": full_epochs}).drop(
        "weight"
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, sources.select("source", (target_words % epoch_size).alias("wanted"))
    )
    return join_lookup(targets, thresholds, _SOURCE_JOIN_KEYS).fillna(0, "threshold")


def _compute_capped_share(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Allocate the word budget by water-filling, redistributing the excess of capped sources."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return least(cap, weight * words_per_weight).cast("double")
        words_per_weight = next_estimate


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash `threshold` that samples about `wanted` words per `source`, if `wanted` > 0."""
    unresolved = budgets.filter(col("wanted") > 0).withColumn("bucket", lit(0))
    budget = col("wanted")
    bucket_words = col("words")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy("source").orderBy("bucket"))
        - bucket_words
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        join_keys = _SOURCE_JOIN_KEYS | {
            "bucket": shiftright("draw", shift + _BITS_PER_LEVEL)
        }
        boundary_buckets = materialize(
            join_lookup(doc_sizes, broadcast_if_small(unresolved), join_keys, "inner")
            .groupBy("source", "wanted", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") < F.max("draw")).alias("is_divisible"),
            )
            .withColumn("wanted", budget - preceding_words)
            .filter((budget > 0) & (budget <= bucket_words))
        )
        nearest_edge = col("bucket") + (2 * budget >= bucket_words).cast("int")
        threshold = shiftleft(nearest_edge, shift).alias("threshold")
        resolved.append(
            boundary_buckets.filter(~col("is_divisible")).select("source", threshold)
        )
        unresolved = boundary_buckets.filter("is_divisible").select(
            "source", "wanted", "bucket"
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
