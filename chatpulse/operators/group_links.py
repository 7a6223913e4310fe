"""Relationships between chat groups, based on co-mentions and sender transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from chatpulse.operators.bursts import filter_messages_with_sender
from chatpulse.operators.graph import connected_components, page_rank
from chatpulse.operators.messages import countable, get_distinct_groups
from chatpulse.operators.ordered import get_block_id, with_previous_value
from chatpulse.sources.workspace import materialize_lookup_table

_NAMES_PER_TILE = 256


def count_co_mentions(messages: DataFrame, min_together: int = 1) -> DataFrame:
    """Return the group pairs (`group_a` < `group_b`) that share at least `min_together` messages.

    `together` counts the messages that mention both groups, `messages_a` and `messages_b` those
    that mention each, and `overlap` is the Jaccard similarity of the two sets of messages.
    """
    group_counts = _count_messages_per_group(messages)
    group_lists = _extract_group_lists(messages)
    if min_together > 1:
        group_lists = _filter_group_lists(
            group_lists, group_counts.filter(col("count") >= min_together)
        )
    union_count = col("messages_a") + col("messages_b") - col("together")
    return (
        _count_pairs(group_lists)
        .filter(col("together") >= min_together)
        .join(group_counts.toDF("group_a", "messages_a"), "group_a")
        .join(group_counts.toDF("group_b", "messages_b"), "group_b")
        .withColumn("overlap", col("together") / union_count)
        .select("group_a", "group_b", "together", "messages_a", "messages_b", "overlap")
    )


def cluster_groups(
    messages: DataFrame, min_together: int, min_overlap: float
) -> DataFrame:
    """Cluster groups into connected components, linking pairs that meet both thresholds.

    Each group gets a `cluster_name` (the name that sorts first in its cluster) and `cluster_size`.
    """
    edges = count_co_mentions(messages, min_together).filter(
        col("overlap") >= min_overlap
    )
    components = connected_components(edges.select("group_a", "group_b").toDF("a", "b"))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_name"), count("*").alias("cluster_size")
    )
    assignments = components.join(clusters, "component").withColumnRenamed(
        "node", "group_name"
    )
    return (
        _count_messages_per_group(messages)
        .join(assignments, "group_name", "left")
        .select(
            "group_name",
            coalesce("cluster_name", "group_name").alias("cluster_name"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def count_group_transitions(messages: DataFrame) -> DataFrame:
    """Count group changes (`source`, `target`, `weight`) between a sender's consecutive messages.

    Each message is attributed to the first group that it lists.
    """
    posts = filter_messages_with_sender(messages).select(
        "sender", "timestamp_ms", "seq", get(get_distinct_groups(), 0).alias("target")
    )
    posts_with_source = with_previous_value(
        posts.filter(col("target").isNotNull()),
        "source",
        value="target",
        order_by=["timestamp_ms", "seq"],
        within=["sender"],
        blocks=[["timestamp_ms", get_block_id("seq")], [get_block_id("timestamp_ms")]],
    )
    transitions = posts_with_source.filter(col("source") != col("target"))
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def compute_group_influence(messages: DataFrame) -> DataFrame:
    """Compute each group's PageRank `score` in the sender transition graph."""
    return page_rank(count_group_transitions(messages)).withColumnRenamed(
        "node", "group_name"
    )


def _count_messages_per_group(messages: DataFrame) -> DataFrame:
    posts = countable(messages).select(
        explode(get_distinct_groups()).alias("group_name")
    )
    return posts.groupBy("group_name").count()


def _extract_group_lists(messages: DataFrame) -> DataFrame:
    """Return the sorted group `names` of each multi-group message, with a `count` of 1."""
    return (
        countable(messages)
        .filter(array_size("topics") > 1)
        .select(sort_array(get_distinct_groups()).alias("names"), lit(1).alias("count"))
        .filter(array_size("names") > 1)
    )


def _filter_group_lists(group_lists: DataFrame, allowed_groups: DataFrame) -> DataFrame:
    """Prune the lists to `allowed_groups`. Pruning is linear, whereas pairing is quadratic."""
    return (
        group_lists.groupBy("names")
        .agg(F.sum("count").alias("count"))
        .withColumn("list", unhex(sha2(to_json("names"), 256)))
        .select("list", "count", explode("names").alias("group_name"))
        .join(
            materialize_lookup_table(allowed_groups.select("group_name")),
            "group_name",
            "left_semi",
        )
        .groupBy("list", "count")
        .agg(sort_array(collect_list("group_name")).alias("names"))
        .filter(array_size("names") > 1)
    )


def _count_pairs(group_lists: DataFrame) -> DataFrame:
    """Count co-occurring pairs of group names without self-joining the messages.

    Identical lists are aggregated first and expanded once. Long lists are split into tiles, which
    the same shuffle distributes across the cluster, so no row yields more than one tile of pairs.
    """

    def slice_tile(start_col: str) -> Column:
        return F.slice("names", col(start_col), lit(_NAMES_PER_TILE))

    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, array_size("names"), lit(_NAMES_PER_TILE)))

    off_diagonal_tile = when(col("column") > col("row"), slice_tile("column"))
    return (
        group_lists.withColumn("row", explode_tile_starts(lit(1)))
        .withColumn("column", explode_tile_starts(col("row")))
        .groupBy(
            slice_tile("row").alias("names"), off_diagonal_tile.alias("later_names")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("group_a", explode("names"))
        .withColumn("group_b", explode(coalesce("later_names", "names")))
        .filter(col("group_a") < col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(F.sum("count").alias("together"))
    )
