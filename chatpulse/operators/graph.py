"""Iterative graph algorithms built on joins and aggregations, with periodic checkpointing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from chatpulse.sources.workspace import (
    MAX_BROADCAST_BYTES,
    cached,
    materialize,
    materialize_with_count,
    size_bytes,
)

_HOPS_PER_PASS = 3
_STEPS_PER_CHECKPOINT = 6
_LINKS_PER_PART = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a `component`, an arbitrary member.

    Each pass rehashes the nodes and merges each into the nearby node with the lowest hash, until no
    edges remain. The graph is expected to shrink by a constant factor per pass, so even a long
    chain takes O(log n) passes ("randomised contraction", Bögeholz et al., ICDE 2020).
    """
    merge_history: list[DataFrame] = []
    edges, edge_count = materialize_with_count(edges.select("a", "b"))
    while edge_count:
        merge_history.append(
            materialize(_find_merge_targets(edges, seed=len(merge_history)))
        )
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, merge_history[-1])
        )

    components = edges.toDF("node", "component")
    for targets in reversed(merge_history):
        components = targets.join(
            components.toDF("target", "component"), "target", "left"
        ).select("node", coalesce("component", "target").alias("component"))
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a `target`: the lowest-hash node within a few hops, including itself."""

    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    neighbours = edges.union(edges.select("b", "a")).toDF("node", "peer")
    candidates = neighbours.withColumn("best", hash_sort_key("peer"))
    for _ in range(_HOPS_PER_PASS):
        # Grouping by more than the join key forces a separate shuffle on both sides of the join.
        # Adaptive query execution needs this to split a high-degree node's edges across tasks.
        min_candidates = candidates.groupBy(hash_sort_key("node").alias("own")).agg(
            F.min("best").alias("best")
        )
        targets = min_candidates.select("own.node", least("best", "own").alias("best"))
        candidates = neighbours.join(targets.toDF("peer", "best"), "peer")
    return targets.select("node", col("best.node").alias("target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.join(targets.toDF("a", "new_a"), "a")
        .join(targets.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` from edges (`source`, `target`, `weight`).

    Scores sum to 1, and a node without outgoing edges distributes its score over all nodes. Runs
    until an iteration changes the scores by less than `tolerance` in total.

    Broadcasting sends the scores through the driver on every iteration, so it is used only if the
    scores and node names, summed over all iterations, fit in `max_broadcast_bytes`. Otherwise the
    scores are shuffled and the driver collects only their totals.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping and tolerance must lie between 0 and 1")
    edges, edge_count = materialize_with_count(edges)
    nodes, node_count = materialize_with_count(_build_nodes(edges))
    scores = nodes.select("node", "parts", lit(1.0).alias("score"))
    if node_count == 0:
        return scores

    can_broadcast = (
        size_bytes(scores) * _compute_max_iterations(damping, tolerance)
        <= max_broadcast_bytes
    )
    partition_keys = ["target"] if can_broadcast else ["node", "part"]
    # Each task adds driver overhead on every iteration, so scale the partition count with the graph.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((edge_count + node_count) / _LINKS_PER_PART)
    )

    # The teleport term only scales the result. Fixing it at 1 removes the need for a global sum in
    # each iteration, so several can run as one query. Between queries, `scale` renormalises the
    # scores to the total consistent with that choice.
    scale, residual = 1 / (1 - damping), 1.0
    with cached(
        _build_adjacency_lists(edges, nodes).repartition(
            num_partitions, *partition_keys
        )
    ) as links:
        update_scores = _step(links, damping, broadcast_scores=can_broadcast)
        while residual >= tolerance:
            scores = scores.withColumn("score", col("score") * scale)
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = update_scores(scores)
            scores = materialize(scores)
            total_score, sink_share, residual = _summarize_scores(scores)
            scale = node_count / (1 - damping + damping * sink_share) / total_score
    return scores.select("node", (col("score") / total_score).alias("score"))


def _compute_max_iterations(damping: float, tolerance: float) -> int:
    """Estimate worst-case iterations, where each shrinks the residual by a factor of `damping`."""
    iterations = math.ceil(math.log(tolerance, damping)) if damping else 0
    return iterations + _STEPS_PER_CHECKPOINT


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's `outgoing` weight and the number of `parts` its links are split into."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("end", "node"), "weight"
    )
    out_weight = when(col("end") == 0, col("weight"))
    num_parts = floor(count(out_weight) / _LINKS_PER_PART) + 1
    return endpoints.groupBy("node").agg(
        F.sum(out_weight).alias("outgoing"), num_parts.alias("parts")
    )


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node`'s targets and the `share` of its score that they receive.

    A zero-weight self-loop keeps every node in each iteration's output and carries its attributes.
    """
    normalised_edges = edges.join(nodes, col("source") == col("node")).select(
        "node",
        pmod(xxhash64("target"), "parts").alias("part"),
        "target",
        (col("weight") / col("outgoing")).alias("share"),
    )
    self_loops = nodes.selectExpr(
        "node",
        "0 AS part",
        "node AS target",
        "0 AS share",
        "outgoing IS NULL AS is_sink",
        "parts",
    )
    return normalised_edges.unionByName(self_loops, allowMissingColumns=True)


def _step(
    links: DataFrame, damping: float, broadcast_scores: bool
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one PageRank iteration without shuffling the links."""
    part = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    target = col("target").alias("node")
    aggregates = [
        (1 + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(isnotnull("is_sink"), col("score"))).alias("previous"),
        F.max("is_sink").alias("is_sink"),
        F.max("parts").alias("parts"),
    ]

    def update_scores(scores: DataFrame) -> DataFrame:
        source_scores = scores.select("node", part, "score")
        source_scores = source_scores.hint(
            "broadcast" if broadcast_scores else "shuffle_hash"
        )
        return (
            links.join(source_scores, ["node", "part"]).groupBy(target).agg(*aggregates)
        )

    return update_scores


def _summarize_scores(scores: DataFrame) -> Row:
    """Return the total score, the fraction in sink nodes, and the relative L1 residual."""
    total_score = F.sum("score")
    sink_score = F.sum(when(col("is_sink"), col("score")).otherwise(0))
    residual = F.sum(F.abs(col("score") - col("previous")))
    return scores.agg(
        total_score, sink_score / total_score, residual / total_score
    ).first()
