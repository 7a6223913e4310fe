"""Connect all 64-bit fingerprints within a Hamming radius using sharded BK-trees.

The bits are split into blocks. Two fingerprints within the radius differ in at most that many
blocks, so they share a bucket for some choice of blocks to ignore (Manku et al., WWW 2007). Each
bucket is indexed by one BK-tree. An oversized bucket is split into shards, each with its own tree,
and those trees are broadcast to the other shards of the bucket, so no match is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from chatpulse.functions.epoch import long_literal
from chatpulse.llm.arrays import build_list_array, get_list_offsets, slice_by_cost
from chatpulse.llm.bk_forest import Forest
from chatpulse.sources.workspace import broadcast_if_small, materialize

SHARD_SIZE = 4096

_TARGET_BUCKET_SIZE = 64
_MAX_BUCKET_MASKS = 128
_NODES_PER_FOREST = 2**18


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the distinct `fingerprint` values within `radius`.

    Each task links the members of a local connected component to its smallest fingerprint. This
    yields the same components as emitting all matching pairs, with only a few edges per member.
    The input is read more than once.
    """
    if not 0 <= radius < 64 or shard_size < 1:
        raise ValueError(
            "the radius must lie between 0 and 63, and shards cannot be empty"
        )
    shards = _shard_buckets(
        fingerprints, build_bucket_masks(fingerprints.count(), radius), shard_size
    )
    trees = materialize(
        shards.withColumn("parents", arrow_udf(_build_bk_trees, "array<int>")("nodes"))
    )

    same_shard_probes = trees.select("nodes", "parents", col("nodes").alias("probes"))
    searches = same_shard_probes.unionByName(_build_cross_shard_probes(trees))
    return searches.mapInArrow(
        partial(_search, radius), "a bigint, b bigint"
    ).distinct()


def build_bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` agree under at least one.

    Larger inputs get more and wider masks to keep the expected bucket size small.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints
        > _TARGET_BUCKET_SIZE * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and num_blocks < 64
        and math.comb(num_blocks + 1, radius) <= _MAX_BUCKET_MASKS
    ):
        num_blocks += 1
    boundaries = [2 ** (64 * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [upper - lower for lower, upper in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]


def _shard_buckets(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Collect fingerprints into `nodes` per `bucket` and `shard`, skipping singleton buckets."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucket_keys = [
        xxhash64(lit(mask_idx), col("fingerprint").bitwiseAND(long_literal(mask)))
        for mask_idx, mask in enumerate(signed_masks)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    return (
        entries.join(materialize(bucket_sizes), "bucket")
        .withColumn("shards", ceil(col("count") / shard_size))
        .groupBy(
            "bucket", "shards", pmod(xxhash64("fingerprint"), "shards").alias("shard")
        )
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    )


def _build_cross_shard_probes(trees: DataFrame) -> DataFrame:
    """Pair each tree with the fingerprints (`probes`) of every earlier shard in its bucket."""
    probes = col("nodes").alias("probes")
    probe_shards = trees.filter(col("shards") > 1).select("bucket", "shard", probes)
    earlier_shard = explode(sequence(lit(0), col("shard") - 1)).alias("shard")
    replicated_trees = trees.filter(col("shard") > 0).select(
        "bucket", earlier_shard, "nodes", "parents"
    )
    shard_pairs = probe_shards.join(
        broadcast_if_small(replicated_trees), ["bucket", "shard"]
    )
    return shard_pairs.repartition(col("nodes")[0], "shard").select(
        "nodes", "parents", "probes"
    )


def _flatten_to_uint64(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().view(np.uint64)


def _build_bk_trees(nodes: pa.Array) -> pa.Array:
    offsets = get_list_offsets(nodes)
    parents = [
        Forest.grow(
            get_list_offsets(nodes[row_slice]), _flatten_to_uint64(nodes[row_slice])
        ).parents
        for row_slice in slice_by_cost(np.diff(offsets), _NODES_PER_FOREST)
    ]
    return build_list_array(offsets, np.concatenate(parents))


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(
            get_list_offsets(batch["nodes"]) + get_list_offsets(batch["probes"])
        )
        for row_slice in slice_by_cost(sizes, _NODES_PER_FOREST):
            yield _find_spanning_edges(batch[row_slice], radius)


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    nodes = _flatten_to_uint64(searches["nodes"])
    probes = _flatten_to_uint64(searches["probes"])
    parents = searches["parents"].flatten().to_numpy()
    forest = Forest(get_list_offsets(searches["nodes"]), nodes, parents)
    tree_ids = np.repeat(
        np.arange(len(searches)), np.diff(get_list_offsets(searches["probes"]))
    )

    vertices, vertex_ids = np.unique(
        np.concatenate([nodes, probes]), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for probe_idx, node_idx in forest.search(probes, tree_ids, radius):
        roots = _union_sets(
            roots, vertex_ids[len(nodes) + probe_idx], vertex_ids[node_idx]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    signed_vertices = vertices.view(np.int64)
    return pa.record_batch(
        {"a": signed_vertices[roots[non_roots]], "b": signed_vertices[non_roots]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (left, right) pair, using the smallest element as root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
