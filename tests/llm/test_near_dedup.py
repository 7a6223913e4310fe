"""Test SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from chatpulse.llm import jobs
from chatpulse.llm.bk_forest import Forest
from chatpulse.llm.hamming_links import build_bucket_masks, find_hamming_edges
from chatpulse.llm.near_dedup import drop_near_duplicates, simhash
from chatpulse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    documents,
    generate_text,
    count_shuffled_rows,
    stored_documents,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def expected_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_clustered_hashes(count, seed):
    """Generate distinct 64-bit hashes, most within a small Hamming distance of another."""
    rng, hashes = random.Random(seed), [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 30]))
        )
        hashes.append(rng.choice(hashes) ^ flip_mask)
    return sorted(set(hashes))


def test_job_matches_brute_force(spark, corpus_dir):
    docs = DOCUMENTS.read(spark, corpus_dir).collect()
    hashes = {row.doc_id: fingerprint(row.text) for row in docs}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    components = expected_component_ids(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id in hashes
    ]
    assert row_multiset(jobs.near_duplicates(spark, corpus_dir)) == row_multiset(
        expected
    )
    assert len(set(components.values())) < len(components)


def test_single_shingle_simhash_equals_spark_xxhash64(spark):
    docs_df = documents(spark, [" A\nÉ "])
    hashes_df = docs_df.select(simhash("text"), xxhash64(lit("a É")))
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize("radius", [0, 4, 40])
def test_bk_tree_returns_exactly_the_nodes_within_radius(radius):
    nodes = np.array(generate_clustered_hashes(400, seed=1), np.uint64)
    forest = Forest.grow(np.array([0, 1, 150, len(nodes)]), nodes)
    tree_ids = np.arange(len(nodes)) % 3
    matches = [
        pair for batch in forest.search(nodes, tree_ids, radius) for pair in zip(*batch)
    ]
    assert sorted(matches) == [
        (query_idx, node_idx)
        for query_idx, tree_id in enumerate(tree_ids)
        for node_idx in range(*forest.offsets[tree_id : tree_id + 2])
        if int(nodes[query_idx] ^ nodes[node_idx]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "masks"), [(10, 5), (10**8, 15), (10**11, 70)])
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(count, masks):
    rng = random.Random(count)
    bucket_masks = build_bucket_masks(count, radius=4)
    assert len(bucket_masks) == masks
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in bucket_masks)


def test_bucket_splitting_preserves_connected_components(spark):
    hashes = (
        np.array(generate_clustered_hashes(500, seed=2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    expected_edges = {
        (a, b) for a in hashes for b in hashes if ((a ^ b) % 2**64).bit_count() <= 4
    }
    fingerprints_df = table(spark, zip(hashes), "fingerprint bigint")
    actual_edges = find_hamming_edges(fingerprints_df, 4, shard_size=8).collect()
    assert expected_component_ids(hashes, actual_edges) == expected_component_ids(
        hashes, expected_edges
    )


def test_fingerprint_clique_produces_linear_edge_count(spark):
    hashes = [1 << a | 1 << b for a in range(63) for b in range(a)]
    edges = find_hamming_edges(
        table(spark, zip(hashes), "fingerprint bigint"), 4
    ).collect()
    assert len(set(expected_component_ids(hashes, edges).values())) == 1
    assert len(edges) <= 5 * len(hashes)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(3_000, 1)
    text_a = generate_text(50, 2)
    text_b = generate_text(50, 3)
    expected = [(2, long_text), (5, text_a), (None, text_b), (7, None)]
    duplicates = [
        (3, f"{long_text} extra"),
        (None, long_text),
        (5, text_a),
        (None, text_b),
        (8, ""),
    ]
    conflicting_cols = ("fingerprint", "text_hash", "first")
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, duplicates + expected), *conflicting_cols)
    )
    assert row_multiset(deduped_df) == row_multiset(
        with_conflicting_columns(table(spark, expected), *conflicting_cols)
    )


def test_duplicate_rows_do_not_trigger_full_shuffle(spark, tmp_path):
    rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(300)]
    deduped_df = drop_near_duplicates(
        stored_documents(spark, tmp_path, rows + rows[:1] * 200)
    )
    assert count_shuffled_rows(deduped_df) < 10
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(rows)


def test_tie_break_for_equal_id_and_text_is_independent_of_row_order(
    spark, tmp_path_factory
):
    rows = [
        (1, generate_text(20, 1), "en", source) for source in ("web", None, "books")
    ]
    forward_df, reversed_df = (
        drop_near_duplicates(
            stored_documents(spark, tmp_path_factory.mktemp("ties"), ordered_rows)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect() and forward_df.count() == 1
