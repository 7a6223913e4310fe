"""Tests for group links and graph algorithms against dense-matrix and union-find references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from chatpulse.operators import group_links
from chatpulse.operators.graph import connected_components, page_rank
from chatpulse.plans.groups import group_influence
from chatpulse.sources.workspace import materialize
from tests import odd_tables
from tests.support import make_df, message, write_tables


def solve_page_rank(weights: dict) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes], float)
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    size = len(nodes)
    scores = np.linalg.solve(np.eye(size) - 0.85 * matrix.T, np.full(size, 0.15 / size))
    return dict(zip(nodes, scores))


def test_connected_components_finds_chain_star_and_pair(spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
    ]

    nodes_by_component = {}
    components_df = connected_components(make_df(spark, edges, "a string, b string"))
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_page_rank_handles_dangling_node_and_split_adjacency_lists(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("chatpulse.operators.graph._LINKS_PER_PART", 1)
    weights = {
        ("a", "b"): 3,
        ("b", "a"): 1,
        ("a", "sink"): 2,
        ("b", "sink"): 4,
        ("source", "a"): 1,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, rows, "source string, target string, weight bigint")
    scores_df = page_rank(edges_df, max_broadcast_bytes=max_broadcast_bytes)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(weights), abs=1e-9
    )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "broadcast"), [(1_000, False), (100_000, True)]
)
def test_page_rank_broadcasts_scores_only_if_all_iterations_fit_limit(
    spark, monkeypatch, max_broadcast_bytes, broadcast
):
    executed_plans = []

    def materialize_and_capture_plan(df):
        materialized_df = materialize(df)
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialized_df

    monkeypatch.setattr(
        "chatpulse.operators.graph.materialize", materialize_and_capture_plan
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cycle_edges = [
        (source, target, 1) for source, target in itertools.pairwise("abcda")
    ]
    edges_df = make_df(
        session, cycle_edges, "source string, target string, weight bigint"
    )
    scores_df = page_rank(edges_df, max_broadcast_bytes=max_broadcast_bytes)
    assert dict(scores_df.collect()) == pytest.approx(
        dict.fromkeys("abcd", 0.25), abs=1e-9
    )
    assert any("BroadcastExchange" in plan for plan in executed_plans) == broadcast


def test_group_influence_matches_page_rank_of_group_transitions(spark, tmp_path):
    rows = odd_tables.messages(700, seed=8)
    last_group = {}
    transitions = Counter()
    for row in sorted(rows, key=lambda row: (row.timestamp_ms, row.seq)):
        groups = [name for name in row.topics or [] if name is not None]
        if row.timestamp_ms >= 0 and row.sender is not None and groups:
            if last_group.get(row.sender, groups[0]) != groups[0]:
                transitions[last_group[row.sender], groups[0]] += 1
            last_group[row.sender] = groups[0]

    scores_df = group_influence(spark, write_tables(tmp_path, chat_messages=rows))
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(transitions), abs=1e-9
    )


def test_co_mentions_emit_each_pair_once_when_list_exceeds_tile_size(spark):
    groups = [f"g{i:03}" for i in range(600)]
    rows = [
        message(1, "ann", 0, groups[::-1] + groups),
        message(2, "bob", 0, ["g599", "g000"]),
    ]
    pairs_df = group_links.count_co_mentions(make_df(spark, rows))

    assert (
        pairs_df.filter("group_a < group_b").distinct().count()
        == pairs_df.count()
        == 600 * 599 // 2
    )
    assert pairs_df.filter("together > 1").collect() == [("g000", "g599", 2, 2, 2, 1.0)]


def test_co_mentions_filter_infrequent_groups_before_pairing(spark):
    rare_groups = [f"g{i}" for i in range(100_000)]
    group_lists = [
        [*rare_groups, "a", "b"],
        ["b", "a", "c"],
        ["b", "a", "c"],
        ["c", "d"],
        ["d", None],
        None,
    ]
    rows = [message(seq, "ann", 0, groups) for seq, groups in enumerate(group_lists)]
    assert sorted(
        group_links.count_co_mentions(make_df(spark, rows), min_together=2).collect()
    ) == [
        ("a", "b", 3, 3, 3, 1.0),
        ("a", "c", 2, 3, 3, 0.5),
        ("b", "c", 2, 3, 3, 0.5),
    ]
