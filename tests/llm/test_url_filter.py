"""Test URL filtering against a brute-force reference that checks every rule on every URL."""

import random

from pyspark.sql.functions import spark_partition_id

from chatpulse.llm import jobs, jobs_sql, prefix_sweep, sparse_join
from chatpulse.llm.prefix_sweep import with_prefix_stack
from chatpulse.llm.tables import PAGES
from chatpulse.llm.url_filter import drop_blocked, evaluate_url_rules
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from tests.support import row_multiset

RULE_SCHEMA = "host string, path string, verdict string"


def find_best_matching_rule(rules, host, path):
    matches = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)
    ]
    return max(matches)[:1:-1] if matches else (None, "allow")


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(jobs_sql.URL_VERDICTS, corpus_dir)
    assert row_multiset(jobs.url_verdicts(spark, corpus_dir)) == row_multiset(expected)


def test_prefix_stack_contains_exactly_the_matching_prefixes(spark):
    rng = random.Random(1)
    lengths = rng.choices(range(6), k=400)
    keys = ["".join(rng.choices("ab\x00\U0010ffff", k=length)) for length in lengths]
    prefixes = sorted(set(keys[:80]))
    stacks_df = with_prefix_stack(
        table(spark, zip(keys), "key string"),
        table(spark, zip(prefixes, prefixes), "prefix string, entry string"),
    )
    assert row_multiset(stacks_df) == row_multiset(
        (key, [p for p in prefixes if key.startswith(p)]) for key in keys
    )


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(2)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randrange(4)))
        return host, "".join(rng.choices(["/x", "/y", "/xy", "/"], k=rng.randrange(4)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(120)]
    addresses = [generate_address() for _ in range(200)] + [("a.b", "/x")] * 100
    pages_df = table(
        spark, [(None, f"ftp://{host}{path}") for host, path in addresses], PAGES.schema
    )
    verdicts_df = evaluate_url_rules(pages_df, table(spark, rules, RULE_SCHEMA)).drop(
        *pages_df.columns
    )
    assert row_multiset(verdicts_df) == row_multiset(
        (*address, *find_best_matching_rule(rules, *address)) for address in addresses
    )


def test_drop_blocked_preserves_columns_and_handles_edge_case_rules(spark):
    urls = ["http://BAD.org", "http://good.org/spam/1", "http://good.org/", None]
    pages_df = with_conflicting_columns(
        table(spark, enumerate(urls), PAGES.schema), "host", "path", "verdict"
    )
    rules_df = table(
        spark, [("Bad.ORG", None, None), (None, "/spam/", "block")] * 2, RULE_SCHEMA
    )
    assert row_multiset(drop_blocked(pages_df, rules_df)) == row_multiset(
        pages_df.filter("page_id >= 2")
    )


def test_default_verdict_applies_when_rules_are_empty(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(1, "http://a/b")], PAGES.schema), "host", "rule", "key"
    )
    verdicts_df = evaluate_url_rules(
        pages_df, table(spark, [], RULE_SCHEMA), default="block"
    )
    assert verdicts_df.select("key", "host", "rule", "verdict").first() == (
        "mine",
        "a",
        None,
        "block",
    )


def test_path_shared_by_all_hosts_is_split_across_sweep_cells(spark, monkeypatch):
    max_cell_sizes = []
    original_cell_finder = prefix_sweep._cell_finder

    def spy_cell_finder(keys_df):
        find_cell = original_cell_finder(keys_df)
        cell_sizes_df = (
            keys_df.select(find_cell(keys_df.key.cast("binary")).alias("cell"))
            .groupBy("cell")
            .count()
        )
        max_cell_sizes.append(max(size for _, size in cell_sizes_df.collect()))
        return find_cell

    monkeypatch.setattr(prefix_sweep, "_cell_finder", spy_cell_finder)
    pages_df = spark.range(6_000).selectExpr(
        "concat('http://site', id, '.net/') AS url"
    )
    rules_df = table(spark, [("net", "/", "block")], RULE_SCHEMA)
    assert row_multiset(
        evaluate_url_rules(pages_df, rules_df).select("rule", "verdict")
    ) == {("net/", "block"): 6_000}
    assert len(max_cell_sizes) == 2 and max(max_cell_sizes) < 2_000


def test_rule_does_not_match_across_host_or_path_boundary(spark):
    pages_df = table(
        spark, [("http://net/b.c",), ("http://a.net/#a.net",)], "url string"
    )
    cross_boundary_rules = [
        ("/b.net", "", "block"),
        ("net", "/#", "block"),
        ("net", "/#a.net", "block"),
    ]
    rules_df = table(spark, cross_boundary_rules, RULE_SCHEMA)
    assert row_multiset(
        evaluate_url_rules(pages_df, rules_df).select("rule", "verdict")
    ) == {(None, "allow"): 2}


def test_skewed_url_is_split_across_partitions(crowded_session, monkeypatch):
    monkeypatch.setattr(sparse_join, "MAX_BROADCAST_BYTES", 0)
    url_expr = "concat('http://site', if(id % 100 = 0, id, 1), '.net/') AS url"
    pages_df = crowded_session.range(0, 60_000, numPartitions=8).selectExpr(
        "id", url_expr
    )
    verdicts_df = evaluate_url_rules(
        pages_df, table(crowded_session, [("net", "/", "block")], RULE_SCHEMA)
    )
    rows = verdicts_df.select(
        "id", "verdict", spark_partition_id().alias("task")
    ).collect()
    assert row_multiset((row.verdict,) for row in rows) == {("block",): 60_000}
    assert max(row_multiset((row.task,) for row in rows).values()) < 20_000
