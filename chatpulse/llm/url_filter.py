"""URL allowlist and blocklist filtering, where the most specific rule takes precedence.

A rule matches its host and all subdomains, provided the URL path starts with the rule's path. With
host labels reversed (`net.example.www.`), both conditions become prefix matches. One sweep finds
the matching rule hosts for each URL, and a second finds the matching paths under each of those
hosts. Neither the URLs nor the rules need to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    when,
)

from chatpulse.llm.columns import lower_ascii, null_to_empty
from chatpulse.llm.prefix_sweep import with_prefix_stack
from chatpulse.llm.sparse_join import join_sparse_lookup
from chatpulse.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has columns `host`, `path` and `verdict`. The matching rule with the longest combined
    host and path takes precedence; ties go to the longer host, then to `block`. If no rule matches,
    `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to `?` or `#`. Both are empty for a null URL or one without `://`. In a rule, a
    null or empty host or path matches everything, one containing its terminating delimiter matches
    nothing, and any verdict other than `allow` blocks. Duplicate pages are preserved, rules are
    deduplicated, and existing columns with the output names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    parsed_df = pages.withColumns(_parse_url(url_col))
    best_matches = _find_best_matching_rules(parsed_df.select("host", "path"), rules)
    joined_df = join_sparse_lookup(
        parsed_df, best_matches, {"host": "host", "path": "path"}
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def drop_blocked(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Drop pages with a blocked URL, keeping the schema; see `evaluate_url_rules`."""
    url_parts = _parse_url(url_col)
    best_matches = _find_best_matching_rules(
        pages.withColumns(url_parts).select("host", "path"), rules
    )
    blocked_urls = best_matches.filter(col("verdict") == BLOCK).select("host", "path")
    return join_sparse_lookup(pages, blocked_urls, url_parts, "left_anti")


def _parse_url(url_col: str) -> dict[str, Column]:
    url = null_to_empty(url_col)
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `host` and `path` with a match."""
    urls = materialize(urls.distinct())
    rules = materialize(_normalize_rules(rules))

    # Append the path to the key to spread a large host's pages across buckets and avoid skew.
    host_probes = urls.withColumn("key", concat(_reverse_host(col("host")), "path"))
    host_prefixes = rules.select(
        col("zone").alias("prefix"), col("zone").alias("entry")
    ).distinct()
    host_matches = with_prefix_stack(host_probes, host_prefixes).withColumn(
        "zone", explode("stack")
    )

    # Likewise, append the host to avoid skew on paths shared by many hosts, such as `/`.
    key = concat_ws("#", "zone", "path", "host").alias("key")
    path_probes = materialize(host_matches.select("host", "path", key))
    path_prefixes = rules.select(
        concat_ws("#", "zone", "path").alias("prefix"), "entry"
    )
    return (
        with_prefix_stack(path_probes, path_prefixes)
        .filter(size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(element_at("stack", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate by reversed host (`zone`) and `path`, adding an `entry` that sorts by precedence."""
    host = lower_ascii(null_to_empty("host")).alias("host")
    path = null_to_empty("path").alias("path")
    rules = rules.filter(~host.rlike("[/?#]") & ~path.rlike("[?#]"))
    is_allowed = bool_and(col("verdict").eqNullSafe(ALLOW))
    merged_rules = rules.groupBy(host, path).agg(
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict")
    )
    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    return merged_rules.select(
        _reverse_host(col("host")).alias("zone"), "path", entry.alias("entry")
    )


def _reverse_host(host: Column) -> Column:
    labels = reverse(split(host, r"\."))
    return when(host == "", "").otherwise(concat(array_join(labels, "."), lit(".")))
