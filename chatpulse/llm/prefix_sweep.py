"""Sort-merge range join that finds all matching prefixes for each key.

In sorted order, keys with a common prefix form one interval, and any two such intervals are either
nested or disjoint. A sweep line pushes each prefix at the start of its interval and pops it at the
end, so the stack at each key holds exactly the matching prefixes.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    last,
    lit,
    pmod,
    sequence,
    substring,
    unhex,
    when,
    xxhash64,
)

from chatpulse.functions.search import count_below
from chatpulse.llm.columns import get_range_bucket_count

_PUSH, _PROBE, _POP = 1, 0, -1
_CUT_CHARS = 96


def with_prefix_stack(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column to `probes` with all prefixes matching `key`, shortest first.

    `prefixes` must have distinct `prefix` values, each with the `entry` to put on the stack.
    Keys, prefixes and entries must be non-null. Both inputs are scanned more than once.

    The key space is range-partitioned into balanced buckets (`cell`) that are swept independently.
    An interval that spans several buckets is pushed at the start of each.
    """
    get_bucket = _cell_finder(probes.select("key").union(prefixes.select("prefix")))
    boundary_events = _build_sweep_events(prefixes, get_bucket)
    key = col("key").cast("binary")
    probe_events = probes.withColumns(
        {"cell": get_bucket(key), "at": key, "step": lit(_PROBE)}
    )

    sweep_window = Window.partitionBy("cell").orderBy("at", desc("step"))
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        boundary_events.withColumn("depth", depth).agg(F.max("depth")).first()[0] or 1
    )

    def get_stack_entry(level: int) -> Column:
        is_push_at_level = (col("step") == _PUSH) & (col("depth") == level)
        return last(when(is_push_at_level, col("entry")), ignorenulls=True).over(
            running_window
        )

    stack_entries = array(
        *(get_stack_entry(level) for level in range(1, max_depth + 1))
    )
    return (
        probe_events.unionByName(boundary_events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(stack_entries, 1, col("depth")))
        .filter(col("step") == _PROBE)
        .select(*probes.columns, "stack")
    )


def _build_sweep_events(
    prefixes: DataFrame, get_bucket: Callable[[Column], Column]
) -> DataFrame:
    """Build the push and pop events (`cell`, `at`, `step`, `entry`) for each prefix interval."""
    start = col("prefix").cast("binary")
    # The byte 0xFF never occurs in UTF-8, so this sorts just after every key with the prefix.
    end = concat(start, unhex(lit("FF")))
    spanned_buckets = explode(sequence(get_bucket(start), get_bucket(end)))
    push_events = prefixes.select(spanned_buckets, start, lit(_PUSH), "entry")
    pop_events = prefixes.select(get_bucket(end), end, lit(_POP), "entry")
    return push_events.union(pop_events).toDF("cell", "at", "step", "entry")


def _cell_finder(keys: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps a key to its range bucket by binary search.

    Boundaries come from a bounded sample of `keys`, which affects only the bucket balance.
    """
    num_buckets = get_range_bucket_count(keys.sparkSession)
    is_sampled = pmod(xxhash64("key"), lit(keys.count() // num_buckets + 1)) == 0
    sample = (
        keys.filter(is_sampled)
        .select(substring("key", 1, _CUT_CHARS))
        .take(2 * num_buckets)
    )
    sorted_keys = sorted({row[0] for row in sample})
    boundaries = from_json(lit(json.dumps(sorted_keys)), "array<string>").cast(
        "array<binary>"
    )
    return lambda key: count_below(boundaries, key, len(sorted_keys))
