"""Tests that block-wise running aggregates and lags match the equivalent window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, lag

from chatpulse.functions.epoch import LONG_MAX, LONG_MIN
from chatpulse.operators.ordered import (
    get_block_id,
    with_previous_value,
    with_preceding_aggregate,
)
from tests.support import row_multiset, make_df

SCHEMA = "key string, seq bigint, value bigint"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    seq_values = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 24, 46, 63)
        for _ in range(80)
    }
    seq_values |= {LONG_MIN, LONG_MAX}
    return make_df(
        spark,
        [(rng.choice("ab"), seq, rng.randint(-99, 99)) for seq in seq_values],
        SCHEMA,
    )


@pytest.mark.parametrize(
    ("function", "within", "levels"),
    [
        ("max", [], 3),
        ("min", ["key"], 3),
        ("sum", ["key"], 3),
        ("sum", [], 2),
        ("sum", [], 1),
    ],
)
def test_preceding_aggregate_matches_window_function(rows, function, within, levels):
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "total", expr(f"{function}(value)").over(preceding_window)
    )
    actual_df = with_preceding_aggregate(
        rows, "total", function, col("value"), ["seq"], within, levels
    )
    assert row_multiset(actual_df) == row_multiset(
        expected_df.fillna(0) if function == "sum" else expected_df
    )


def test_previous_value_matches_lag(rows):
    block_keys = [[get_block_id("seq")], [get_block_id("seq", level=2)]]
    actual_df = with_previous_value(
        rows, "previous", "value", ["seq"], ["key"], block_keys
    )
    lag_col = lag("value").over(Window.partitionBy("key").orderBy("seq"))
    assert row_multiset(actual_df) == row_multiset(rows.withColumn("previous", lag_col))
