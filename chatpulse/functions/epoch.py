"""Arithmetic on epoch milliseconds.

Event times come from client clocks and can be any 64-bit value, so they are kept as integers. This
makes results independent of the session time zone and stops extreme values from overflowing and
failing a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, timestamp_millis, when

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

END_OF_YEAR_9999_MS = 253_402_300_799_999
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def as_column(column: Column | str) -> Column:
    """Return a Column given a Column or a column name, like Spark's built-in functions."""
    return col(column) if isinstance(column, str) else column


def long_literal(value: int | None) -> Column:
    """Return a bigint literal; Spark would otherwise infer int for small values."""
    return lit(value).cast("bigint")


def floor_to(ms: Column | str, step_ms: Column | int) -> Column:
    """Round `ms` down to a multiple of `step_ms`."""
    return as_column(ms) - pmod(ms, lit(step_ms))


def floor_div(ms: Column | str, step_ms: int) -> Column:
    """Integer-divide a non-negative `ms` by `step_ms` without casting to double."""
    return call_function("div", as_column(ms), lit(step_ms))


def saturating_add(ms: Column | str, delta_ms: int) -> Column:
    """Add a non-negative delta to `ms`, clamping at the maximum bigint to avoid overflow."""
    return _clip_upper(as_column(ms), LONG_MAX - delta_ms) + delta_ms


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamping at the end of year 9999."""
    return timestamp_millis(_clip_upper(as_column(ms), END_OF_YEAR_9999_MS))


def _clip_upper(ms: Column, upper_bound: int) -> Column:
    """Cap `ms` at `upper_bound`. Unlike `least`, this preserves nulls."""
    return when(ms > upper_bound, upper_bound).otherwise(ms)
