"""Epoch-aligned time windows as column expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, sequence, when

from chatpulse.functions.epoch import (
    as_column,
    floor_to,
    saturating_add,
    long_literal,
    floor_div,
)


@dataclass(frozen=True)
class Windows:
    """Windows `[start, start + size_ms)` that start at non-negative multiples of `slide_ms`.

    Unlike Spark's `window`, no window starts before the epoch and the bounds are bigints.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.size_ms < 1 or self.slide_ms < 1:
            raise ValueError(f"window size and slide must be at least 1 ms, got {self}")

    @classmethod
    def tumbling(cls, size_ms: int) -> "Windows":
        """Create contiguous, non-overlapping windows of `size_ms`."""
        return cls(size_ms, size_ms)

    @property
    def overlap(self) -> bool:
        """Whether a timestamp can fall in more than one window."""
        return self.size_ms > self.slide_ms

    def pane(self, ms: Column | str) -> Column:
        """Return the start of the pane containing `ms`.

        All timestamps in a pane belong to the same windows.
        """
        return floor_to(ms, math.gcd(self.size_ms, self.slide_ms))

    def starts(self, ms: Column | str) -> Column:
        """Return the ascending start times of the windows containing `ms`, or null if none."""
        first = self._first_start(ms)
        last = floor_to(ms, self.slide_ms)
        return when(first <= last, sequence(first, last, long_literal(self.slide_ms)))

    def end(self, start: Column | str) -> Column:
        """Return the exclusive end of the window that begins at `start`."""
        return saturating_add(start, self.size_ms)

    def count_holding(self, ms: Column | str, ended_by: Column | None = None) -> Column:
        """Count windows containing `ms`, optionally only those ending at or before `ended_by`."""
        max_start = (
            as_column(ms) if ended_by is None else least(ms, ended_by - self.size_ms)
        )
        first_start = self._first_start(ms)
        count = floor_div(max_start - first_start, self.slide_ms) + 1
        return when(max_start >= first_start, count).otherwise(0).cast("int")

    def _first_start(self, ms: Column | str) -> Column:
        last_closed_start = floor_to(as_column(ms) - self.size_ms, self.slide_ms)
        return greatest(saturating_add(last_closed_start, self.slide_ms), lit(0))
