"""Event-time ranges affected by a micro-batch, used to prune reads of stored tables."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from chatpulse.functions.epoch import DAY_MS, LONG_MAX, as_column, floor_div
from chatpulse.sources.outputs import PartFilter, Table

_MAX_RANGES = 64
# Faulty clocks can produce any date, so all days from the year 2100 onward share one partition.
_LAST_DAY = 47_482
_ANY_DAY = -1


def day_part(timestamp_ms: Column | str) -> Column:
    """Return a timestamp's day partition. Nulls map to a partition that is never pruned."""
    day = least(floor_div(timestamp_ms, DAY_MS), lit(_LAST_DAY))
    return when(as_column(timestamp_ms).isNull(), _ANY_DAY).otherwise(day)


@dataclass(frozen=True)
class TouchedTimes:
    """A short list of inclusive time ranges, newest first."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "TouchedTimes":
        """Build one range per day, covering a column's non-negative timestamps.

        If `_MAX_RANGES` is reached, the last range is extended to cover all older days.
        """
        by_day = df.groupBy(day_part(time_column).alias("day"))
        daily_bounds = by_day.agg(F.min(time_column), F.max(time_column)).orderBy(
            desc("day")
        )
        ranges = [
            (min_ms, max_ms) for _, min_ms, max_ms in daily_bounds.take(_MAX_RANGES)
        ]
        if len(ranges) == _MAX_RANGES:
            ranges[-1] = (0, ranges[-1][1])
        return cls(ranges)

    def widened(self, before_ms: int, after_ms: int) -> "TouchedTimes":
        """Return the ranges extended by `before_ms` at the start and `after_ms` at the end."""
        return TouchedTimes(
            [(lo - before_ms, min(hi + after_ms, LONG_MAX)) for lo, hi in self.ranges]
        )

    def meet(self, start_column: str, end_column: str | None = None) -> Column:
        """Build a Parquet pushdown predicate for timestamps or intervals that overlap any range."""
        start = col(start_column)
        end = col(end_column or start_column)
        predicates = [
            (end >= min_ms) & (start <= max_ms) for min_ms, max_ms in self.ranges
        ]
        return reduce(or_, predicates, lit(False))

    def days(self) -> PartFilter:
        """Return a filter for the `day_part` partitions in any range, plus the one for nulls."""
        day_ranges = [
            [min(ms // DAY_MS, _LAST_DAY) for ms in bounds] for bounds in self.ranges
        ]
        return lambda day: int(day) == _ANY_DAY or any(
            lo <= int(day) <= hi for lo, hi in day_ranges
        )

    def read(
        self,
        table: Table,
        before: int | None = None,
        time_column: str = "window_start_ms",
    ) -> DataFrame:
        """Read the rows in any range from a table partitioned by `day_part(time_column)`."""
        return table.read(before, self.days()).filter(self.meet(time_column))
