"""Holdout day selection and recency weighting of training days."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatpulse.functions.epoch import (
    DAY_MS,
    END_OF_YEAR_9999_MS,
    floor_to,
    long_literal,
)
from chatpulse.operators.messages import countable

HALF_LIFE_DAYS = 2.0


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions joined with actual values, and the resulting evaluation metrics."""

    predictions: DataFrame
    scores: dict[str, float | None]


def select_holdout_day(messages: DataFrame) -> int:
    """Return the start of the last UTC day with at least 1% of messages, to skip outlier dates.

    Falls back to the epoch if no day qualifies, which leaves no training data.
    """
    days = (
        countable(messages)
        .groupBy(floor_to("timestamp_ms", DAY_MS).alias("day_ms"))
        .count()
    )
    eligible = days.filter(col("count") * 100 >= days.agg(F.sum("count")).scalar())
    return (
        eligible.filter(col("day_ms") <= END_OF_YEAR_9999_MS)
        .agg(F.max("day_ms"))
        .first()[0]
        or 0
    )


def compute_day_weights(
    history: DataFrame, half_life_days: float
) -> tuple[Column, float]:
    """Return the weight of each `day_ms` in `history` and the effective sample size in days.

    All days are included. Weights sum to 1 and decay exponentially with age, so outlier dates from
    faulty clocks have little effect. A day's weight is independent of its message volume.
    """
    latest_ms = history.agg(F.max("day_ms")).first()[0] or 0
    decay = F.pow(
        0.5, (long_literal(latest_ms) - col("day_ms")) / (half_life_days * DAY_MS)
    )
    days = history.select("day_ms").distinct()
    total, sum_of_squares = days.agg(F.sum(decay), F.sum(decay * decay)).first()
    return (decay / total, total**2 / sum_of_squares) if total else (lit(0.0), 0.0)
