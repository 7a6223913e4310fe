"""Forecast each group's hourly mentions for a day from its daily seasonality.

High-volume groups use their own hourly means. Low-volume groups are too sparse to estimate
seasonality, so their daily total follows the global hourly profile. Groups in between get a blend.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_element_at,
    when,
)

from chatpulse.functions.epoch import DAY_MS, HOUR_MS, floor_to, long_literal, floor_div
from chatpulse.models.holdout import (
    HALF_LIFE_DAYS,
    Evaluation,
    compute_day_weights,
    select_holdout_day,
)
from chatpulse.operators.messages import mentions
from chatpulse.sources.workspace import materialize

# At this many training mentions, a group's own profile and the global profile have equal weight.
_MENTIONS_FOR_EQUAL_WEIGHT = 1_000
_HOURS = range(24)


def count_hourly_mentions(messages: DataFrame) -> DataFrame:
    """Return the `count` of mentions per `group_name`, UTC `day_ms` and `hour` of the day."""
    day = floor_to("timestamp_ms", DAY_MS).alias("day_ms")
    hour = floor_div(pmod("timestamp_ms", DAY_MS), HOUR_MS).cast("int").alias("hour")
    return mentions(messages).groupBy("group_name", day, hour).count()


def forecast_day(
    hourly_counts: DataFrame, day_ms: int, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return `predicted` mentions per known group and `hour` of a day, using all earlier counts."""
    history = hourly_counts.filter(col("day_ms") < day_ms)
    weight, effective_days = compute_day_weights(history, half_life_days)
    hourly_means = materialize(
        _compute_weighted_hourly_means(history, weight, clip_surges=effective_days > 1)
    )

    totals = dict(hourly_means.groupBy("hour").agg(F.sum("typical")).collect())
    global_shares = [
        totals.get(hour, 0.0) / (sum(totals.values()) or 1.0) for hour in _HOURS
    ]
    effective_mentions = col("daily") * effective_days
    group_weight = effective_mentions / (
        effective_mentions + _MENTIONS_FOR_EQUAL_WEIGHT
    )
    group_mean = coalesce(try_element_at("by_hour", "hour"), lit(0.0))
    predicted = group_weight * group_mean + (1 - group_weight) * col("daily") * col(
        "share"
    )
    return (
        hourly_means.groupBy("group_name")
        .agg(
            F.sum("typical").alias("daily"),
            map_from_entries(collect_list(struct("hour", "typical"))).alias("by_hour"),
        )
        .select("*", posexplode(lit(global_shares)).alias("hour", "share"))
        .select("group_name", "hour", predicted.alias("predicted"))
    )


def _compute_weighted_hourly_means(
    history: DataFrame, weight: Column, clip_surges: bool
) -> DataFrame:
    """Compute the weighted mean count across days per group and hour, optionally clipping spikes.

    With `clip_surges`, the highest count is capped at the second highest plus a noise margin.
    """
    rank_window = Window.partitionBy("group_name", "hour").orderBy(
        desc("count"), "day_ms"
    )
    next_highest = lead("count", default=0).over(rank_window)
    should_clip = (row_number().over(rank_window) == 1) & lit(clip_surges)
    clipped = least(
        "count", when(should_clip, next_highest + 2 * sqrt(next_highest) + 1)
    )
    return (
        history.withColumn("clipped", clipped)
        .groupBy("group_name", "hour")
        .agg(F.sum(weight * col("clipped")).alias("typical"))
    )


def evaluate_forecast(
    messages: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> Evaluation:
    """Evaluate the forecast on the holdout day. The baseline is the previous day's hourly mean."""

    def mean_squared_error(column: str) -> Column:
        return avg(F.pow(col(column) - col("actual"), 2))

    day_ms = select_holdout_day(messages)
    hourly_counts = materialize(count_hourly_mentions(messages))
    actual = hourly_counts.filter(col("day_ms") == day_ms).withColumnRenamed(
        "count", "actual"
    )
    previous_day = hourly_counts.filter(col("day_ms") == day_ms - DAY_MS).groupBy(
        "group_name"
    )
    baseline = previous_day.agg((F.sum("count") / len(_HOURS)).alias("baseline"))
    comparison = materialize(
        forecast_day(hourly_counts, day_ms, half_life_days)
        .join(actual.drop("day_ms"), ["group_name", "hour"], "left")
        .join(baseline, "group_name", "left")
        .fillna(0, ["actual", "baseline"])
    )
    scores = comparison.agg(
        mean_squared_error("predicted").alias("mean_squared_error"),
        mean_squared_error("baseline").alias("baseline_mean_squared_error"),
    )
    hour_start = (long_literal(day_ms) + col("hour") * HOUR_MS).alias("hour_start_ms")
    predictions = comparison.select("group_name", hour_start, "actual", "predicted")
    return Evaluation(predictions, scores.first().asDict())
