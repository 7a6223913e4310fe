"""Jobs that produce estimates using sketches or machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatpulse.models.forecast import evaluate_forecast
from chatpulse.models.holdout import HALF_LIFE_DAYS
from chatpulse.models.returns import LABELLED_DAYS, evaluate_returns
from chatpulse.models.segments import with_segments
from chatpulse.operators import sketches
from chatpulse.operators.codec import decode_valid_messages
from chatpulse.operators.senders import build_activity_profiles
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from chatpulse.sources.outputs import overwrite_table
from chatpulse.sources.workspace import job_folder

logger = logging.getLogger(__name__)


def approx_group_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each group's daily and weekly distinct senders from persisted daily sketches."""
    job_dir = job_folder(spark, "approx_group_reach", output_dir)
    daily_sketches = sketches.build_daily_sender_sketches(ARCHIVE.read(spark, data_dir))
    return sketches.estimate_daily_and_weekly_reach(
        overwrite_table(daily_sketches, f"{job_dir}/daily_sketches")
    )


def approx_heavy_groups(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find each day's heavy-hitter groups in bounded memory, regardless of group cardinality.

    By default, every group with 1% of a day's mentions is reported, and none with under 0.5%.
    """
    return sketches.find_heavy_hitter_groups(ARCHIVE.read(spark, data_dir), min_share)


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of delivery latency from sender to log."""
    messages = decode_valid_messages(RAW_LOG.read(spark, data_dir, spread=True))
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return sketches.estimate_hourly_delay_percentiles(messages, percentiles)


def group_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each group's hourly mentions for a held-out day and evaluate against a baseline.

    Uses all earlier days, weighted by exponential decay with a half-life of `half_life_days`.
    """
    evaluation = evaluate_forecast(ARCHIVE.read(spark, data_dir), half_life_days)
    _report_model_scores(
        spark, "group_activity_forecast", evaluation.scores, output_dir
    )
    return evaluation.predictions


def sender_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
    labelled_days: int = LABELLED_DAYS,
) -> DataFrame:
    """Predict which known senders are active on a held-out day and evaluate the predictions.

    Features use all earlier days, weighted by exponential decay with half-life `half_life_days`.
    The classifier is fitted on one row per known sender for each of the last `labelled_days` days.
    """
    evaluation = evaluate_returns(
        ARCHIVE.read(spark, data_dir), half_life_days, labelled_days
    )
    _report_model_scores(spark, "sender_return_model", evaluation.scores, output_dir)
    return evaluation.predictions


def sender_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Segment senders by activity profile to show the composition of the active user base."""
    profiles = build_activity_profiles(ARCHIVE.read(spark, data_dir))
    return with_segments(
        profiles, ["messages", "bursts", "active_days", "group_count"], segments
    )


def _report_model_scores(
    spark: SparkSession,
    job: str,
    scores: dict[str, float | None],
    output_dir: str | None,
) -> None:
    """Log a model's holdout scores and write them to the single-row `scores` table."""
    logger.info("%s on the held-out day: %s", job, scores)
    score_cols = [
        lit(value).cast("double").alias(name) for name, value in scores.items()
    ]
    scores_df = spark.range(1, numPartitions=1).select(*score_cols)
    overwrite_table(scores_df, f"{job_folder(spark, job, output_dir)}/scores")
