"""Predict which known senders will be active on a day, by logistic regression on their history."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    log1p,
    pmod,
    when,
)

from chatpulse.functions.epoch import DAY_MS, HOUR_MS, floor_to, long_literal, floor_div
from chatpulse.models.holdout import (
    HALF_LIFE_DAYS,
    Evaluation,
    compute_day_weights,
    select_holdout_day,
)
from chatpulse.operators.bursts import filter_messages_with_sender
from chatpulse.sources.workspace import materialize

LABELLED_DAYS = 3


def aggregate_daily_activity(messages: DataFrame) -> DataFrame:
    """Return the message `count` and number of active `hours` per `sender` and UTC `day_ms`."""
    hour = floor_div(pmod("timestamp_ms", DAY_MS), HOUR_MS).cast("int")
    active_hours = bit_count(bit_or(call_function("shiftleft", lit(1), hour)))
    grouped = filter_messages_with_sender(messages).groupBy(
        "sender", floor_to("timestamp_ms", DAY_MS).alias("day_ms")
    )
    return grouped.agg(count("*").alias("count"), active_hours.alias("hours"))


def predict_returns(
    activity: DataFrame,
    day_ms: int,
    half_life_days: float = HALF_LIFE_DAYS,
    labelled_days: int = LABELLED_DAYS,
) -> DataFrame:
    """Predict each known `sender`'s `probability` of being active on a day from earlier activity.

    Training labels come from the last `labelled_days` days with activity. This bounds the size of
    the training set, while each example's features still cover all earlier days.
    """
    history = activity.filter(col("day_ms") < day_ms)
    recent_days = (
        history.select("day_ms").distinct().orderBy(desc("day_ms")).take(labelled_days)
    )
    candidates = _build_examples(history, day_ms, half_life_days)
    daily_examples = [
        _build_examples(history, day.day_ms, half_life_days) for day in recent_days
    ]
    training = materialize(
        reduce(DataFrame.unionByName, daily_examples, candidates.limit(0))
    )

    total, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < positives < total:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        probability = vector_to_array(col("probability"))[1]
        return model.transform(candidates).select(
            "sender", probability.alias("probability")
        )
    # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
    return candidates.select(
        "sender", lit((positives + 1) / (total + 2)).alias("probability")
    )


def _build_examples(
    activity: DataFrame, day_ms: int, half_life_days: float
) -> DataFrame:
    """Build `features` from earlier days and a `label` for `day_ms` per previously seen sender."""
    days_ago = (long_literal(day_ms) - col("day_ms")) / DAY_MS
    weight, _ = compute_day_weights(activity.filter(days_ago > 0), half_life_days)

    def weighted_daily_mean(value: Column) -> Column:
        return F.sum(when(days_ago > 0, weight * value).otherwise(0))

    days_since_active = F.min(when(days_ago > 0, days_ago))
    features = array(
        weighted_daily_mean(lit(1)),
        log1p(weighted_daily_mean(col("hours"))),
        log1p(weighted_daily_mean(col("count"))),
        1 / days_since_active,
    )
    return (
        activity.groupBy("sender")
        .agg(
            array_to_vector(features).alias("features"),
            F.max(days_ago == 0).cast("double").alias("label"),
            days_since_active.isNotNull().alias("is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )


def evaluate_returns(
    messages: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    labelled_days: int = LABELLED_DAYS,
) -> Evaluation:
    """Evaluate predictions for the holdout day using ROC AUC and the Brier score."""
    day_ms = select_holdout_day(messages)
    activity = materialize(aggregate_daily_activity(messages))
    holdout_activity = activity.filter(col("day_ms") == day_ms)
    active_senders = holdout_activity.select("sender", lit(True).alias("returned"))
    predictions = materialize(
        predict_returns(activity, day_ms, half_life_days, labelled_days)
        .join(active_senders, "sender", "left")
        .fillna(False, "returned")
        .select("sender", "returned", "probability")
    )
    labelled = predictions.withColumn("label", col("returned").cast("double"))
    rate, brier = labelled.agg(
        avg("label"), avg(F.pow(col("probability") - col("label"), 2))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(labelled) if rate and rate < 1 else None
    return Evaluation(
        predictions, {"return_rate": rate, "roc_area": roc_auc, "brier_score": brier}
    )
