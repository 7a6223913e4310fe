"""Test that sketches stay within their error bounds and models beat baselines on holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chatpulse.definitions import ACTIVE_USERS
from chatpulse.functions.epoch import DAY_MS
from chatpulse.models import forecast, returns
from chatpulse.models.holdout import select_holdout_day
from chatpulse.operators import sketches
from chatpulse.plans import common_sql as sql
from chatpulse.plans import estimates, traffic_sql
from chatpulse.plans.live_tables import stream_approx_distinct_senders
from chatpulse.sources.inputs import ARCHIVE
from chatpulse.sources.outputs import load
from tests.support import T0, row_multiset, connect, make_df, message, write_tables

MENTIONS = f"""WITH {sql.MESSAGES}, mentions AS (
    SELECT *, timestamp_ms // {DAY_MS} * {DAY_MS} AS day FROM {sql.mentions("messages")})"""


def approx_counts(exact_counts: dict):
    return pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_group_reach_is_within_error_bounds(spark, data_dir):
    exact_rows = (
        connect(data_dir)
        .sql(f"""{MENTIONS}
        SELECT group_name, days.day, count(DISTINCT sender) FILTER (mentions.day = days.day),
            count(DISTINCT sender)
        FROM (SELECT DISTINCT group_name, day FROM mentions WHERE sender IS NOT NULL) AS days
        JOIN mentions USING (group_name)
        WHERE days.day - mentions.day BETWEEN 0 AND {6 * DAY_MS} GROUP BY ALL""")
        .fetchall()
    )
    rows = estimates.approx_group_reach(spark, data_dir).collect()
    for column_index in (2, 3):
        expected = {row[:2]: row[column_index] for row in exact_rows}
        assert {row[:2]: row[column_index] for row in rows} == approx_counts(expected)
    assert min(row.day_senders for row in rows) >= 1


def test_streaming_distinct_senders_are_within_error_bounds(spark, data_dir):
    exact_rows = (
        connect(data_dir)
        .sql(traffic_sql.DISTINCT_SENDERS)
        .filter("senders > 0")
        .fetchall()
    )
    rows = stream_approx_distinct_senders(spark, data_dir).collect()
    estimated_counts = {row.window_start_ms: row.senders for row in rows}
    assert estimated_counts == approx_counts({row[0]: row[2] for row in exact_rows})
    assert min(estimated_counts.values()) >= 1


def test_heavy_hitter_groups_are_within_error_bounds(spark, data_dir):
    exact_rows = connect(data_dir).sql(f"""{MENTIONS}
        SELECT day, group_name, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM mentions GROUP BY day, group_name""").fetchall()
    heavy_hitters = {
        row[:2]: row for row in estimates.approx_heavy_groups(spark, data_dir).collect()
    }
    for day, group_name, mentions, daily_total in exact_rows:
        row = heavy_hitters.pop((day, group_name), None)
        if row is None:
            assert mentions < 0.01 * daily_total
        else:
            assert mentions >= 0.005 * daily_total and row.day_mentions == daily_total
            assert abs(row.mentions - mentions) <= 0.0025 * daily_total
    assert heavy_hitters == {}


def test_delivery_delay_percentiles_are_within_error_bounds(spark, data_dir):
    delays_by_hour = dict(connect(data_dir).sql(f"""WITH {sql.LOGGED}
        SELECT broker_ms // 3600000 * 3600000, list(broker_ms - timestamp_ms)
        FROM logged GROUP BY ALL""").fetchall())
    rows = estimates.approx_delivery_delay(spark, data_dir).collect()
    assert sorted(row.hour_start_ms for row in rows) == sorted(delays_by_hour)
    for row in rows:
        delays = np.array(delays_by_hour[row.hour_start_ms])
        assert (row.records, row.max_ms) == (len(delays), delays.max())
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in delays
            assert (
                (delays < estimate).mean() - 0.002
                <= quantile
                <= (delays <= estimate).mean() + 0.002
            )


def test_sketches_stay_within_error_bounds_beyond_exact_mode(spark):
    num_rows = 300_000
    high_cardinality_df = spark.range(num_rows).selectExpr(
        "string(id) AS sender",
        f"{T0} + id % 10000 AS timestamp_ms",
        f"timestamp_millis({T0} + id % 10000 + id) AS broker_time",
        "array(CASE WHEN id % 100 = 0 THEN 'big' WHEN id % 250 = 1 THEN 'small'"
        " ELSE string(id) END) AS topics",
    )
    senders_df = sketches.estimate_distinct_senders(
        high_cardinality_df, ACTIVE_USERS.windows
    )
    assert senders_df.first().senders == pytest.approx(num_rows, rel=0.05)
    heavy_hitters_df = sketches.find_heavy_hitter_groups(
        high_cardinality_df, 0.0075
    ).select("group_name", "mentions")
    assert dict(heavy_hitters_df.collect()) == pytest.approx(
        {"big": num_rows / 100}, abs=0.0025 * num_rows
    )
    delays_df = sketches.estimate_hourly_delay_percentiles(
        high_cardinality_df, {"p95_ms": 0.95}
    )
    assert delays_df.first().p95_ms == pytest.approx(
        0.95 * num_rows, abs=0.002 * num_rows
    )


def test_holdout_day_selection_ignores_outlier_dates(spark):
    rows = [message(seq, "ann", seq % 2 * DAY_MS) for seq in range(100)]
    assert (
        select_holdout_day(make_df(spark, [*rows, message(100, "ann", 9 * DAY_MS)]))
        == T0 + DAY_MS
    )


@pytest.fixture(scope="module", params=[0, 40_000], ids=["calm", "flooded"])
def history_dir(request, spark, larger_sample_dir, tmp_path_factory):
    """Write the sample archive, with or without a one-sender spike three days before holdout."""
    messages_df = ARCHIVE.read(spark, larger_sample_dir)
    start_ms = select_holdout_day(messages_df) - 3 * DAY_MS - T0
    indexed_times = enumerate(range(start_ms, start_ms + 2_000 * request.param, 2_000))
    spike_rows = [
        message(-index, "flooder", elapsed_ms, ["commons"])
        for index, elapsed_ms in indexed_times
    ]
    rows = messages_df.collect() + spike_rows
    return write_tables(tmp_path_factory.mktemp("history"), chat_messages=rows)


def test_forecast_beats_previous_day_mean_baseline(spark, history_dir):
    messages_df = ARCHIVE.read(spark, history_dir)
    conn = connect(history_dir)
    evaluation = forecast.evaluate_forecast(messages_df)
    holdout_day = select_holdout_day(messages_df)
    conn.register("predictions", evaluation.predictions.toArrow())
    mismatches, mse, baseline_mse = conn.sql(f"""{MENTIONS},
        hours AS (
            SELECT group_name, count(*) FILTER (day = {holdout_day - DAY_MS}) / 24 AS baseline,
                unnest(range({holdout_day}, {holdout_day + DAY_MS}, 3600000)) AS hour_start_ms
            FROM mentions WHERE day < {holdout_day} GROUP BY group_name
        ),
        counts AS (
            SELECT group_name, timestamp_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS count
            FROM mentions GROUP BY ALL
        )
        SELECT count(*) FILTER (
                (actual = coalesce(count, 0) AND predicted >= 0 AND baseline >= 0) IS NOT true
            ),
            avg((predicted - actual) ** 2), avg((baseline - actual) ** 2)
        FROM hours FULL JOIN predictions USING (group_name, hour_start_ms)
        LEFT JOIN counts USING (group_name, hour_start_ms)""").fetchall()[0]
    assert mismatches == 0
    assert mse < baseline_mse
    assert list(evaluation.scores.values()) == pytest.approx([mse, baseline_mse])


def test_return_model_ranks_returning_senders_higher(spark, history_dir):
    messages_df = ARCHIVE.read(spark, history_dir)
    evaluation = returns.evaluate_returns(messages_df)
    holdout_day = select_holdout_day(messages_df)
    expected_labels = (
        connect(history_dir)
        .sql(
            f"""WITH {sql.MESSAGES}
        SELECT sender, bool_or(timestamp_ms // {DAY_MS} = {holdout_day // DAY_MS}) FROM messages
        WHERE sender IS NOT NULL GROUP BY sender HAVING min(timestamp_ms) < {holdout_day}"""
        )
        .fetchall()
    )
    assert row_multiset(
        evaluation.predictions.select("sender", "returned")
    ) == row_multiset(expected_labels)

    predictions_pdf = evaluation.predictions.toPandas()
    assert predictions_pdf.probability.between(0, 1).all()
    probabilities = predictions_pdf.probability.to_numpy()
    pairwise_diffs = np.subtract.outer(
        probabilities[predictions_pdf.returned],
        probabilities[~predictions_pdf.returned],
    )
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert evaluation.scores["roc_area"] == pytest.approx(roc_auc, abs=0.01)


def test_forecast_includes_old_activity_with_decayed_weight(spark):
    rows = [message(1, "ann", 0, ["old"]), message(2, "ann", 30 * DAY_MS, ["new"])]
    hourly_df = forecast.count_hourly_mentions(make_df(spark, rows))
    predictions_df = forecast.forecast_day(
        hourly_df, T0 + 31 * DAY_MS, half_life_days=30
    )
    totals_df = predictions_df.groupBy("group_name").agg(F.sum("predicted"))
    assert dict(totals_df.collect()) == pytest.approx({"old": 1 / 3, "new": 2 / 3})


def test_models_have_no_holdout_data_leakage(spark, sample_dir):
    messages_df = ARCHIVE.read(spark, sample_dir)
    holdout_day = select_holdout_day(messages_df)

    def collect_predictions(df):
        group_predictions = forecast.forecast_day(
            forecast.count_hourly_mentions(df), holdout_day
        ).collect()
        sender_predictions = returns.predict_returns(
            returns.aggregate_daily_activity(df), holdout_day
        ).collect()
        return {row[:-1]: row[-1] for row in group_predictions + sender_predictions}

    assert collect_predictions(messages_df) == pytest.approx(
        collect_predictions(messages_df.where(col("timestamp_ms") < holdout_day))
    )


def test_sender_segments_have_correct_features_and_compact_clusters(
    spark, larger_sample_dir
):
    segments_pdf = estimates.sender_segments(spark, larger_sample_dir).toPandas()
    expected_profiles = (
        connect(larger_sample_dir)
        .sql(f"""WITH {sql.MESSAGES}
        SELECT sender, count(*), 1 + count(*) FILTER (pause_ms > 30000),
            count(DISTINCT timestamp_ms // {DAY_MS}), len(list_distinct(flatten(list(topics))))
        FROM {sql.with_pause("messages")} WHERE sender IS NOT NULL GROUP BY sender""")
        .fetchall()
    )
    assert row_multiset(
        segments_pdf.drop(columns="segment").values.tolist()
    ) == row_multiset(expected_profiles)

    features = np.log1p(
        segments_pdf[["messages", "bursts", "active_days", "group_count"]]
    )
    features /= features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * features.size
    )


def test_models_handle_minimal_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, chat_messages=[message(1, "", 0), message(2, "", DAY_MS)]
    )
    assert estimates.sender_return_model(spark, data_dir).collect() == [("", True, 0.5)]
    assert estimates.sender_segments(spark, data_dir).collect() == [("", 2, 2, 2, 1, 0)]
    predictions_df = estimates.group_activity_forecast(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert [row.predicted for row in sorted(predictions_df.collect())] == pytest.approx(
        [1] + [0] * 23
    )
    assert tuple(load(spark, f"{tmp_path}/out/scores").first()) == pytest.approx(
        (0, 23 / 24**2)
    )
