"""Streaming jobs that populate tables from all available input and then stop.

Each job reads back and returns its output table, and resumes when rerun with the same `output_dir`.
Order-sensitive jobs replay their input in arrival order; the others stream it directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatpulse.definitions import ACTIVE_USERS, GROUP_TRENDS, MESSAGE_RATE
from chatpulse.operators.codec import encode_messages, decode_valid_messages
from chatpulse.operators.metrics import group_trends
from chatpulse.operators.sketches import estimate_distinct_senders
from chatpulse.operators.windowed import WINDOW_BOUNDS
from chatpulse.sources.inputs import ARCHIVE, METRIC_UPDATES, RAW_LOG
from chatpulse.sources.logs import stream_json_lines
from chatpulse.sources.outputs import KeyedTable, Table, write_lines
from chatpulse.sources.versions import VersionedFolder
from chatpulse.sources.workspace import job_folder
from chatpulse.streaming import aggregates, ingest
from chatpulse.streaming.dedup import start_dedup
from chatpulse.streaming.replay import replay_table
from chatpulse.streaming.runtime import Runtime, await_all
from chatpulse.streaming.serving import (
    AllTimeCounts,
    BurstTable,
    Leaderboard,
    MetricValues,
)
from chatpulse.streaming.surges import SurgeAlerts, SurgeRule
from chatpulse.streaming.touched import day_part


def stream_ingest_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each raw record once, as a typed message or quarantined record; return a summary."""
    job_dir, runtime = _init_workspace(spark, "stream_ingest_messages", output_dir)
    records = RAW_LOG.stream(spark, data_dir, spread=True)
    await_all(ingest.start_ingest(records, f"{job_dir}/landed", runtime))
    return ingest.landing_summary(ingest.read_landed(spark, f"{job_dir}/landed"))


def stream_bootstrap_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed live message and group counts from the archive so windows spanning both are complete."""
    job_dir, runtime = _init_workspace(
        spark, "stream_bootstrap_from_archive", output_dir
    )
    records = RAW_LOG.stream(spark, data_dir, spread=True)
    counts = AllTimeCounts(spark, job_dir)
    await_all(
        ingest.start_quarantine(records, f"{job_dir}/quarantine", runtime),
        counts.start(
            ARCHIVE.read(spark, data_dir), decode_valid_messages(records), runtime
        ),
    )
    return counts.read()


def stream_metric_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest metric values into a serving table, tolerating out-of-order updates."""
    job_dir, runtime = _init_workspace(spark, "stream_metric_upsert", output_dir)
    metric_values = MetricValues(spark, job_dir)
    await_all(metric_values.start(METRIC_UPDATES.stream(spark, data_dir), runtime))
    return metric_values.read()


def stream_group_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Maintain an hourly leaderboard of the most mentioned groups, updated as late data arrives."""
    job_dir, runtime = _init_workspace(spark, "stream_group_leaderboard", output_dir)
    leaderboard = Leaderboard(spark, f"{job_dir}/leaderboard", size)
    await_all(leaderboard.start(ARCHIVE.stream(spark, data_dir), runtime))
    return leaderboard.read()


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of sender bursts (sessions), which late messages may extend or merge."""
    job_dir, runtime = _init_workspace(spark, "stream_sender_bursts", output_dir)
    bursts = BurstTable(spark, f"{job_dir}/bursts")
    for messages in replay_table(spark, ARCHIVE, data_dir, f"{job_dir}/replay", "seq"):
        await_all(bursts.start(messages, runtime))
    return bursts.read()


def stream_sender_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int | None = None,
) -> DataFrame:
    """Deduplicate messages by sender within 30 seconds of event time in either direction."""
    job_dir, runtime = _init_workspace(spark, "stream_sender_dedup", output_dir)
    table = Table(spark, f"{job_dir}/forwarded", ARCHIVE.schema)
    for messages in replay_table(spark, ARCHIVE, data_dir, f"{job_dir}/replay", "seq"):
        await_all(
            start_dedup(
                "dedup", messages, runtime, table.append, retention_ms=retention_ms
            )
        )
    return table.read()


def stream_final_group_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int = GROUP_TRENDS.default_grace_ms,
) -> DataFrame:
    """Emit each group count once, when its window closes, for append-only consumers."""
    job_dir, runtime = _init_workspace(spark, "stream_final_group_counts", output_dir)
    for messages in replay_table(
        spark, ARCHIVE, data_dir, f"{job_dir}/replay", "timestamp_ms"
    ):
        counts = group_trends(messages, grace_ms=grace_ms)
        await_all(runtime.append_to_files("final-counts", counts, f"{job_dir}/counts"))
    return spark.read.schema(counts.schema).parquet(f"{job_dir}/counts")


def stream_learned_trend_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = SurgeRule.min_score,
    grace_ms: int | None = None,
) -> DataFrame:
    """Learn each group's baseline 10-second count from the stream, and alert on surges above it.

    If `grace_ms` is set, mentions past the grace period are logged and written to `counts/dropped`.
    """
    job_dir, runtime = _init_workspace(spark, "stream_learned_trend_alerts", output_dir)
    for messages in replay_table(spark, ARCHIVE, data_dir, f"{job_dir}/replay", "seq"):
        alerts = SurgeAlerts(
            messages, job_dir, SurgeRule(min_score=min_score, grace_ms=grace_ms)
        )
        await_all(alerts.start(runtime))
    return alerts.read()


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 20,
) -> DataFrame:
    """Upsert counts for senders who reach `threshold` messages in a 1-minute sliding window."""
    job_dir, runtime = _init_workspace(spark, "stream_flood_alerts", output_dir)
    alerts = aggregates.detect_floods(
        ARCHIVE.stream(spark, data_dir), MESSAGE_RATE.windows, threshold
    )
    return _run_streaming_upsert(alerts, runtime, job_dir, "alerts", by=["sender"])


def stream_approx_distinct_senders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct senders in the stream, using one sketch per 1-minute sliding window."""
    job_dir, runtime = _init_workspace(
        spark, "stream_approx_distinct_senders", output_dir
    )
    estimates = estimate_distinct_senders(
        ARCHIVE.stream(spark, data_dir), ACTIVE_USERS.windows
    )
    return _run_streaming_upsert(estimates, runtime, job_dir, "estimates")


def replay_json_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Replay historical JSON Lines files through a windowed count, without a broker.

    Reads `json_dir` if given, otherwise an export of the archive. The export is written only on
    the first run, so a restart does not process any line twice.
    """
    job_dir, runtime = _init_workspace(spark, "replay_json_files", output_dir)
    if json_dir is None:
        export_dirs = VersionedFolder(spark, f"{job_dir}/export").current()
        lines = encode_messages(ARCHIVE.read(spark, data_dir, spread=True)).select(
            "payload"
        )
        json_dir = (
            export_dirs[0] if export_dirs else write_lines(lines, f"{job_dir}/export")
        )
    volumes = aggregates.volumes(
        stream_json_lines(spark, json_dir), MESSAGE_RATE.windows
    )
    return _run_streaming_upsert(volumes, runtime, job_dir, "volumes")


def _init_workspace(
    spark: SparkSession, job: str, output_dir: str | None
) -> tuple[str, Runtime]:
    job_dir = job_folder(spark, job, output_dir)
    return job_dir, Runtime(f"{job_dir}/state")


def _run_streaming_upsert(
    agg_df: DataFrame,
    runtime: Runtime,
    job_dir: str,
    table_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a windowed streaming aggregate into `table_name` until all input is processed."""
    spark = agg_df.sparkSession
    key_cols = [*by, *WINDOW_BOUNDS]
    day_partition = day_part("window_start_ms")
    table = KeyedTable(
        spark, f"{job_dir}/{table_name}", agg_df.schema, key_cols, part=day_partition
    )
    await_all(runtime.upsert_into(table_name, agg_df, table))
    return table.read()
