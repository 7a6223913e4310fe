"""Resuming jobs from existing output after new input, an interruption, or many micro-batches."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from chatpulse.functions.epoch import DAY_MS
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.messages import countable
from chatpulse.plans.catalog import JOBS
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.files import Folder
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from chatpulse.sources.outputs import COMPACT_AFTER_WRITES
from chatpulse.streaming.dedup import UnboundedDedupState, start_dedup
from chatpulse.streaming.replay import replay_table
from chatpulse.streaming.serving import BurstTable
from tests import brute_force, odd_tables
from tests.support import (
    T0,
    FileStreamFeed,
    arrow_table,
    row_multiset,
    connect,
    make_df,
    message,
    write_tables,
)
from tests.test_jobs_against_sql import get_reference_sql

ROWS = {
    ARCHIVE: odd_tables.messages(120, seed=21),
    RAW_LOG: odd_tables.records(120, seed=22),
}
BULKY_ROWS = 4_000


@pytest.fixture(scope="module")
def whole_dir(tmp_path_factory):
    tables = {table.name: rows for table, rows in ROWS.items()}
    return write_tables(tmp_path_factory.mktemp("whole"), **tables)


@pytest.fixture
def unmarked(spark):
    """Return a session whose output committer writes no `_SUCCESS` markers."""
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    return session


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write over a day of messages to 40 files, with random content to limit compression."""
    data_dir = str(tmp_path_factory.mktemp("bulky"))
    rng = random.Random(23)
    archive_dir = Path(ARCHIVE.path(data_dir))
    archive_dir.mkdir()
    for file_index in range(40):
        rows = [
            message(
                n, f"sender-{n // 7 % 10}", 25_000 * n, content=rng.randbytes(250).hex()
            )
            for n in range(file_index, BULKY_ROWS, 40)
        ]
        pq.write_table(
            arrow_table(rows, ARCHIVE.schema), archive_dir / f"{file_index}.parquet"
        )
    return data_dir


@pytest.fixture
def small_tasks(spark):
    """Return a session that targets about 100 rows of the large archive per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def assert_staged_by_small_tasks(output_dir: Path) -> None:
    rows_by_task = Counter()
    for file in (output_dir / "replay/released").rglob("*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_by_task.total() == BULKY_ROWS
    assert max(rows_by_task.values()) <= 200


def write_input_batch(data_dir: Path, name: str, row_slice: slice) -> None:
    for table in ROWS:
        table_dir = Path(table.path(str(data_dir)))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(ROWS[table][row_slice], table.schema),
            table_dir / f"{name}.parquet",
        )


@pytest.mark.parametrize(
    "job", ["stream_active_users", "stream_all_metrics", "stream_restart_recovery"]
)
def test_replay_processes_new_files_after_interrupted_staging(
    unmarked, tmp_path, whole_dir, monkeypatch, job
):
    def run_job():
        return JOBS[job](unmarked, f"{tmp_path}/data", f"{tmp_path}/out")

    def interrupt(*_):
        raise KeyboardInterrupt

    write_input_batch(tmp_path / "data", "first", slice(60))
    run_job()
    write_input_batch(tmp_path / "data", "second [100%]", slice(60, None))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_text", interrupt)
        run_job()
    assert row_multiset(run_job()) == row_multiset(
        connect(whole_dir).sql(get_reference_sql(job)).fetchall()
    )
    assert not list(tmp_path.rglob("_SUCCESS"))


@pytest.mark.parametrize("job", ["merge_backfill", "stream_message_rate"])
def test_output_tables_do_not_require_success_markers(
    unmarked, tmp_path, whole_dir, job
):
    result_df = JOBS[job](unmarked, whole_dir, str(tmp_path))
    assert (
        row_multiset(result_df)
        == row_multiset(connect(whole_dir).sql(get_reference_sql(job)).fetchall())
        != {}
    )
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_replay_slice_has_at_most_one_file_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for offset in range(12):
        write_input_batch(
            tmp_path, f"every-twelfth-from-{offset}", slice(offset, None, 12)
        )
    slices = replay_table(session, ARCHIVE, str(tmp_path), f"{tmp_path}/replay", "seq")
    assert len(list(slices)) == 2
    for slice_dir in (tmp_path / "replay/released").iterdir():
        assert (
            0
            < len(list(slice_dir.glob("*.parquet")))
            <= spark.sparkContext.defaultParallelism
        )


def test_trend_alerts_stage_large_archive_in_small_tasks(
    small_tasks, tmp_path, bulky_dir
):
    alerts_df = JOBS["stream_learned_trend_alerts"](
        small_tasks, bulky_dir, str(tmp_path)
    )
    assert alerts_df.collect() == []
    assert_staged_by_small_tasks(tmp_path)


def test_message_rate_with_grace_stages_large_archive_in_small_tasks(
    small_tasks, tmp_path, bulky_dir
):
    counts_df = JOBS["stream_message_rate_with_grace"](
        small_tasks, bulky_dir, str(tmp_path)
    )
    assert sum(row["count"] for row in counts_df.collect()) == 6 * BULKY_ROWS
    assert_staged_by_small_tasks(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        "stream_restart_recovery",
        "stream_sender_bursts",
        "stream_sender_dedup",
        "stream_final_group_counts",
    ],
)
def test_large_archive_is_staged_in_small_tasks(small_tasks, tmp_path, bulky_dir, job):
    result_df = JOBS[job](small_tasks, bulky_dir, str(tmp_path))
    conn = duckdb.connect()
    conn.read_parquet(f"{ARCHIVE.path(bulky_dir)}/*.parquet").create_view(ARCHIVE.name)
    assert (
        row_multiset(result_df)
        == row_multiset(conn.sql(get_reference_sql(job)).fetchall())
        != {}
    )
    assert_staged_by_small_tasks(tmp_path)


def test_large_batch_is_deduplicated_in_small_tasks(small_tasks, tmp_path, bulky_dir):
    deduplicated_df = JOBS["stream_sender_dedup"](small_tasks, bulky_dir, str(tmp_path))
    assert sorted(row.seq for row in deduplicated_df.collect()) == list(
        range(0, BULKY_ROWS, 7)
    )
    task_files = (tmp_path / "forwarded").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in task_files) <= 40


@pytest.mark.parametrize("retention_ms", [None, 60_000])
def test_restart_with_large_state_deduplicates_small_batch_in_small_tasks(
    small_tasks, tmp_path, runtime, retention_ms
):
    def capture_partitions(df, _batch_id):
        partitions_by_batch.append(
            df.groupBy(spark_partition_id()).agg(collect_list("seq")).collect()
        )

    def start_query(stream_df):
        return start_dedup(
            "job", stream_df, runtime, capture_partitions, retention_ms=retention_ms
        )

    # Use long, random sender names to inflate the dedup state.
    partitions_by_batch, rng = [], random.Random(24)
    senders = [rng.randbytes(250).hex() for _ in range(2_060)]
    history_rows = [message(n, sender, 0) for n, sender in enumerate(senders[:2_000])]
    new_rows = [
        message(2_000 + n, sender, 1_000) for n, sender in enumerate(senders[1_990:])
    ]
    FileStreamFeed(small_tasks, tmp_path / "feed").run(
        start_query, history_rows, new_rows
    )

    seqs_after_restart = [seqs for _, seqs in partitions_by_batch[1]]
    assert sorted(seq for seqs in seqs_after_restart for seq in seqs) == list(
        range(2_010, 2_070)
    )
    assert max(map(len, seqs_after_restart)) <= 10


def test_dedup_without_retention_does_not_count_batch_rows(
    spark, tmp_path, whole_dir, monkeypatch
):
    def fail_on_count(_df):
        raise AssertionError("a batch was scanned only to be counted")

    monkeypatch.setattr(type(spark.range(0)), "count", fail_on_count)
    deduplicated_df = JOBS["stream_sender_dedup"](spark, whole_dir, str(tmp_path))
    assert row_multiset(deduplicated_df) == row_multiset(
        brute_force.survivors(ROWS[ARCHIVE])
    )


def test_restart_reads_two_state_rows_per_sender_per_minute(spark, tmp_path):
    history_df = make_df(spark, [message(n, "ann", 1_000 * n) for n in range(600)])
    UnboundedDedupState(history_df, str(tmp_path), Deduplicator()).remember(
        history_df, 0
    )
    restored_state = UnboundedDedupState(history_df, str(tmp_path), Deduplicator())
    assert restored_state.recall(history_df, 1).count() == 20


@pytest.mark.parametrize("horizon_ms", [1, 2, 5, 6])
def test_dedup_against_stored_state_matches_full_history(spark, tmp_path, horizon_ms):
    # Each synthetic sender has four messages, all delivered twice, and a fifth in a later batch.
    rng = random.Random(horizon_ms)
    senders = [None, "", *(f"sender-{n}" for n in range(600))]
    rows = [
        message(seq, sender, rng.randint(-2, 5 * horizon_ms) - T0)
        for seq, sender in enumerate(5 * senders)
    ]
    history_rows = rows[: -len(senders)]
    new_rows = rows[-len(senders) :]
    state = UnboundedDedupState(
        make_df(spark, rows), str(tmp_path), Deduplicator(horizon_ms=horizon_ms)
    )
    state.remember(countable(make_df(spark, 2 * history_rows)), 0)
    state.remember(make_df(spark, []), 1)

    deduplicated_df = state.first_sightings(
        countable(make_df(spark, new_rows)), 2, len(new_rows)
    )
    assert (
        row_multiset(deduplicated_df)
        == row_multiset(brute_force.survivors(rows, horizon=horizon_ms))
        & row_multiset(new_rows)
        != {}
    )


def test_many_batches_do_not_read_or_rewrite_unaffected_day_partitions(spark, tmp_path):
    history_df = make_df(spark, [message(0, "ann", -5 * DAY_MS)])
    bursts = BurstTable(spark, f"{tmp_path}/bursts")
    state = UnboundedDedupState(history_df, f"{tmp_path}/memory", Deduplicator())
    bursts.apply(history_df, 0)
    state.remember(history_df, 0)

    # Temporarily corrupt the old day partition's files so that any attempt to read them fails.
    old_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in old_files:
        path.write_bytes(b"not a table")
    num_batches = COMPACT_AFTER_WRITES + 3
    for n in range(1, num_batches + 1):
        batch_df = make_df(spark, [message(n, "ann", 1_000 * n)])
        run_concurrently(
            spark,
            lambda: bursts.apply(batch_df, n),
            lambda: state.remember(batch_df, n),
        )
    assert state.first_sightings(batch_df, num_batches, 1).collect() == []
    for path, content in old_files.items():
        path.write_bytes(content)

    old_ms = T0 - 5 * DAY_MS
    new_burst = ("ann", T0 + 1_000, T0 + 1_000 * num_batches, num_batches)
    assert row_multiset(bursts.read()) == row_multiset(
        [("ann", old_ms, old_ms, 1), new_burst]
    )
    for table in ("bursts", "memory/sightings"):
        assert len(list((tmp_path / table).iterdir())) <= 5
