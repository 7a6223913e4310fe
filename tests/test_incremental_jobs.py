"""Idempotency tests for batch jobs that update stored tables."""

from chatpulse.definitions import GROUP_TRENDS, MESSAGE_RATE
from chatpulse.operators.metrics import active_users, compute_additive_metrics
from chatpulse.plans import backfill, consumers
from chatpulse.sources.logs import FileSink
from chatpulse.sources.outputs import load
from chatpulse.sources.versions import VersionedFolder
from tests.support import (
    T0,
    row_multiset,
    column,
    make_df,
    ms_to_datetime,
    message,
    record,
    write_tables,
)

ARCHIVED = [message(1, "ann", 0), message(2, "ann", 60_000), message(3, "bob", 500_000)]
BURST_MERGING_MESSAGE = message(4, "ann", 30_000)
EARLIER_BURST_START_MESSAGE = message(5, "bob", 480_000, ["chess"])


def write_backfill_delivery(tmp_path, name, *rows):
    duplicate_without_content = ARCHIVED[0]._replace(content=None)
    backfill_rows = [*rows, *rows, duplicate_without_content]
    return write_tables(
        tmp_path / name, chat_messages=ARCHIVED, chat_backfill=backfill_rows
    )


def test_merge_backfill_inserts_each_message_once(spark, tmp_path):
    first_dir = write_backfill_delivery(tmp_path, "a", BURST_MERGING_MESSAGE)
    second_dir = write_backfill_delivery(tmp_path, "b", EARLIER_BURST_START_MESSAGE)
    for data_dir in (first_dir, first_dir, second_dir):
        merged_df = backfill.merge_backfill(spark, data_dir, f"{tmp_path}/out")
    assert row_multiset(merged_df.drop("origin")) == row_multiset(
        [*ARCHIVED, BURST_MERGING_MESSAGE, EARLIER_BURST_START_MESSAGE]
    )


def test_merge_backfill_counts_matches_recompute_and_upserts_only_affected_windows(
    spark, tmp_path
):
    first_dir = write_backfill_delivery(tmp_path, "a", BURST_MERGING_MESSAGE)
    second_dir = write_backfill_delivery(tmp_path, "b", EARLIER_BURST_START_MESSAGE)
    for data_dir in (first_dir, first_dir, second_dir):
        merged_df = backfill.merge_backfill_counts(spark, data_dir, f"{tmp_path}/out")

    all_messages_df = make_df(
        spark, [*ARCHIVED, BURST_MERGING_MESSAGE, EARLIER_BURST_START_MESSAGE]
    )
    assert row_multiset(merged_df.drop("added")) == row_multiset(
        compute_additive_metrics(all_messages_df)
    )
    _, *upsert_paths = VersionedFolder(spark, f"{tmp_path}/out/metrics").current()
    assert [spark.read.parquet(path).count() for path in upsert_paths] == [7, 0, 7]


def test_repair_active_users_matches_recompute(spark, tmp_path):
    first_dir = write_backfill_delivery(tmp_path, "a", BURST_MERGING_MESSAGE)
    output_dir = f"{tmp_path}/out"
    changes_df = backfill.repair_active_users(spark, first_dir, output_dir)
    assert row_multiset(changes_df.select("old_count", "new_count")) == {(1, 0): 6}
    assert backfill.repair_active_users(spark, first_dir, output_dir).collect() == []
    backfill.repair_active_users(
        spark,
        write_backfill_delivery(tmp_path, "b", EARLIER_BURST_START_MESSAGE),
        output_dir,
    )

    expected_df = active_users(
        make_df(spark, [*ARCHIVED, BURST_MERGING_MESSAGE, EARLIER_BURST_START_MESSAGE])
    )
    assert row_multiset(load(spark, f"{output_dir}/active_users")) == row_multiset(
        expected_df.drop("series")
    )


def test_resume_from_commits_publishes_unconsumed_windows_once(spark, tmp_path):
    records = [record(10, message(0, "ann", 0)), record(20, message(0, "bob", 1_000))]
    rewound_offsets = enumerate([21, 15])
    commits = [
        (seq, GROUP_TRENDS.topic, 0, offset, ms_to_datetime(T0))
        for seq, offset in rewound_offsets
    ]
    data_dir = write_tables(
        tmp_path / "a", chat_records=records, offset_commits=commits
    )
    output_dir = f"{tmp_path}/out"
    sink = FileSink(f"{tmp_path}/logs")

    first_run_df = consumers.resume_from_commits(spark, data_dir, output_dir, sink)
    changes = row_multiset(first_run_df.select("series", "count", "added"))
    assert changes == {("message", 2, 2): 6, ("news", 2, 1): 1}
    assert (
        consumers.resume_from_commits(spark, data_dir, output_dir, sink).collect() == []
    )
    assert sink.read(spark, MESSAGE_RATE.topic).count() == 6

    extended_records = [*records, record(21, message(0, "cy", 2_000))]
    data_dir = write_tables(
        tmp_path / "b", chat_records=extended_records, offset_commits=commits
    )
    consumers.resume_from_commits(spark, data_dir, output_dir, sink)
    assert column(sink.read(spark, GROUP_TRENDS.topic), "record_value") == ["2", "3"]


def test_compaction_keeps_latest_value_and_quarantines_malformed_updates(
    spark, tmp_path
):
    key = "a@b->c@10->20"
    values = [(1, "5"), (2, "3"), (2, "3"), (3, None), (4, "n/a")]
    updates = [(seq, "topic", ms_to_datetime(T0), key, value) for seq, value in values]
    data_dir = write_tables(tmp_path, metric_updates=updates)
    output_dir = f"{tmp_path}/out"

    compacted_df = consumers.compact_metric_updates(spark, data_dir, output_dir)
    assert compacted_df.collect() == [("topic", key, "a@b->c", 10, 20, 3, 2)]
    assert column(load(spark, f"{output_dir}/quarantine"), "update_seq") == [3, 4]
