"""Test idempotency and crash recovery of erasures and redrives. All payloads are synthetic."""

import pyarrow.parquet as pq
import pytest

from chatpulse.operators.metrics import compute_all_metrics
from chatpulse.plans.consumers import commit_delay_report
from chatpulse.plans.corrections import erase_senders, redrive_quarantine
from chatpulse.sources.outputs import Table, load
from tests import odd_tables
from tests.support import (
    T0,
    row_multiset,
    column,
    make_df,
    ms_to_datetime,
    record,
    write_tables,
)


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that interrupts a job between correcting counts and rewriting messages."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run_with_interrupt(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "rewrite", raise_interrupt)
            job(*args)

    return run_with_interrupt


def test_erasures_are_cumulative_resumable_and_idempotent(
    spark, tmp_path, interrupted, caplog
):
    rows = odd_tables.messages(200, seed=31)
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path, chat_messages=rows)
    erase_senders(spark, data_dir, str(output_dir), ["bot"])
    senders_on_disk = [
        pq.ParquetFile(path).read()["sender"]
        for path in output_dir.glob("messages/**/*.parquet")
    ]
    assert "bot" not in {
        sender for senders in senders_on_disk for sender in senders.to_pylist()
    }

    interrupted(erase_senders, spark, data_dir, str(output_dir), ["Ann", "ann"])
    result_df = erase_senders(spark, data_dir, str(output_dir), ["", "ann", "bot"])
    remaining_rows = [row for row in rows if row.sender not in ("", "ann", "bot")]
    counts_before = {
        row[:4]: row[4] for row in compute_all_metrics(make_df(spark, rows)).collect()
    }
    counts_after = compute_all_metrics(make_df(spark, remaining_rows)).collect()
    assert row_multiset(result_df) == row_multiset(
        (*row, counts_before[row[:4]] - row[4]) for row in counts_after
    )
    assert row_multiset(load(spark, f"{output_dir}/messages")) == row_multiset(
        remaining_rows
    )
    assert "to complete the erasure" in caplog.text


def test_redrive_recovers_records_with_schema_drift_exactly_once(
    spark, tmp_path, interrupted
):
    payloads = [
        b'{"timestamp":5,"topics":["a"]}',
        b'{"timestamp":5,"topics":"a"}',
        b'{"timestamp":"6","topics":"[b]","Topics":{"nested":[1.5,"x"]}}',
        b'{"timestamp":-1,"extra":null}',
        b'{"timestamp":5,"topics":7}',
        b'{"timestamp":5,"extra":1,"sender":{}}',
        b'{"timestamp":5,"extra":01}',
        b'{"timestamp":5,"extra":"\\x"}',
        None,
    ]
    data_dir = write_tables(
        tmp_path, chat_records=[record(*pair) for pair in enumerate(payloads)]
    )
    interrupted(redrive_quarantine, spark, data_dir, f"{tmp_path}/out")
    for _ in range(2):
        result_df = redrive_quarantine(spark, data_dir, f"{tmp_path}/out")
        counts_df = result_df.select("series", "count", "recovered")
        assert row_multiset(counts_df) == row_multiset(
            [("message", 3, 2), ("a", 2, 1), ("[b]", 1, 1)]
        )

    records_path = f"{tmp_path}/out/records"
    assert column(load(spark, records_path, "messages"), "record_offset") == [
        0,
        1,
        2,
        3,
    ]
    quarantine_df = load(spark, records_path, "quarantine").select(
        "record_offset", "payload"
    )
    assert sorted(quarantine_df.collect()) == list(enumerate(payloads))[4:]


def test_offset_rewind_uncommits_records_in_rewound_range(spark, tmp_path):
    job = "messages-per-60s"
    records = [record(offset, b"{}") for offset in (1, 4, 5, 2**40)]
    committed_offsets = [2, 6, 4, 6, 0, 2**40]
    commits = [
        (seq, job, 0, offset, ms_to_datetime(T0 + 1_000 * seq))
        for seq, offset in enumerate(committed_offsets, 1)
    ]
    data_dir = write_tables(tmp_path, chat_records=records, offset_commits=commits)
    report = {row[0]: row[1:] for row in commit_delay_report(spark, data_dir).collect()}
    assert report[job] == (T0, 4, 1, 1 + 2 + 2, 5_000 / 3, 2_000)
    assert report["active-users-10s"] == (T0, 4, 4, 0, None, None)
