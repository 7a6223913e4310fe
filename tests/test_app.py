"""Test the streaming application and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatpulse import app, cli
from chatpulse.definitions import GROUP_TRENDS, METRICS
from chatpulse.plans.catalog import JOBS
from chatpulse.sources import logs
from chatpulse.sources.inputs import RECORD_SCHEMA
from chatpulse.sources.outputs import load
from chatpulse.streaming.runtime import await_all
from tests import stand_in_kafka
from tests.support import (
    T0,
    FileStreamFeed,
    column,
    message,
    encode_payload,
    record,
    write_tables,
)

EXAMPLE = Path(__file__).parents[1] / "examples" / "live.toml"


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_example_config_runs_kafka_to_kafka_with_authentication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("CHAT_BROKERS", str(tmp_path))
    monkeypatch.setenv("CHAT_JAAS_CONFIG", stand_in_kafka.CREDENTIALS)
    dir_overrides = {
        name: f"{tmp_path}/{name}"
        for name in ("state_dir", "quarantine_dir", "tap_dir")
    }
    config = replace(
        app.AppConfig.load(EXAMPLE), trigger_interval=None, **dir_overrides
    )
    assert "not-a-real-secret" not in repr(config)

    payloads = [
        encode_payload(message(0, "ann", elapsed_ms)).decode() for elapsed_ms in (0, 1)
    ] + ["{"]
    stand_in_kafka.produce(
        tmp_path, "chat-topic", [("key", payload) for payload in payloads]
    )
    spark.dataSource.register(stand_in_kafka.FakeKafka)
    monkeypatch.setattr(logs, "KAFKA_CONNECTOR", stand_in_kafka.FakeKafka.name())
    await_all(*app.start(spark, config))

    values = [
        column(config.sink.last_values(spark, m.topic), "record_value") for m in METRICS
    ]
    assert values == [["2"] * 6, ["2"], ["1"] * 6]
    assert column(spark.read.parquet(config.quarantine_dir), "record_offset") == [2]


def test_missing_credential_error_includes_env_var_name(monkeypatch):
    monkeypatch.setenv("CHAT_BROKERS", "somewhere")
    monkeypatch.delenv("CHAT_JAAS_CONFIG", raising=False)
    with pytest.raises(ValueError, match="environment variable 'CHAT_JAAS_CONFIG'"):
        app.AppConfig.load(EXAMPLE)


def test_live_command_fails_on_invalid_record_without_quarantine(
    spark, tmp_path, command
):
    feed = FileStreamFeed(spark, tmp_path / "log", RECORD_SCHEMA)
    config_path = tmp_path / "live.toml"
    config_path.write_text(f"""
        state_dir = "{tmp_path}/state"
        metrics = ["{GROUP_TRENDS.topic}"]
        source = {{ format = "parquet", options.path = "{feed.folder}" }}
        sink = {{ format = "parquet", options.path = "{tmp_path}/out" }}
    """)
    feed.add([record(1, message(0, "ann", 0))])
    command("live", config_path)
    published_df = load(spark, f"{tmp_path}/out/{GROUP_TRENDS.topic}")
    assert published_df.collect() == [(f"news@{T0}->{T0 + 10_000}", "1")]

    feed.add([record(2, None)])
    with pytest.raises(
        StreamingQueryException, match="empty payload in partition 0 at offset 2"
    ):
        command("live", config_path)


def test_run_command_passes_parameters_and_saves_result(spark, tmp_path, command):
    data_dir = write_tables(
        tmp_path, chat_messages=[message(1, "ann", 0), message(2, "Ann", 999)]
    )
    settings = ["--set=key=lower(sender)", "--set=size_ms=1000", "--set=slide_ms=1000"]
    command(
        "run",
        "windowed_count_by_key",
        data_dir,
        *settings,
        "--save",
        tmp_path / "result",
    )
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [
        ("ann", T0, T0 + 1000, 2)
    ]


def test_run_command_rejects_unknown_parameter(command, capsys):
    with pytest.raises(SystemExit):
        command("run", "top_groups", "unused", "--set", "size=5")
    assert "it takes ['limit']" in capsys.readouterr().err


def test_list_command_prints_all_jobs(command, capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
