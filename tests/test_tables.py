"""Versioned output tables and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, substring

from chatpulse.sources import outputs, workspace
from chatpulse.sources.outputs import KeyedTable, Table
from tests.support import row_multiset, make_df

SCHEMA = "key string, value bigint"


def make_key_value_df(spark, **values):
    return make_df(spark, list(values.items()), SCHEMA)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.append(make_key_value_df(spark, a=1), version=0)
    table.append(make_key_value_df(spark, b=2), version=1)
    table.append(make_key_value_df(spark, b=2), version=1)
    assert row_multiset(table.read()) == row_multiset([("a", 1), ("b", 2)])
    assert row_multiset(table.read(before=1)) == row_multiset([("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_key_value_df(spark, a=1))
    failing_df = table.read().withColumn(
        "key", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert table.read().collect() == [("a", 1)]


def test_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "COMPACT_AFTER_WRITES", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_key_value_df(spark, a=5, b=5, c=5), version=-1)
    table.upsert(make_key_value_df(spark, a=1, d=1), version=0)
    table.upsert(
        make_key_value_df(spark, b=0, d=2), version=1, delete=col("value") == 0
    )
    assert dict(table.read().collect()) == {"a": 1, "c": 5, "d": 2}

    table.compact_if_due(keep=col("key") != "c")
    assert dict(table.read().collect()) == {"a": 1, "d": 2}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert dict(table.read(before=1).collect()) == {"a": 1, "b": 5, "c": 5, "d": 1}


def test_partitions_are_read_and_compacted_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "COMPACT_AFTER_WRITES", 2)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], part=substring("key", 1, 1)
    )
    table.upsert(make_key_value_df(spark, a1=0, b1=0, c1=0), version=0)
    table.upsert(make_key_value_df(spark, a1=1, c1=1), version=1)
    table.upsert(
        make_key_value_df(spark, a2=2, b1=2, c1=-1), version=2, delete=col("value") < 0
    )
    partition_b_files = table.read(
        parts=lambda partition: partition == "b"
    ).inputFiles()
    table.compact_if_due()

    assert sorted(
        table.read(parts=lambda partition: partition == "b").inputFiles()
    ) == sorted(partition_b_files)
    assert len(table.read(parts=lambda partition: partition == "a").inputFiles()) == 1
    assert dict(outputs.load(spark, str(tmp_path)).collect()) == {
        "a1": 1,
        "a2": 2,
        "b1": 2,
    }
    assert outputs.load(spark, str(tmp_path), part="b").collect() == [("b1", 2)]

    table.upsert(make_key_value_df(spark, a3=3), version=2)
    assert dict(table.read().collect()) == {"a1": 1, "a3": 3, "b1": 0, "c1": 1}


def test_table_instance_removes_only_its_own_superseded_writes(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).replace(
        make_key_value_df(spark, a=0), version=0
    )
    (tmp_path / "notes.txt").touch()
    table = Table(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 3, 3):
        table.replace(make_key_value_df(spark, a=version), version)

    remaining_prefixes = sorted(path.name.split("_")[0] for path in tmp_path.iterdir())
    assert remaining_prefixes == [
        "notes.txt",
        "v00000000",
        "v00000002",
        "v00000003",
        "v00000003",
    ]


def test_jobs_write_under_session_checkpoint_dir():
    cluster_session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.job_folder(cluster_session, "job").startswith(
        "hdfs:///shared/chatpulse/job-"
    )


def test_scratch_table_is_removed_after_use(spark):
    with workspace.scratch_table(make_key_value_df(spark, a=1)) as scratch_df:
        scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
        assert scratch_df.collect() == [("a", 1)] and scratch_dir.exists()
    assert not scratch_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("name", "is_hinted"), [("short", True), ("long" * 100, False)]
)
def test_lookup_table_is_broadcast_only_when_small(spark, capsys, name, is_hinted):
    workspace.materialize_lookup_table(
        make_key_value_df(spark, **{name: 1}), max_bytes=100
    ).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted
