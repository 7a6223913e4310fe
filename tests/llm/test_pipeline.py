"""Test each pipeline stage and the invariants shared by all corpus jobs."""

import inspect
import re
from collections import Counter

import pytest

import corpus_pipeline
from chatpulse.llm import jobs
from chatpulse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset

JOBS = [job for _, job in inspect.getmembers(jobs) if inspect.getmodule(job) is jobs]
JVM_ONLY = [
    jobs.url_verdicts,
    jobs.source_mix,
    jobs.quality_verdicts,
    jobs.shard_assignments,
    jobs.secret_findings,
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    item = generate_text(25, 500)
    clean = [
        (n, generate_text(100, n), "en", ["a", "b", None][n % 3]) for n in range(90)
    ]
    low_quality = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(90, 1).replace(" ", " | ")], start=100
        )
    )
    duplicates = [clean[0], (200, *clean[1][1:]), (None, *clean[2][1:])]
    contaminated = [(300, f"{generate_text(60, 501)} {item}", "en", "a")]
    rows = clean + low_quality + duplicates + contaminated
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item)])

    docs_df = with_conflicting_columns(
        DOCUMENTS.read(spark, data_dir), "kept", "fingerprint", "matches", "draw"
    )
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(row_multiset(docs_df.select("doc_id", "text", "lang", "source")))

    assert results[:3] == [
        row_multiset(clean + duplicates + contaminated),
        row_multiset(clean + contaminated),
        row_multiset(clean),
    ]
    assert Counter(row[3] for row in results[3].elements()) == {
        "a": 15,
        "b": 30,
        None: 45,
    }
    assert results[4] == results[3] and docs_df.columns == [*columns, "shard", "slot"]
    end_to_end_df = corpus_pipeline.run(spark, data_dir)
    assert (
        row_multiset(end_to_end_df.select("doc_id", "text", "lang", "source"))
        == results[4]
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda job: job.__name__)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, sample_dir, job, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
