"""Tests that each job's output matches its reference SQL query, where one exists."""

import importlib
import importlib.util
from functools import partial

import pytest

from chatpulse.plans.catalog import JOBS
from chatpulse.sources.concurrency import run_concurrently
from tests.support import connect, write_tables


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_statement(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    conn = connect(data_dir)
    conn.register("actual", result_df.toArrow())
    conn.execute(f"CREATE TABLE expected AS {get_reference_sql(name)}")
    assert result_df.columns == conn.table("expected").columns

    select_list = ", ".join(
        f'"{column}"::DECIMAL(30, 9)' if dtype == "double" else f'"{column}"'
        for column, dtype in result_df.dtypes
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff = conn.sql(
            f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
        )
        assert diff.fetchall() == [], f"rows only in {left}, on {data_dir}"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, name, sample_dir, odd_dir, empty_dir):
    data_dirs = (sample_dir, odd_dir, empty_dir)
    run_concurrently(
        spark,
        *(partial(assert_matches_statement, spark, name, path) for path in data_dirs),
    )


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_handles_empty_tables(spark, name, empty_dir):
    assert JOBS[name](spark, empty_dir).collect() == []
