"""Shared fixtures for the corpus job tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables

_EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "HTTP://WWW.Example.NET/en/\u00c9?q=/de/#x",
    "http://example.net/EN/",
    "http://notexample.com/de/",
    "http://example.com:80/de/",
    "http://example.com?/de/",
    "a://org/fr/b://net/",
    "http://\u00c9.net/a\nb",
    "://.net//",
]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Path to small tables of edge cases, including one very long text."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(60 + n, n) for n in range(30)),
        generate_text(30_000, 99),
        "a b c " * 40,
    ]
    sources = [None, "", "web", "web", "Web", "\uff5e", "\U0001f642"]
    docs = [
        (n, text, [None, "en"][n % 2], sources[n % 7]) for n, text in enumerate(texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        pages=enumerate(_EDGE_CASE_URLS),
        benchmark=[(1, generate_text(60, 0)), (2, None), (None, "")],
        labels=[(n, [0, 1, None][n % 3]) for n in range(60)],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the sample dataset and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowded_session(spark):
    """A session with auto-broadcast joins disabled and 64 kB partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "64k")
    return session
