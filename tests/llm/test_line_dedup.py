"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from chatpulse.llm import jobs, line_dedup, sparse_join
from chatpulse.llm.line_dedup import dedup_lines, find_duplicate_lines
from chatpulse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    documents,
    generate_text,
    count_shuffled_rows,
    stored_documents,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset


def word_sets(texts: dict) -> dict:
    return {
        (doc_id, line_idx): words
        for doc_id in sorted(texts)
        for line_idx, line in enumerate((texts[doc_id] or "").split("\n"))
        if (words := set(re.findall(r"[^\x20\x09-\x0D]+", line)))
    }


def is_similar(a, b, threshold):
    overlap = len(a & b)
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )


def repeated_lines(texts: dict, threshold=Fraction(4, 5)) -> set:
    lines = list(word_sets(texts).items())
    return {
        position
        for i, (position, words) in enumerate(lines)
        if any(
            is_similar(words, earlier_words, threshold)
            for _, earlier_words in lines[:i]
        )
    }


def generate_near_duplicate_texts(seed):
    """Generate texts with lines of varying length, most within a few edits of another line."""
    rng, lines = random.Random(seed), []
    for i in range(500):
        new_words = generate_text(
            rng.choice([1, 2, 4, 5, 9, 20, 400]), 1_000 * seed + i
        ).split()
        words = list(rng.choice(lines)) if i % 4 else new_words
        for _ in range(rng.randrange(2 + len(words) // 5)):
            edit_pos = rng.randrange(len(words) + 1)
            inserted = rng.choices(new_words, k=rng.randrange(2))
            words[edit_pos : edit_pos + rng.randrange(2)] = inserted
        lines.append(words)
    rng.shuffle(lines)
    return ["\n".join(map(" ".join, lines[offset::60])) for offset in range(60)]


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {
        row.doc_id: row.text for row in DOCUMENTS.read(spark, corpus_dir).collect()
    }
    duplicates = repeated_lines(texts)

    def build_expected_row(doc_id, text):
        removed_lines = sorted(
            line_idx for line_doc_id, line_idx in duplicates if line_doc_id == doc_id
        )
        retained_lines = [
            line
            for i, line in enumerate((text or "").split("\n"))
            if i not in removed_lines
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(removed_lines),
            removed_lines,
        )

    assert duplicates
    expected = row_multiset(
        build_expected_row(doc_id, text) for doc_id, text in texts.items()
    )
    assert row_multiset(jobs.deduplicated_lines(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("threshold", "frequency_bits", "tile_size"),
    [(Fraction(4, 5), 16, 1_000), (Fraction(4, 5), 8, 3), (Fraction(1, 2), 12, 10)],
)
def test_candidate_filters_preserve_all_matches(
    spark, threshold, frequency_bits, tile_size
):
    session = spark.newSession()
    texts = generate_near_duplicate_texts(seed=tile_size)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    matches_df = find_duplicate_lines(
        documents(session, texts), float(threshold), frequency_bits, tile_size
    )
    matches = matches_df.collect()
    lines = word_sets(dict(enumerate(texts)))
    assert row_multiset(row[:2] for row in matches) == row_multiset(
        repeated_lines(dict(enumerate(texts)), threshold)
    )
    for row in matches:
        assert row[3:] < row[:2] and is_similar(
            lines[row[:2]], lines[row[3:]], threshold
        )


def test_cluster_of_similar_lines_avoids_all_pairs_comparison(spark, monkeypatch):
    cluster_size = 6_000
    candidate_counts = []
    original_verify = line_dedup._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    cluster_df = documents(
        spark, [f"{generate_text(30, 1)} {i}" for i in range(cluster_size)]
    )
    assert (
        find_duplicate_lines(cluster_df, frequency_bits=16, tile_size=500).count()
        == cluster_size - 1
    )
    assert sum(candidate_counts) < 10 * cluster_size


def test_handles_duplicate_rows_duplicate_ids_and_long_documents(spark):
    rows = [(1, "a\nb\na")] * 2 + [
        (2, "b"),
        (3, "x y"),
        (3, "y x"),
        (None, "z\n" * 50_000),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "doc", "line", "removed_lines"
    )
    deduped = dedup_lines(docs_df, frequency_bits=8).collect()
    assert all(row.doc == row.line == row["a.b"] == "mine" for row in deduped)
    assert row_multiset(
        (row.doc_id, len(row.text), len(row.removed_lines)) for row in deduped
    ) == row_multiset(
        [(1, 3, 1), (1, 3, 1), (2, 0, 1), (3, 3, 0), (3, 0, 1), (None, 2, 49_999)]
    )


def test_avoids_shuffling_unchanged_documents_when_lookup_exceeds_broadcast_limit(
    crowded_session, monkeypatch, tmp_path
):
    monkeypatch.setattr(sparse_join, "MAX_BROADCAST_BYTES", 1_000)
    texts = dict(
        enumerate(
            generate_near_duplicate_texts(seed=5)
            + [generate_text(12, -n) for n in range(1, 1_000)]
        )
    )
    docs_df = stored_documents(crowded_session, tmp_path, texts.items())
    deduped_df = dedup_lines(docs_df, frequency_bits=16)
    assert 0 < count_shuffled_rows(deduped_df) < len(texts) / 5
    removed_lines = [
        (row.doc_id, line_idx)
        for row in deduped_df.collect()
        for line_idx in row.removed_lines
    ]
    assert row_multiset(removed_lines) == row_multiset(
        repeated_lines(texts)
    ) and deduped_df.count() == len(texts)
