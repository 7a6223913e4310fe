"""Test benchmark matching against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from chatpulse.llm import jobs
from chatpulse.llm.decontamination import drop_contaminated, with_benchmark_matches
from chatpulse.llm.tables import BENCHMARK, DOCUMENTS
from chatpulse.llm.window_search import HammingIndex, ItemIndex, Passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset


def similarity(a, b):
    def shingle_weights(words):
        shingles = Counter(zip(*(words[shift:] for shift in range(5))))
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in shingles.items()}
        )

    return (shingle_weights(a) & shingle_weights(b)).total() / (
        shingle_weights(a) | shingle_weights(b)
    ).total()


def hamming_distance(a, b):
    def simhash_bits(words):
        hashes = Passages.of([" ".join(words)]).hashes.tolist()
        return [
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        ]

    return sum(x != y for x, y in zip(simhash_bits(a), simhash_bits(b)))


@pytest.mark.parametrize("radius", [0, 1, 6, 11])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(300)
    ]
    groups = np.arange(300) % 3
    fingerprints = np.array(values, np.uint64)
    index = HammingIndex(fingerprints, groups, radius)
    matches = np.concatenate(
        list(index.near(fingerprints ^ np.array(flip_masks, np.uint64), groups))
    )
    assert set(map(tuple, matches.tolist())) == {
        (radius, n, n) for n in range(0, 300, 2)
    }
    assert not any(map(len, index.near(fingerprints, groups + 1)))


@pytest.mark.parametrize(("radius", "threshold"), [(11, 0.8), (5, 0.5)])
def test_window_pruning_preserves_all_matches(radius, threshold):
    rng = random.Random(radius)
    items = [generate_text(size, size).split() for size in (5, 14, 30, 31, 70)]
    texts = [[]]
    for text_idx in range(60):
        passage = list(rng.choice(items))
        edit_pos = rng.choice([0, len(passage) - 1, rng.randrange(len(passage))])
        passage[edit_pos : edit_pos + rng.randrange(3)] = ["edit"] * rng.randrange(2)
        prefix, suffix = (
            generate_text(rng.choice([0, 0, 9]), 99 * side + text_idx)
            for side in (1, 2)
        )
        texts.append(prefix.split() + passage + suffix.split())

    expected = {}
    for text_idx, words in enumerate(texts):
        for item_idx, item_words in enumerate(items):
            for start in range(max(len(words) - len(item_words), 0), -1, -1):
                score = similarity(
                    window := words[start : start + len(item_words)], item_words
                )
                if score >= expected.get((text_idx, item_idx), [threshold])[-1]:
                    if (distance := hamming_distance(window, item_words)) <= radius:
                        expected[text_idx, item_idx] = (
                            start,
                            start + len(window),
                            distance,
                            score,
                        )

    index = ItemIndex(Passages.of(list(map(" ".join, items))), 5, radius, threshold)
    matches = index.search(Passages.of(list(map(" ".join, texts))))
    assert {match[:2]: match[2:] for match in matches} == expected
    assert any(match.similarity < 1 for match in matches)


def test_job_flags_exactly_the_contaminated_documents(spark, larger_sample_dir):
    def collect_normalized_texts(df):
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold()))
            for row in df.collect()
        }

    items = collect_normalized_texts(BENCHMARK.read(spark, larger_sample_dir))
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id in sorted(items) if items[item_id] in text
        )
        for doc_id, text in collect_normalized_texts(
            DOCUMENTS.read(spark, larger_sample_dir)
        ).items()
    }
    rows = jobs.benchmark_contamination(spark, larger_sample_dir).collect()
    assert {row.doc_id: row["items"] for row in rows} == expected
    assert any(expected.values()) and all(
        row.contaminated == bool(row["items"]) for row in rows
    )


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_matches_edge_case_inputs_regardless_of_block_size(spark, block_bytes):
    question = f"Stra\u00dfe {generate_text(30, 1)}"
    answer = generate_text(20, 2)
    items = [
        (1, question),
        (1, question),
        (None, answer),
        (3, "two words"),
        (4, None),
        (5, "?!"),
    ]
    reformatted_question = "\u201c" + question.upper().replace(" ", ",\n") + "\u201d"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(400_000, 3)} {answer}{reformatted_question}",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, items, BENCHMARK.schema)
    result_df = with_benchmark_matches(docs_df, benchmark_df, block_bytes=block_bytes)
    matched_df = result_df.filter("size(matches) > 0").select(
        "doc_id", "matches.item_id"
    )
    assert dict(matched_df.collect()) == {
        texts.index(" Two\twords\n"): [3],
        len(texts) - 1: [None, 1],
    }


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    clean_rows = [(1, generate_text(40, 1)), (1, generate_text(40, 1)), (None, None)]
    item = generate_text(20, 2)
    docs_df = with_conflicting_columns(
        table(spark, [*clean_rows, (1, item), (None, item)]), "matches"
    )
    filtered_df = drop_contaminated(
        docs_df, table(spark, [(7, item)], BENCHMARK.schema)
    )
    assert row_multiset(filtered_df) == row_multiset(
        with_conflicting_columns(table(spark, clean_rows), "matches")
    )
    assert row_multiset(
        drop_contaminated(docs_df, table(spark, [], BENCHMARK.schema))
    ) == row_multiset(docs_df)
