"""Test that conversation formatting round-trips losslessly. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from chatpulse.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_conversations,
)
from chatpulse.llm.tables import CONVERSATIONS
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import row_multiset

TEXT_FRAGMENTS = [
    *r"<turn> </turn> <sep> <|end|> \ <\ < turn> $1".split(),
    "\n",
    "\U0001f680",
]


def generate_adversarial_turns(count, seed):
    rng = random.Random(seed)
    return [
        (
            rng.choice([None, 1, 1, 1, *range(2, 20)]),
            rng.choice([None, -3, 0, 0, 1, 2, 7, 2**40]),
            rng.choice([None, "user", "assistant", "assistant", "a<sep>\\"]),
            rng.choice(
                [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))] * 5]
            ),
        )
        for _ in range(count)
    ]


def group_ordered_turns(rows) -> dict:
    conversations = defaultdict(list)
    keyed_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(keyed_rows, key=lambda row: row[:4]):
        conversations[conv_id].append((role, text))
    return conversations


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "\u00e9</turn>\\"), (1, 0, "user", "\U0001f680")]
    formatted = format_conversations(table(spark, rows, CONVERSATIONS.schema)).first()
    answer = "\u00e9<\\/turn>\\\\"
    assert (
        formatted.text
        == f"<turn>user<sep>\U0001f680</turn><turn>assistant<sep>{answer}</turn>"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        answer
    ]


@pytest.mark.parametrize(
    ("template", "max_turns"),
    [(ChatTemplate(), 512), (ChatTemplate("<|go|>", "<|s|>", "<|end|>"), 3)],
)
def test_adversarial_turns_round_trip(spark, template, max_turns):
    rows = generate_adversarial_turns(200, seed=1)
    rows += [*rows[:20], (99, 0, "assistant", "\u00e9\\" * 1_000_000)]
    turns_df = with_conflicting_columns(
        table(spark, rows, CONVERSATIONS.schema), "part", "turns", "block"
    )
    formatted_df = format_conversations(turns_df, template, max_turns=max_turns)

    actual = defaultdict(list)
    expected = group_ordered_turns(rows)
    for part in parse_conversations(formatted_df, template).orderBy("part").collect():
        assert part.text.count(template.turn_end) == len(part.turns) <= max_turns
        assert part.loss_text == "".join(
            text for role, text in part.turns if role == "assistant"
        )
        assert part.is_whole == (len(expected[part.conv_id]) <= max_turns)
        actual[part.conv_id] += part.turns
    assert actual == expected

    def expected_digests(conv_id, turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        return conv_id, len(turns), full_hash, len(loss_text), loss_hash

    digests_df = compute_conversation_digests(formatted_df, template).drop(
        "formatted_chars"
    )
    assert row_multiset(digests_df) == row_multiset(
        expected_digests(*pair) for pair in expected.items()
    )


@pytest.mark.parametrize(("rows", "lengths"), [([], []), ([(None,) * 4], [(None, 18)])])
def test_handles_empty_input_and_null_turns(spark, rows, lengths):
    digests_df = compute_conversation_digests(
        format_conversations(table(spark, rows, CONVERSATIONS.schema))
    )
    assert digests_df.select("conv_id", "formatted_chars").collect() == lengths


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="three different tags"):
        ChatTemplate("##", "<sep>", "###")
