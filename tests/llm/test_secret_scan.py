"""Tests for secret detection, with Python reference regexes and entropy helpers.

All keys, tokens and passwords in this file are fake.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from chatpulse.llm import jobs
from tests.llm.corpus import write_tables

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
KNOWN_KINDS = [
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FAKE_API_KEY = "q7Zp2LmX9vRt4KcW8nYb3HdJ6sFg"


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def peak(text, window_size):
    return max(
        (
            entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        ),
        default=None,
    )


def generate_text_with_secrets(seed):
    rng = random.Random(seed)
    fragments = [*'Token secret API_KEY paſswd = " \U0001f680 AKIA'.split(), ": ", " "]
    alphabets = [
        "0123456789abcdef",
        "ab",
        string.ascii_uppercase + "234567",
        FAKE_API_KEY + "+/-",
    ]
    for alphabet in alphabets:
        length = rng.choice([7, 8, 11, 12, 31, 32, 50])
        fragments.append("".join(rng.choices(alphabet, k=length)))
    return "".join(rng.choices(fragments, k=60))


def test_assignment_span_includes_name_but_detection_depends_on_value(spark, tmp_path):
    text = f'\U0001f680 password=1234567 Token = "{"a" * 32}"'
    findings_df = jobs.secret_findings(
        spark, write_tables(tmp_path, documents=[(1, text)])
    )
    spans = "assign:19:60,hex:28:60"
    assert findings_df.collect() == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]
