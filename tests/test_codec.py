"""Test strict JSON decoding and encoding. The malformed payloads are synthetic."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from chatpulse.operators import codec
from chatpulse.operators.log_quality import BadRecordError
from chatpulse.plans import ingest
from chatpulse.sources.inputs import RECORD_SCHEMA
from chatpulse.sources.outputs import load, read_lines
from tests import brute_force, odd_tables
from tests.support import (
    T0,
    Message,
    row_multiset,
    column,
    make_df,
    message,
    encode_payload,
    record,
    write_tables,
)

TIMES = [
    *(
        "0",
        "-0",
        "5",
        "-5",
        "5.9",
        "-5.9",
        "-0.9",
        "1e3",
        "1.5E+3",
        "15e-1",
        "0.05e2",
        "0e99999",
    ),
    *(
        "1e-400",
        "1e400",
        "0.99999999999999999999999",
        "1710278403000.75",
        "1" + "0" * 1200,
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9223372036854775807.9",
        "1e18",
        "1e19",
    ),
    *("-9223372036854775808", "-9223372036854775809", "-9223372036854775808.5"),
    *(
        '"5"',
        '"-5"',
        '"007"',
        '"+5"',
        '" 5"',
        '"5\\n"',
        '"5.0"',
        '"1e3"',
        '""',
        '"-"',
        '"٣"',
    ),
    *(
        '"\\u0035"',
        '"9223372036854775808"',
        '"_5"',
        f'"{"0" * 40}1"',
        "true",
        "null",
        "[5]",
        "{}",
    ),
    *(
        "01",
        "+1",
        "1.",
        ".5",
        "1e",
        "0x1",
        "NaN",
        "Infinity",
        "-Infinity",
        "- 1",
        "1 2",
        "tru",
    ),
]
TEXTS = [
    *(
        "7",
        "1.50",
        "1E5",
        "-0",
        "-0.0",
        "true",
        "null",
        '""',
        '"_"',
        '"{}"',
        '"[1]"',
        '"null"',
    ),
    *(
        '"\\ud83d\\ude42"',
        '"\\/\\b\\u0000"',
        '"\\x"',
        '"\\u12"',
        '"a\tb"',
        "'a'",
        '"\\\\"',
        '"1,"',
    ),
    *(
        "[]",
        '{"a":[1,{"b":2.0}]}',
        '["a",7,1.50,null,false]',
        '[["a"]]',
        "[{}]",
        '["a",]',
        "[,]",
    ),
]
FULL_PAYLOADS = [
    *(
        "{}",
        " {\n}\t\r\n",
        "{}{}",
        "{},{}",
        "{}]",
        "{},",
        "{} x",
        "[{}]",
        '"a"',
        "5",
        " ",
    ),
    *("﻿{}", "{}\x00", "{}\f", "{/**/}", "{1:2}", '{"sender"}', '{"sender":"a",}'),
    *(
        '{sender:"a"}',
        '{"Sender":"a"}',
        '{"":1}',
        '{"\\u0073ender":"a"}',
        '{"_sender":"a"}',
    ),
    *(
        '{"sender":{},"sender":"b"}',
        '{"sender":"a","sender":null}',
        '{"sender":"a","sender":[]}',
    ),
    *('{"topics":"x","other":1}', '{"other":[1,]}', '{"corrupt":1}'),
    *('{"marker":true}', '{},{"marker":true}]}', '{}],"items":[{}'),
]


def assert_decodes_like_brute_force(spark, payloads):
    records_df = make_df(
        spark,
        [record(*offset_and_payload) for offset_and_payload in enumerate(payloads)],
        RECORD_SCHEMA,
    )
    decoded_df = codec.decode_records(records_df).orderBy("record_offset")
    actual = decoded_df.select("error", *codec.MESSAGE_COLUMNS).collect()
    expected = [brute_force.decode(payload) for payload in payloads]
    for payload, row, fields in zip(payloads, actual, expected, strict=True):
        assert tuple(row) == fields, payload

    invalid_offsets = [offset for offset, fields in enumerate(expected) if fields[0]]
    assert (
        column(codec.find_invalid_records(records_df), "record_offset")
        == invalid_offsets
    )


def test_decode_classifies_errors_and_coerces_types(spark):
    cases = [
        (None, ("empty", None, None, None)),
        (b'{"sender":"a"', ("malformed", None, None, None)),
        (b'{"topics":"x","extra":1}', ("unknown_field", None, None, None)),
        (b'{"sender":{"a":1}}', ("wrong_type", None, None, None)),
        (b'{"sender":1.50,"timestamp":"5"}', (None, "1.50", 5, "quoted")),
        (b'{"sender":"a","timestamp":-5.9}', (None, "a", -5, "number")),
        (b'{"sender":"a"}', (None, "a", 0, "absent")),
    ]
    records_df = make_df(
        spark,
        [record(offset, case[0]) for offset, case in enumerate(cases)],
        RECORD_SCHEMA,
    )
    decoded_df = codec.decode_records(records_df).select(
        "error", "sender", "timestamp_ms", "time_form"
    )
    assert row_multiset(decoded_df) == row_multiset(case[1] for case in cases)


def test_decode_matches_brute_force_on_edge_case_payloads(spark):
    texts = FULL_PAYLOADS + [f'{{"timestamp":{value}}}' for value in TIMES]
    texts += [
        f'{{"{name}" : {value} }}' for name in ("content", "topics") for value in TEXTS
    ]
    invalid_utf8_bytes = (b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80")
    invalid_utf8_payloads = [b'{"sender":"%s"}' % raw for raw in invalid_utf8_bytes]
    payloads = (
        [text.encode() for text in texts]
        + invalid_utf8_payloads
        + ["{}".encode("utf-16-le")]
    )
    assert_decodes_like_brute_force(spark, payloads + odd_tables.EDGE_CASE_PAYLOADS)


def test_decode_matches_brute_force_on_fuzzed_payloads(spark):
    rng, payloads = random.Random(5), []
    for _ in range(6_000):
        field_names = rng.choices(brute_force.FIELDS, k=rng.randrange(4))
        values = ['"a\\"b"', "12", "-1.5e2", "null", '["x", 3]', '{"k":[true]}', '"4"']
        chars = list(
            "{"
            + ",".join(f'"{name}":{rng.choice(values)}' for name in field_names)
            + "}"
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *'{}[]",:\\ 0-e.']
            )
        payloads.append("".join(chars).encode())
    assert_decodes_like_brute_force(spark, payloads)


def test_decode_does_not_truncate_large_payloads(spark):
    payload = encode_payload(
        message(1, "ann", 0, ["g"] * 50_000, content='"quoted" 12,\n' * 100_000)
    )
    assert_decodes_like_brute_force(
        spark, [payload, payload.replace(b'"ann"', b"7"), payload[:900_000]]
    )


def test_encode_produces_compact_json_with_minimal_escaping(spark):
    row = Message(1, None, 'é"\\/\n\x1f\x7f\U0001f680', -5, ["a", None], "")
    assert codec.encode_messages(make_df(spark, [row])).first().payload == (
        '{"sender":null,"content":"é\\"\\\\/\\n\\u001F\x7f\U0001f680",'
        '"timestamp":-5,"topics":["a",null],"topic":""}'
    )


def test_encode_decode_round_trip(spark):
    rows = odd_tables.messages(300, seed=2)
    encoded_df = codec.encode_messages(make_df(spark, rows))
    binary_df = encoded_df.withColumn("payload", col("payload").cast("binary"))
    assert row_multiset(codec.decode_valid_messages(binary_df)) == row_multiset(rows)


LOG = [
    record(1, message(0, "ann", 0)),
    record(2, b"{oops"),
    record(3, message(0, "bob", 0)),
    record(9, message(0, "cy", 0), partition=1),
]


def test_strict_decode_error_includes_partition_and_offset(spark):
    messages_df = codec.decode_valid_messages(
        make_df(spark, LOG, RECORD_SCHEMA), fail_on_error=True
    )
    assert messages_df.filter("partition_id = 1").count() == 1
    with pytest.raises(
        SparkRuntimeException, match="malformed payload in partition 0 at offset 2"
    ):
        messages_df.filter("sender = 'cy'").count()


def test_ingest_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, chat_records=LOG)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        ingest.ingest_messages(spark, data_dir, output_dir)
    assert column(load(spark, f"{output_dir}/records", "messages"), "sender") == [
        "ann",
        "bob",
        "cy",
    ]
    quarantine_df = load(spark, f"{output_dir}/records", "quarantine")
    errors_df = quarantine_df.select("record_offset", "payload", "error")
    assert errors_df.collect() == [(2, b"{oops", "malformed")]


def test_strict_ingest_raises_or_stops_each_partition_at_first_error(spark, tmp_path):
    data_dir = write_tables(tmp_path, chat_records=LOG)
    output_dir = tmp_path / "out"
    with pytest.raises(BadRecordError, match="partition 0 at offset 2"):
        ingest.ingest_until_first_error(
            spark, data_dir, str(output_dir), fail_on_error=True
        )
    assert not output_dir.exists()

    ingest.ingest_until_first_error(spark, data_dir, str(output_dir))
    assert column(load(spark, f"{output_dir}/messages"), "sender") == ["ann", "cy"]


def test_export_overwrites_previous_output(spark, tmp_path):
    for sender in ("ann", "bob"):
        rows = [message(1, sender, 0, content="a\nb")]
        data_dir = write_tables(tmp_path / sender, chat_messages=rows)
        ingest.export_messages_json(spark, data_dir, f"{tmp_path}/out")
    lines_df = read_lines(spark, f"{tmp_path}/out/export")
    assert column(lines_df, "value") == [
        f'{{"sender":"bob","content":"a\\nb","timestamp":{T0},"topics":["news"],"topic":"lobby"}}'
    ]
