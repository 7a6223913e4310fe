"""Decode raw JSON records into typed messages, and encode messages back to JSON.

A payload is valid if it is exactly one JSON object in strict UTF-8, with no fields other than
`sender`, `content`, `timestamp`, `topics` and `topic`. Each may be absent or null; duplicate keys
use the last value. Text fields also accept numbers and booleans verbatim; `topics` is an array of
such values or nulls. `timestamp` accepts a number, truncated toward zero, or quoted digits; it must
fit in 64 bits and defaults to 0.
"""

from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)

from chatpulse.functions import payloads

MESSAGE_COLUMNS = ("sender", "content", "timestamp_ms", "topics", "topic")
MESSAGES, QUARANTINE = "messages", "quarantine"

_TEXT_FIELDS = ("sender", "content", "topic")


def decode_records(
    records: DataFrame, fail_on_error: bool = False, repair: bool = False
) -> DataFrame:
    """Decode the binary `payload` column, adding `error`, the message columns and `time_form`.

    `error` is the first match among `empty`, `malformed`, `unknown_field` and `wrong_type`; when it
    is set, the other new columns are null. `time_form` records the timestamp's input format:
    `number`, `quoted` or `absent`. With `fail_on_error`, an invalid record fails the query instead,
    reporting its `partition_id` and `record_offset`. With `repair`, unknown fields are ignored and
    a string value for `topics` is coerced to a single-element array.
    """
    decoded = _build_decode_expr(records.sparkSession, repair)
    if fail_on_error:
        decoded = transform(decoded, _raise_if_invalid)
    # A generator blocks predicate pushdown, so downstream filters cannot repeat or skip parsing.
    text = payloads.utf8_text(col("payload"))
    return records.withColumn("_text", text).select(*records.columns, inline(decoded))


def decode_valid_messages(records: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Return valid records, with `payload` replaced by the decoded message columns."""
    valid = decode_records(records, fail_on_error).filter(col("error").isNull())
    return valid.drop("payload", "error", "time_form")


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return records with an invalid payload, keeping their original columns and adding `error`.

    Cheaper than filtering `decode_records`, because plain payloads are never parsed.
    """
    candidates = records.filter(~payloads.is_plain(payloads.utf8_text(col("payload"))))
    invalid = decode_records(candidates).filter(col("error").isNotNull())
    return invalid.select(*records.columns, "error")


def classify_records(records: DataFrame, repair: bool = False) -> DataFrame:
    """Validate each record once, returning its message columns or its `error` and raw payload."""
    decoded = decode_records(records, repair=repair).drop("time_form")
    return decoded.withColumn("payload", when(isnotnull("error"), col("payload")))


def get_record_destination() -> Column:
    """Return the destination of a `classify_records` row: `MESSAGES` or `QUARANTINE`."""
    return when(isnull("error"), MESSAGES).otherwise(QUARANTINE)


def encode_messages(messages: DataFrame) -> DataFrame:
    """Replace the message columns with a compact JSON `payload` that includes null fields."""
    fields = [
        col(column).alias(name)
        for column, name in zip(MESSAGE_COLUMNS, payloads.FIELDS)
    ]
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return messages.withColumn("payload", payload).drop(*MESSAGE_COLUMNS)


@lru_cache(maxsize=2)
def _build_decode_expr(_spark: SparkSession, repair: bool) -> Column:
    """Build the expression that decodes `_text` into a single-element array of structs.

    The expression is large, so it is cached per session. Each `transform` binds an intermediate
    result, which is then evaluated once, and only for the payloads that take its branch.
    """
    text = col("_text")
    fast_path = transform(array(payloads.parse_plain(text)), _build_plain_message)
    validated = array(payloads.tag_scalars(text))
    for step in (
        _parse_tagged_payload,
        partial(_convert_fields, repair),
        _validate_message,
    ):
        validated = transform(validated, step)
    return (
        when(payloads.is_plain(text), fast_path)
        .when(
            isnull("payload") | (text == ""),
            array(_build_message_struct(error="empty")),
        )
        .otherwise(validated)
    )


def _raise_if_invalid(decoded: Column) -> Column:
    error = decoded["error"]
    error_message = format_string(
        "%s payload in partition %d at offset %d",
        error,
        "partition_id",
        "record_offset",
    )
    return when(error.isNull(), decoded).otherwise(raise_error(error_message))


def _build_message_struct(error: str | None = None, **values: Column) -> Column:
    names = (*MESSAGE_COLUMNS, "time_form")
    columns = [values.get(name, lit(None)).alias(name) for name in names]
    return struct(lit(error).alias("error"), *columns)


def _build_plain_message(fields: Column) -> Column:
    return _build_message_struct(
        **{name: fields[name] for name in (*_TEXT_FIELDS, "topics")},
        timestamp_ms=coalesce(fields["timestamp"], lit(0)),
        time_form=when(fields["timestamp"].isNull(), "absent").otherwise("number"),
    )


def _parse_tagged_payload(tagged: Column) -> Column:
    return struct(
        payloads.parse_tagged(tagged).alias("parsed"),
        payloads.has_unknown_field(tagged).alias("has_unknown_field"),
    )


def _convert_fields(repair: bool, payload: Column) -> Column:
    fields = {
        name: payloads.get_field(payload["parsed"], name) for name in payloads.FIELDS
    }
    topics = fields["topics"]
    has_unknown_field = payload["has_unknown_field"]
    elements = payloads.as_list(topics)
    if repair:
        elements = when(payloads.is_string(topics), array(topics)).otherwise(elements)
        has_unknown_field = lit(False)
    return struct(
        *(value.alias(name) for name, value in fields.items()),
        elements.alias("elements"),
        payloads.as_bigint(fields["timestamp"]).alias("timestamp_ms"),
        payloads.is_one_object(payload["parsed"]).alias("is_one_object"),
        has_unknown_field.alias("has_unknown_field"),
    )


def _validate_message(fields: Column) -> Column:
    timestamp = fields["timestamp"]
    has_wrong_type = (
        exists(array(*(fields[name] for name in _TEXT_FIELDS)), payloads.is_nested)
        | exists(fields["elements"], payloads.is_nested)
        | (fields["topics"].isNotNull() & fields["elements"].isNull())
        | (timestamp.isNotNull() & fields["timestamp_ms"].isNull())
    )
    time_form = when(timestamp.isNull(), "absent").when(
        payloads.is_string(timestamp), "quoted"
    )
    message = _build_message_struct(
        **{name: payloads.as_text(fields[name]) for name in _TEXT_FIELDS},
        topics=transform(fields["elements"], payloads.as_text),
        timestamp_ms=coalesce(fields["timestamp_ms"], lit(0)),
        time_form=time_form.otherwise("number"),
    )
    return (
        when(~fields["is_one_object"], _build_message_struct(error="malformed"))
        .when(fields["has_unknown_field"], _build_message_struct(error="unknown_field"))
        .when(has_wrong_type, _build_message_struct(error="wrong_type"))
        .otherwise(message)
    )
