"""Column expressions for strict parsing of JSON message payloads, entirely in the JVM.

`from_json` alone is too permissive for validation: it ignores trailing text, coerces nested
objects to strings, and normalizes numbers (`1.50` becomes `1.5`). Payloads therefore take one of
two paths:

* Fast path: `is_plain` rules out these cases with a single regular expression. Nearly all payloads
  pass this check and go directly to `parse_plain`.
* Fallback: `tag_scalars` prefixes every string with `_` and quotes every number. After parsing,
  the first character of a value identifies its JSON type, and numbers keep their original
  representation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    try_validate_utf8,
    when,
)

FIELDS = ("sender", "content", "timestamp", "topics", "topic")
PAYLOAD_SCHEMA = "sender string, content string, timestamp bigint, topics array<string>, topic string"

_TAG = "_"
_BIGINT_DIGITS = 19
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRING_BODY = r'(?:[^"\\]++|\\(?s:.))*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def _comma_separated(pattern: str) -> str:
    return rf"{_SPACE}(?:{pattern}{_SPACE}(?:,{_SPACE}{pattern}{_SPACE})*+)?+"


_TEXT = rf"(?:{_STRING}|null)"
_PLAIN_MEMBER = (
    rf'(?:"(?:sender|content|topic)"{_SPACE}:{_SPACE}{_TEXT}'
    rf'|"timestamp"{_SPACE}:{_SPACE}(?:0|[1-9]\d{{0,17}}+)'
    rf'|"topics"{_SPACE}:{_SPACE}(?:null|\[{_comma_separated(_TEXT)}\]))'
)
_PLAIN_PAYLOAD = rf"\A{_SPACE}\{{{_comma_separated(_PLAIN_MEMBER)}\}}{_SPACE}\z"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(payload.cast("string"))


def is_plain(text: Column) -> Column:
    """Check whether `text` is a valid message that needs no type coercion. Never returns null."""
    return coalesce(text.rlike(_PLAIN_PAYLOAD), lit(False))


def parse_plain(text: Column) -> Column:
    """Parse a payload that passes `is_plain` into a `PAYLOAD_SCHEMA` struct."""
    return from_json(text, PAYLOAD_SCHEMA)


def tag_scalars(text: Column) -> Column:
    """Prefix strings and quote numbers, so `{"a": 1.50}` becomes `{"_a": "1.50"}`.

    Valid JSON stays valid and malformed JSON stays malformed.
    """
    tagged_text = regexp_replace(text, rf'"({_STRING_BODY}"?+)', f'"{_TAG}$1')
    number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?={_SPACE}[,\]}}])'
    )
    return regexp_replace(tagged_text, number_pattern, '$1"$2"')


def parse_tagged(tagged_text: Column) -> Column:
    """Parse tagged JSON into a struct for use with `is_one_object` and `get_field`.

    The text is parsed as the first element of an array that ends with a sentinel. The parser only
    reaches the sentinel if there is no trailing content. A payload cannot spoof the sentinel
    because its field name is untagged.
    """
    fields_ddl = ", ".join(f"{_TAG}{name}: string" for name in FIELDS)
    schema = f"items array<struct<{fields_ddl}, marker: boolean>>, corrupt string"
    wrapped = concat(lit('{"items":['), tagged_text, lit(',{"marker":true}]}'))
    return from_json(wrapped, schema, _STRICT_JSON)


def is_one_object(parsed: Column) -> Column:
    """Check whether the parsed text was exactly one well-formed JSON object. Never returns null."""
    items = parsed["items"]
    is_valid = (
        parsed["corrupt"].isNull() & get(items, 0).isNotNull() & get(items, 1)["marker"]
    )
    return coalesce(is_valid, lit(False))


def has_unknown_field(tagged_text: Column) -> Column:
    """Check whether a tagged object has a field that is not in the message schema."""
    known_fields = lit([_TAG + name for name in FIELDS])
    return array_size(array_except(json_object_keys(tagged_text), known_fields)) > 0


def get_field(parsed: Column, name: str) -> Column:
    """Return a field's tagged value (the last for duplicate keys), or null if missing or null."""
    return get(parsed["items"], 0)[_TAG + name]


def is_string(value: Column) -> Column:
    """Check whether a tagged value was originally a JSON string."""
    return value.startswith(_TAG)


def is_nested(value: Column) -> Column:
    """Check whether a tagged value is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def as_text(value: Column) -> Column:
    """Convert a tagged scalar to text, untagging strings and leaving numbers and booleans as is."""
    return when(is_string(value), substr(value, lit(len(_TAG) + 1))).otherwise(value)


def as_list(value: Column) -> Column:
    """Parse a tagged array into its tagged elements. Returns null for non-array values."""
    return from_json(when(value.startswith("["), value), "array<string>")


def as_bigint(value: Column) -> Column:
    """Cast a tagged number or integer string to bigint, truncating toward zero.

    Returns null for any other value or on overflow.
    """
    return when(
        value.rlike(rf"\A{_TAG}?-?\d++\z"), as_text(value).try_cast("bigint")
    ).when(value.rlike(r"\A-?\d"), _extract_integer_part(value))


def _extract_integer_part(number: Column) -> Column:
    """Truncate using string operations, since casting to double or decimal would lose precision."""
    mantissa = regexp_extract(number, r"[\d.]++", 0)
    digits = regexp_replace(mantissa, r"\A[0.]++|\.", "")
    scale = length(regexp_extract(number, r"\.(\d++)", 1))
    exponent = regexp_extract(number, r"[eE](.++)", 1).try_cast("double")
    num_int_digits = length(digits) - scale + coalesce(exponent, lit(0))
    sign = regexp_extract(number, r"\A-", 0)
    return when((digits == "") | (num_int_digits <= 0), lit(0)).when(
        num_int_digits <= _BIGINT_DIGITS,
        concat(sign, rpad(digits, num_int_digits.cast("int"), "0")).try_cast("bigint"),
    )
