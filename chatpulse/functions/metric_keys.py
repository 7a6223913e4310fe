"""Format and parse metric records: a `SERIES@START->END` key and a base-10 count as the value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    replace,
    substring_index,
)

from chatpulse.functions.epoch import as_column

# Up to 18 digits always fit in a bigint.
_NUMBER = "[0-9]{1,18}"


def format_key(
    series: Column | str, start_ms: Column | str, end_ms: Column | str
) -> Column:
    """Build the record key for a series and window. The series name is not escaped."""
    start = as_column(start_ms).cast("string")
    end = as_column(end_ms).cast("string")
    return concat(series, lit("@"), start, lit("->"), end)


def is_well_formed(key: Column | str, value: Column | str) -> Column:
    """Check whether a record can be parsed. Returns false, not null, for a null key or value."""
    is_valid_key = as_column(key).rlike(rf"@{_NUMBER}->{_NUMBER}\z")
    is_valid_value = as_column(value).rlike(rf"\A{_NUMBER}\z")
    return coalesce(is_valid_key & is_valid_value, lit(False))


def parse_key_series(key: Column | str) -> Column:
    """Extract the series name. Splits on the last `@`, as group names may contain `@` and `->`."""
    return left(key, length(key) - length(_extract_window_bounds(key)) - 1)


def parse_key_start_ms(key: Column | str) -> Column:
    """Extract the window start from a well-formed key."""
    return substring_index(_extract_window_bounds(key), "->", 1).try_cast("bigint")


def parse_key_end_ms(key: Column | str) -> Column:
    """Extract the window end from a well-formed key."""
    return substring_index(key, "->", -1).try_cast("bigint")


def format_log_line(key: Column | str, value: Column | str) -> Column:
    """Format a record as a single `key->value` log line, escaping line breaks."""
    line = concat(key, lit("->"), value)
    return replace(replace(line, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))


def _extract_window_bounds(key: Column | str) -> Column:
    return substring_index(key, "@", -1)
