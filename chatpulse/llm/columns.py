"""Shared column expressions and join helpers for the corpus operators. All run in the JVM."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from chatpulse.functions.epoch import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Tokenize `text` on ASCII whitespace. Returns an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_safe_hash(*cols: Column | str) -> Column:
    """Compute a 64-bit hash that, unlike plain `xxhash64`, depends on which columns are null."""
    return xxhash64(*cols, *(isnull(col) for col in cols))


def hash_row(df: DataFrame) -> Column:
    """Compute a 128-bit row hash. Maps are cast to strings because Spark cannot hash them."""
    typed_cols = [
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    cols = [col.cast("string") if "map<" in dtype else col for col, dtype in typed_cols]
    return struct(
        *(null_safe_hash(lit(salt), *cols).alias(salt) for salt in ("high", "low"))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if used per array element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(array: Column) -> Column:
        last_step = log2(size(array) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), array, add_shifted)

    return let(values, scan)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a name that neither matches nor is a prefix of any column name in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` to `df` with null-safe equality, avoiding column name collisions.

    `on` maps each join key in `lookup_df` to a column or expression in `df`. Non-key columns of
    `lookup_df` are added to the result, overwriting columns with the same name.
    """
    prefix = get_unused_column_name(df)
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    conditions = [
        as_column(value).eqNullSafe(F.col(prefix + key)) for key, value in on.items()
    ]
    value_cols = {
        name: F.col(prefix + name) for name in lookup_df.columns if name not in on
    }
    return (
        df.join(prefixed_df, conditions, how)
        .withColumns(value_cols)
        .drop(*prefixed_df.columns)
    )


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets a sort needs to hash evenly across shuffle partitions."""
    return min(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), 2**16)
