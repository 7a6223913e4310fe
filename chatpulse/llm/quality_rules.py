"""Filter out documents that are outliers within their language and source.

Typical word length and uppercase ratio vary by language and source, so fixed thresholds either
accept low-quality text or remove entire sources. Instead, each signal's thresholds are a multiple
of the interquartile range beyond its quartiles (Tukey's fences). Groups without outliers are kept
in full.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from chatpulse.llm import quantiles
from chatpulse.llm.columns import (
    WORD_PATTERN,
    join_lookup,
    null_safe_hash,
    let,
    null_to_empty,
    extract_words,
)
from chatpulse.llm.sparse_join import join_sparse_lookup
from chatpulse.sources.workspace import materialize_lookup_table, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_WIDTH = 3.0
MIN_GROUP_SIZE = 100

_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_WINDOW_WORDS = 3
_START_BITS = 31
_GROUP = ("lang", "source")
_QUARTILES = {"q1": 0.25, "q3": 0.75}


class QualitySignal(NamedTuple):
    """A quality metric defined as the ratio of two counts from `compute_text_counts`.

    `min_spread` is a floor on the interquartile range, so a signal that is nearly constant within
    a group does not flag tiny deviations as outliers.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        """Return the ratio for a row of counts, or null if the denominator is zero."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.14),
)


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null input.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (lines containing a word), `n_dup_lines` (those that duplicate an earlier line) and
    `n_repeat_words` (words covered by a trigram that occurs more than once).
    """
    text = null_to_empty(text)

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(_CAPITAL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(extract_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams, finding duplicates by sorting.

    Integers sort much faster than strings, so each n-gram is first packed into one integer: hash
    in the high bits, start index in the low bits. Only n-grams that share a hash are then sorted
    and compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    encoded_ngrams = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), encode_ngram
    )
    candidates = _filter_to_duplicates(
        encoded_ngrams, lambda encoded: shiftright(encoded, _START_BITS)
    )
    repeated = _filter_to_duplicates(
        transform(candidates, decode_ngram), lambda entry: entry["window"]
    )
    total = let(sort_array(repeated["start"]), count_covered_words)
    return when(size(words) > _WINDOW_WORDS, total).otherwise(0)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements with a duplicate `key`. Sorting must make equal keys adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_sorted)


def evaluate_quality_rules(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    fence_width: float = FENCE_WIDTH,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `text_hash`, counts and rule results for each document.

    `base_failed` flags documents with fewer than 50 words or more than half their words repeated,
    including null and empty texts. Thresholds are computed from the remaining documents, and
    `outliers` lists the signals that violate them. `kept` is true if both checks pass.

    A (language, source) group with fewer than `min_group_size` such documents falls back to
    language-level thresholds, and a language with too few falls back to corpus-level thresholds.
    Null is treated as a separate language or source. Duplicate rows are counted and evaluated
    individually. Other columns are ignored.
    """
    raw_counts = docs.select(
        "doc_id",
        *_GROUP,
        null_safe_hash("text").alias("text_hash"),
        inline(array(compute_text_counts("text"))),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    counts = materialize(raw_counts).withColumn("base_failed", base_failed)

    thresholds = compute_adaptive_thresholds(
        counts.filter(~base_failed), signals, fence_width, min_group_size
    )
    threshold_map = map_from_entries(
        collect_list(struct("signal", struct("lower", "upper")))
    )
    group_thresholds = materialize_lookup_table(
        thresholds.groupBy(*_GROUP).agg(threshold_map.alias("limits"))
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = try_element_at("limits", lit(signal.name))
        return when(
            ~signal.value().between(bounds["lower"], bounds["upper"]), signal.name
        )

    return (
        join_lookup(counts, group_thresholds, dict(zip(_GROUP, _GROUP)))
        .withColumn("outliers", array_compact(array(*map(flag_outlier, signals))))
        .withColumn("kept", ~base_failed & (size("outliers") == 0))
        .drop("limits")
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Drop documents rejected by `evaluate_quality_rules` with `settings`, keeping the schema."""
    join_keys = {
        "doc_id": "doc_id",
        "lang": "lang",
        "source": "source",
        "text_hash": null_safe_hash("text"),
    }
    rejected = (
        evaluate_quality_rules(docs, **settings).filter(~col("kept")).select(*join_keys)
    )
    return join_sparse_lookup(docs, rejected.distinct(), join_keys, "left_anti")


def compute_adaptive_thresholds(
    counts: DataFrame,
    signals: Sequence[QualitySignal],
    fence_width: float,
    min_group_size: int,
) -> DataFrame:
    """Compute the `lower` and `upper` thresholds for each `lang`, `source` and `signal`."""
    signal_values = counts.select(
        *_GROUP, *(signal.value().alias(signal.name) for signal in signals)
    )
    unpivoted = signal_values.unpivot(list(_GROUP), None, "signal", "value")
    sketches = materialize(quantiles.sketch(unpivoted, [*_GROUP, "signal"], "value"))

    def estimate_quartiles(
        group_cols: list[str], output_col: str, min_count: int
    ) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, group_cols), group_cols, _QUARTILES
        )
        reliable_quartiles = when(col("count") >= min_count, struct(*_QUARTILES))
        return estimates.select(*group_cols, reliable_quartiles.alias(output_col))

    quartiles_df = estimate_quartiles([*_GROUP, "signal"], "of_group", min_group_size)
    language_quartiles = estimate_quartiles(
        ["lang", "signal"], "of_language", min_group_size
    )
    quartiles_df = join_lookup(
        quartiles_df, language_quartiles, {"lang": "lang", "signal": "signal"}
    )
    quartiles_df = quartiles_df.join(
        estimate_quartiles(["signal"], "of_corpus", 1), "signal"
    )

    def get_signal_setting(field: str) -> Column:
        names, values = zip(
            *((signal.name, getattr(signal, field)) for signal in signals)
        )
        return map_from_arrays(lit(list(names)), lit(list(values)))[col("signal")]

    quartiles = coalesce("of_group", "of_language", "of_corpus")
    margin = fence_width * greatest(
        quartiles["q3"] - quartiles["q1"], get_signal_setting("min_spread")
    )
    lower = when(
        get_signal_setting("has_lower_limit"), quartiles["q1"] - margin
    ).otherwise(0.0)
    upper = quartiles["q3"] + margin
    return quartiles_df.select(
        *_GROUP, "signal", lower.alias("lower"), upper.alias("upper")
    )
