"""Jobs that run the corpus operators on a data directory and report on every input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from chatpulse.llm.columns import null_to_empty
from chatpulse.llm.decontamination import with_benchmark_matches
from chatpulse.llm.line_dedup import dedup_lines
from chatpulse.llm.mixing import assign_round_robin_weights, plan_mix
from chatpulse.llm.near_dedup import find_near_duplicate_groups
from chatpulse.llm.quality_classifier import score_quality, train_quality_model
from chatpulse.llm.quality_rules import evaluate_quality_rules
from chatpulse.llm.secret_scan import PATTERNS, scan_secrets
from chatpulse.llm.sharding import assign_shards
from chatpulse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from chatpulse.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules

SHARDS = 8
MIN_GOOD_SCORE = 0.3
FOLDS = 5

# Host, path and verdict of the default URL rules.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the default rules. Unmatched URLs are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    verdicts = evaluate_url_rules(
        PAGES.read(spark, data_dir), rules.toDF("host", "path", "verdict")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir, spread=True))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with source weights 1, 2, 3, 1, ..."""
    weights = assign_round_robin_weights(DOCUMENTS.read(spark, data_dir))
    plan = plan_mix(DOCUMENTS.read(spark, data_dir, spread=True), weights)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate lines removed, along with the removed line numbers."""
    deduplicated = dedup_lines(DOCUMENTS.read(spark, data_dir, spread=True))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail verdict and any failure reasons."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = evaluate_quality_rules(DOCUMENTS.read(spark, data_dir, spread=True))
    outliers = array_join("outliers", ",").alias("outliers")
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", outliers)


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by row count, with each record's size and checksum."""
    content = null_to_empty("text").cast("binary")
    records = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        "source",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash those of known kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(DOCUMENTS.read(spark, data_dir, spread=True)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs = DOCUMENTS.read(spark, data_dir, spread=True)
    return with_benchmark_matches(docs, BENCHMARK.read(spark, data_dir)).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        concat_ws(",", col("matches.item_id").cast("array<string>")).alias("items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one fifth of the ids held out, then score every document."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = DOCUMENTS.read(spark, data_dir, spread=True)
    model = train_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
