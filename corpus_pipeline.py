"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage reads the previous stage's output and derives its thresholds, groups and targets from
that alone. The first stage drops null, empty and short texts, and the second deduplicates rows.
Source mixing intentionally repeats some documents. Extra columns are passed through, except that
`shard` and `slot` are overwritten. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.llm.decontamination import drop_contaminated
from chatpulse.llm.jobs import SHARDS
from chatpulse.llm.mixing import assign_round_robin_weights, mix_sources
from chatpulse.llm.near_dedup import drop_near_duplicates
from chatpulse.llm.quality_rules import drop_low_quality
from chatpulse.llm.sharding import assign_shards
from chatpulse.llm.tables import BENCHMARK, DOCUMENTS
from chatpulse.sources.workspace import job_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources so their word counts match the weights 1, 2, 3, 1, ..."""
    return mix_sources(docs, assign_round_robin_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot`, preserving the source mix in every shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each result as Parquet in a new shared folder."""
    output_dir = job_folder(spark, "corpus_pipeline")
    docs = DOCUMENTS.read(spark, sf_dir, spread=True)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
