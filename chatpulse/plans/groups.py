"""Chat group reports built from the message archive."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import group_links, groups
from chatpulse.sources.inputs import ARCHIVE


def top_groups(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Rank the most mentioned groups in each 10-second window."""
    return groups.top_groups(ARCHIVE.read(spark, data_dir), limit)


def rising_groups(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Rank the groups whose mentions grew most from one minute to the next."""
    return groups.find_trending_groups(ARCHIVE.read(spark, data_dir), limit)


def group_top_senders(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Rank each group's senders by daily mentions to show whether one sender drives a trend."""
    return groups.find_top_senders(ARCHIVE.read(spark, data_dir), limit)


def group_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users for each group, per 60-second window sliding by 10 seconds."""
    return groups.count_active_users_by_group(ARCHIVE.read(spark, data_dir))


def group_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-mention counts and Jaccard similarity for pairs of groups."""
    return group_links.count_co_mentions(ARCHIVE.read(spark, data_dir))


def group_clusters(
    spark: SparkSession, data_dir: str, min_together: int = 2, min_overlap: float = 0.05
) -> DataFrame:
    """Cluster frequently co-mentioned groups so that their trends can be analysed together."""
    return group_links.cluster_groups(
        ARCHIVE.read(spark, data_dir), min_together, min_overlap
    )


def group_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each group's influence based on sender transitions between groups."""
    return group_links.compute_group_influence(ARCHIVE.read(spark, data_dir))
