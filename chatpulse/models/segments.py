"""Cluster rows into segments by their activity counts using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from chatpulse.sources.workspace import materialize, materialize_with_count


def with_segments(
    profiles: DataFrame, count_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a zero-based `segment` by clustering on `count_cols`; higher segments are more active.

    Counts are heavy-tailed, so each is log1p-transformed and scaled to unit variance. Most rows
    have duplicate counts, so the model is fitted on distinct combinations, weighted by frequency.
    """
    profiles = materialize(profiles)
    log_counts = [log1p(name) for name in count_cols]
    stddevs = profiles.agg(*map(stddev_pop, log_counts)).first()
    scaled = [
        log_count / (stddev or 1.0) for log_count, stddev in zip(log_counts, stddevs)
    ]
    features = array_to_vector(array(*scaled))
    points, point_count = materialize_with_count(
        profiles.groupBy(*count_cols)
        .agg(count("*").alias("weight"))
        .withColumn("features", features)
    )
    if point_count < 2:
        return profiles.withColumn("segment", lit(0))

    model = KMeans(
        k=num_segments, weightCol="weight", maxIter=100, tol=5e-3, seed=1
    ).fit(points)
    activity_levels = [float(center.sum()) for center in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(activity_levels)), key=activity_levels.__getitem__
    )
    segment = (array_position(lit(ranked_clusters), col("prediction")) - 1).cast("int")
    clustered = model.transform(profiles.withColumn("features", features))
    return clustered.select(*profiles.columns, segment.alias("segment"))
