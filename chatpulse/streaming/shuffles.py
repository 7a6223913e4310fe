"""Scale the shuffle partition count inside a batch handler to the size of the batch.

A stream keeps the number of shuffle partitions that it first started with, by default one per core.
Adaptive query execution coalesces small partitions of an aggregate or a window, but never splits
large ones.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PARTITIONS = "spark.sql.shuffle.partitions"
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


@contextmanager
def shuffles_sized_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily use enough partitions to shuffle `size` bytes at Spark's advisory partition size.

    Pass the micro-batch's session: it is private to that query, so no other job is affected.
    """
    original_partitions = spark.conf.get(_PARTITIONS)
    required_partitions = math.ceil(size / _advisory_bytes(spark))
    spark.conf.set(_PARTITIONS, max(int(original_partitions), required_partitions))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, original_partitions)


def _advisory_bytes(spark: SparkSession) -> int:
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(_ADVISORY_SIZE).lower()
    ).groups()
    return int(number) * _UNITS[unit]
