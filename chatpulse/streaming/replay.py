"""Replay a stored table to streaming jobs in a given order.

Rows are unordered across a table's files, and a file stream reads whole files. The table is
therefore *staged*: rewritten as consecutive slices that are moved into the stream's source folder
one at a time. Each staging attempt has its own folder and is committed by writing a manifest of its
input files. A later replay stages only the files that are not in any manifest.
"""

import json
import math
import time
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, percentile_approx, pmod, xxhash64

from chatpulse.functions.search import count_below
from chatpulse.sources.files import Folder, escape_glob
from chatpulse.sources.inputs import InputTable, batch_bytes
from chatpulse.sources.workspace import materialize_lookup_table

_MIN_SLICES = 2
_MANIFEST = "_INPUTS"


def replay_table(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    path: str,
    order_by: str,
    within: Sequence[str] = (),
    slices: int | None = None,
) -> Iterator[DataFrame]:
    """Yield a stream of the table once per slice, each time with one more slice available.

    Run the jobs until they have caught up before advancing the iterator; they then resume from
    their checkpoints. No row arrives in an earlier batch than one with a lower `order_by` and the
    same `within` values. By default, `slices` is derived from the input and cluster sizes.

    Reusing `path` resumes an interrupted replay, then continues with any files added to the table
    since. As with any file stream, files must not be modified once they have been added.
    """
    folder = Folder(spark, path)
    _stage_new_files(spark, table, data_dir, folder, order_by, within, slices)
    Folder(spark, f"{path}/released").create()

    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    stream = reader.parquet(f"{path}/released")
    pending_slices = sorted(
        (staging_id, int(name.removeprefix("slice=")))
        for staging_id in _read_manifests(folder)
        for name in folder.names(f"staged/{staging_id}")
        if name.startswith("slice=")
    )
    for staging_id, slice_id in pending_slices:
        folder.move(
            f"staged/{staging_id}/slice={slice_id}", f"released/{staging_id}-{slice_id}"
        )
        yield stream
    if not pending_slices:
        yield stream


def _read_manifests(folder: Folder) -> dict[str, dict]:
    """Return the manifest (input `files` and total `bytes`) of each committed staging attempt."""
    staging_ids = folder.names("staged")
    raw_manifests = {
        name: folder.read_text(f"staged/{name}/{_MANIFEST}") for name in staging_ids
    }
    return {
        name: json.loads(text)
        for name, text in raw_manifests.items()
        if text is not None
    }


def _stage_new_files(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    folder: Folder,
    order_by: str,
    within: Sequence[str],
    slices: int | None,
) -> None:
    manifests = _read_manifests(folder).values()
    staged_files = {file for manifest in manifests for file in manifest["files"]}
    new_files = sorted(set(table.read(spark, data_dir).inputFiles()) - staged_files)
    if not new_files:
        return
    size = table.size_bytes(spark, data_dir) - sum(
        manifest["bytes"] for manifest in manifests
    )
    slices = slices or max(math.ceil(size / batch_bytes(spark)), _MIN_SLICES)
    df = spark.read.schema(table.schema).parquet(
        *(escape_glob(unquote(uri)) for uri in new_files)
    )

    sliced = _repartition_slices(_with_slice(df, slices, order_by, within), slices)
    staging_dir = f"staged/{len(manifests):08d}_{time.time_ns()}"
    sliced.write.partitionBy("slice").parquet(f"{folder.path}/{staging_dir}")
    folder.write_text(
        f"{staging_dir}/{_MANIFEST}", json.dumps({"files": new_files, "bytes": size})
    )


def _repartition_slices(sliced: DataFrame, slices: int) -> DataFrame:
    """Shuffle each slice into one hash bucket per core to limit the number of output files.

    Buckets grow with the table, and several can hash to one partition. Rebalancing lets adaptive
    query execution split any partition that exceeds Spark's advisory size across several tasks.
    """
    num_cores = sliced.sparkSession.sparkContext.defaultParallelism
    bucketed = sliced.withColumn(
        "_lane", pmod(xxhash64(*sliced.columns), lit(num_cores))
    )
    return bucketed.hint("rebalance", slices * num_cores, "slice", "_lane").drop(
        "_lane"
    )


def _with_slice(
    df: DataFrame, slices: int, order_by: str, within: Sequence[str]
) -> DataFrame:
    """Add a `slice` column, using approximate quantiles of `order_by` as the boundaries."""
    quantiles = [i / slices for i in range(1, slices + 1)]
    boundaries = df.groupBy(*within).agg(
        percentile_approx(order_by, quantiles).alias("_cuts")
    )
    if within:
        with_boundaries = df.join(materialize_lookup_table(boundaries), list(within))
    else:
        with_boundaries = df.withColumn("_cuts", boundaries.scalar())
    slice_id = least(count_below(col("_cuts"), col(order_by), slices), lit(slices - 1))
    return with_boundaries.select(*df.columns, slice_id.alias("slice"))
