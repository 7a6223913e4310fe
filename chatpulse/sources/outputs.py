"""Parquet output tables with atomic overwrite, append and upsert."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from chatpulse.sources.versions import PART, VersionedFolder, written_version

COMPACT_AFTER_WRITES = 24

PartFilter = Callable[[str], bool]


class Table:
    """A versioned table that supports appends and full overwrites.

    Streaming jobs pass their batch id as `version`, which makes each write idempotent. `part` is an
    optional partition expression, such as the day; partitions are stored, read and compacted
    independently. `gather` rebalances the data to write fewer files per partition, at the cost of a
    shuffle that is not worthwhile for two or three partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
        gather: bool = True,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part, self._gather = part, gather
        self._versions = VersionedFolder(spark, path)

    def exists(self, before: int | None = None) -> bool:
        """Return whether anything has been written, optionally before a given version."""
        return bool(self._versions.current(before))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self._write(df.select(*self._columns()), snapshot=True, version=version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df` to the table and read back the written rows."""
        return self._write(df.select(*self._columns()), snapshot=False, version=version)

    def rewrite(self, df: DataFrame, parts: Collection[str], version: int) -> None:
        """Atomically clear `parts` and append `df`, without rewriting other partitions."""
        self._versions.fold(self._writer(df.select(*self._columns())), parts, version)

    def next_version(self) -> int:
        """Return the version following the latest committed one."""
        return self._versions.last_version() + 1

    def read(
        self, before: int | None = None, parts: PartFilter | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a version or with a partition filter."""
        partitions = self._versions.parts(before)
        return self._merge(
            [paths for part, paths in partitions.items() if not parts or parts(part)]
        )

    def compact_if_due(self, keep: Column | None = None) -> None:
        """Compact partitions over the write threshold, retaining only rows that match `keep`."""
        partitions = self._versions.parts()
        to_compact = {
            part: paths
            for part, paths in partitions.items()
            if len(paths) > COMPACT_AFTER_WRITES
        }
        if to_compact:
            df = self._merge(list(to_compact.values())).filter(
                lit(True) if keep is None else keep
            )
            self.rewrite(df, to_compact, self._versions.last_version())

    def purge(self) -> list[str]:
        """Delete this instance's superseded data and return superseded paths from other runs.

        Earlier versions cannot be read afterwards.
        """
        return self._versions.purge()

    def _merge(self, paths_by_partition: list[list[str]]) -> DataFrame:
        return self._scan(paths_by_partition, self.schema)

    def _columns(self) -> Sequence[Column | str]:
        return self.schema.names

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._part is None:
            # Write one file per task so that row indexes within a file reflect write order.
            return df.write.format("parquet").option("maxRecordsPerFile", 0)
        df = df.withColumn(PART, self._part)
        if self._gather:
            df = df.hint("rebalance", PART)
        return df.write.format("parquet").partitionBy(PART)

    def _write(
        self, df: DataFrame, *, snapshot: bool, version: int | None
    ) -> DataFrame:
        path = self._versions.write(
            self._writer(df), snapshot=snapshot, version=version
        )
        return self._scan([[path]], self.schema).select(*self.schema.names)

    def _scan(
        self, paths_by_partition: list[list[str]], schema: StructType
    ) -> DataFrame:
        paths = [path for paths in paths_by_partition for path in paths]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.filter(lit(False))


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and reads select the latest row per key: the last one
    written or, if `newest_by` is set, the one with the highest value in that column. Filters on key
    columns are pushed down to the Parquet scan. `part` must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: str | None = None,
        part: Column | None = None,
    ):
        super().__init__(spark, path, schema, part)
        self._key = list(key)
        self._newest_by = newest_by

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: Column | None = None
    ) -> DataFrame:
        """Upsert `df` (at most one row per key), deleting the keys whose rows match `delete`."""
        is_deleted = lit(False) if delete is None else delete
        changes = df.select(*self._columns(), is_deleted.alias("_deleted"))
        return self._write(changes, snapshot=False, version=version)

    def _merge(self, paths_by_partition: list[list[str]]) -> DataFrame:
        df = self._scan(
            paths_by_partition, StructType(list(self.schema)).add("_deleted", "boolean")
        )
        if any(len(paths) > 1 for paths in paths_by_partition):
            value_columns = [name for name in df.columns if name not in self._key]
            recency = col(self._newest_by) if self._newest_by else written_version()
            latest_values = [
                max_by(name, "_recency").alias(name) for name in value_columns
            ]
            df = (
                df.withColumn("_recency", recency)
                .groupBy(*self._key)
                .agg(*latest_values)
            )
        return df.filter(~col("_deleted").eqNullSafe(True)).select(*self.schema.names)

    def _columns(self) -> Sequence[Column | str]:
        """Return the columns, with merge options for `load` in the first column's metadata."""
        first, *others = self.schema.names
        merge_options = {"key": self._key, "newest_by": self._newest_by}
        return [
            col(first).alias(first, metadata={"keyed_table": merge_options}),
            *others,
        ]


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    return Table(df.sparkSession, path, df.schema).replace(df)


def load(spark: SparkSession, path: str, part: str | None = None) -> DataFrame:
    """Read the latest version of a table written by this module, optionally one partition only."""
    partitions = VersionedFolder(spark, path).parts()
    if not partitions:
        raise FileNotFoundError(f"no rows have been written to {path}")
    schema = (
        spark.read.parquet(next(iter(partitions.values()))[-1]).drop("_deleted").schema
    )
    merge_options = schema[0].metadata.get("keyed_table")
    table = (
        KeyedTable(spark, path, schema, **merge_options)
        if merge_options
        else Table(spark, path, schema)
    )
    return table.read(parts=lambda name: part in (None, name))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a string column as UTF-8 lines, replacing earlier output, and return the new folder."""
    folder = VersionedFolder(lines.sparkSession, path)
    return folder.write(lines.write.format("text"), snapshot=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of `write_lines` into a `value` column."""
    return spark.read.schema("value string").text(
        VersionedFolder(spark, path).current()
    )
