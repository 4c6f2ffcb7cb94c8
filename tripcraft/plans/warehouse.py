"""Where the pipeline stores its tables, and how it writes them.

Tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), one warehouse per input
folder. Writes replace a table in full, or replace only the partitions they
carry (dynamic partition overwrite), so a rerun never appends duplicates.

A table has two version folders. A full rewrite overwrites the one that is not in
use and, once complete, adds a small marker file that makes it the current one. So
readers find a whole table at any time, a rewrite that fails or stops halfway changes nothing,
and no more than one earlier version is stored, however often a table is rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripcraft.session import settings

RAW, STAGING, CORE, MART, QUALITY, EXPORT, STATE, STREAM = "raw", "staging", "core", "mart", "quality", "export", "state", "stream"

# Upper bound on rows per written file, so one skewed date cannot produce a giant file.
MAX_RECORDS_PER_FILE = 5_000_000

# Tasks that deal rows to partitions hold a split in memory, and those that write hold open files
# instead of sorting; with these settings neither spills, however large the table is.
# The JVM never compiles a method of over 8000 bytes, such as that for staging a trip, so Spark
# must not generate one: it would run many times slower.
COMPILED_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m", **COMPILED_SETTINGS}
UNSORTED_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64", **COMPILED_SETTINGS}

# A table's version folders, and the one with the files that tell which is current.
VERSIONS = ("first", "second")
MARKERS = "current"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return d.rstrip("/")


class Warehouse:
    """Layered table storage rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """The warehouse that holds tables built from ``data_dir``'s landed tables."""
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/tripcraft-warehouse/{tag}")

    def _open(self, path: str):
        """The file system of ``path``, and the path as it takes it."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def folder(self, layer: str, name: str) -> str:
        """The folder that holds a table's versions."""
        return f"{self.root}/{layer}/{name}"

    def _current(self, layer: str, name: str) -> tuple[int, str | None]:
        """Number and version folder of a table's last complete rewrite; (0, None) if it has none."""
        fs, markers = self._open(f"{self.folder(layer, name)}/{MARKERS}")
        if not fs.exists(markers):
            return 0, None
        found = [status.getPath().getName().partition("-") for status in fs.listStatus(markers)]
        return max(((int(number), version) for number, _, version in found if number.isdigit()), default=(0, None))

    def path(self, layer: str, name: str) -> str:
        """Where a table's current version is stored."""
        return f"{self.folder(layer, name)}/{self._current(layer, name)[1] or VERSIONS[0]}"

    def exists(self, layer: str, name: str) -> bool:
        return self._current(layer, name)[1] is not None

    def _make_current(self, layer: str, name: str, number: int, version: str) -> None:
        fs, marker = self._open(f"{self.folder(layer, name)}/{MARKERS}/{number:09d}-{version}")
        fs.create(marker, False).close()

    def file_versions(self, tables: list[DataFrame]) -> list[str]:
        """Path, size and time of change of every file that the tables are read from, in order."""
        found = []
        for path in {path for table in tables for path in table.inputFiles()}:
            fs, jpath = self._open(path)
            status = fs.getFileStatus(jpath)
            found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
        return sorted(found)

    def partition_values(self, layer: str, name: str, parent: str = "") -> list[str]:
        """Names of the partition folders directly under ``parent`` of a table (metadata only).

        ``parent`` is a partition sub-path such as ``load_month=2025-02``; the
        result lists child folders such as ``pickup_date=2025-02-01``.
        """
        fs, jpath = self._open(self.path(layer, name) + (f"/{parent}" if parent else ""))
        if not fs.exists(jpath):
            return []
        names = []
        for status in fs.listStatus(jpath):
            child = status.getPath().getName()
            if status.isDirectory() and "=" in child and not child.startswith(("_", ".")):
                names.append(child)
        return sorted(names)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        replace_partitions: bool = False,
        read_back: bool = True,
        in_place: bool = False,
    ) -> DataFrame | None:
        """Write ``df`` as table ``layer/name`` and return the stored table (None without ``read_back``).

        Without ``replace_partitions`` the whole table is replaced. With it, only
        the partitions present in ``df`` are replaced and others are untouched.
        A partitioned write is rebalanced on the partition columns first: adaptive
        execution coalesces small partitions and splits a hot one (a busy day)
        across several tasks, so files come out near the advisory size instead of
        one small file per input task and partition. With ``in_place`` each task
        writes the rows it reads, without a shuffle: for rows that come from a table
        with the same partitions, or that all belong to one.
        """
        number, current = self._current(layer, name)
        dealt = bool(partition_by) and not in_place
        writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if dealt else df
        writer = writer_df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions and current else "static")
        if replace_partitions and current:
            path = f"{self.folder(layer, name)}/{current}"
            with settings(df.sparkSession, WRITE_SETTINGS if dealt else UNSORTED_SETTINGS):
                writer.parquet(path)
        else:
            version = VERSIONS[1] if current == VERSIONS[0] else VERSIONS[0]
            path = f"{self.folder(layer, name)}/{version}"
            with settings(df.sparkSession, WRITE_SETTINGS if dealt else UNSORTED_SETTINGS):
                writer.parquet(path)
            self._make_current(layer, name, number + 1, version)
        if not read_back:
            return None
        # The schema is given, as a table without rows has no file to take it from.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
