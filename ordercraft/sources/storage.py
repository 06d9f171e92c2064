"""Stored tables that are only ever added to: versioned tables and micro-batch logs.

Nothing here deletes or overwrites files. A table is a series of immutable
versions ``<root>/v=<n>``; writing it again adds the next version and readers
take the newest committed one, so a rerun replaces what a reader sees without
removing earlier runs' files. A micro-batch log gives each batch attempt a new
folder and commits it with a marker file created atomically, so a retried batch
is recorded once. Paths go through Hadoop's FileSystem API of the session, so
the same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.session import work_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def list_versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Versions ``v=<n>`` below ``root``, ascending; only committed ones unless ``committed=False``."""
    found = []
    for name in _children(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and (
                not committed or is_complete(spark, f"{root}/{name}")):
            found.append(int(name[2:]))
    return sorted(found)


def list_runs(spark: SparkSession, root: str) -> dict[int, bool]:
    """Runs ``run=<n>`` below ``root`` and whether each is finished."""
    return {int(name[4:]): exists(spark, f"{root}/{name}/_FINISHED") for name in _children(spark, root)
            if name.startswith("run=") and name[4:].isdigit()}


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, marker = _fs_path(spark, path)
    fs.createNewFile(marker)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files below the paths; it changes when any of them does."""
    found = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:32]


class VersionedTable:
    """A table stored as immutable versions ``<root>/v=<n>``, bound to ``name`` when read.

    A write reads nothing it replaces, a stopped write leaves the previous
    version in place (its folder is skipped, never reused), and older versions
    stay readable.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name

    def latest_path(self) -> str | None:
        versions = list_versions(self.spark, self.root)
        return f"{self.root}/v={versions[-1]}" if versions else None

    def current(self, schema) -> DataFrame:
        path = self.latest_path()
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def next_path(self) -> str:
        versions = list_versions(self.spark, self.root, committed=False)
        return f"{self.root}/v={(versions[-1] + 1) if versions else 1}"

    def bind(self, path: str, schema) -> DataFrame:
        stored = self.spark.read.schema(schema).parquet(path)
        stored.createOrReplaceTempView(self.name)
        return stored

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as stored."""
        path = self.next_path()
        df.write.mode("errorifexists").parquet(path)
        return self.bind(path, df.schema)


def save_named(df: DataFrame, name: str, root: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root`` and bind ``name`` to it."""
    return VersionedTable(df.sparkSession, root, name).commit(df)


def store_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's working folder and return it as stored, for steps that read it many times."""
    path = f"{work_dir(df.sparkSession)}/{job}/rows-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_clustered(df: DataFrame, name: str, root: str, key: str, buckets: int = 64) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root``, in buckets by ``key``, and bind ``name`` to it.

    Tables with as many buckets by the same key join and group by it without a shuffle. The catalog of the session knows
    each version as a table of its own.
    """
    table = VersionedTable(df.sparkSession, root, name)
    path = table.next_path()
    entry = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(entry)
    stored = df.sparkSession.table(entry)
    stored.createOrReplaceTempView(name)
    return stored


class BucketedTable:
    """A table with a key, cut into buckets by the key's hash; a merge rewrites only those that its batch touches.

    Each merge writes a version ``v=<n>`` with the buckets it changed, and readers take every bucket from the newest
    committed version that has it. Merges may change rows but never remove a key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema, buckets: int = 64):
        self.spark, self.root = spark, f"{root.rstrip('/')}/buckets={buckets}"
        self.schema, self.columns = schema, [f.name for f in schema.fields]
        self._bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def paths(self) -> dict[int, str]:
        """Where the current rows of each bucket lie."""
        return {int(name[7:]): f"{self.root}/v={n}/{name}" for n in list_versions(self.spark, self.root)
                for name in _children(self.spark, f"{self.root}/v={n}") if name.startswith("bucket=")}

    def current(self, buckets: list[int] | None = None) -> DataFrame:
        paths = [path for bucket, path in sorted(self.paths().items()) if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the buckets of the batch's keys by `combine` of their current rows and the batch; return the whole table."""
        batch = batch.select(*self.columns)
        touched = [row[0] for row in batch.select(self._bucket).distinct().collect()]  # at most one row a bucket
        if touched:
            rows = combine(self.current(touched).unionByName(batch)).select(*self.columns)
            number = max(list_versions(self.spark, self.root, committed=False), default=0) + 1
            rows.withColumn("bucket", self._bucket).hint("rebalance", "bucket").write.mode("errorifexists").partitionBy(
                "bucket").parquet(f"{self.root}/v={number}")
        return self.current()


class BatchLog:
    """Exactly-once record of micro-batch outputs without overwriting.

    ``write`` puts a batch's rows in a new folder and then creates the marker
    ``_commits/<batch id>/<folder>``; a batch that has a marker is skipped, so a
    retried batch is recorded once. A write looks up its own batch only, however
    many came before. ``append`` adds a batch that has no id under a marker of its own, so
    jobs that append at the same time never meet. Readers see committed folders only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> dict[str, str]:
        """The folder of each committed batch, by its id or, for appended ones, its marker."""
        fs, commits = _fs_path(self.spark, f"{self.root}/_commits")
        found = {}
        if fs.exists(commits):
            markers = fs.listFiles(commits, True)
            while markers.hasNext():
                marker = markers.next().getPath()
                found[marker.getParent().getName()] = f"{self.root}/data/{marker.getName()}"
        return found

    def append(self, df: DataFrame) -> None:
        self._commit(df, f"appended-{uuid.uuid4().hex}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not _children(self.spark, f"{self.root}/_commits/{batch_id:012d}"):
            self._commit(df, f"{batch_id:012d}")

    def _commit(self, df: DataFrame, batch: str) -> None:
        folder = f"{batch}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        mark(self.spark, f"{self.root}/_commits/{batch}/{folder}")

    def read_all(self, schema) -> DataFrame:
        paths = [p for _, p in sorted(self.committed().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema) -> DataFrame:
        committed = self.committed()
        if not committed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(committed[max(committed)])
