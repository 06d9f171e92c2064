"""Intermediate tables of one job, written to the shared work folder."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordercraft.session import work_dir


#: Makes Spark delete the shuffle files of a query as soon as it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Tables that cut a long plan: each is computed once and survives lost executors.

    All lie in a new folder below ``spark.checkpoint.dir``, so every executor
    can read them. Parquet keeps their sizes known to the planner.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{work_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._stored: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and return it as stored; nothing reads its shuffle files again, so they go at once."""
        path = f"{self.folder}/{next(self._numbers)}"
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.select("*").write.parquet(path)  # the setting counts when a DataFrame is made
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._stored.append((stored, path))
        return stored

    def release(self, *tables: DataFrame) -> None:
        """Delete tables of this job that nothing reads any more."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in [path for stored, path in self._stored if any(stored is t for t in tables)]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
