"""Readers for the raw tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordercraft.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Fail when a declared column is missing or typed differently in the stored file."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema means no inference pass over the data; with ``verify``
    the file footer is compared to it first and a mismatch raises.
    """
    path = table_path(folder, name)
    declared = SCHEMAS[name]
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """Lazy access to the raw tables of one folder, read with declared schemas.

    ``staged`` replaces tables by frames already prepared, such as cleaned and
    numbered lines stored once for many reports.
    """

    spark: SparkSession
    folder: str
    verify: bool = False
    staged: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.staged:
            return self.staged[name]
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name, self.verify)
        raise AttributeError(name)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one file is picked out of ``folder`` by its file name.
    New files arriving later are read as later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
