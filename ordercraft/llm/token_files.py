"""Flat token files: writing them, and finding the documents in files that have no index.

A file holds token ids end to end, each document followed by an end-of-document
id. Readers take blocks of equal size, find all end ids of a block at once, and a
prefix scan over the blocks of each file tells which document a block begins in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.steps import Steps


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder as pyarrow names it; a plain path lies in the file system that Spark uses by default."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme, _, rest = uri.partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest if rest.startswith('//') else '//' + rest}"


def _written(folder: str, end_id: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.tokens"
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        number, attempt, end = 0, f"{path}/.{name}-{uuid.uuid4().hex}", np.array([end_id], width).tobytes()
        with files.open_output_stream(attempt) as out:
            for batch in batches:
                for ids in batch.column("ids").to_pylist():
                    out.write(np.frombuffer(ids or b"", "<u4").astype(width).tobytes() + end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * batch.num_rows, pa.string()), pa.array(np.arange(number, number + batch.num_rows)),
                     batch.column("id")], ["file", "number", "id"])
                number += batch.num_rows
        files.move(attempt, f"{path}/{name}")

    return run


def write_token_files(tokens: DataFrame, folder: str, end_id: int, steps: Steps, id_col: str = "doc_id") -> DataFrame:
    """Write one flat file per partition and return which document went where: ``file``, ``number``, ``id``.

    `tokens` has ``ids`` as packed little-endian unsigned 32-bit integers; null
    counts as no tokens. A file appears under its name only once it is whole, so a
    task that is run again replaces it with the same content. `folder` must be one that all executors share.
    """
    width = "<u2" if end_id < 1 << 16 else "<u4"
    rows = tokens.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return steps.keep(rows.mapInArrow(_written(folder, end_id, width), f"file string, number long, id {kind}"))


def _ends(end_id: int, width: str, block_bytes: int):
    """Of each block: the positions in the file after which a document ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    file.seek(first)
                    ids = np.frombuffer(file.read(block_bytes), width)
                ends = np.flatnonzero(ids == end_id) + first // np.dtype(width).itemsize
                yield pa.RecordBatch.from_pydict({
                    "path": [path], "first": [first], "ends": pa.array([ends], pa.list_(pa.int64()))})

    return run


def document_lengths(spark: SparkSession, folder: str, end_id: int, steps: Steps, block_bytes: int = 1 << 22) -> DataFrame:
    """(file, number, n_tokens) for every document of the flat token files in `folder`.

    Documents are numbered from 0 in each file; tokens after the last end id are not a
    document. An empty file has none.
    """
    width = "<u2" if end_id < 1 << 16 else "<u4"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "length")
    blocks = files.where("length > 0").select("path", F.explode(F.expr(f"sequence(0, length - 1, {block_bytes})")).alias("first"))
    found = steps.keep(blocks.repartition("path", "first").mapInArrow(
        _ends(end_id, width, block_bytes), "path string, first long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number_before"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    starts = F.concat(F.array("end_before"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    documents = found.where("size(ends) > 0").join(scanned, ["path", "first"]).select(
        "path", "number_before", F.posexplode(F.arrays_zip(F.col("ends").alias("end"), starts.alias("start"))).alias("k", "d"))
    return documents.select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("number_before") + F.col("k")).alias("number"),
                            (F.col("d.end") - F.col("d.start") - 1).alias("n_tokens"))


def token_counts(tokens: DataFrame, end_id: int, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens) of every document, counted in flat files that are written first and then scanned.

    Rows that repeat an id are documents of their own.
    """
    steps = Steps(tokens.sparkSession, "token-files")
    folder = f"{steps.folder}/tokens"
    placed = write_token_files(tokens, shared_uri(tokens.sparkSession, folder), end_id, steps, id_col)
    lengths = document_lengths(tokens.sparkSession, folder, end_id, steps)
    return placed.join(lengths, ["file", "number"]).select(F.col("id").alias(id_col), "n_tokens")
