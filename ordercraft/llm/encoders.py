"""Tokenizers of installed libraries, made once in each Python worker from what the driver read."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.bpe import read_ranks
from ordercraft.llm.words import parts_of

#: How the rank files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHARS_AT_ONCE = 1 << 20

_made: dict[str, Any] = {}  # of this worker, by digest


class Shared:
    """Something that workers make from a broadcast value, once each."""

    def __init__(self, spark: SparkSession, value: Any, make: Callable[[Any], Any]):
        self._make, self._digest = make, hashlib.sha256(repr(value).encode()).hexdigest()
        self._value = spark.sparkContext.broadcast(value)

    def get(self) -> Any:
        if self._digest not in _made:
            _made[self._digest] = self._make(self._value.value)
        return _made[self._digest]


def rank_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_encoding(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    files, name = pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    with files.open_input_stream(name) as file:
        return file.read()


def encode_by_ranks(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``ids``, its text's tokens as packed little-endian unsigned 32-bit integers.

    A null text has no tokens, and no string is a special token. Other columns are ignored.
    """
    encoding = Shared(docs.sparkSession, read_ranks(ranks_path), rank_encoding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding.get().encode_ordinary
        for batch in batches:
            for part in parts_of(batch, "text", _CHARS_AT_ONCE):
                ids = [np.array(encode(t or ""), "<u4").tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)
