"""Runnable jobs over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.alignment import alignment_scores
from ordercraft.llm.bpe import ByteBpe, read_ranks
from ordercraft.llm.decontaminate import find_benchmark_items
from ordercraft.llm.divergence import source_divergence
from ordercraft.llm.embedding_dedup import near_duplicate_vectors
from ordercraft.llm.encoders import encode_by_ranks
from ordercraft.llm.html_text import extract_main_text
from ordercraft.llm.language import identify_language
from ordercraft.llm.ngram_join import ngram_components
from ordercraft.llm.packing import SentenceEnds, pack_documents
from ordercraft.llm.pii import KINDS, find_personal_data
from ordercraft.llm.quality import score_quality
from ordercraft.llm.token_files import token_counts

ENGLISH_RANKS, MANY_LANGUAGES_RANKS = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 50256  # the first id that both vocabularies leave free


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer(spark: SparkSession, ranks: str) -> ByteBpe:
    return ByteBpe(spark, _tokenizer_file(ranks))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_components(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    bpe = tokenizer(spark, ENGLISH_RANKS)
    return bpe.decode(bpe.encode(_table(spark, folder, "documents"))).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), threshold=0.7)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, to be kept out of training."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those with a known one."""
    return identify_language(_table(spark, folder, "documents"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what the patterns find, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    order = F.array(*[F.lit(k) for k in KINDS])
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"),
                        _span_list(spans).alias("spans"), F.size("added").cast("long").alias("n_added"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files of the whole corpus."""
    bpe = tokenizer(spark, MANY_LANGUAGES_RANKS)
    return token_counts(bpe.encode(_table(spark, folder, "documents")), END_OF_DOCUMENT)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its alignments are."""
    return alignment_scores(_table(spark, folder, "documents"), _tokenizer_file(ENGLISH_RANKS), _tokenizer_file(PIECES))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language use other words than the rest, and which words those are."""
    return source_divergence(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens: where each piece of a document lies."""
    ranks = _tokenizer_file(ENGLISH_RANKS)
    pieces = pack_documents(encode_by_ranks(_table(spark, folder, "documents"), ranks), SentenceEnds(read_ranks(ranks)))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
