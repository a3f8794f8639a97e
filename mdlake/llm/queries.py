"""The corpus operators over whole stored tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdlake.config import workspace
from mdlake.llm.line_duplicates import without_repeated_lines
from mdlake.llm.near_duplicates import near_duplicates
from mdlake.llm.nearest_vectors import build_index, search_index, usable
from mdlake.llm.packing import pack, token_pieces
from mdlake.llm.quality import quality_scores
from mdlake.llm.secrets import BASE, scan_secrets, span_list
from mdlake.llm.sentencepiece import decode_documents, encode_documents
from mdlake.llm.sharding import hilbert_shards
from mdlake.llm.target_sampling import draw_like_target
from mdlake.llm.token_counts import token_counts
from mdlake.llm.toxicity import toxicity_scores
from mdlake.llm.warc import read_archives, write_archives
from mdlake.sources.staging import staged


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=2)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of equal row count, laid along a Hilbert curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hilbert_shards(docs, ["lang", "source", "size"], 40, key="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "lang", "source")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, perplexity and verdict of every document."""
    found = quality_scores(_table(spark, tables_dir, "documents"), keep=("doc_id",))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_loss", "low", "high")
    return found.select("doc_id", *[f"quality.{name}" for name in names])


def tokenizer_definition(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under a byte-level BPE vocabulary, and which exceed 512 tokens."""
    return token_counts(_table(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4096 tokens."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), end_id=2)
    found = pack(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them only few owners hold."""
    found = scan_secrets(_table(spark, tables_dir, "documents"), keep=("doc_id",))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(span_list(of_kinds(*BASE)), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
                        span_list(F.filter("spans", lambda s: s["live"])).alias("live_spans"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the lines that an earlier document, or an earlier part of it, holds up to one edit."""
    return without_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest other embeddings of every twentieth one."""
    vectors = usable(_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return search_index(build_index(vectors, copies=21), vectors.filter("id % 20 = 0"), top=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to archives and read back, repeated payloads as revisits."""
    path = workspace(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = decode_documents(encode_documents(_table(spark, tables_dir, "documents"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "text")


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn so that their words follow those of the benchmark texts."""
    return draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and nearest labelled examples of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    scores = toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
