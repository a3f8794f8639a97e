"""A training corpus from raw documents: quality rules, repeated lines, near duplicates, credentials, packing.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns it was given; the last one
returns packed pieces with their token ids. ``run`` writes each stage's result and feeds it to the next.

Defined cases, for all stages: columns beyond doc_id, text, lang and source come through unchanged, whatever their names; repeated rows and null
ids are rows like others; an empty table stays empty. What null and empty texts give is said at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdlake.llm.line_duplicates import without_repeated_lines
from mdlake.llm.near_duplicates import without_near_duplicates
from mdlake.llm.packing import pack, token_pieces
from mdlake.llm.quality import quality_scores
from mdlake.llm.queries import tokenizer_definition
from mdlake.llm.secrets import redacted, scan_secrets
from mdlake.sources.staging import staged

#: Pieces (three numbers each) up to which their places are broadcast, so that the token ids stay where they are.
BROADCAST_PIECES = 2_000_000

_READ = ("doc_id", "text", "lang", "source")


def _with_rest(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, so that no name of theirs can clash."""
    return docs.select(*_READ, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in _READ]).alias("rest"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[c if c in _READ else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and their language's perplexity band; null and empty texts go."""
    return _restored(quality_scores(_with_rest(docs)).filter("quality.kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the lines seen before; one that has no other line goes, one without text stays. ``n_chars`` follows the text."""
    found = _restored(without_repeated_lines(_with_rest(docs)).filter("n_removed = 0 OR trim(text) != ''"), docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, that of the smallest id, of each group alike in 80% of its five-word shingles; texts without words are like none."""
    return _restored(without_near_duplicates(_with_rest(docs)), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials that look live replaced by a mark; a null text stays null."""
    return _restored(scan_secrets(_with_rest(docs)).withColumn("text", redacted(F.col("text"), F.col("spans"))), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces, their token ids and their places in sequences of 4096 tokens; a text without tokens is an end mark alone."""
    pieces = token_pieces(docs, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    pieces = staged(pieces.withColumns({"ids_crc32": F.crc32("ids"), "piece": F.monotonically_increasing_id()}), "token-pieces", "zstd")
    places = pack(pieces.select("piece", "doc_id", "start", "length")).select("piece", "sequence_id", "offset")
    if pieces.count() <= BROADCAST_PIECES:
        places = F.broadcast(places)
    return pieces.join(places, "piece").drop("piece")


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
