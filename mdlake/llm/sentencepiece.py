"""SentencePiece encoding as a relational lattice, and decoding.

Texts are cut into words at white space, as no piece crosses it. For each distinct word of the corpus, its substrings
up to the longest piece's length are joined to the piece table; the hits are the edges of the word's lattice, gathered per
word. A fold over them finds the path. The model is a byte-pair one, for which the path of the highest total score is not the
library's result, so the fold follows the merge rule instead: it takes the best-scored edge that joins two neighbouring
symbols until none is left. Characters without a piece become byte pieces. The results go back to the documents that hold the word.

Defined cases: a null or empty text has no pieces and decodes to an empty text; words of more than LONG characters are encoded by the library, since
a lattice is wasteful for them; repeated rows and null ids keep a row each; other columns are ignored.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.vocabularies import coded_texts, per_chunk, unpack

SPACE = "▁"
LONG = 60


@lru_cache(2)
def load_model(model: bytes):
    """The library's processor for a .model file's bytes."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def split_words(text: str) -> list[str]:
    """Words with the spaces before them, marked as in pieces; line breaks stand alone."""
    return re.findall(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", SPACE + text.replace(" ", SPACE)) if text else []


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids (piece ids of the whole text) for each row of ``docs``."""
    spark = docs.sparkSession
    ensure_importable(spark)
    coded = coded_texts(docs, lambda: split_words, counted=False)
    words = coded.select("chunk", F.posexplode("words").alias("code", "word"))
    distinct = words.select("word").distinct()
    found = _lattice_paths(distinct.filter(F.length("word") <= LONG), model).unionByName(_library_paths(distinct.filter(F.length("word") > LONG), model))

    def join(chunk: pd.Series, ids: np.ndarray) -> pd.DataFrame:
        (codes,), ends = unpack(chunk), np.cumsum(chunk["lengths"])
        texts = [np.concatenate([np.zeros(0, np.int32), *ids[codes[end - n : end]]]) for end, n in zip(ends, chunk["lengths"])]
        return pd.DataFrame({"doc_id": pd.array(chunk["ids"], "Int64"), "ids": texts})

    return per_chunk(coded, words.join(found, "word").select("chunk", "code", F.col("ids").alias("value")), join, "doc_id long, ids array<int>")


def _lattice_paths(words: DataFrame, model: bytes) -> DataFrame:
    """word and ids by the lattice."""
    library = load_model(model)
    table = [(library.id_to_piece(i), i, library.get_score(i)) for i in range(library.get_piece_size())
             if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
    pieces = words.sparkSession.createDataFrame(pd.DataFrame(table, columns=["piece", "id", "score"]))  # as large as the vocabulary
    longest = max(len(piece) for piece, _, _ in table)
    spans = words.select("word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("at")).select(
        "word", "at", F.explode(F.expr(f"sequence(1, least({longest}, length(word) - at))")).alias("size"))
    spans = spans.withColumn("piece", F.expr("substring(word, at + 1, size)"))
    edges = spans.join(F.broadcast(pieces), "piece", "left").filter("id IS NOT NULL OR size = 1")
    letters = F.hex(F.encode("piece", "UTF-8"))
    in_bytes = F.transform(F.sequence(F.lit(1), F.length(letters), F.lit(2)), lambda i: (F.conv(F.substr(letters, i, F.lit(2)), 16, 10) + library.piece_to_id("<0x00>")).cast("int"))
    ids = F.when(F.col("id").isNull(), in_bytes).otherwise(F.array(F.col("id").cast("int")))
    lattices = edges.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("at", "size", "score", ids.alias("ids")))).alias("edges")).withColumn(
        "joins", F.filter("edges", lambda e: e["size"] > 1))
    # Bit i of the state: a symbol starts at character i. An edge joins two symbols if one symbol starts inside it.
    merge = """aggregate(sequence(1, length(word)), named_struct('starts', shiftleft(2L, length(word)) - 1, 'more', size(joins) > 0), (state, step) ->
        if(state.more, aggregate(joins, named_struct('score', -1e30D, 'inside', 0L), (best, e) ->
            if(e.score > best.score AND (shiftright(state.starts, e.at) & 1L) = 1L AND (shiftright(state.starts, e.at + e.size) & 1L) = 1L
               AND bit_count(shiftright(state.starts, e.at + 1) & (shiftleft(1L, e.size - 1) - 1L)) = 1,
               named_struct('score', e.score, 'inside', shiftleft(shiftleft(1L, e.size - 1) - 1L, e.at + 1)), best),
            best -> named_struct('starts', state.starts & ~best.inside, 'more', best.inside != 0L)), state), state -> state.starts)"""
    path = """flatten(transform(filter(edges, e -> (shiftright(starts, e.at) & 1L) = 1L AND (shiftright(starts, e.at + e.size) & 1L) = 1L
        AND (shiftright(starts, e.at + 1) & (shiftleft(1L, e.size - 1) - 1L)) = 0L), e -> e.ids))"""
    return lattices.withColumn("starts", F.expr(merge)).select("word", F.expr(path).alias("ids"))


def _library_paths(words: DataFrame, model: bytes) -> DataFrame:
    @F.pandas_udf("array<int>")
    def encode(word: pd.Series) -> pd.Series:
        library = load_model(model)
        # The library puts a mark before each text; the anchor takes it and is cut off again.
        anchor = len(library.encode("\n"))
        return word.map(lambda w: library.encode("\n" + w)[anchor:])

    return words.select("word", encode("word").alias("ids"))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, put together again from ``ids``."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pieces = _piece_bytes(model)
        return ids.map(lambda row: b"".join([pieces[i] for i in row]).decode("utf-8", "replace").replace(SPACE, " ")[1:])

    return encoded.withColumn("text", decode("ids"))


@lru_cache(2)
def _piece_bytes(model: bytes) -> list[bytes]:
    library = load_model(model)
    return [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).encode() for i in range(library.get_piece_size())]
