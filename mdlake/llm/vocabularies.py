"""Words of texts as a tokenizer library cuts them, coded by chunk dictionaries.

A chunk is a run of documents with about CHUNK_BYTES of text. Each distinct word of a chunk is stored once and the
texts as numbers into that list. A word is what the library encodes by itself: a pre-token, or all that stands between white
space where the tokenizer drops that. What a word becomes is then worked out once per distinct word of the whole corpus and
sent back to the chunks that hold it, so the work follows the vocabulary and no row is made per token.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.sources.staging import staged

CHUNK_BYTES = 24 << 20

#: The split pattern of byte-level tokenizers that keep white space, for letters up to U+017F.
_WITH_SPACES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: The pattern of tokenizers that drop white space, as their files state it.
_DROPS_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters for which Python's classes differ from the library's, or that lower-case or compose in several characters.
_OTHER = re.compile("[\x1c-\x1f²³¹¼½¾İƀ-\U0010ffff]")


@lru_cache(4)
def load_tokenizer(definition: str):
    """The tokenizer that a .json file's text defines."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def word_splitter(definition: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into the pieces that the tokenizer encodes one by one, special strings included.

    Tokenizers with another split rule than the two known ones cut their texts themselves, which takes longer.
    """
    tokenizer = load_tokenizer(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    rules = json.loads(definition)
    cutter = rules["pre_tokenizer"] or {}
    keeps_spaces = rules["normalizer"] is None and cutter.get("type") == "ByteLevel" and cutter.get("use_regex") and not cutter.get("add_prefix_space")
    drops_spaces = [step.get("pattern") for step in cutter.get("pretokenizers", [])][:1] == [{"Regex": _DROPS_SPACES}]

    def plain(text: str) -> list[str]:
        if (keeps_spaces or drops_spaces) and not _OTHER.search(text):
            return _WITH_SPACES.findall(text) if keeps_spaces else text.lower().split()
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        if tokenizer.pre_tokenizer is None:
            return [text] if text else []
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if cut is None or "<" not in text or not cut.search(text):
            return plain(text)
        return [word for i, part in enumerate(cut.split(text)) for word in ([part] if i % 2 else plain(part))]

    return split


def coded_texts(docs: DataFrame, splitter: Callable[[], Callable[[str], list[str]]], counted: bool) -> DataFrame:
    """Chunks of (doc_id, text) rows: chunk, ids, n_bytes, words, and packed codes (see ``unpack``).

    counted: keep each text's distinct words with their frequencies instead of all its words in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = splitter(), 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                lookup: dict[str, int] = defaultdict()
                lookup.default_factory = lookup.__len__
                codes, sizes, first = [], [], at
                while at < batch.num_rows and sum(sizes) < CHUNK_BYTES:
                    text = batch["text"][at].as_py() or ""
                    words = split(text)
                    found = np.fromiter(map(lookup.__getitem__, words), np.int32, len(words))
                    codes.append(np.unique(found, return_counts=True) if counted else (found,))
                    sizes.append(len(text) if text.isascii() else len(text.encode()))
                    at += 1
                packed = [np.concatenate(part).astype(np.int32) for part in zip(*codes)]
                if counted:  # ascending within a text, so the steps are small
                    packed[0] = np.diff(packed[0], prepend=np.int32(0))
                packed = [pack_numbers(part) for part in packed]
                chunk = (TaskContext.get().partitionId() << 32) + number
                number += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk]), pa.array([batch["doc_id"].slice(first, at - first).to_pylist()], pa.list_(pa.int64())), pa.array([sizes]),
                    pa.array([list(lookup)], pa.list_(pa.string())), pa.array([[len(c[0]) for c in codes]], pa.list_(pa.int64())), pa.array([packed]),
                ], ["chunk", "ids", "n_bytes", "words", "lengths", "codes"])

    schema = "chunk long, ids array<long>, n_bytes array<long>, words array<string>, lengths array<long>, codes array<binary>"
    return staged(docs.select("doc_id", "text").mapInArrow(run, schema), "coded-texts", "zstd")


def word_values(coded: DataFrame, encode: Callable[[], Callable[[list[str]], pa.Array]], kind: str) -> DataFrame:
    """chunk, code and value of every chunk word, with ``encode`` called once per distinct word of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, known = encode(), {}
        for batch in batches:
            words = batch["word"].to_pylist()
            new = list({w for w in words if w not in known})
            if new:
                known.update(zip(new, call(new).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["code"], pa.array([known[w] for w in words], _ARROW[kind])], ["chunk", "code", "value"])

    words = coded.select("chunk", F.posexplode("words").alias("code", "word")).repartition("word")  # a word's rows meet in one task
    return words.mapInArrow(run, f"chunk long, code int, value {kind}")


_ARROW = {"int": pa.int32(), "binary": pa.binary()}


def per_chunk(coded: DataFrame, values: DataFrame, use: Callable[[pd.Series, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``use`` with each chunk's row and the values of its words in code order."""

    def run(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ordered = np.empty(len(found), object if found["value"].dtype == object else np.int64)
        ordered[found["code"].to_numpy()] = found["value"].to_numpy()
        return use(chunk.iloc[0], ordered)

    values = values.select(F.col("chunk").alias("of_chunk"), "code", "value")
    return coded.drop("words").groupBy("chunk").cogroup(values.groupBy("of_chunk")).applyInPandas(run, schema)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes before all second ones and so on, which compresses well as most are small."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack(chunk: pd.Series) -> list[np.ndarray]:
    """The chunk's code arrays, text after text; ``chunk.lengths`` tells where each text ends."""
    codes, *counts = [np.ascontiguousarray(np.frombuffer(zlib.decompress(part), np.uint8).reshape(4, -1).T).view(np.int32).ravel() for part in chunk["codes"]]
    return [np.cumsum(codes, dtype=np.int32), *counts] if counts else [codes]
