"""Toxicity of documents by their nearest labelled examples.

What is learned comes from a bounded sample of labelled documents: the words that tell the two labels apart, and the
examples' vectors over these words. Inverse document frequencies are counted over all documents. Every whole text is then compared with the
examples by the exact cosine of TF-IDF vectors. An inverted index keeps, for each word, its highest weight in each block of
examples, so blocks that cannot hold a near enough example are left out. The nearest examples vote with the square
of their similarity, drawn towards the usual share of toxic texts the weaker their votes are, and are returned as evidence.

A text's score depends on its words alone. Copies of a text count as one example.

Defined cases: a null or empty text, and any other without a telling word, gets the share of toxic ones among such examples; labels
without a document, and null labels, are ignored; without usable labels every score is 0; repeated rows get equal scores; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.word_features import alphanumeric_words
from mdlake.llm.words import range_hashes
from mdlake.sources.staging import staged

#: Labelled documents learned from, about; telling words kept. Together they bound what is sent to the tasks.
EXAMPLES, TERMS = 20_000, 1000
#: A telling word is at least so many times as frequent in toxic texts as usual, with so much evidence (nats).
LIFT, EVIDENCE = 3.0, 10.0
NEIGHBOURS, BLOCK = 15, 64


class ExampleIndex(NamedTuple):
    """Postings of the examples' vectors by block of BLOCK examples and then by term, with the highest weight of each term in each block."""

    keys: np.ndarray  # block * terms + term of each posting, ascending
    example: np.ndarray
    weight: np.ndarray
    highest: np.ndarray  # [term, block]


def build_index(vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> ExampleIndex:
    """vectors: each example's terms and weights, of length 1."""
    example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
    term, weight = (np.concatenate([v[i] for v in vectors] or [np.zeros(0)]) for i in (0, 1))
    keys = example // BLOCK * terms + term.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    highest = np.zeros((terms, -(-len(vectors) // BLOCK)))
    np.maximum.at(highest, (term.astype(np.int64), example // BLOCK), weight)
    return ExampleIndex(keys[order], example[order], weight[order], highest)


def nearest_examples(index: ExampleIndex, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` examples of highest inner product, best first (ties: smaller number), and their similarities."""
    bound = weights @ index.highest[terms]
    best, score = np.zeros(0, np.int64), np.zeros(0)
    order, at, step = np.argsort(-bound, kind="stable"), 0, 4
    while at < len(order) and bound[order[at]] > 0 and (len(best) < count or bound[order[at]] >= score[-1] - 1e-12):
        wanted = (order[at : at + step, None] * len(index.highest) + terms).ravel()
        low, high = np.searchsorted(index.keys, wanted), np.searchsorted(index.keys, wanted, "right")
        size = high - low
        posting = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        found, place = np.unique(index.example[posting], return_inverse=True)
        value = np.bincount(place, np.repeat(np.tile(weights, len(wanted) // len(terms)), size) * index.weight[posting], len(found))
        best, score = np.concatenate([best, found]), np.concatenate([score, value])
        first = np.lexsort((best, -np.round(score, 12)))[:count]
        best, score = best[first], score[first]
        at, step = at + step, step * 2
    return best, score


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hash of every word, first word of each row and the end) for slices of the texts."""
    for first, data, starts, ends, cuts in alphanumeric_words(texts):
        yield first, range_hashes(data, starts, ends).view(np.int64), cuts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch hold each word, and how many of these are toxic."""
    for batch in batches:
        toxic, seen, marked = batch["toxic"].to_numpy(zero_copy_only=False), [], []
        for first, hashes, cuts in _word_hashes(batch["text"]):
            for row, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
                seen.append(np.unique(hashes[a:b]))
                marked.append(np.full(len(seen[-1]), toxic[row]))
        if seen:
            word, place, n = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(np.bincount(place, np.concatenate(marked), len(word)).astype(np.int64))],
                                             ["word", "n", "toxic"])


def _telling_words(docs: DataFrame, learned: DataFrame, total: int, toxic: int) -> np.ndarray:
    """Hashes of the at most TERMS words that speak most for a toxic text, ascending."""
    texts = docs.join(F.broadcast(learned), "doc_id").select("text", "toxic")
    counts = texts.mapInArrow(_count_words, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    lift = F.col("toxic") * total / (F.col("n") * toxic)
    told = counts.filter("toxic > 0").withColumn("evidence", F.col("toxic") * F.log(lift)).filter((lift >= LIFT) & (F.col("evidence") >= EVIDENCE))
    return np.sort(np.array([row.word for row in told.orderBy(F.desc("evidence"), "word").limit(TERMS).collect()], np.int64))


def _term_counts(words: np.ndarray):
    """Each text's telling words, as places in ``words``, and how often it holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, cuts in _word_hashes(batch["text"]):
                rows = len(cuts) - 1
                place = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                at = np.flatnonzero(words[place] == hashes) if len(words) else np.zeros(0, np.int64)
                row = np.searchsorted(cuts, at, "right") - 1
                held, times = np.unique(row * TERMS + place[at], return_counts=True)
                ends = np.searchsorted(held, np.arange(rows + 1) * TERMS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, rows), pa.ListArray.from_arrays(ends, pa.array((held % TERMS).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "terms", "times"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (the nearest examples with similarity and label) for each row of ``docs``.

    labels: doc_id and toxic (0 or 1) of the documents to learn from.
    """
    ensure_importable(docs.sparkSession)
    labels = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, EXAMPLES / max(1, labels.count()))
    sampled = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    learned = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(F.broadcast(sampled), "doc_id").groupBy("text_hash").agg(
        F.min(F.struct("doc_id", "toxic")).alias("one"))
    learned = staged(learned.select("one.*"), "toxicity-examples")
    total, toxic = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    words = _telling_words(docs, learned, total, toxic) if toxic else np.zeros(0, np.int64)
    counted = staged(docs.select("doc_id", "text").mapInArrow(_term_counts(words), "doc_id long, terms array<int>, times array<int>"), "telling-words")

    holding = np.zeros(max(1, len(words)))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per telling word
        holding[row.term] = row["count"]
    rarity = np.log((counted.count() + 1) / (holding + 1)) + 1

    def vector(terms: list[int], times: list[int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(times)) * rarity[terms]
        return terms, weights / np.sqrt(weights @ weights)

    examples = counted.join(F.broadcast(learned), "doc_id").dropDuplicates(["doc_id"])
    plain = examples.filter("size(terms) = 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held = examples.filter("size(terms) > 0").collect()  # at most EXAMPLES vectors over TERMS words
    held.sort(key=lambda row: (max(zip(row.times, row.terms)), row.doc_id))  # like ones in one block
    index = build_index([vector(row.terms, row.times) for row in held], max(1, len(words)))
    ids, marks = np.array([row.doc_id for row in held], np.int64), np.array([row.toxic for row in held], float)
    usual, without = toxic / max(1, total), plain[1] / max(1, plain[0])
    model = docs.sparkSession.sparkContext.broadcast((index, ids, marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids, marks = model.value
        for batch in batches:
            scores, evidence = [], []
            for terms, times in zip(batch["terms"].to_pylist(), batch["times"].to_pylist()):
                if not terms:
                    scores.append(without)
                    evidence.append([])
                    continue
                near, similarity = nearest_examples(index, *vector(terms, times), NEIGHBOURS)
                votes = similarity**2
                scores.append(min(1.0, float((votes @ marks[near] + usual) / (votes.sum() + 1))))
                evidence.append([{"doc_id": d, "similarity": s, "toxic": int(t)} for d, s, t in zip(ids[near].tolist(), similarity.tolist(), marks[near])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, _EVIDENCE)], ["doc_id", "score", "evidence"])

    return counted.mapInArrow(score, "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")


_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
