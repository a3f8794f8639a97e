"""Documents drawn so that their words follow those of a target corpus.

Every run of one to three words is a feature and falls into one of a fixed number of buckets. A bucket's gain is the log ratio
of its frequency in the target texts and in all documents; a document's weight is the sum over its features. Random noise
drawn from the document's id turns the highest scores into a sample without replacement.

The texts are read twice, once for the counts and once for the weights, and only a row of numbers is kept for each document. The score
below which no document is drawn is found by bisection: each job counts the rows on one side of a few values. Only the
drawn rows are sorted, in ranges, to number them.

Defined cases: a null or empty text has no features and the weight 0; a null id counts as an empty one in the noise and comes last among
ties; repeated rows are drawn one by one; other columns are ignored; an empty table gives no rows, and an empty target gives every feature
the gain of its rarity alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.ordering import with_positions
from mdlake.llm.word_features import alphanumeric_words, run_crcs, word_crcs
from mdlake.sources.staging import staged

BUCKETS, LONGEST = 10_000, 3
#: Values tried in one counting job, which narrows the range by one more than that.
CUTS = 15


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word counts, bucket of each feature, its row) for slices of the texts."""
    for first, data, starts, ends, cuts in alphanumeric_words(texts):
        row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        found = run_crcs(word_crcs(data, starts, ends), ends - starts, cuts, LONGEST)
        yield first, np.diff(cuts), np.concatenate([crc % np.uint32(BUCKETS) for crc, _ in found]), np.concatenate([row[at] for _, at in found])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, bucket, _ in _features(batch["text"]):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed frequencies in the target and the corpus, in thousandths, rounded down."""
    in_corpus, in_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_words, bucket, row in _features(batch["text"]):
                rows = len(n_words)
                numbers = n_words, np.bincount(row, minlength=rows), np.bincount(row, gains[bucket], rows)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, rows), *[pa.array(x.astype(np.int64)) for x in numbers]],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of seed and id."""
    head = F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), F.lit(8))
    even = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def value_at(rows: DataFrame, column: str, place: int) -> tuple[int, int]:
    """The value of the row at ``place`` (from 1) in ascending order, and how many rows are below it, by counting alone."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * i // (CUTS + 1) for i in range(1, CUTS + 1)} | {low})
        counts = rows.agg(*[F.count_if(F.col(column) <= cut) for cut in cuts]).first()
        for cut, n in zip(cuts, counts):
            if n >= place:
                high = cut
                break
            low, below = cut + 1, n
    return low, below


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null for those that are not drawn.

    target: texts to resemble. Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn.
    """
    ensure_importable(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = staged(scored.select("*", (-F.col("score")).alias("_down"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_id"),
                                  F.monotonically_increasing_id().alias("_row")), "target-scores")
    fit = F.col("n_words") >= least_words
    left = percent * scored.filter(fit).count() // 100
    drawn, tied = F.lit(False), fit
    for column in ("_down", "_id", "_row") if left else ():
        value, below = value_at(scored.filter(tied), column, left)
        drawn = drawn | (tied & (F.col(column) < value))
        tied = tied & (F.col(column) == value)
        left -= below
    drawn = drawn | tied if left else drawn
    ranked = with_positions(scored.filter(drawn), "_down", "_id", "_row").withColumn("rank", F.col("position") + 1)
    names = ("doc_id", "n_features", "weight", "score", "rank")
    return scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*names).unionByName(ranked.select(*names))
