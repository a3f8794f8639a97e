"""Near-duplicate documents: fast similarity sketches, banding, exact verification and connected components.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a threshold. Words
are runs of bytes other than ASCII white space, with A-Z lower-cased.

* Equal sets are merged first; one row speaks for all copies, however many there are.
* Each set gets one sketch, cut into bands. Sets that agree in a whole band are compared. With 48 bands of 6
  coordinates, a pair at a similarity of 0.8 is missed with a probability of about 5 in 10 million.
* In each band bucket every member is first compared with one pivot, which costs rows in proportion to the
  bucket. Only pairs that this leaves in different components are compared afterwards, in blocks.
* Every link is confirmed on the full sets.

Defined cases: a null or empty text, or one of white space only, has no shingles and is linked with nothing; a
text with fewer words than a shingle has one shingle of all its words; repeated rows are linked as copies; a
row with a null id takes part, and a group of such rows alone has a null component; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.sketches import band_keys, sketches
from mdlake.llm.words import distinct_per_doc, mix, range_hashes, shingle_hashes, sum_ranges, text_slices, words
from mdlake.operators.components import connected_components
from mdlake.sources.staging import staged

BANDS, BAND_ROWS = 48, 6
#: Rows that a task compares with as many others.
BLOCK = 256


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of its group) and kept, one row per row of ``docs``.

    Documents are linked if 100 * intersection >= percent * union of their shingle sets.
    """
    ensure_importable(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sets = staged(texts.mapInArrow(_set_sketches(shingle), "doc_id long, text_hash long, n long, set_a long, set_b long, bands array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "set-sketches")
    first = sets.filter("n > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("first"))
    alone = sets.join(first, sets.row == F.col("first"), "left_semi")
    met = _meetings(alone)
    shingles = _shingle_sets(texts, alone, met, shingle)
    pairs = met.filter("row != pivot").select(F.col("pivot").alias("a"), F.col("row").alias("b")).distinct()
    links = staged(_confirmed(pairs, shingles, percent), "pivot-links")
    across = _links_across(met, connected_components(links), alone, shingles, percent)
    links = links.unionByName(staged(across, "other-links"))
    found = connected_components(links)
    named = sets.select("row", "doc_id", "n", "set_a", "set_b").join(first, ["set_a", "set_b"], "left").join(
        found.withColumnRenamed("node", "first"), "first", "left"
    ).withColumn("component", F.coalesce("component", F.when(F.col("n") > 0, F.col("first")), "row"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id, a null one only if there is no other.

    Rows are told apart by a number of their own, so repeated rows, null ids and ids shared by different texts are judged row by row.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, percent)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def _document_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, hashes, row number of each) of the texts' distinct shingles, slice by slice."""
    for first, data, offsets in text_slices(column):
        starts, ends, doc = words(data, offsets)
        hashes = range_hashes(data, starts, ends, lower=True)
        runs, at = shingle_hashes(hashes, doc, shingle)
        yield first, len(offsets) - 1, *distinct_per_doc(runs, doc[at])


def _set_sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, docs, hashes, doc in _document_sets(batch["text"], shingle):
                cuts = np.searchsorted(doc, np.arange(docs + 1))
                bands = band_keys(sketches(hashes, doc, docs, BANDS * BAND_ROWS), BANDS)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, docs), batch["text_hash"].slice(first, docs),
                    pa.array(np.diff(cuts)),
                    # Two sums over the set: equal for equal sets, different for others.
                    pa.array(sum_ranges(mix(hashes), cuts).view(np.int64)),
                    pa.array(sum_ranges(mix(hashes ^ np.uint64(0xA5A5A5A5)), cuts).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, docs * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                ], ["doc_id", "text_hash", "n", "set_a", "set_b", "bands"])

    return run


def _meetings(alone: DataFrame) -> DataFrame:
    """Rows that share a band with another: key, row, n and the bucket's pivot, its smallest row."""
    rows = alone.select("row", "n", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.min("row").alias("pivot"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    return staged(rows.join(shared, "key"), "shared-bands")


def _shingle_sets(texts: DataFrame, alone: DataFrame, met: DataFrame, shingle: int) -> DataFrame:
    """row and shingles of the documents that share a band with another."""
    wanted = alone.join(met.select("row").distinct(), "row", "left_semi").select("row", "doc_id", "text_hash")
    same = texts.doc_id.eqNullSafe(wanted.doc_id) & texts.text_hash.eqNullSafe(wanted.text_hash)
    found = texts.join(wanted.hint("shuffle_hash"), same).select("row", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, docs, hashes, doc in _document_sets(batch["text"], shingle):
                cuts = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(first, docs), pa.ListArray.from_arrays(cuts, hashes.view(np.int64))], ["row", "shingles"])

    return staged(found.mapInArrow(run, "row long, shingles array<long>").dropDuplicates(["row"]), "shingle-sets")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = shingles.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
    two = shingles.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
    shared = pairs.join(two, "b").join(one, "a").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return shared.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _links_across(met: DataFrame, found: DataFrame, alone: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between rows that share a band but lie in different components.

    The rows of all buckets whose pivots lie in one component meet in blocks, which compare the full sets and return links only.
    """
    named = met.filter("members > 2").join(found.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    of_pivot = found.select(F.col("node").alias("pivot"), F.col("component").alias("around"))
    rows = named.join(mixed.select("key"), "key").join(of_pivot, "pivot", "left").select(
        F.coalesce("around", "pivot").alias("around"), "row", "component").distinct()
    blocks = rows.groupBy("around").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = rows.join(blocks, "around").join(alone.select("row", "bands"), "row").join(shingles, "row").withColumn(
        "block", F.pmod(F.xxhash64("row"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))

    def run(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["block"] == block] for block in keys[1:])
        links = [np.zeros((0, 2), np.int64)]
        if len(left) and len(right):
            ids, component, sets = right["row"].to_numpy(), right["component"].to_numpy(), right["shingles"].to_list()
            bands, sizes = np.stack(right["bands"].to_list()), np.array([len(x) for x in sets])
            for i, (row, own, mine, keys_here) in enumerate(zip(left["row"], left["component"], left["shingles"], left["bands"])):
                near = (component != own) & (np.minimum(sizes, len(mine)) * 100 >= np.maximum(sizes, len(mine)) * percent)
                if keys[1] == keys[2]:
                    near[: i + 1] = False
                at = np.flatnonzero(near)
                at = at[(bands[at] == keys_here).any(axis=1)]
                if len(at):
                    common = _common(np.sort(mine), [sets[j] for j in at], sizes[at])
                    at = at[common * 100 >= (sizes[at] + len(mine) - common) * percent]
                    links.append(np.column_stack([np.full(len(at), row), ids[at]]))
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return dealt.groupBy("around", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        run, "a long, b long")


def _common(mine: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """How many elements each set shares with the sorted array ``mine``."""
    every = np.concatenate(sets)
    hit = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
    return np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
