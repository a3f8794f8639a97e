"""Nearest vectors by inner product, from one neighbour graph per shard of the table.

Equal vectors are indexed once, with the smallest ids that hold them. The different vectors are dealt to shards at random; each
shard's graph (``neighbour_graph``) is stored as one row of flat arrays. Every query searches every shard, in blocks, and the shards'
results are merged by exact inner products in double precision.

Vectors of different lengths get one more coordinate that makes all lengths equal, which leaves the order of inner products as it is.

Defined cases: null, empty and zero vectors and those with null or non-finite components take no part, nor do ids that are null; vectors of
another width than most are never candidates of each other; ties go to the smaller id; repeated ids count once; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.neighbour_graph import build, nearest
from mdlake.sources.staging import staged

SHARD_ROWS = 16384
QUERY_ROWS = 4096
#: Nodes that a search keeps in view; more raise the share of true neighbours found.
WIDTH = 160


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard: shard, width, length (of all vectors once extended), vectors, ids and neighbour arrays.

    vectors: ``id`` and ``vector``; copies: how many ids to keep of each different vector.
    """
    ensure_importable(vectors.sparkSession)
    hashed = vectors.select("id", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).distinct()
    # The smallest ids within parts of a vector's copies, then of all: a frequent vector spreads over tasks.
    part = F.row_number().over(Window.partitionBy("a", "b", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id"))
    some = hashed.withColumn("n", part).filter(F.col("n") <= copies)
    some = some.withColumn("n", F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))).filter(F.col("n") <= copies)
    ids = some.groupBy("a", "b").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids"))
    different = staged(vectors.join(ids, "id").filter((F.xxhash64("vector") == F.col("a"))).select("vector", "ids", F.size("vector").alias("width"), "a"), "different-vectors")
    size = different.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    shards, length = max(1, math.ceil(size[0] / SHARD_ROWS)), size[1] or 0.0

    def graph(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("a")  # in random order, as levels need
        given = np.stack(rows["vector"].to_list()).astype(np.float32)
        rest = np.sqrt(np.maximum(length - np.einsum("nd,nd->n", given, given, dtype=np.float64), 0)).astype(np.float32)
        layers = build(np.column_stack([given, rest]))
        return pd.DataFrame([{"shard": keys[0], "width": keys[1], "vectors": given.tobytes(), "rest": rest.tobytes(),
                              "ids": rows["ids"].to_list(), "layers": [x.astype(np.int32).tobytes() for x in layers]}])

    return staged(different.groupBy(F.pmod("a", F.lit(shards)).alias("shard"), "width").applyInPandas(
        graph, "shard long, width int, vectors binary, rest binary, ids array<array<long>>, layers array<binary>"), "neighbour-graphs")


def search_index(index: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``top`` nearest found for each row (id, vector) of ``queries``, itself left out."""
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    shards = index.select(F.col("shard").alias("in_shard"), F.col("width").alias("width"))  # a row per shard
    asked = queries.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).join(shards, "width")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def find(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
        if len(graph) and len(asked):
            shard = graph.iloc[0]
            given = np.frombuffer(shard["vectors"], np.float32).reshape(-1, shard["width"])
            extended = np.column_stack([given, np.frombuffer(shard["rest"], np.float32)])
            layers = [np.frombuffer(x, np.int32).reshape(-1, 16).astype(np.int64) for x in shard["layers"]]
            wanted = np.stack(asked["vector"].to_list()).astype(np.float32)
            nodes = nearest(extended, layers, np.column_stack([wanted, np.zeros(len(wanted), np.float32)]), max(WIDTH, 2 * top))
            for query, vector, row in zip(asked["id"], wanted.astype(np.float64), nodes):
                row = row[row >= 0]
                score = given[row].astype(np.float64) @ vector
                ids = [shard["ids"][node] for node in row]
                pairs = pd.DataFrame({"query_id": query, "vec_id": np.concatenate(ids), "score": np.repeat(score, [len(x) for x in ids])})
                found.append(pairs[pairs["vec_id"] != query].sort_values(["score", "vec_id"], ascending=[False, True]).head(top))
        return pd.concat(found)

    near = graphs.groupBy("shard", "width", "block").cogroup(asked.groupBy("in_shard", "width", "block")).applyInPandas(
        find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (id, vector) that can be compared: finite components, not all zero."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])
