"""A stored index of section vectors for approximate search by cosine.

Sections lie in cells of similar vectors, and cells in areas. The areas' centres are few enough to send to every task; the cells'
centres stay in a table, of which a task reads those of one area. Next to its vector each section has a code: its difference from
the cell's centre in one byte per number. A search picks cells by their centres, scores their codes, and reads whole
vectors for the best of these alone, so its results carry exact cosines.

Centres are learned once, from a sample of bounded size per cell. ``add_sections`` places later sections into the given cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.operators.search import distinct_requests
from mdlake.sources.staging import staged

#: Areas at most (6 KB each are sent to every task), cells of an area at most, and sections per cell from which centres are learned.
MAX_AREAS, MAX_CELLS, LEARN_ROWS = 1024, 1024, 16
#: Sections of one area that a task handles at once.
SLICE_ROWS = 20_000
#: Codes that are replaced by whole vectors, for each result asked for.
RESCORED = 5


def _units(vectors) -> np.ndarray:
    found = np.array([np.asarray(v, np.float64) for v in vectors])
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-300)


def learn_centres(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """``count`` unit vectors (or as many as there are rows) around which the given unit vectors lie, by k-means."""
    centres = vectors[np.random.default_rng(7).permutation(len(vectors))[:count]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _usable(note_sections: DataFrame, width: int) -> DataFrame:
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    return note_sections.filter((F.size("embedding") == width) & (norm > 0) & (norm < float("inf"))).select(
        F.col("id").alias("section_id"), "embedding")


def _in_areas(sections: DataFrame, areas: np.ndarray) -> DataFrame:
    """The sections with the number of the nearest area."""
    centres = sections.sparkSession.sparkContext.broadcast(areas)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series((_units(vectors) @ centres.value.T).argmax(axis=1) if len(vectors) else [], dtype="int32")

    return sections.withColumn("area", nearest("embedding"))


def build_index(note_sections: DataFrame, path: str, width: int = 1536) -> None:
    """Learn areas and cells from the sections' vectors, and write the index below the new folder ``path``."""
    spark = note_sections.sparkSession
    ensure_importable(spark)
    sections = _usable(note_sections, width)
    rows = sections.count()
    cells = max(1, round(rows / min(1024, max(16, math.sqrt(rows)))))
    n_areas = min(MAX_AREAS, round(math.sqrt(cells)))
    order = F.xxhash64("section_id", F.lit(1)).bitwiseAND((1 << 62) - 1) / float(1 << 62)
    sample = sections.filter(order < n_areas * LEARN_ROWS / max(rows, 1)).select("embedding")

    def learn_areas(found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"centre": list(learn_centres(_units(found["embedding"]), n_areas))})

    learned = staged(sample.groupBy().applyInPandas(learn_areas, "centre array<double>"), "areas").toPandas()
    areas = np.stack(learned["centre"]) if len(learned) else np.eye(1, width)
    found = _in_areas(sections.filter(order < cells * LEARN_ROWS / max(rows, 1)), areas)
    found = staged(found.withColumn("order", order), "learning-sections")
    top = F.broadcast(found.groupBy("area").agg((MAX_CELLS * LEARN_ROWS / F.count(F.lit(1)) * F.max("order")).alias("until")))  # a row per area
    found = found.join(top, "area").filter(F.col("order") <= F.col("until"))

    def learn_cells(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        centres = learn_centres(_units(part["embedding"]), -(-len(part) // LEARN_ROWS))
        return pd.DataFrame({"area": key[0], "cell": range(len(centres)), "centre": list(centres)})

    own = found.groupBy("area").applyInPandas(learn_cells, "area int, cell int, centre array<double>")
    given = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(areas)], "area int, centre array<double>")
    given.coalesce(1).write.parquet(f"{path}/areas")
    own = staged(own, "cells")
    lone = given.join(own, "area", "left_anti").select("area", F.lit(0).alias("cell"), "centre")  # areas that the sample left empty
    own.unionByName(lone).write.parquet(f"{path}/cells")
    add_sections(note_sections, path, width)


def _areas(spark: SparkSession, path: str) -> np.ndarray:
    return np.stack(spark.read.parquet(f"{path}/areas").orderBy("area").toPandas()["centre"])


def add_sections(note_sections: DataFrame, path: str, width: int = 1536) -> None:
    """Add sections to the index; no centre changes."""
    spark = note_sections.sparkSession
    ensure_importable(spark)
    placed = staged(_in_areas(_usable(note_sections, width), _areas(spark, path)), "placed-sections")
    slices = placed.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"))
    placed = placed.join(F.broadcast(slices), "area").withColumn("slice", F.pmod(F.xxhash64("section_id"), F.col("slices")).cast("int")).drop("slices")
    cells = spark.read.parquet(f"{path}/cells").join(F.broadcast(slices), "area").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))

    def encode(part: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame({"section_id": [], "area": [], "cell": [], "step": [], "code": [], "embedding": []}, dtype=object)
        vectors, centres = _units(part["embedding"]), np.stack(near["centre"])
        nearest = (vectors @ centres.T).argmax(axis=1)
        rest = vectors - centres[nearest]
        step = np.maximum(np.abs(rest).max(axis=1), 1e-12) / 127
        codes = np.rint(rest / step[:, None]).astype(np.int8)
        return pd.DataFrame({"section_id": part["section_id"], "area": part["area"], "cell": near["cell"].to_numpy()[nearest], "step": step,
                             "code": [c.tobytes() for c in codes], "embedding": part["embedding"]})

    coded = placed.groupBy("area", "slice").cogroup(cells.groupBy("area", "slice")).applyInPandas(
        encode, "section_id string, area int, cell int, step double, code binary, embedding array<float>")
    coded.write.mode("append").partitionBy("area").parquet(f"{path}/sections")


def indexed_sections(spark: SparkSession, path: str) -> DataFrame:
    """The index's sections: section_id, cell, step, code, embedding and area."""
    return spark.read.schema("section_id string, cell int, step double, code binary, embedding array<float>, area int").parquet(f"{path}/sections")


def search_index(requests: DataFrame, path: str, top: int = 10, area_share: float = 1.0, cell_share: float = 0.5) -> DataFrame:
    """Per request with a vector of the index's width: about its ``top`` nearest sections by cosine, with exact cosines.

    area_share, cell_share: parts of all areas and, in these, of all cells that are searched; more, where they hold fewer than ``top`` sections.
    Vectors without clusters need about half of all cells for nine results in ten, well clustered ones a few in a hundred.
    """
    spark = requests.sparkSession
    ensure_importable(spark)
    areas, index = _areas(spark, path), indexed_sections(spark, path)
    sizes = staged(index.groupBy("area", "cell").agg(F.count(F.lit(1)).alias("n")), "cell-sizes")
    held = np.zeros(len(areas), np.int64)
    for row in sizes.groupBy("area").agg(F.sum("n").alias("n")).collect():  # a row per area
        held[row.area] = row.n
    centres = spark.sparkContext.broadcast((areas, held))

    def enough(order: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
        """The first of ``order``: at least the share, and as many as hold ``top`` sections."""
        return order[: max(math.ceil(share * len(order)), int(np.searchsorted(np.cumsum(n[order]), top)) + 1)]

    @F.pandas_udf("array<int>")
    def near_areas(vectors: pd.Series) -> pd.Series:
        middle, n = centres.value
        return pd.Series([enough(np.argsort(-(middle @ v), kind="stable"), n, area_share).tolist() for v in _units(vectors)] if len(vectors) else [], dtype=object)

    asked = distinct_requests(requests).filter(F.size("query_embedding") == areas.shape[1]).select("query_id", F.col("query_embedding").alias("vector"))
    asked = asked.filter(F.exists("vector", lambda x: x != 0))
    visits = asked.withColumn("area", F.explode(near_areas("vector")))
    cells = spark.read.parquet(f"{path}/cells").join(sizes, ["area", "cell"])

    def near_cells(part: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(near):
            middle, n = np.stack(near["centre"]), near["n"].to_numpy()
            for query_id, v, score in zip(part["query_id"], part["vector"], _units(part["vector"]) @ middle.T):
                chosen = enough(np.argsort(-score, kind="stable"), n, cell_share)
                found.append(pd.DataFrame({"query_id": query_id, "vector": [v] * len(chosen), "area": near["area"].iloc[0], "cell": near["cell"].to_numpy()[chosen],
                                           "base": score[chosen]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vector": [], "area": [], "cell": [], "base": []}, dtype=object)

    visits = staged(visits.groupBy("area").cogroup(cells.groupBy("area")).applyInPandas(
        near_cells, "query_id long, vector array<float>, area int, cell int, base double"), "cell-visits")
    wanted = [r.area for r in visits.select("area").distinct().collect()]  # a number per area
    slices = sizes.select("area", "cell", F.ceil(F.col("n") / SLICE_ROWS).cast("int").alias("slices"))
    codes = index.filter(F.col("area").isin(wanted)).select("section_id", "area", "cell", "step", "code").join(slices, ["area", "cell"]).withColumn(
        "slice", F.pmod(F.xxhash64("section_id"), F.col("slices")).cast("int")).drop("slices")
    visits = visits.join(slices, ["area", "cell"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")

    def score(part: pd.DataFrame, coded: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(coded):
            rest = np.frombuffer(b"".join(coded["code"]), np.int8).reshape(len(coded), -1).astype(np.float32) * coded["step"].to_numpy(np.float32)[:, None]
            about = part["base"].to_numpy()[:, None] + _units(part["vector"]) @ rest.T
            for query_id, near in zip(part["query_id"], about):
                best = np.argsort(-near, kind="stable")[: RESCORED * top]
                found.append(pd.DataFrame({"query_id": query_id, "section_id": coded["section_id"].to_numpy()[best], "area": coded["area"].iloc[0], "about": near[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "section_id": [], "area": [], "about": []}, dtype=object)

    keys = ["area", "cell", "slice"]
    scored = visits.groupBy(*keys).cogroup(codes.groupBy(*keys)).applyInPandas(score, "query_id long, section_id string, area int, about double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("about"), "section_id"))
    best = staged(scored.withColumn("place", place).filter(F.col("place") <= RESCORED * top).select("query_id", "section_id", "area"), "index-candidates")
    whole = index.filter(F.col("area").isin(wanted)).select("section_id", "area", "embedding").join(best, ["section_id", "area"]).join(asked, "query_id")

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _units(a), _units(b)) if len(a) else [], dtype=float)

    exact = whole.select("query_id", "section_id", cosine("vector", "embedding").alias("cosine"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("cosine"), "section_id"))
    return exact.withColumn("rank", rank).filter(F.col("rank") <= top).drop("rank")
