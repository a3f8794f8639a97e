"""Similarity search over note sections, for a batch of requests at once.

Similarity is 1 - Euclidean distance (not cosine), computed in double.
Each request carries a vector, an optional threshold, a result count and an
optional folder prefix (a raw SQL LIKE prefix).

Plan: blocks of requests meet blocks of section vectors inside tasks
(``request_blocks``), which keep each request's best sections of the block.
Only request id, section id and score go on to the global top k. The texts,
titles and paths are fetched for the winners alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdlake.functions import vectors as V
from mdlake.operators.keywords import folder_pattern
from mdlake.operators.request_blocks import SECTION_BYTES, Sections, meet, vector_bytes

#: Result cap of the SQL-style search and the adaptive candidate pool.
MAX_MATCHES = 200
CANDIDATE_POOL = 50
#: Winners (request id, section id, score) up to which they are broadcast to fetch their texts, some 100 bytes each.
BROADCAST_WINNERS = 500_000

SECTION_COLUMNS = ["section_id", "note_id", "raw_content", "section_type", "section_order", "note_title", "note_path"]


def adaptive_thresholds(initial: float = 0.8, minimum: float = 0.3, step: float = 0.1):
    """Thresholds tried by adaptive search, by repeated float subtraction, and the value after the last."""
    if step <= 0:
        raise ValueError("threshold_step must be positive")
    tried = []
    t = initial
    while t >= minimum:
        tried.append(t)
        t -= step
    return tried, t


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with a vector; a retried request (same query_id) counts once."""
    return requests.dropDuplicates(["query_id"]).filter(F.col("query_embedding").isNotNull())


def sections_with_notes(note_sections: DataFrame, notes: DataFrame, with_embedding: bool = False) -> DataFrame:
    """Sections whose note exists, with the note's title and path."""
    cols = [
        F.col("id").alias("section_id"), "note_id", "raw_content", F.col("type").alias("section_type"),
        "section_order",
    ]
    if with_embedding:
        cols.append("embedding")
    s = note_sections.select(*cols)
    n = notes.select(F.col("id").alias("note_id"), F.col("title").alias("note_title"), F.col("file_path").alias("note_path"))
    out = s.join(n, "note_id", "inner")
    return out.select(*SECTION_COLUMNS, *(["embedding"] if with_embedding else []))


def search_layout(store, notes: DataFrame, note_sections: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Store notes and sections bucketed by note id, so every later search joins them without a shuffle.

    Writing the layout shuffles each table once; searches over it then
    stream both tables bucket by bucket.  Returns (notes, sections).
    """
    n = store.write_bucketed(notes.select("id", "title", "file_path"), "search_notes", "id", buckets)
    s = store.write_bucketed(
        note_sections.select("id", "note_id", "raw_content", "type", "section_order", "embedding"),
        "search_sections", "note_id", buckets)
    return n, s


@dataclass
class _Plan:
    """How the scoring stage treats each request."""

    use_threshold: bool  # keep similarity > match_threshold (null threshold keeps nothing)
    use_folder: bool  # apply the folder LIKE prefix
    fixed_k: int | None  # same k for all; None: least(coalesce(match_count, cap), cap)
    cap: int = MAX_MATCHES


def request_sizes(requests: DataFrame) -> tuple[int, int]:
    """How many requests there are, and the length of their longest vector."""
    n, width = requests.agg(F.count(F.lit(1)), F.max(F.size("query_embedding"))).first()
    return n, width or 1


def _prepare(requests: pa.RecordBatch, plan: _Plan) -> dict:
    """The requests of one batch by the width of their vectors, those of one folder together."""
    requests = requests.take(pc.sort_indices(requests["folder_path"]))
    counts, thresholds = requests["match_count"].to_pylist(), requests["match_threshold"].to_numpy(zero_copy_only=False)
    k = np.array([plan.fixed_k if plan.fixed_k is not None else plan.cap if c is None else min(c, plan.cap) for c in counts], np.int64)
    query_id, folder = requests["query_id"].to_numpy(), np.array([*requests["folder_path"].to_pylist(), None], object)[:-1]
    groups = {}
    for width in requests["vector"].value_lengths().unique().drop_null().to_pylist():
        rows, q = V.list_matrix(requests["vector"], width, stored_type=True)
        groups[width] = {"query_id": query_id[rows], "q": q, "k": k[rows], "thr": thresholds[rows].astype(np.float64), "folder": folder[rows]}
    return groups


_FOUND = pa.schema([("query_id", pa.int64()), ("section_id", pa.string()), ("similarity", pa.float64()), ("_k", pa.int64())])


#: Requests scored together against one block (bounds the score matrix).
QUERY_CHUNK = 128
#: (request, section) pairs whose exact distance is computed at once.
PAIR_CHUNK = 1024


def in_folders(folders: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """For each request's folder (None: any), whether each path lies in it."""
    inside = np.ones((len(folders), len(paths)), bool)
    for folder in {f for f in folders if f is not None}:
        rx = V.like_prefix_regex(folder)
        inside[folders == folder] = np.fromiter((p is not None and rx.match(p) is not None for p in paths), dtype=bool, count=len(paths))
    return inside


def exact_pairs(q: np.ndarray, s: np.ndarray, qi: np.ndarray, ri: np.ndarray) -> np.ndarray:
    """1 - Euclidean distance of each pair of a request and a section, given by their row numbers."""
    exact = np.empty(len(qi))
    for a in range(0, len(qi), PAIR_CHUNK):
        d = s[ri[a : a + PAIR_CHUNK]] - q[qi[a : a + PAIR_CHUNK]]
        exact[a : a + PAIR_CHUNK] = 1.0 - np.sqrt(np.einsum("ij,ij->i", d, d))
    return exact


def _score_group(g: dict, held: Sections, plan: _Plan) -> Iterator[pa.RecordBatch]:
    """Each request's best sections of one block, at most its result count, for the requests of one width."""
    s = held.vectors
    for lo in range(0, len(g["q"]), QUERY_CHUNK):
        q, thr, folders = (g[c][lo : lo + QUERY_CHUNK] for c in ("q", "thr", "folder"))
        q = q.astype(np.float64)
        k = np.clip(g["k"][lo : lo + QUERY_CHUNK], 0, len(s))
        if plan.use_threshold:
            k = np.where(np.isnan(thr), 0, k)
        if not k.any():
            continue
        fast = V.block_similarity(q, s, held.squares)
        if plan.use_threshold:
            fast[~(fast > thr[:, None] - V.SLACK)] = -np.inf
        if plan.use_folder:
            fast[~in_folders(folders, held.paths)] = -np.inf
        kmax = int(k.max())
        top = fast if kmax == len(s) else np.partition(fast, len(s) - kmax, axis=1)[:, len(s) - kmax :]
        kth = np.sort(top, axis=1)[np.arange(len(k)), kmax - np.maximum(k, 1)]
        qi, ri = np.nonzero((fast >= kth[:, None] - V.SLACK) & (fast > -np.inf) & (k[:, None] > 0))
        exact = exact_pairs(q, s, qi, ri)
        if plan.use_threshold:
            keep = exact > thr[qi]
            qi, ri, exact = qi[keep], ri[keep], exact[keep]
        order = np.lexsort((ri, -exact, qi))  # sections stand in the order of their ids
        qi, ri, exact = qi[order], ri[order], exact[order]
        keep = np.arange(len(qi)) - np.searchsorted(qi, qi, side="left") < k[qi]
        qi, ri, exact = qi[keep], ri[keep], exact[keep]
        yield pa.record_batch([g["query_id"][lo + qi], held.ids[ri], exact, g["k"][lo + qi]], schema=_FOUND)


def _best_of_block(plan: _Plan):
    """Each request's best sections of one block, at most its result count."""

    def visit(requests: pa.RecordBatch, sections: dict[int, Sections]) -> Iterator[pa.RecordBatch]:
        for width, group in _prepare(requests, plan).items():
            if width in sections:
                yield from _score_group(group, sections[width], plan)

    return visit


#: Each request's sections of one block above its threshold and in its folder, at most its result count.
best_of_block = _best_of_block(_Plan(use_threshold=True, use_folder=True, fixed_k=None))

#: Blocks of sections merged by one task in the first level of the top-k merge.
MERGE_FAN_IN = 64


def _vectors_and_paths(note_sections: DataFrame, notes: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    stored = note_sections.filter(F.col("embedding").isNotNull())
    vectors = stored.select(F.col("id").alias("section_id"), "embedding")
    if notes is None:
        return vectors, None
    paths = stored.select(F.col("id").alias("section_id"), "note_id").join(
        notes.select(F.col("id").alias("note_id"), F.col("file_path").alias("note_path")), "note_id").select("section_id", "note_path")
    return vectors, paths


def scored_top_k(requests: DataFrame, note_sections: DataFrame, notes: DataFrame | None, plan: _Plan) -> DataFrame:
    """Per request, its best sections with ``rank`` (1 = best), ties by section id.

    Without ``notes``, all sections take part and have null titles and paths.
    """
    vectors, paths = _vectors_and_paths(note_sections, notes)
    n, width = request_sizes(requests)
    size = vector_bytes(vectors, width)
    best = meet(requests, vectors, _best_of_block(plan), "query_id long, section_id string, similarity double, _k long", paths, n, width, size=size)
    order = [F.desc("similarity"), F.asc("section_id")]
    fan = size // SECTION_BYTES // MERGE_FAN_IN
    if fan > 1:
        # Two-level merge: first the best k per (request, slice of sections),
        # then per request, so no task receives k rows from every block.
        w1 = Window.partitionBy("query_id", "_slice").orderBy(*order)
        best = (best.withColumn("_slice", F.pmod(F.xxhash64("section_id"), F.lit(fan)))
                .withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= F.col("_k")).drop("_r", "_slice"))
    w = Window.partitionBy("query_id").orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("_k")).drop("_k")
    if n * (plan.fixed_k or plan.cap) <= BROADCAST_WINNERS:
        best = F.broadcast(best)
    found = note_sections.select(F.col("id").alias("section_id"), "note_id", "raw_content", F.col("type").alias("section_type"), "section_order").join(
        best, "section_id")
    if notes is None:
        found = found.withColumns({"note_title": F.lit(None).cast("string"), "note_path": F.lit(None).cast("string")})
    else:
        found = found.join(notes.select(F.col("id").alias("note_id"), F.col("title").alias("note_title"), F.col("file_path").alias("note_path")), "note_id")
    return found.select("query_id", "rank", *SECTION_COLUMNS, "similarity")


def match_notes_by_similarity(search_requests: DataFrame, note_sections: DataFrame, notes: DataFrame) -> DataFrame:
    """Per request: sections above its threshold, in its folder, best first, at most least(match_count, 200)."""
    plan = _Plan(use_threshold=True, use_folder=True, fixed_k=None)
    # Each request's vector goes to every block of sections, so those that can match nothing are left out before.
    answerable = distinct_requests(search_requests).filter("match_threshold < 1 AND coalesce(match_count, 1) > 0")
    return scored_top_k(answerable, note_sections, notes, plan)


def search_candidates(search_requests: DataFrame, note_sections: DataFrame, notes: DataFrame,
                      pool: int = CANDIDATE_POOL) -> DataFrame:
    """Per request: the best ``pool`` sections in its folder, no threshold."""
    plan = _Plan(use_threshold=False, use_folder=True, fixed_k=pool)
    return scored_top_k(distinct_requests(search_requests), note_sections, notes, plan)


def choose_threshold(candidates: DataFrame, initial=0.8, minimum=0.3, step=0.1, min_results=1,
                     max_results=5) -> DataFrame:
    """Adaptive threshold per request over ranked candidates; marks ``selected`` rows.

    The first tried threshold that at least ``min_results`` candidates reach
    is the one at or below the ``min_results``-th best score; without such a
    threshold the first ``max_results`` candidates are returned anyway.
    """
    if min_results < 0 or max_results < 0:
        raise ValueError("min_results and max_results must not be negative")
    tried, after = adaptive_thresholds(initial, minimum, step)
    per_query = Window.partitionBy("query_id")
    kth = F.max(F.when(F.col("rank") == F.lit(max(min_results, 1)), F.col("similarity"))).over(per_query)
    thresholds = F.array(*[F.lit(float(t)) for t in tried]) if tried else F.array().cast("array<double>")
    if min_results == 0:
        chosen = F.try_element_at(thresholds, F.lit(1))
    else:
        chosen = F.try_element_at(F.filter(thresholds, lambda t: t <= kth), F.lit(1))
    positions = F.array(*[F.lit(i + 1) for i in range(len(tried))]) if tried else F.array().cast("array<int>")
    tried_n = F.coalesce(
        F.try_element_at(F.filter(F.arrays_zip(thresholds.alias("t"), positions.alias("i")), lambda z: z["t"] == F.col("final_threshold")), F.lit(1))["i"],
        F.lit(len(tried)),
    )
    out = (
        candidates.withColumn("candidate_count", F.count(F.lit(1)).over(per_query).cast("int"))
        .withColumn("_chosen", chosen)
        .withColumn("fallback", F.col("_chosen").isNull())
        .withColumn("final_threshold", F.coalesce(F.col("_chosen"), F.lit(float(after))))
        .withColumn("thresholds_tried", tried_n.cast("int"))
        .withColumn(
            "selected",
            (F.col("rank") <= max_results) & (F.col("fallback") | (F.col("similarity") >= F.col("final_threshold"))),
        )
    )
    return out.drop("_chosen")


def adaptive_search(search_requests, note_sections, notes, **params) -> DataFrame:
    """Adaptive search: the candidates that pass the chosen threshold (or the fallback), with the threshold report."""
    cands = search_candidates(search_requests, note_sections, notes)
    chosen = choose_threshold(cands, **params).filter("selected")
    return chosen.select(
        "query_id", "rank", *SECTION_COLUMNS, "similarity", "final_threshold", "thresholds_tried", "candidate_count",
        "fallback",
    )


def adaptive_search_sections(search_requests, note_sections, **params) -> DataFrame:
    """Adaptive search on the sections table alone: every candidate with its distance and selection."""
    plan = _Plan(use_threshold=False, use_folder=False, fixed_k=CANDIDATE_POOL)
    cands = scored_top_k(distinct_requests(search_requests), note_sections, None, plan)
    chosen = choose_threshold(cands, **params)
    return chosen.select(
        "query_id", "rank", "section_id", "note_id", "raw_content", "section_type", "section_order",
        (1.0 - F.col("similarity")).alias("distance"), "similarity", "selected", "final_threshold",
    )


def similarity_histogram(scored: DataFrame) -> DataFrame:
    """Scores per request in 0.1-wide buckets: round to 2 decimals, times 10, truncate toward zero."""
    bucket = (F.round("similarity", 2) * 10).cast("int") / F.lit(10.0)
    return scored.groupBy("query_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("candidates"))


#: Characters of a folder pattern, up to its first wildcard, by which notes find it.
PREFIX_CHARS = 32


def folder_filter(search_requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes each request's folder prefix selects, with LIKE semantics ('_' and '%' are wildcards).

    A note meets only the distinct patterns that begin like its path, and is then tested against these.
    """
    req = search_requests.filter(F.col("folder_path").isNotNull()).select("query_id", "folder_path").dropDuplicates(["query_id"])
    plain = F.regexp_replace(F.regexp_extract("pattern", r"(?s)^((?:[^_%\\]|\\.)*)", 1), r"(?s)\\(.)", "$1")
    patterns = req.select("folder_path").distinct().withColumn("pattern", folder_pattern("folder_path")).withColumn("start", F.left(plain, F.lit(PREFIX_CHARS)))
    lengths = [r[0] for r in patterns.select(F.length("start")).distinct().collect()] or [0]  # PREFIX_CHARS + 1 numbers at most
    starts = F.array_distinct(F.array(*[F.left("file_path", F.lit(n)) for n in lengths]))
    paths = notes.select(F.col("id").alias("note_id"), "file_path", F.explode(starts).alias("start"))
    hits = paths.join(patterns, "start").filter(F.like("file_path", F.col("pattern")))
    return hits.join(req, "folder_path").select("query_id", "note_id", "file_path")


def search_report(adaptive: DataFrame) -> DataFrame:
    """Display fields for adaptive search hits."""
    content = F.col("raw_content")
    snippet = F.when(F.length(content) <= 300, content).otherwise(F.concat(F.substring(content, 1, 297), F.lit("...")))
    type_label = F.concat(F.upper(F.substring("section_type", 1, 1)), F.lower(F.expr("substring(section_type, 2)")))
    return adaptive.select(
        "query_id", "rank", F.round(F.col("similarity") * 100, 1).alias("percent"), "note_title", "note_path",
        type_label.alias("type_label"), snippet.alias("snippet"),
        F.format_number(F.col("final_threshold"), 2).alias("threshold_label"),
    )
