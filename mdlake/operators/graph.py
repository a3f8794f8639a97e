"""Jobs over the stored link graph (``note_links``): neighbours, counts,
dangling targets, re-resolution, reachability, components and PageRank.

Iterative jobs (reachability, components, PageRank) loop on the driver over
iterations only; each iteration is a join and an aggregation on the
executors, and the lineage is cut with ``checkpoint()`` every few rounds so
that plans stay small and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdlake.config import as_timestamp, checkpoint_root
from mdlake.functions.text import folder_of
from mdlake.operators.components import connected_components
from mdlake.operators.links import title_winners

CHECKPOINT_EVERY = 4


def note_neighbors(note_links: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Outgoing links ('out') and backlinks ('in') of the notes in ``note_ids.id``."""
    ids = note_ids.select(F.col("id").alias("note_id")).distinct()
    out_ = note_links.join(ids, note_links.start_node_id == ids.note_id, "inner").select(
        "note_id", F.lit("out").alias("direction"), F.col("id").alias("edge_id"),
        F.col("end_node_id").alias("other_node_id"), F.col("end_node_title").alias("other_node_title"), "context", "section",
    )
    in_ = note_links.join(ids, note_links.end_node_id == ids.note_id, "inner").select(
        "note_id", F.lit("in").alias("direction"), F.col("id").alias("edge_id"),
        F.col("start_node_id").alias("other_node_id"), F.col("start_node_title").alias("other_node_title"), "context", "section",
    )
    return out_.unionByName(in_)


def backlink_counts(note_links: DataFrame, notes: DataFrame) -> DataFrame:
    """Per note: edges in, distinct backlink sources, edges out and dangling edges out."""
    ins = note_links.filter(F.col("end_node_id").isNotNull()).groupBy(F.col("end_node_id").alias("note_id")).agg(
        F.count(F.lit(1)).alias("in_edges"), F.countDistinct("start_node_id").alias("in_sources")
    )
    outs = note_links.groupBy(F.col("start_node_id").alias("note_id")).agg(
        F.count(F.lit(1)).alias("out_edges"), F.count(F.when(F.col("end_node_id").isNull(), 1)).alias("out_dangling")
    )
    n = notes.select(F.col("id").alias("note_id"), "title")
    j = n.join(ins, "note_id", "left").join(outs, "note_id", "left")
    return j.select("note_id", "title", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ["in_edges", "in_sources", "out_edges", "out_dangling"]])


def dangling_link_report(note_links: DataFrame) -> DataFrame:
    """Unresolved targets grouped ignoring case: edges, source notes, spellings and an example."""
    d = note_links.filter(F.col("end_node_id").isNull())
    return d.groupBy(F.lower("end_node_title").alias("target_key")).agg(
        F.count(F.lit(1)).alias("edges"), F.countDistinct("start_node_id").alias("source_notes"),
        F.countDistinct("end_node_title").alias("spellings"), F.min("end_node_title").alias("example_title"),
    )


def title_collisions(notes: DataFrame) -> DataFrame:
    """Titles shared by several notes ignoring case, with the note a link resolves to."""
    n = notes.filter(F.col("title").isNotNull())
    g = n.groupBy(F.lower("title").alias("title_key")).agg(
        F.count(F.lit(1)).alias("notes"), F.min(F.struct("file_path", "id")).alias("w"),
        F.array_sort(F.collect_list("file_path")).alias("file_paths"),
    )
    return g.filter(F.col("notes") >= 2).select("title_key", "notes", F.col("w.id").alias("winner_id"), "file_paths")


EDGE_IDENTITY = ["start_node_id", "start_node_title", "end_node_id", "end_node_title", "relationship_type", "context", "section"]


def dedupe_relationships(note_links: DataFrame) -> DataFrame:
    """One edge per copy group (equal in every edge field, nulls equal): the first stored copy.

    First is the smallest created_at (nulls last), then the smallest id.
    """
    w = Window.partitionBy(*EDGE_IDENTITY).orderBy(F.asc_nulls_last("created_at"), F.asc("id"))
    return note_links.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def reresolve_dangling_links(note_links: DataFrame, notes: DataFrame, run_ts=None) -> DataFrame:
    """Point dangling edges at notes that now carry their target title; stamp the updated rows.

    Only dangling edges are joined: the others have no title to look up and would all meet in one task.
    """
    winners = title_winners(notes).select("title_key", F.struct("end_node_id", "end_node_title").alias("_new"))
    found = note_links.filter("end_node_id IS NULL").join(winners, F.lower("end_node_title") == winners.title_key, "left")
    hit = F.col("_new.end_node_id").isNotNull()
    new = {"end_node_id": F.col("_new.end_node_id"), "end_node_title": F.col("_new.end_node_title"), "updated_at": as_timestamp(run_ts)}
    found = found.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in new.items()})
    return note_links.filter("end_node_id IS NOT NULL").unionByName(found.select(note_links.columns))


def update_relationships(note_links: DataFrame, updates: DataFrame, run_ts=None) -> DataFrame:
    """Stored edges with new values put in by edge id; every updated edge gets ``updated_at`` = run_ts, even if no value changes.

    updates: ``id``, each id once, and any columns of the edges; a null leaves the stored value.
    """
    new = [c for c in updates.columns if c != "id"]
    given = updates.select("id", F.struct(F.lit(True).alias("given"), *new).alias("_new"))
    joined = note_links.join(given, "id", "left")
    changed = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in new}
    return joined.withColumns(changed | {"updated_at": F.when(F.col("_new.given"), as_timestamp(run_ts)).otherwise(F.col("updated_at"))}).select(note_links.columns)


def titles_of_last_sync(note_links: DataFrame, notes: DataFrame) -> DataFrame:
    """Edge updates that carry the titles of the notes synced last into the edges that begin or end at them."""
    last = notes.agg(F.max("sync_modified_at").alias("sync_modified_at"))
    synced = notes.join(F.broadcast(last), "sync_modified_at").select("id", "title")  # one row
    start = synced.select(F.col("id").alias("start_node_id"), F.struct("title").alias("_start"))
    end = synced.select(F.col("id").alias("end_node_id"), F.struct("title").alias("_end"))
    ends = note_links.select("id", "start_node_id", "end_node_id")
    touched = ends.join(start, "start_node_id", "left").join(end, "end_node_id", "left").filter("_start IS NOT NULL OR _end IS NOT NULL")
    return touched.select("id", F.col("_start.title").alias("start_node_title"), F.col("_end.title").alias("end_node_title"),
                          F.lit("default").alias("relationship_type"))


def orphan_notes(note_links: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes that no stored edge touches."""
    touched = note_links.select(F.col("start_node_id").alias("id")).unionByName(
        note_links.filter(F.col("end_node_id").isNotNull()).select(F.col("end_node_id").alias("id"))
    )
    return notes.join(touched, "id", "left_anti").select("id", "file_path", "title")


def popular_link_targets(note_links: DataFrame, notes: DataFrame, top: int = 20) -> DataFrame:
    """The most linked-to notes by stored resolved edges."""
    g = note_links.filter(F.col("end_node_id").isNotNull()).groupBy("end_node_id").agg(
        F.count(F.lit(1)).alias("edges"), F.countDistinct("start_node_id").alias("sources")
    )
    # A per-partition top-n merged once; the rank is numbered on the few rows kept.
    best = g.orderBy(F.desc("edges"), F.asc("end_node_id")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("edges"), F.asc("end_node_id"))))
    t = notes.select(F.col("id").alias("end_node_id"), "title")
    return ranked.join(t, "end_node_id", "left").select(F.col("rank").cast("int"), "end_node_id", "title", "edges", "sources")


def approx_distinct_targets(note_links: DataFrame, notes: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct lower-cased targets per source folder (HyperLogLog++)."""
    n = notes.select(F.col("id").alias("start_node_id"), folder_of("file_path").alias("folder"))
    j = note_links.join(n, "start_node_id", "inner")
    return j.groupBy("folder").agg(
        F.approx_count_distinct(F.lower("end_node_title"), rsd).cast("double").alias("distinct_targets")
    )


def folder_summary(notes: DataFrame, note_links: DataFrame) -> DataFrame:
    """Per folder: notes, with properties, content characters, outgoing and dangling edges."""
    n = notes.select(F.col("id").alias("start_node_id"), folder_of("file_path").alias("folder"), "properties", "content")
    base = n.groupBy("folder").agg(
        F.count(F.lit(1)).alias("notes"), F.count("properties").alias("with_properties"),
        F.sum(F.coalesce(F.length("content"), F.lit(0))).cast("bigint").alias("content_chars"),
    )
    per_note = note_links.groupBy("start_node_id").agg(
        F.count(F.lit(1)).alias("o"), F.count(F.when(F.col("end_node_id").isNull(), 1)).alias("d")
    )
    edges = n.select("start_node_id", "folder").join(per_note, "start_node_id").groupBy("folder").agg(
        F.sum("o").alias("out_edges"), F.sum("d").alias("dangling_edges")
    )
    j = base.join(edges, "folder", "left")
    return j.select("folder", "notes", "with_properties", "content_chars",
                    F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
                    F.coalesce("dangling_edges", F.lit(0)).cast("bigint").alias("dangling_edges"))


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def link_reachability(note_links: DataFrame, seeds: DataFrame, k: int = 2) -> DataFrame:
    """Notes reachable from each seed (``seeds.id``) within ``k`` hops of resolved edges, with the fewest hops."""
    edges = note_links.filter(F.col("end_node_id").isNotNull()).select(
        F.col("start_node_id").alias("src"), F.col("end_node_id").alias("dst")
    ).distinct()
    s = seeds.select(F.col("id").alias("seed_id")).distinct()
    frontier = s.select("seed_id", F.col("seed_id").alias("node"))
    reached = None
    for hop in range(1, k + 1):
        step = frontier.join(edges, frontier.node == edges.src).select("seed_id", F.col("dst").alias("node")).distinct()
        step = step.filter(F.col("node") != F.col("seed_id"))
        if reached is not None:
            step = step.join(reached.select("seed_id", "node"), ["seed_id", "node"], "left_anti")
        step = step.withColumn("hops", F.lit(hop))
        reached = step if reached is None else reached.unionByName(step)
        reached = _cut(reached, hop)
        frontier = step.select("seed_id", "node")
    if reached is None:
        return s.select("seed_id", F.lit(None).cast("string").alias("note_id"), F.lit(0).alias("hops")).limit(0)
    return reached.select("seed_id", F.col("node").alias("note_id"), F.col("hops").cast("int"))


def note_components(note_links: DataFrame, notes: DataFrame) -> DataFrame:
    """Weakly connected components of the resolved link graph; label = smallest note id."""
    ids = notes.select(F.col("id").alias("note_id")).distinct()
    e = note_links.select(F.col("start_node_id").alias("a"), F.col("end_node_id").alias("b"))
    e = e.join(ids.withColumnRenamed("note_id", "a"), "a", "left_semi").join(ids.withColumnRenamed("note_id", "b"), "b", "left_semi")
    found = connected_components(e).withColumnRenamed("node", "note_id")
    labels = ids.join(found, "note_id", "left").select("note_id", F.coalesce("component", "note_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("note_id", "component_id", "component_size")


def _has_ckpt(spark: SparkSession) -> bool:
    try:
        checkpoint_root(spark)
        return True
    except RuntimeError:
        return False


def note_rank(spark: SparkSession, note_links: DataFrame, notes: DataFrame, damping: float = 0.85,
              tol: float = 1e-9, max_rounds: int = 300) -> DataFrame:
    """PageRank over the resolved link graph; dangling notes spread their rank evenly. Ranks sum to 1.

    One job per round: the new ranks are checkpointed (which also cuts the
    plan, since each round reads the previous ranks twice) while ``observe``
    collects the L1 change and the dangling mass that the next round
    spreads.  Stops when the change falls below ``tol``.
    """
    from pyspark.sql import Observation

    ids = _materialize(spark, notes.select(F.col("id").alias("node")).distinct())
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "note_id string, rank double")
    e = note_links.filter(F.col("end_node_id").isNotNull()).select(
        F.col("start_node_id").alias("src"), F.col("end_node_id").alias("dst")
    ).filter("src != dst").distinct()
    e = e.join(ids.withColumnRenamed("node", "src"), "src", "left_semi").join(ids.withColumnRenamed("node", "dst"), "dst", "left_semi")
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = _materialize(spark, e.join(outdeg, "src"))
    nodes = _materialize(spark, ids.join(outdeg.select(F.col("src").alias("node"), "deg"), "node", "left")
                         .select("node", F.col("deg").isNull().alias("dangling")))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.filter("dangling").count() / n
    for i in range(1, max_rounds + 1):
        contrib = e.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("deg")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.select("node", "dangling", F.col("rank").alias("old")).join(
            contrib, F.col("node") == F.col("dst"), "left"
        ).select("node", "dangling", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        obs = Observation(f"pagerank_{i}")
        new = new.observe(obs, F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                          F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dmass"))
        new = new.select("node", "dangling", "rank")
        ranks = _materialize(spark, new)
        stats = obs.get
        dangling_mass = stats.get("dmass") or 0.0
        if (stats.get("delta") or 0.0) < tol:
            break
    else:
        raise RuntimeError(f"note_rank did not converge in {max_rounds} rounds")
    return ranks.select(F.col("node").alias("note_id"), "rank")


def _materialize(spark: SparkSession, df: DataFrame, cut: bool = True) -> DataFrame:
    """Compute ``df`` now; with ``cut``, checkpoint it to the shared folder to end its lineage."""
    if cut and _has_ckpt(spark):
        return df.checkpoint(eager=True)
    df = df.cache()
    df.count()
    return df


def with_linked_notes(hits: DataFrame, note_links: DataFrame, notes: DataFrame) -> DataFrame:
    """Per request, the notes with a hit and the notes that these link to, with their best similarity.

    hits: query_id, note_id and similarity, any number of rows a note.
    """
    matched = hits.groupBy("query_id", "note_id").agg(F.max("similarity").alias("own"))
    edges = note_links.filter("end_node_id != start_node_id").select(F.col("start_node_id").alias("note_id"), "end_node_id").distinct()
    linked = matched.join(edges, "note_id").groupBy("query_id", F.col("end_node_id").alias("note_id")).agg(
        F.max("own").alias("linked"), F.count(F.lit(1)).alias("linking_notes"))
    names = notes.select(F.col("id").alias("note_id"), F.col("title").alias("note_title"), F.col("file_path").alias("note_path"))
    return matched.join(linked, ["query_id", "note_id"], "full_outer").join(names, "note_id").select(
        "query_id", "note_id", F.when(F.col("own").isNotNull(), "match").otherwise("link").alias("source"),
        F.coalesce("own", "linked").alias("similarity"), F.coalesce("linking_notes", F.lit(0)).cast("long").alias("linking_notes"), "note_title", "note_path")
