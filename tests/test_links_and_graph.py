"""Link graph building and stored-graph jobs against brute-force Python versions."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from mdlake import schemas
from mdlake.operators import graph, links
from mdlake.sources.tables import VaultTables
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def notes_df(spark, rows):
    return spark.createDataFrame(
        [(i, p, t, c, None, None, T0, T0, T0) for i, p, t, c in rows], schemas.NOTES)


def test_build_relationships_resolves_by_lowercased_title(spark):
    # Made-up notes for the test.
    notes = notes_df(spark, [
        ("1", "b/x.md", "Target", "# Target\n[[target]] [[Missing|m]] [[#local]]"),
        ("2", "a/y.md", "TARGET", "[[Target#h]]\n## S\n[[  Target  ]]"),
        ("3", "c.md", None, "[[Target]]"),
        ("4", "d.md", "Empty", ""),
    ])
    edges = sorted((r.start_node_id, r.match_start, r.end_node_id, r.end_node_title, r.section)
                   for r in links.build_relationships(notes, "2026-01-01").collect())
    # "a/y.md" < "b/x.md", so every link to target resolves to note 2.
    assert edges == [
        ("1", 9, "2", "TARGET", "Target"),
        ("1", 20, None, "Missing", "Target"),
        ("2", 0, "2", "TARGET", "No Section"),
        ("2", 18, "2", "TARGET", "S"),
    ]


def _py_links(content):
    out = []
    for m in re.finditer(r"\[\[([^\]]+)\]\]", content):
        target = m.group(1).split("|")[0].split("#")[0].strip()
        if target:
            out.append((m.start(), target))
    return out


def test_wiki_links_match_python_on_stored_notes(spark):
    notes = spark.read.parquet(data_dir("sf0.01") + "/notes.parquet")
    got = sorted((r.note_id, r.match_start, r.target_title) for r in links.wiki_links(notes).collect())
    want = sorted((r.id, s, t) for r in notes.select("id", "content").collect() if r.content
                  for s, t in _py_links(r.content))
    assert got == want


def test_reachability_and_components(spark):
    e = spark.createDataFrame([
        ("e1", "a", "A", "b", "B", "default", None, None, T0, T0),
        ("e2", "b", "B", "c", "C", "default", None, None, T0, T0),
        ("e3", "c", "C", "d", "D", "default", None, None, T0, T0),
        ("e4", "x", "X", None, "nowhere", "default", None, None, T0, T0),
    ], schemas.NOTE_LINKS)
    seeds = spark.createDataFrame([("a",)], "id string")
    got = {(r.note_id, r.hops) for r in graph.link_reachability(e, seeds, 2).collect()}
    assert got == {("b", 1), ("c", 2)}
    notes = notes_df(spark, [(i, f"{i}.md", i, "") for i in "abcdx"])
    comp = {r.note_id: (r.component_id, r.component_size) for r in graph.note_components(e, notes).collect()}
    assert comp["d"] == ("a", 4) and comp["x"] == ("x", 1)


def test_pagerank_matches_power_iteration(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    e = spark.createDataFrame([(f"e{i}", s, s, t, t, "default", None, None, T0, T0) for i, (s, t) in enumerate(pairs)],
                              schemas.NOTE_LINKS)
    notes = notes_df(spark, [(i, f"{i}.md", i, "") for i in "abcde"])
    got = {r.note_id: r.rank for r in graph.note_rank(spark, e, notes).collect()}
    nodes, d = list("abcde"), 0.85
    out = {u: [t for s, t in pairs if s == u] for u in nodes}
    r = {u: 1 / 5 for u in nodes}
    for _ in range(500):
        dm = sum(r[u] for u in nodes if not out[u])
        r = {v: (1 - d) / 5 + d * (dm / 5 + sum(r[u] / len(out[u]) for u in nodes if v in out[u])) for v in nodes}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(r[v], abs=1e-8)


def _stored_graph(folder):
    import pyarrow.parquet as pq

    notes = [r["id"] for r in pq.read_table(f"{folder}/notes.parquet", columns=["id"]).to_pylist()]
    links = pq.read_table(f"{folder}/note_links.parquet", columns=["start_node_id", "end_node_id"]).to_pylist()
    return notes, [(r["start_node_id"], r["end_node_id"]) for r in links if r["end_node_id"] is not None]


def test_components_reachability_and_rank_on_stored_graph(spark):
    from mdlake.plans import jobs

    folder = data_dir("sf0.01")
    notes, edges = _stored_graph(folder)
    ids = set(notes)
    parent = {n: n for n in notes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in ids and b in ids:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in notes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in notes}
    got = {r.note_id: (r.component_id, r.component_size) for r in jobs.note_components(spark, folder).collect()}
    assert got == want

    out = {}
    for a, b in set(edges):
        out.setdefault(a, set()).add(b)
    want_reach = set()
    for seed in notes:
        frontier, seen = {seed}, {}
        for hop in (1, 2):
            frontier = {b for a in frontier for b in out.get(a, ())} - set(seen) - {seed}
            for b in frontier:
                seen[b] = hop
        want_reach |= {(seed, b, h) for b, h in seen.items()}
    got_reach = {(r.seed_id, r.note_id, r.hops) for r in jobs.link_reachability(spark, folder).collect()}
    assert got_reach == want_reach

    pairs = {(a, b) for a, b in edges if a in ids and b in ids and a != b}
    deg = {}
    for a, _ in pairs:
        deg[a] = deg.get(a, 0) + 1
    n, d = len(notes), 0.85
    r = {v: 1 / n for v in notes}
    for _ in range(300):
        dm = sum(r[v] for v in notes if v not in deg)
        nxt = {v: (1 - d) / n + d * dm / n for v in notes}
        for a, b in pairs:
            nxt[b] += d * r[a] / deg[a]
        r = nxt
    got_rank = {row.note_id: row.rank for row in jobs.note_rank(spark, folder).collect()}
    assert set(got_rank) == set(notes)
    assert max(abs(got_rank[v] - r[v]) for v in notes) < 1e-8


def test_cascade_keeps_only_other_notes_dangling_edges(spark):
    from mdlake.operators import maintenance

    # Made-up notes, sections and edges: A -> B, B -> C, A -> (dangling); note B is deleted.
    notes = notes_df(spark, [("A", "a.md", "A", ""), ("B", "b.md", "B", ""), ("C", "c.md", "C", "")])
    secs = spark.createDataFrame([("sB", "B", "title", "B", None, 0, 1, 1, 1, T0, T0),
                                  ("sA", "A", "title", "A", None, 0, 1, 1, 1, T0, T0)], schemas.NOTE_SECTIONS)
    links_df = spark.createDataFrame([
        ("e1", "A", "A", "B", "B", "default", None, None, T0, T0),
        ("e2", "B", "B", "C", "C", "default", None, None, T0, T0),
        ("e3", "A", "A", None, "Nowhere", "default", None, None, T0, T0),
    ], schemas.NOTE_LINKS)
    dels = spark.createDataFrame([("B", None, T0), ("B", "b.md", T0), ("Z", None, T0)], schemas.NOTE_DELETIONS)
    removed = {(r.table_name, r.row_id) for r in maintenance.deletion_plan(dels, notes, secs, links_df).collect()}
    assert removed == {("notes", "B"), ("note_sections", "sB"), ("note_links", "e1"), ("note_links", "e2")}
    kept_notes, kept_secs, kept_links = maintenance.apply_deletions(dels, notes, secs, links_df)
    assert {r.id for r in kept_links.collect()} == {"e3"}
    assert {r.id for r in kept_notes.collect()} == {"A", "C"} and {r.id for r in kept_secs.collect()} == {"sA"}


def test_link_drift_counts_missing_and_extra_edges(spark):
    # Made-up notes and stored edges: note 1 gained a link, note 2 lost one, note 3 is unchanged.
    notes = notes_df(spark, [("1", "a.md", "One", "[[Two]] [[Three]]"), ("2", "b.md", "Two", "plain"),
                             ("3", "c.md", "Three", "[[One]]")])
    fresh = links.build_relationships(notes, "2026-01-01")
    stored = fresh.filter("match_start <> 8").drop("match_start")
    lost = spark.createDataFrame([("x", "2", "Two", None, "Gone", "default", "[[Gone]]", "No Section", T0, T0)],
                                 schemas.NOTE_LINKS)
    got = {r.note_id: (r.missing, r.extra) for r in links.link_drift(notes, stored.unionByName(lost)).collect()}
    assert got == {"1": (1, 0), "2": (0, 1)}


def test_relationships_for_titles_are_the_chosen_notes_edges(spark):
    folder = data_dir("sf0.01")
    notes = spark.read.parquet(f"{folder}/notes.parquet")
    titles = notes.select("title").filter("title IS NOT NULL").limit(15)
    # Made-up request: also a title in other letter case and one that matches nothing.
    extra = spark.createDataFrame([("no such note",)], "title string")
    chosen = links.note_by_title(notes, titles.unionByName(extra)).select("id").distinct()
    got = links.relationships_for_titles(notes, titles.unionByName(extra), "2026-01-01")
    want = links.build_relationships(notes, "2026-01-01").join(
        chosen.withColumnRenamed("id", "start_node_id"), "start_node_id", "left_semi")
    cols = ["id", "start_node_id", "end_node_id", "end_node_title", "context", "section", "match_start"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_long_chain_is_one_component(spark):
    from mdlake.operators.components import connected_components

    edges = spark.range(1000).selectExpr("format_string('n%04d', id * 5 % 1001) a", "format_string('n%04d', (id + 1) * 5 % 1001) b")
    found = connected_components(edges).collect()
    assert len(found) == 1001 and {r.component for r in found} == {"n0000"}


def test_components_ignore_loops_repeats_and_nulls(spark):
    from mdlake.operators.components import connected_components

    edges = spark.createDataFrame([(1, 1), (5, 3), (3, 5), (5, 3), (None, 3), (9, 8), (8, 5), (20, 21)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 3), (5, 3), (8, 3), (9, 3), (20, 20), (21, 20)}
    assert connected_components(edges.limit(0)).count() == 0


def test_resolved_edges_stay_spread_while_dangling_ones_are_resolved(spark):
    """Edges made up here: 1,000 resolved ones and two that dangle, of which one finds a note."""
    t = VaultTables(spark, data_dir("sf0.001"))
    edges = spark.range(1002).repartition(4).selectExpr(
        "CAST(id AS STRING) AS id", "IF(id < 1000, 'n', NULL) AS end_node_id", "IF(id = 1001, 'Found', 'none') AS end_node_title")
    edges = edges.unionByName(t.note_links.limit(0), allowMissingColumns=True).select(t.note_links.columns)
    notes = spark.createDataFrame([("x", "x.md", "found")], "id string, file_path string, title string")
    for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"):
        spark.conf.set(key, "false" if "adaptive" in key else "-1")
    try:
        rows = graph.reresolve_dangling_links(edges, notes, "2026-01-01").select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) == 1002 and max(collections.Counter(r.part for r in rows).values()) < 400
    assert [(r.id, r.end_node_id, r.end_node_title) for r in rows if r.updated_at] == [("1001", "x", "found")]
