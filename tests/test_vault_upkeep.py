"""Moved notes, relinking, links by file name, word search and request errors on hand-made rows."""

import datetime as dt
import math
import re
import tempfile
from collections import Counter

from mdlake import schemas
from mdlake.operators import graph, links
from mdlake.plans import jobs
from mdlake.sources.tables import TableStore, VaultTables
from tests.conftest import data_dir

OLD, NEW = (dt.datetime(2025, month, 1) for month in (1, 6))


def notes_table(spark, *rows):
    """Notes from (id, file_path, title, content, properties, file_modified_at)."""
    return spark.createDataFrame([(i, path, title, text, props, None, None, at, None) for i, path, title, text, props, at in rows], schemas.NOTES)


def edges_table(spark, *rows):
    """Stored edges from (id, start id, end id, created_at)."""
    return spark.createDataFrame([(i, a, "t", b, "t", "default", "", "", at, at) for i, a, b, at in rows], schemas.NOTE_LINKS)


def test_relinking_touches_only_edited_new_and_gone_notes(spark):
    notes = notes_table(spark, ("1", "a.md", "A", "[[B]]", None, NEW), ("2", "b.md", "B", "[[A]]", None, OLD), ("3", "c.md", "C", "[[B]] [[C]]", None, None))
    stored = edges_table(spark, ("edited", "1", "2", OLD), ("kept", "2", "1", OLD), ("dangling", "2", None, NEW), ("end gone", "2", "9", NEW), ("start gone", "9", "1", NEW))
    found = links.relink_changed_notes(notes, stored, NEW).collect()
    assert {r.id for r in found} & {"edited", "kept", "dangling", "end gone", "start gone"} == {"kept", "dangling"}
    assert sorted((r.start_node_id, r.end_node_id) for r in found if r.start_node_id != "2") == [("1", "2"), ("3", "2"), ("3", "3")]


def test_links_by_file_name_prefers_files_over_aliases(spark):
    notes = notes_table(
        spark, ("1", "x/Plan.md", "Titled", "[[plan]] [[plan]] [[Nick]] [[titled]] [[nothing]]", None, OLD),
        ("2", "y.md", None, "", '{"aliases": ["nick", 5, "PLAN"]}', OLD), ("3", "z.md", "Z", "", '{"aliases": "Nick"}', OLD))
    found = {tuple(r) for r in links.links_by_file_name(notes).collect()}
    assert found == {("plan", "file", "1", "Titled", 2), ("Nick", "alias", "2", None, 1)}


def test_linked_notes_carry_the_best_similarity(spark):
    notes = notes_table(spark, *[(i, f"{i}.md", i, "", None, OLD) for i in "abc"])
    hits = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.7), (1, "b", 0.6)], "query_id long, note_id string, similarity double")
    stored = edges_table(spark, ("1", "a", "b", OLD), ("2", "a", "c", OLD), ("3", "b", "c", OLD), ("4", "b", "c", OLD), ("5", "a", None, OLD), ("6", "a", "z", OLD))
    found = graph.with_linked_notes(hits, stored, notes).select("note_id", "source", "similarity", "linking_notes").collect()
    assert sorted(map(tuple, found)) == [("a", "match", 0.7, 0), ("b", "match", 0.6, 1), ("c", "link", 0.7, 2)]


def test_chosen_edges_are_appended_with_new_ids(spark):
    root = tempfile.mkdtemp(prefix="mdlake-append-")
    notes = VaultTables(spark, data_dir("sf0.01")).notes
    titles = [r.title for r in notes.filter("title IS NOT NULL").select("title").distinct().limit(5).collect()]
    first = jobs.relationships_for_titles(spark, data_dir("sf0.01"), store_root=root, titles=titles).count()
    second = jobs.relationships_for_titles(spark, data_dir("sf0.01"), store_root=root, titles=titles).count()
    stored = TableStore(spark, root).read("relationships")
    assert first == second and stored.count() == first + second == stored.select("id").distinct().count()


def test_deletions_switch_all_tables_at_once(spark):
    root = tempfile.mkdtemp(prefix="mdlake-cascade-")
    removed = jobs.delete_notes_cascade(spark, data_dir("sf0.1"), store_root=root).count()
    t = VaultTables(spark, data_dir("sf0.1"))
    left = TableStore(spark, root).read_snapshot("notes", "note_sections", "note_links")
    assert 0 < removed == sum(old.count() - new.count() for old, new in zip((t.notes, t.note_sections, t.note_links), left))


def test_refreshed_links_have_one_edge_each(spark):
    edges = jobs.refresh_vault(spark, data_dir("sf0.01"))
    assert edges.select("start_path", "match_start").distinct().count() == edges.count() > 0
