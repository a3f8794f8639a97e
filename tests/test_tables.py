"""Table upkeep: idempotent creation, clearing, backfilling and incremental re-embedding."""

import datetime as dt
import tempfile


from mdlake import schemas
from mdlake.operators import maintenance, sections
from mdlake.plans import jobs
from mdlake.sources.tables import TableStore, VaultTables
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def test_init_tables_twice_changes_nothing(spark):
    t = VaultTables(spark, data_dir("sf0.01"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="mdlake-init-"))
    templates = {"notes": t.notes, "note_sections": t.note_sections, "note_links": t.note_links}
    first = maintenance.init_tables(spark, store, templates).collect()
    store.write_version(t.notes.limit(3), "notes")
    second = maintenance.init_tables(spark, store, templates).collect()
    assert sorted(first) == sorted(second)
    assert store.read("notes").count() == 3
    required = {(r.table_name, r.column_name) for r in first if r.required}
    assert ("note_embeddings", "raw_content") in required and ("relationships", "end_node_id") not in required
    assert [r.column_name for r in first if r.table_name == "relationships"][:2] == ["id", "start_node_id"]


def test_clear_embeddings_keeps_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="mdlake-clear-")
    n = VaultTables(spark, data_dir("sf0.01")).note_sections.count()
    assert jobs.clear_embeddings(spark, data_dir("sf0.01"), store_root=root).collect()[0].sections_removed == n
    left = TableStore(spark, root).read("note_sections")
    assert left.count() == 0 and left.columns[:3] == ["id", "note_id", "type"]


def _sections(spark, rows):
    return spark.createDataFrame(
        [(i, note, typ, text, emb, order, 1, 1, 1, created, created) for i, note, typ, text, emb, order, created in rows],
        schemas.NOTE_SECTIONS)


def test_fill_missing_embeddings_touches_only_null_vectors(spark):
    # Made-up sections: one without a vector, one with empty text, one already embedded.
    secs = _sections(spark, [("a", "n", "content", "some words", None, 1, T0),
                             ("b", "n", "content", "", None, 2, T0),
                             ("c", "n", "content", "text", [0.5] * 1536, 3, T0)])
    out = {r.id: r for r in sections.fill_missing_embeddings(spark, secs, "2026-01-01").collect()}
    assert out["a"].embedding is not None and len(out["a"].embedding) == 1536
    assert out["a"].updated_at.year == 2026 and out["a"].created_at == T0.replace(tzinfo=None)
    assert out["b"].embedding is None and out["b"].updated_at == T0.replace(tzinfo=None)
    assert out["c"].embedding == [0.5] * 1536 and out["c"].updated_at == T0.replace(tzinfo=None)


def test_reembed_changed_notes(spark):
    # Made-up notes: n1 unchanged, n2 edited after embedding, n3 never embedded; s9 belongs to no note.
    notes = spark.createDataFrame([
        (i, f"{i}.md", f"Title {i}", f"body of {i}", None, None, T0, mod, T0)
        for i, mod in [("n1", T0), ("n2", T1), ("n3", T0)]], schemas.NOTES)
    secs = _sections(spark, [("s1", "n1", "title", "Title n1", None, 0, T0),
                             ("s1b", "n1", "title", "Title n1", None, 0, T0),
                             ("s2", "n2", "title", "old", None, 0, T0),
                             ("s9", "gone", "title", "x", None, 0, T0)])
    out = sections.reembed_changed_notes(spark, notes, secs, "2026-01-01").collect()
    keys = sorted((r.note_id, r.section_order) for r in out)
    assert keys == [("n1", 0), ("n2", 0), ("n2", 1), ("n3", 0), ("n3", 1)]
    by = {(r.note_id, r.section_order): r for r in out}
    # Two copies created at the same time: the greater id stays.
    assert by[("n1", 0)].id == "s1b"
    assert by[("n2", 0)].raw_content == "Title n2" and by[("n2", 0)].created_at.year == 2026


def test_edges_take_the_titles_of_the_last_sync(spark):
    """Against a plain version over the stored notes and edges."""
    import datetime as dt

    from mdlake.plans import jobs
    from mdlake.sources.tables import VaultTables
    from tests.conftest import data_dir

    t = VaultTables(spark, data_dir("odd"))
    notes, edges = t.notes.collect(), t.note_links.collect()
    last = max(n.sync_modified_at for n in notes if n.sync_modified_at)
    titles = {n.id: n.title for n in notes if n.sync_modified_at == last}
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    want = []
    for e in edges:
        row = e.asDict()
        for side in ("start", "end"):
            if row[f"{side}_node_id"] in titles:
                title = titles[row[f"{side}_node_id"]]
                row |= {f"{side}_node_title": row[f"{side}_node_title"] if title is None else title, "relationship_type": "default", "updated_at": "run"}
        want.append(row)
    got = [r.asDict() for r in jobs.touch_updated_at(spark, data_dir("odd")).collect()]
    for row in got:
        if row["updated_at"] and row["updated_at"].astimezone(dt.timezone.utc) == stamp:
            row["updated_at"] = "run"
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(row["updated_at"] == "run" for row in got)
