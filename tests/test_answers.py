"""Search by words and meaning together, and the refresh of the search index, against plain versions."""

import collections

import numpy as np
import pytest

from mdlake.operators import  request_blocks, sections
from mdlake.plans import jobs
from mdlake.sources.tables import TableStore, VaultTables
from tests.conftest import data_dir


class _Counting:
    """A model that writes down each text it is given."""

    def __init__(self, folder):
        self.folder = folder

    def embed(self, texts):
        import uuid

        if "fails" in texts:
            raise ValueError("fails")
        for text in texts:
            (self.folder / uuid.uuid4().hex).write_text(text)
        return [[float(len(t))] * 1536 for t in texts]


def test_texts_with_a_stored_vector_are_not_embedded_again(spark, tmp_path):
    """Notes made up here: shared titles and texts, one text that the model fails on."""
    rows = [("a", "Same", "text one"), ("b", "Same", "text two"), ("c", "Old", "text one"), ("d", None, "fails"), ("e", "same", "")]
    notes = spark.createDataFrame(rows, "id string, title string, content string")
    none = VaultTables(spark, data_dir("sf0.001")).note_sections.limit(0)
    found = sections.sections_reusing_vectors(spark, notes, none, "2026-01-01", _Counting(tmp_path))
    stored, failed = sections.stored_and_failed(found)
    assert sorted(f.read_text() for f in tmp_path.iterdir()) == ["Old", "Same", "same", "text one", "text two"]
    assert [tuple(r) for r in failed.collect()] == [("d", 1)]
    again = sections.sections_reusing_vectors(spark, notes.filter("id != 'd'"), stored.select(*sections.STORED_ORDER), "2026-01-02", _Counting(tmp_path))
    assert len(list(tmp_path.iterdir())) == 5 and again.filter("reused_section_id IS NULL").count() == 0
    reused = {(r.note_id, r.section_order): r.reused_section_id for r in again.collect()}
    latest = max(r.id for r in stored.collect() if r.raw_content == "text one")
    assert reused["a", 1] == reused["c", 1] == latest


def test_refreshed_index_covers_the_synced_notes(spark, tmp_path):
    out = jobs.refresh_search_index(spark, data_dir("sf0.01"), store_root=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    notes = store.read("notes")
    want = sections.note_sections(spark, notes).join(notes.selectExpr("id AS note_id", "file_path"), "note_id").select("file_path", "section_order", "raw_content")
    assert out.count() == want.count() == store.read("note_sections").count()
    assert out.select("file_path", "section_order", "raw_content").exceptAll(want).count() == 0
    known = {r.id: r for r in VaultTables(spark, data_dir("sf0.01")).note_sections.collect()}
    reused = out.filter("reused_section_id IS NOT NULL").collect()
    assert reused and all(known[r.reused_section_id].raw_content == r.raw_content and known[r.reused_section_id].embedding == r.embedding for r in reused)


@pytest.fixture
def many_notes(spark, monkeypatch):
    """Requests that every note passes, and 200 notes with one to three sections, all made up here; some vectors are equal. Several blocks of either."""
    monkeypatch.setattr(request_blocks, "_block_counts", lambda *_: (3, 2))
    vectors = np.random.default_rng(5).normal(0, 0.1, (300, 4)).astype(np.float32)
    vectors[50:80] = vectors[:30]
    stored = [(f"s{i}", f"n{i % 200 if i % 3 else i % 100:03d}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    notes = spark.createDataFrame([(f"n{i:03d}", f"p{i}.md", "T", "word") for i in range(200)], "id string, file_path string, title string, content string")
    found = spark.createDataFrame(stored, "id string, note_id string, embedding array<float>")
    asked = [(q, None, [float(x) for x in vectors[q]], None, -9.0, 1) for q in (0, 7, 200)]
    requests = spark.createDataFrame(asked, "query_id long, query_text string, query_embedding array<float>, folder_path string, match_threshold double, match_count int")
    places = {}
    for q in (0, 7, 200):
        near, best = 1 - np.sqrt(((vectors.astype(np.float64) - vectors[q]) ** 2).sum(axis=1)), {}
        for (_, note, _), score in zip(stored, near):
            best[note] = max(best.get(note, -9), score)
        places |= {(q, note): i for i, note in enumerate(sorted(best, key=lambda n: (-best[n], n)), 1)}
    return requests, found, notes, places
