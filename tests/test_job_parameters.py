"""Jobs told what to look for, instead of taking everything in the tables."""

import json

import pyarrow.parquet as pq
import pytest

from mdlake.plans import jobs
from mdlake.plans.__main__ import main
from mdlake.sources.tables import VaultTables
from tests.conftest import data_dir

FOLDER = "sf0.01"


def test_named_titles_files_and_notes(spark):
    folder = data_dir(FOLDER)
    notes = VaultTables(spark, folder).notes.filter("title IS NOT NULL").orderBy("file_path").limit(2).collect()
    found = jobs.note_by_title(spark, folder, [notes[0].title.upper(), "no such title"]).collect()
    assert [(r.requested_title, r.title.lower()) for r in found] == [(notes[0].title.upper(), notes[0].title.lower())]
    path = jobs.vault_scan(spark, folder).orderBy("file_path").first().file_path
    assert [r.file_path for r in jobs.load_note_files(spark, folder, [path, path]).collect()] == [path]
    with pytest.raises(ValueError, match="no/such.md"):
        jobs.load_note_files(spark, folder, ["no/such.md"])
    start = VaultTables(spark, folder).note_links.join(VaultTables(spark, folder).notes.selectExpr("id AS start_node_id"), "start_node_id").first().start_node_id
    mine = jobs.note_neighbors(spark, folder, [start])
    assert mine.count() > 0 and mine.exceptAll(jobs.note_neighbors(spark, folder)).count() == 0
    assert {r.note_id for r in mine.select("note_id").distinct().collect()} == {start}


def test_thresholds_and_query_texts(spark):
    folder = data_dir(FOLDER)
    few = jobs.adaptive_search(spark, folder, max_results=2, minimum=0.9).collect()
    assert few and all(r.rank <= 2 and r.fallback for r in few if r.similarity < 0.8)
    section = VaultTables(spark, folder).note_sections.filter("type = 'content'").first()
    found = jobs.text_query_search(spark, folder, texts=[section.raw_content, "other words"]).collect()
    assert {r.query_id for r in found} == {1, 2}
    with pytest.raises(ValueError, match="blank"):
        jobs.text_query_search(spark, folder, texts=["tea", " \n"])


def test_command_line_takes_parameters(spark, tmp_path):
    title = VaultTables(spark, data_dir(FOLDER)).notes.filter("title IS NOT NULL").first().title
    main(["note_by_title", "--tables", data_dir(FOLDER), "--set", f"titles={json.dumps([title])}", "--out", f"{tmp_path}/found"])
    assert pq.read_table(f"{tmp_path}/found")["requested_title"].to_pylist() == [title]
    with pytest.raises(SystemExit):
        main(["note_by_title", "--tables", data_dir(FOLDER), "--set", "names=x", "--out", f"{tmp_path}/none"])
