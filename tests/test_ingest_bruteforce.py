"""Vault scan, titles, properties and path metadata against a plain-Python reading of the same file reads."""

import json
import re
from pathlib import PurePosixPath

import pyarrow.parquet as pq
import pytest
from mdlake.plans import jobs
from tests.conftest import data_dir

TITLE = re.compile(r"^#\s+(.+)$", re.MULTILINE)
FRONTMATTER = re.compile(r"^---\s*\n(.*?)\n---\s*\n?", re.DOTALL | re.MULTILINE)


def python_scan(folder):
    rows = pq.read_table(f"{folder}/vault_files.parquet").to_pylist()
    latest = {}
    for r in rows:
        if not r["file_path"].endswith(".md"):
            continue
        cur = latest.get(r["file_path"])
        if cur is None or r["scanned_at"] > cur["scanned_at"]:
            latest[r["file_path"]] = r
    out = {}
    for path, r in latest.items():
        try:
            text = bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if "\x00" in text:
            continue
        out[path] = text.replace("\r\n", "\n").replace("\r", "\n")
    return out


def python_title(text, path):
    m = TITLE.search(text)
    return m.group(1).strip() if m else PurePosixPath(path).stem


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_path_metadata(spark, sf):
    folder = data_dir(sf)
    got = {r.file_path: r.path_metadata for r in jobs.path_metadata(spark, folder).collect()}
    for path, m in got.items():
        parts = path.split("/")
        dirs = parts[:-1]
        assert m.directories == dirs and m.depth == len(dirs)
        assert m.filename == PurePosixPath(parts[-1]).stem
        assert m.directory_levels == ({f"level_{i}": d for i, d in enumerate(dirs, 1)} or {"level_1": None})


@pytest.mark.parametrize("sf,unit", [("sf0.01", "hour"), ("odd", "minute")])
def test_change_log_against_python(spark, sf, unit):
    from mdlake.operators import ingest
    from mdlake.sources.tables import VaultTables

    folder = data_dir(sf)
    reads = {}
    for r in pq.read_table(f"{folder}/vault_files.parquet").to_pylist():
        if not r["file_path"].endswith(".md"):
            continue
        try:
            text = bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if "\x00" not in text:
            reads.setdefault(r["file_path"], {})[r["scanned_at"]] = text.replace("\r\n", "\n").replace("\r", "\n")
    want = set()
    for path, by_time in reads.items():
        prev = None
        for ts in sorted(by_time):
            text = by_time[ts]
            if prev is None or text != prev:
                want.add((path, ts.replace(tzinfo=None), "added" if prev is None else "modified", len(text)))
            prev = text
    log = ingest.note_change_log(VaultTables(spark, folder).vault_files, unit).collect()
    assert {(r.file_path, r.scanned_at, r.change, r.content_chars) for r in log} == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_note_cards_against_python(spark, sf):
    folder = data_dir(sf)
    notes = pq.read_table(f"{folder}/notes.parquet").to_pylist()

    def when(t):
        return t.strftime("%Y-%m-%d %H:%M:%S UTC") if t is not None else "N/A"

    want = {}
    for n in notes:
        pm = n["path_metadata"]
        folder_label = None if pm is None else (
            "Folder: " + "/".join(pm["directories"]) if pm["directories"] else "Folder: (root)")
        lines = None
        if n["properties"] is not None:
            try:
                obj = json.loads(n["properties"])
            except ValueError:
                obj = None
            if isinstance(obj, dict) and obj:
                lines = "\n".join(f"- {k}: {json.dumps(obj[k], ensure_ascii=False, separators=(',', ':'))}"
                                  for k in sorted(obj))
        content = n["content"] or ""
        preview = content if len(content) <= 500 else content[:500] + "...\n[Content truncated]"
        want[n["id"]] = (folder_label, when(n["file_created_at"]), when(n["file_modified_at"]), lines, preview,
                         "=" * (13 + len(n["title"] or "")))
    got = {r.id: (r.folder, r.created, r.modified, r.property_lines, r.preview, r.heading_rule)
           for r in jobs.note_cards(spark, folder).collect()}
    assert got == want
