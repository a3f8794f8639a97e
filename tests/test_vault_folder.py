"""The vault folder source and the command line, on a small folder of invented notes."""

import os
import tempfile

import pyarrow.parquet as pq

from mdlake.operators import ingest
from mdlake.sources.vault_folder import creation_times, read_vault_folder
from tests.conftest import data_dir

# Made-up files for the test, including the odd kinds a vault holds and one corrupted note.
FILES = {
    "a.md": b"# A\r\n[[B]]",
    "_templates/t.md": b"# T",
    ".trash/x.md": b"",
    "sub dir/b.md": b"---\nk: v\n---\n# B",
    "img.png": b"\x89PNG",
    "bad.md": b"\xff\xfe",
}


def _vault():
    root = tempfile.mkdtemp(prefix="mdlake-vault-")
    for rel, data in FILES.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    return root


def test_folder_source_reads_every_file(spark):
    files = read_vault_folder(spark, _vault(), "2026-01-01T00:00:00")
    assert sorted((r.file_path, r.size_bytes) for r in files.collect()) == sorted((p, len(d)) for p, d in FILES.items())
    scan = {r.file_path: r.content for r in ingest.vault_scan(files).collect()}
    assert scan == {"a.md": "# A\n[[B]]", "_templates/t.md": "# T", ".trash/x.md": "", "sub dir/b.md": "---\nk: v\n---\n# B"}
    assert [(r.file_path, r.reason) for r in ingest.rejected_files(files).collect()] == [("bad.md", "invalid_utf8")]


def test_unreadable_files_are_reported_and_creation_times_kept(spark):
    root = _vault()
    os.symlink(os.path.join(root, "nowhere"), os.path.join(root, "lost.md"))  # a link without a target can't be read by anyone
    files = read_vault_folder(spark, root, "2026-01-01T00:00:00")
    assert [(r.file_path, r.reason) for r in ingest.rejected_files(files).orderBy("file_path").collect()] == [("bad.md", "invalid_utf8"), ("lost.md", "unreadable")]
    told = creation_times([os.path.join(root, rel) for rel in FILES])
    times = {r.file_path: r.created for r in files.selectExpr("file_path", "CAST(file_created_at AS double) AS created").collect()}
    assert all(times[rel] == told.get(os.path.join(root, rel)) for rel in FILES)
    assert all(abs(os.stat(path).st_mtime - at) < 5 for path, at in told.items())


def test_command_line_writes_the_result(spark):
    from mdlake.plans.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="mdlake-cli-"), "links")
    main(["wiki_links", "--tables", data_dir("sf0.001"), "--out", out])
    assert pq.read_table(out).num_rows > 0
