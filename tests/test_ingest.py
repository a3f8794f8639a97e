"""Decoding, quarantine and the notes upsert on hand-made file reads."""

import datetime as dt


from mdlake import schemas
from mdlake.operators import ingest
from mdlake.sources.tables import VaultTables
from tests.conftest import data_dir

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def reads(spark, rows):
    full = [(p, bytearray(c), len(c), None, T0, T0 + dt.timedelta(minutes=m)) for p, c, m in rows]
    return spark.createDataFrame(full, schemas.VAULT_FILES)


def test_scan_latest_decoded_and_rejected(spark):
    # Made-up file reads for the test; "bad.md" and "nul.md" are deliberately corrupted.
    vf = reads(spark, [
        ("a.md", b"old", 1), ("a.md", b"x\r\ny\rz", 5), ("a.md", b"x\r\ny\rz", 5),
        ("bad.md", b"\xff\xfe", 2), ("nul.md", b"a\x00b", 2), ("U.MD", b"# u", 1), ("n.txt", b"t", 1),
        ("_t/e.md", b"", 1), (".trash/t.md", b"# T", 1), ("late.md", b"new", 9), ("late.md", b"older", 3),
    ])
    scan = {r.file_path: r.content for r in ingest.vault_scan(vf).collect()}
    assert scan == {"a.md": "x\ny\nz", "_t/e.md": "", ".trash/t.md": "# T", "late.md": "new"}
    rej = {(r.file_path, r.reason, r.size_bytes) for r in ingest.rejected_files(vf).collect()}
    assert rej == {("bad.md", "invalid_utf8", 2), ("nul.md", "nul_character", 3)}


def test_change_log(spark):
    vf = reads(spark, [("a.md", b"v1", 1), ("a.md", b"v1", 2), ("a.md", b"v2", 3), ("a.md", b"v1", 0)])
    log = sorted((r.scanned_at.minute, r.change) for r in ingest.note_change_log(vf).collect())
    assert log == [(0, "added"), (3, "modified")]


def test_files_are_loaded_once(spark):
    files = VaultTables(spark, data_dir("sf0.001")).vault_files
    loaded = ingest.load_note_files(files, ingest.vault_scan(files).select("file_path"))
    assert "Exchange" not in loaded._jdf.queryExecution().toString() and loaded.count() == ingest.vault_scan(files).count() > 0
