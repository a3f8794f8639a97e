"""Batch search on invented sections and requests against a plain-Python brute force."""

import datetime as dt
import re

import numpy as np
import pytest

from mdlake import schemas
from mdlake.operators import request_blocks, search

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FOLDERS = [None, "Work", "Work/", "W_rk", "a%b", "Projects/x", "nothing", "Pro\\jects", "root.md\\"]


def _like(folder, path):
    """folder || '%' as a LIKE pattern; a backslash makes the next character ordinary."""
    rx, escaped = "", False
    for c in folder + "%":
        if c == "\\" and not escaped:
            escaped = True
            continue
        rx += ".*" if c == "%" and not escaped else "." if c == "_" and not escaped else re.escape(c)
        escaped = False
    return re.fullmatch(rx, path, re.DOTALL) is not None


@pytest.mark.parametrize("seed,blocks", [(1, False), (2, False), (3, True)])
def test_match_notes_equals_brute_force(spark, seed, blocks, monkeypatch):
    rng = np.random.default_rng(seed)
    dim = 8
    paths = ["Work/a.md", "Workshop/b.md", "Wark/c.md", "a/x/b.md", "Projects/x/y.md", "root.md"]
    notes = [(f"n{i}", paths[i % len(paths)], f"T{i}", "c", None, None, T0, T0, T0) for i in range(12)]
    vecs = rng.normal(size=(60, dim))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    vecs = vecs.astype(np.float32)  # stored as array<float>
    vecs[5] = vecs[4]  # an exact tie, broken by section id
    sections = []
    for i, v in enumerate(vecs):
        emb = None if i % 17 == 3 else [float(x) for x in v]
        note = f"n{i % 14}"  # n12 and n13 do not exist: orphans drop out
        sections.append((f"s{i:03d}", note, "content", f"text {i}", emb, i % 4, 1, 1, 1, T0, T0))
    requests = []
    for q in range(25):
        qv = rng.normal(size=dim)
        qv = (qv / np.linalg.norm(qv)).astype(np.float32)
        thr = [None, -1.5, -0.5, 0.0, 0.3][q % 5]
        count = [None, 0, -3, 1, 5, 300][q % 6]
        requests.append((q, "", [float(x) for x in qv], FOLDERS[q % len(FOLDERS)], thr, count, T0))
    requests.append(requests[0])  # a retried request counts once
    n_df = spark.createDataFrame(notes, schemas.NOTES)
    s_df = spark.createDataFrame(sections, schemas.NOTE_SECTIONS)
    if blocks:
        # Small blocks on both sides and a small fan-in force several of each and the two-level top-k merge.
        monkeypatch.setattr(request_blocks, "REQUEST_BYTES", 10 * dim * 8)
        for module in (request_blocks, search):
            monkeypatch.setattr(module, "SECTION_BYTES", 500)
        monkeypatch.setattr(search, "MERGE_FAN_IN", 2)
        monkeypatch.setattr(search, "BROADCAST_WINNERS", 0)
    r_df = spark.createDataFrame(requests, schemas.SEARCH_REQUESTS)
    got = {}
    for r in search.match_notes_by_similarity(r_df, s_df, n_df).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.section_id, round(r.similarity, 9)))
    note_path = {n[0]: n[1] for n in notes}
    want = {}
    for q, _, qv, folder, thr, count, _ in requests[:-1]:
        k = min(200 if count is None else count, 200)
        if thr is None or k <= 0:
            continue
        scored = []
        for sid, note, _, _, emb, *_ in sections:
            if emb is None or note not in note_path:
                continue
            if folder is not None and not _like(folder, note_path[note]):
                continue
            sim = 1 - float(np.sqrt(((np.asarray(qv, dtype=np.float64) - np.asarray(emb, dtype=np.float64)) ** 2).sum()))
            if sim > thr:
                scored.append((-sim, sid))
        scored.sort()
        if scored:
            want[q] = [(i + 1, sid, round(-ns, 9)) for i, (ns, sid) in enumerate(scored[:k])]
    assert {q: sorted(v) for q, v in got.items()} == want
