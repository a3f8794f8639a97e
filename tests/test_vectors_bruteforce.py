"""Vector jobs against exact NumPy computations on the stored sections."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from mdlake.plans import jobs
from tests.conftest import data_dir


def _sections(folder, width=1536, with_notes=False):
    secs = pq.read_table(f"{folder}/note_sections.parquet").to_pylist()
    note_ids = {r["id"] for r in pq.read_table(f"{folder}/notes.parquet", columns=["id"]).to_pylist()}
    out = [s for s in secs if s["embedding"] is not None and len(s["embedding"]) == width]
    if with_notes:
        out = [s for s in out if s["note_id"] in note_ids]
    return out


def _sim(a, b):
    return 1.0 - np.sqrt(((np.asarray(a, dtype=np.float64) - np.asarray(b, dtype=np.float64)) ** 2).sum())


def test_ann_recall(spark):
    folder = data_dir("sf0.1")
    secs = _sections(folder)
    reqs = [r for r in pq.read_table(f"{folder}/search_requests.parquet").to_pylist() if r["query_embedding"] is not None]
    reqs = list({r["query_id"]: r for r in reqs}.values())
    got = {}
    for r in jobs.ann_cosine_search(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.section_id)
    recalls = []
    mat = np.asarray([s["embedding"] for s in secs], dtype=np.float64)
    ids = np.asarray([s["id"] for s in secs], dtype=object)
    for r in reqs:
        q = np.asarray(r["query_embedding"], dtype=np.float64)
        if len(q) != mat.shape[1]:
            continue
        cos = mat @ q / (np.linalg.norm(mat, axis=1) * np.linalg.norm(q))
        order = np.lexsort((ids, -cos))[:10]
        exact = set(ids[order])
        assert len(got.get(r["query_id"], ())) == min(10, len(secs))
        recalls.append(len(exact & got.get(r["query_id"], set())) / len(exact))
    assert np.mean(recalls) >= 0.9
