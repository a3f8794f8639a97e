"""Vector scoring on Arrow batches with NumPy.

Scoring is sections x requests x width; at width 1,536 the engine's
interpreted array lambdas are far too slow, so batches of sections go to
Python through Arrow and are scored with one matrix product per batch.
Ranking uses the expanded form |q|^2 + |s|^2 - 2 q.s; every score that is
returned or compared with a threshold is recomputed exactly as
1 - sqrt(sum((q - s)^2)) in double precision.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

#: Slack used when choosing candidates by the fast scores, before the exact
#: recomputation decides; far larger than the rounding error of the fast form.
SLACK = 1e-7


def like_prefix_regex(folder: str | None):
    """Compile ``folder || '%'`` as a SQL LIKE pattern: '_' one character, '%' any run, '\\' escapes."""
    if folder is None:
        return None
    parts = re.findall(r"\\?.", folder + "%", re.DOTALL)
    return re.compile("".join({"%": ".*", "_": "."}.get(part) or re.escape(part[-1]) for part in parts) + r"\Z", re.DOTALL)


def list_matrix(arr: pa.ListArray | pa.ChunkedArray, dim: int, stored_type: bool = False):
    """Rows of a list<float> column whose length is ``dim``: (row indices, matrix), the matrix as float64 unless ``stored_type``."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros((0, dim))
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False))
    lengths = np.asarray(arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    rows = np.nonzero(valid & (lengths == dim))[0]
    if len(rows) == 0:
        return rows, np.zeros((0, dim))
    offsets = np.asarray(arr.offsets.to_numpy())
    flat = np.asarray(arr.values.to_numpy(zero_copy_only=False), dtype=None if stored_type else np.float64)
    if offsets[-1] - offsets[0] == len(arr) * dim == len(rows) * dim:
        return rows, flat[offsets[0] : offsets[-1]].reshape(-1, dim)
    starts = offsets[rows]
    index = starts[:, None] + np.arange(dim)[None, :]
    return rows, flat[index]


def exact_similarity(q: np.ndarray, s: np.ndarray) -> np.ndarray:
    """1 - Euclidean distance between one query and each row of ``s``, in double."""
    d = s - q[None, :]
    return 1.0 - np.sqrt(np.einsum("ij,ij->i", d, d))


def fast_similarity(q: np.ndarray, s: np.ndarray, s_sq: np.ndarray | None = None) -> np.ndarray:
    """1 - L2 distance for all (query, row) pairs via one matrix product: shape (len(q), len(s))."""
    if s_sq is None:
        s_sq = np.einsum("ij,ij->i", s, s)
    q_sq = np.einsum("ij,ij->i", q, q)
    d2 = q_sq[:, None] + s_sq[None, :] - 2.0 * (q @ s.T)
    np.maximum(d2, 0.0, out=d2)
    return 1.0 - np.sqrt(d2)


def block_similarity(q: np.ndarray, s: np.ndarray, s_sq: np.ndarray, rows: int = 1024) -> np.ndarray:
    """``fast_similarity`` of many stored vectors of any float type, of which ``rows`` at a time become doubles."""
    out = np.empty((len(q), len(s)))
    for i in range(0, len(s), rows):
        out[:, i : i + rows] = fast_similarity(q, s[i : i + rows].astype(np.float64), s_sq[i : i + rows])
    return out


def top_rows(sim: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the best ``k`` rows by similarity descending, then id ascending."""
    if k <= 0 or len(sim) == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort((ids, -sim))
    return order[:k]
