"""Hierarchical navigable small-world graphs in NumPy, with neighbours in flat arrays.

Nodes are in level order: each layer covers the first nodes of the list, so a layer is one array with a row of
neighbour numbers per node (-1: none). Points are added and searched in batches, all queries one step at a time.
Nearness is the inner product; give vectors of equal length.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
#: Each layer has one node in so many of the layer below.
THINNING = 16


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query (-1: none) and their inner products, nearest first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    nodes, near = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    nodes[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start])
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for "none"
    seen[rows[:, 0], start] = seen[:, -1] = True
    done = nodes < 0
    while not done.all():
        step = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :4]
        open_ = ~done[rows, step]
        done[rows, step] = True
        found = np.where(open_[:, :, None], links[nodes[rows, step]], -1).reshape(n, -1)
        found = np.where(seen[rows, found], -1, found)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        score = np.where(found < 0, -np.inf, np.einsum("qd,qkd->qk", queries, vectors[found])).astype(np.float32)
        nodes, near, done = (np.concatenate(pair, axis=1) for pair in ((nodes, found), (near, score), (done, found < 0)))
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        nodes, near, done = nodes[rows, best], near[rows, best], done[rows, best]
    return nodes, near


def _spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """LINKS of each row's nodes: first those nearer to the row's own point than to any node taken, then the nearest left."""
    order = np.argsort(-near, axis=1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("tkd,tjd->tkj", vectors[nodes], vectors[nodes])
    taken = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        taken[:, k] = (nodes[:, k] >= 0) & ~((between[:, k] > near[:, k, None]) & taken).any(axis=1)
    rank = np.argsort(np.where(nodes < 0, 2, ~taken), axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(nodes, rank, 1)


def _layer(vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Neighbours of each vector in one layer; starts: a node of the layer near each of them, from the layer above."""
    n = len(vectors)
    links, at = np.full((n, LINKS), -1), min(n, 4 * LINKS)
    near = vectors[:at] @ vectors[:at].T
    np.fill_diagonal(near, -np.inf)
    links[:at, : min(LINKS, at)] = _spread(vectors, np.where(np.isfinite(near), np.arange(at), -1), near)
    while at < n:
        end = min(n, at + min(at, 512))
        nodes, near = search(vectors, links[:at], vectors[at:end], np.where(starts[at:end] < at, starts[at:end], 0), 4 * LINKS)
        links[at:end] = _spread(vectors, nodes, near)
        source, place = np.nonzero(links[at:end] >= 0)  # and back, from the nodes just linked
        target = links[at:end][source, place]
        score = np.einsum("pd,pd->p", vectors[target], vectors[at + source])
        order = np.lexsort((-score, target))
        source, target, score = source[order] + at, target[order], score[order]
        changed, first = np.unique(target, return_index=True)
        row = np.searchsorted(changed, target)
        rank = np.arange(len(target)) - first[row]
        keep = rank < LINKS
        more, more_near = np.full((len(changed), 2 * LINKS), -1), np.full((len(changed), 2 * LINKS), -np.inf, np.float32)
        more[:, :LINKS] = links[changed]
        more_near[:, :LINKS] = np.where(links[changed] < 0, -np.inf, np.einsum("td,tkd->tk", vectors[changed], vectors[links[changed]]))
        more[row[keep], LINKS + rank[keep]], more_near[row[keep], LINKS + rank[keep]] = source[keep], score[keep]
        links[changed] = _spread(vectors, more, more_near)
        at = end
    return links


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    at = np.zeros(len(queries), np.int64)
    for links in layers:
        at = search(vectors, links, queries, at, 4)[0][:, 0]
    return at


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays from the top layer down to the one of all vectors, which should be in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS * THINNING:
        sizes.append(sizes[-1] // THINNING)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        starts = np.concatenate([_descend(vectors, layers, vectors[i : min(i + 1024, size)]) for i in range(0, size, 1024)])
        layers.append(_layer(vectors[:size], starts))
    return layers


def nearest(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nodes nearest to each query that the graph search finds (-1: none)."""
    found = [search(vectors, layers[-1], part, _descend(vectors, layers[:-1], part), width)[0] for part in np.array_split(queries, len(queries) // 1024 + 1)]
    return np.concatenate(found)
