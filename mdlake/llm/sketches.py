"""Fast similarity sketches: one sketch per set of 64-bit hashes, in time about linear in the set's size.

Coordinates are bins. In each of the first `size` rounds every element is hashed into one bin; in round
`size + b` every element goes to bin b, so each coordinate is sure to fill. A bin keeps its smallest value of
the first round that reached it. Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the share of equal coordinates is concentrated about it as for independent hash functions.
"""

from __future__ import annotations

import numpy as np

from mdlake.llm.words import mix

_EMPTY = np.uint64(2**64 - 1)


def sketches(hashes: np.ndarray, doc: np.ndarray, docs: int, size: int) -> np.ndarray:
    """A row of `size` values for each document number below docs; all equal to _EMPTY for an empty set."""
    out = np.full(docs * size, _EMPTY)
    live = np.bincount(doc, minlength=docs) > 0
    for i in range(2 * size):
        x = mix(hashes + np.uint64(i * 0x9E3779B97F4A7C15 % 2**64))
        bins = (x % np.uint64(size)).astype(np.int64) if i < size else i - size
        np.minimum.at(out, doc * size + bins, np.uint64(i << 50) | (x >> np.uint64(14)))
        full = (out.reshape(docs, size) != _EMPTY).all(axis=1)
        if (full & live).any():
            live &= ~full
            rest = live[doc]
            hashes, doc = hashes[rest], doc[rest]
            if not len(doc):
                break
    return out.reshape(docs, size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """Each sketch row's bands folded to one 64-bit key each; keys of different bands differ."""
    parts = rows.reshape(len(rows), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + parts[:, :, k])
    return keys
