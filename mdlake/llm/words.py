"""Words of whole Arrow batches as NumPy arrays: byte ranges, document numbers and 64-bit hashes.

Texts are handled as the UTF-8 bytes that Arrow already holds, so no Python string is made per word.
A word is a run of bytes other than the six ASCII white-space characters; a null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 19
#: Ranges of up to this many bytes are hashed by prefix sums, longer ones by BLAKE2.
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, 2 * BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; different inputs stay different."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about SLICE_BYTES; nulls are empty texts."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut where a document begins."""
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(inside)]
    at_cut = inside[cuts]
    start = inside & ~before
    start[cuts] = at_cut
    end = before & ~inside
    end[cuts] = before[cuts]
    starts = np.flatnonzero(start)
    ends = np.flatnonzero(end)
    if len(ends) < len(starts):
        ends = np.append(ends, len(inside))
    return starts, ends


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word, in text order."""
    starts, ends = runs((data != 32) & (data - np.uint8(9) > 4), offsets)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each byte range (sorted, without overlaps); equal bytes have equal hashes everywhere.

    lower: ASCII capitals count as small letters.
    """
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    length = ends - starts
    long = length > BLOCK_BYTES
    for i in np.flatnonzero(long):
        part = data[starts[i] : ends[i]]
        part = _LOWER[part].astype(np.uint8) if lower else part
        out[i] = int.from_bytes(hashlib.blake2b(part.tobytes(), digest_size=8).digest(), "little")
    rest = np.flatnonzero(~long)
    at = 0
    while at < len(rest):
        base = starts[rest[at]]
        stop = max(at + 1, int(np.searchsorted(ends[rest], base + 2 * BLOCK_BYTES, "right")))
        part = rest[at:stop]
        sums = np.zeros(ends[part[-1]] - base + 1, np.uint64)
        np.cumsum(values.take(data[base : ends[part[-1]]], mode="clip") * _UP[: len(sums) - 1], out=sums[1:])
        s, e = starts[part] - base, ends[part] - base
        out[part] = mix((sums[e] - sums[s]) * _DOWN[s] + length[part].astype(np.uint64))
        at = stop
    return out


def shingle_hashes(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of `size` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    out = hashes
    step = np.uint64(0xD1342543DE82EF95)
    count = np.bincount(doc)
    for k in range(1, size):
        after = np.zeros_like(hashes)
        after[:-k] = hashes[k:]
        same = np.zeros(len(doc), bool)
        same[:-k] = doc[k:] == doc[:-k]
        out = np.where(same, mix(out * step + after), out)
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    left = np.cumsum(count)[doc] - np.arange(len(doc))
    keep = (left >= size) | (first & (count[doc] < size))
    return out[keep], np.flatnonzero(keep)


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each two offsets; empty ranges sum to 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def distinct_per_doc(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (document, hash) pairs, sorted by document and hash."""
    ends = np.flatnonzero(np.concatenate([doc[1:] != doc[:-1], [True]])) + 1 if len(doc) else []
    out = hashes.copy()
    at = 0
    for end in ends:
        out[at:end].sort()
        at = end
    keep = np.ones(len(doc), bool)
    keep[1:] = (out[1:] != out[:-1]) | (doc[1:] != doc[:-1])
    return out[keep], doc[keep]
