"""Words of letters and digits from whole Arrow batches, and CRC-32 of word runs without building strings.

A word is a run of ASCII letters (A-Z lower-cased), digits and bytes of other characters. The CRC of a run of words joined
by spaces follows from those of its words, since appending bytes is a linear map of the checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from mdlake.llm.words import runs, text_slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Longer words are left to zlib one by one.
LONG_WORD = 64


def alphanumeric_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, lower-cased bytes, word starts, word ends, first word of each row and the end) for slices of the texts."""
    for first, data, offsets in text_slices(texts):
        data = _LOWER.take(data, mode="clip")
        starts, ends = runs(_IN_WORD.take(data, mode="clip"), offsets)
        yield first, data, starts, ends, np.searchsorted(starts, offsets)


@lru_cache(1)
def _tables() -> np.ndarray:
    """[k, b, v]: the checksum register after 2**k zero bytes, for the value v in its byte b."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    value = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [step[value & 255] ^ (value >> 8)]
    while len(tables) < 31:
        tables.append(_mapped(tables[-1], tables[-1]))
    return np.stack(tables)


def _mapped(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def appended(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with the checksums ``crc``, each followed by one of ``length`` bytes with the checksum ``more``."""
    out, k = crc.copy(), 0
    while len(length) and int(length.max()) >> k:
        at = np.flatnonzero(length >> k & 1)
        out[at] = _mapped(_tables()[k], out[at])
        k += 1
    return out ^ more


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word's bytes."""
    length = ends - starts
    order = np.argsort(np.minimum(length, LONG_WORD + 1).astype(np.uint8), kind="stable")[::-1]
    sizes, at = length[order], starts[order]
    n_long = int(np.count_nonzero(length > LONG_WORD))
    table, state = _tables()[0][0], np.full(len(at), 0xFFFFFFFF, np.uint32)
    counts = np.bincount(np.minimum(sizes, LONG_WORD + 1), minlength=LONG_WORD + 2)[::-1].cumsum()[::-1]  # words of at least so many bytes
    for k in range(LONG_WORD):
        n = counts[k + 1]
        if n == n_long:
            break
        part = state[n_long:n]
        state[n_long:n] = table[(part ^ data[at[n_long:n] + k]) & 255] ^ (part >> 8)
    out = np.empty(len(at), np.uint32)
    out[order] = ~state
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return out


def run_crcs(words: np.ndarray, length: np.ndarray, cuts: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(CRC-32, place of the first word) of all runs of 1 to ``longest`` words joined by spaces, within rows that begin at ``cuts``."""
    space, one = np.uint32(zlib.crc32(b" ")), np.ones(len(words), np.int64)
    row_end = np.repeat(cuts[1:], np.diff(cuts))
    crc, first = words, np.arange(len(words))
    found = [(crc, first)]
    for size in range(2, longest + 1):
        stay = first + size <= row_end[first]
        crc, first = crc[stay], first[stay]
        last = first + size - 1
        crc = appended(appended(crc, space, one[: len(crc)]), words[last], length[last])
        found.append((crc, first))
    return found
