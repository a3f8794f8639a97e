"""Documents packed into fixed-length training sequences with minimum slack.

Documents are tokenized and cut into pieces of at most ``capacity`` tokens. Full pieces are sequences of their own. For the
others only the number of pieces of each length matters: at most ``capacity`` numbers, which the driver plans with. Each
window takes the longest length left and the multiset of remaining lengths that fills the rest best, found by
subset sums on a bitset and traced back through the counts; the same filling is used as often as the counts allow.

Defined cases: a null or empty text is a document of the end token alone; repeated rows and null ids are packed like others; ties in
length go by id and start; other columns are ignored when tokenizing and kept when packing; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.ordering import with_positions
from mdlake.llm.vocabularies import coded_texts, load_tokenizer, per_chunk, unpack, word_splitter, word_values


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """doc_id, start, length, doc_tokens and ids (little-endian 32-bit) of each piece of the tokenized documents."""
    ensure_importable(docs.sparkSession)

    def encode():
        tokenizer = load_tokenizer(definition)
        return lambda words: pa.array([np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], pa.binary())

    def cut(chunk: pd.Series, ids: np.ndarray) -> pd.DataFrame:
        (codes,) = unpack(chunk)
        rows, end = [], 0
        for doc_id, length in zip(chunk["ids"], chunk["lengths"]):
            data = b"".join(ids[codes[end : end + length]]) + end_id.to_bytes(4, "little")
            end += length
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            rows += [(doc_id, at // 4, min(4 * capacity, len(data) - at) // 4, len(data) // 4, data[at : at + 4 * capacity])
                     for at in range(0, len(data), 4 * capacity)]
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
        return out.astype({"doc_id": "Int64"})

    coded = coded_texts(docs, lambda: word_splitter(definition), counted=False)
    return per_chunk(coded, word_values(coded, encode, "binary"), cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, given how many there are."""
    reach, steps, fits = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, power = min(counts[length], room // length), 1
        while left:
            times = min(power, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & fits
            left, power = left - times, power * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (first position, first sequence, pieces a sequence, first offset, length), for pieces sorted by length."""
    ends = dict(zip(sorted(counts), np.cumsum([counts[x] for x in sorted(counts)]).tolist()))
    left, sequence, rows = dict(counts), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = best_filling({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in used.items()), 0
        for length, n in used.items():
            rows.append((ends[length] - left[length], sequence, n, offset, length))
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset; ``length`` is at most ``capacity``, ``doc_id`` and ``start`` settle ties."""
    ensure_importable(pieces.sparkSession)
    placed = with_positions(pieces, "length", "doc_id", "start")
    counts = {row.length: row.n for row in placed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        first, sequence, n, offset, length = plan[np.searchsorted(plan[:, 0], position, "right") - 1].T
        k = position.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + k // n, "offset": offset + k % n * length})

    return placed.withColumn("_at", place("position")).select(*pieces.columns, "_at.sequence_id", "_at.offset")
