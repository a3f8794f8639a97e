"""Shards along a Hilbert curve: rows that are alike in several metadata columns lie in the same files.

Each column is quantised into equally filled cells, the cells are numbered along the curve, and the sorted rows are
cut into runs of equal length. A shard then spans a narrow range of every column at once, so readers skip
most shards whichever column they filter by.

Defined cases: nulls come first in their column; a constant column has one cell; ties are ordered by the key
column and then by the row's own hash; repeated rows take places of their own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.ordering import with_positions

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column per dimension, values below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and flips that finer levels inherit from this one
        below = level - 1
        for i in range(len(x)):
            flip = (x[i] & level) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, 0) ^ swap
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def _number(df: DataFrame, name: str, key: str) -> Column:
    """A number in the order of the column's values; for strings, how many of the texts that part the rows evenly are not above it."""
    if dict(df.dtypes)[name] != "string":
        return F.col(name).cast("double")
    sorted_rows = with_positions(df.select(F.col(name).alias("value"), F.col(key).alias("key")).filter("value IS NOT NULL"), "value", "key")
    rows = sorted_rows.count()
    places = sorted({rows * k // 2**BITS for k in range(1, 2**BITS)})
    cuts = sorted_rows.filter(F.col("position").isin(places)).select("value").distinct().collect()  # 31 values at most
    passed = [F.when(F.col(name) >= F.lit(r.value), 1.0).otherwise(0.0) for r in cuts]
    return F.when(F.col(name).isNotNull(), sum(passed, F.lit(0.0)))


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, key: str) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1, row counts at most one apart) and ``slot`` (place in it, from 0)."""
    ensure_importable(df.sparkSession)
    dimension = [_number(df, name, key).alias(f"d{i}") for i, name in enumerate(dimensions)]
    numbers = df.select(dimension)
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    edges = [np.unique(found) for found in numbers.approxQuantile(numbers.columns, steps, 0.002)]

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        cells = [np.where(values[c].isna(), 0, np.searchsorted(edge, values[c].fillna(0), "right")) if len(edge) else np.zeros(len(values))
                 for c, edge in zip(values, edges)]
        return pd.Series(hilbert_index(np.column_stack(cells), BITS))

    place = curve(F.struct(*dimension))
    placed = with_positions(df.withColumns({"_curve": place, "_tie": F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])}), "_curve", key, "_tie")
    rows = F.lit(placed.count())
    shard = F.floor(F.col("position") * shards / rows)
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("position") - F.ceil(F.col("shard") * rows / shards)).drop("_curve", "_tie", "position")
