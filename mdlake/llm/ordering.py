"""Global row positions without a single sorting task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.sources.staging import staged


def with_positions(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``position``: each row's place from 0 in the order of the given columns.

    The rows are sorted in ranges and written; then only one count per range goes through the driver. End the
    order with a column that tells rows apart, so that a frequent value spreads over several ranges.
    """
    placed = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()),
                    "positions")
    part, before, starts = F.shiftright("position", 33), 0, []
    for row in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts.append((row.part, before))
        before += row.n
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part long, _start long"))  # a row per range
    return placed.withColumn("_part", part).join(offsets, "_part").withColumn(
        "position", F.col("_start") + F.col("position").bitwiseAND((1 << 33) - 1)).drop("_part", "_start")
