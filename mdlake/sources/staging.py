"""Intermediate tables written to the shared folder, so that a lost executor repeats no finished step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mdlake.config import workspace


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back; the plan starts anew there."""
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
