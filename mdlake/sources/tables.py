"""Reading the vault tables and writing new table versions.

Parquet tables reject MERGE and DELETE, so every update computes the next
state with joins, writes it to a fresh version folder and repoints the
catalog table at it.  Readers never see a half-written version, and the input
being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from mdlake import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class VaultTables:
    """Lazy access to the tables of one vault folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


class TableStore:
    """Versioned Parquet tables registered in the Spark catalog.

    ``write_version`` writes a DataFrame to ``<root>/<table>/v<stamp>`` and
    points the catalog table at it; the previous version stays on disk, so a
    reader that started earlier keeps a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "vault_" + hashlib.md5(self.root.encode("utf-8")).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def new_location(self, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame, table: str, sort_by: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return the stored table."""
        location = self.new_location(table)
        out = df.sortWithinPartitions(sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(location)
        self.point(table, location, df.schema)
        return self.read(table)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add rows to ``table``, which is created if missing, and return the stored table."""
        if not self.exists(table):
            return self.write_version(df, table)
        df.write.mode("append").parquet(self.location(table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
        return self.read(table)

    def write_snapshot(self, tables: dict[str, DataFrame]) -> None:
        """Write tables that belong together and switch readers of ``read_snapshot`` to all of them at once."""
        folder = self.new_location("snapshots")
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        self.write_version(self.spark.createDataFrame([(folder,)], "folder string"), "current_snapshot")

    def read_snapshot(self, *tables: str) -> list[DataFrame]:
        """The named tables as one ``write_snapshot`` left them."""
        folder = self.read("current_snapshot").first().folder
        return [self.spark.read.parquet(f"{folder}/{name}") for name in tables]

    def point(self, table: str, location: str, schema=None) -> None:
        """Make ``table`` read from ``location``."""
        name = self.qualified(table)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            ddl = ""
            if schema is not None:
                ddl = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
            self.spark.sql(f"CREATE TABLE {name} {ddl} USING parquet LOCATION '{location}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        return None

    def write_bucketed(self, df: DataFrame, table: str, column: str, buckets: int) -> DataFrame:
        """Write ``df`` as a new version bucketed (and sorted) by ``column``.

        Two tables bucketed by their join keys with the same bucket count
        join without a shuffle.  The previous version's files stay on disk.
        """
        location = self.new_location(table)
        name = self.qualified(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        (df.write.bucketBy(buckets, column).sortBy(column).option("path", location)
         .mode("errorifexists").saveAsTable(name))
        return self.read(table)
