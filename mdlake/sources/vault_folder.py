"""Reading a vault folder into the ``vault_files`` shape, as a Spark data source.

Spark's file sources skip names starting with '_' or '.' and empty files,
but a vault keeps templates in ``_templates/``, deleted notes in ``.trash/``
and empty notes that are valid link targets.  This Python data source lists
every file below the folder (on the driver, names and sizes only), splits the
list into partitions, and reads the bytes on the executors.  The folder must
be visible to every executor (a shared mount).

A file that cannot be read gives a row without bytes, which the sync reports as unreadable.

    spark.dataSource.register(VaultFolderSource)
    files = spark.read.format("vault_folder").option("path", "/vaults/main").load()
"""

from __future__ import annotations

import datetime as _dt
import os
import subprocess

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from mdlake import schemas

FILES_PER_PARTITION = 512
#: Files named in one call that asks for creation times; paths may be 4 KB long, a command line 2 MB.
FILES_PER_CALL = 256


def creation_times(paths: list[str]) -> dict[str, float]:
    """Creation time of each file, in seconds since 1970, as far as the file system keeps it.

    Python's ``os.stat`` lacks it on Linux, so the ``stat`` command is asked there.
    """
    found = {}
    for i in range(0, len(paths), FILES_PER_CALL):
        part = paths[i:i + FILES_PER_CALL]
        try:
            told = subprocess.run(["stat", "--printf=%.6W %n\\0", "--", *part], capture_output=True, check=False).stdout
        except FileNotFoundError:
            return found
        for line in os.fsdecode(told).split("\0"):
            seconds, _, path = line.partition(" ")
            if path and float(seconds) > 0:
                found[path] = float(seconds)
    return found


class _FileBatch(InputPartition):
    def __init__(self, paths):
        super().__init__(paths)
        self.paths = paths


class _VaultReader(DataSourceReader):
    def __init__(self, root: str, scanned_at: _dt.datetime, per_partition: int):
        self.root = root
        self.scanned_at = scanned_at
        self.per_partition = per_partition

    def partitions(self):
        found = []
        for base, dirs, files in os.walk(self.root):
            dirs.sort()
            for name in sorted(files):
                found.append(os.path.relpath(os.path.join(base, name), self.root).replace(os.sep, "/"))
        step = self.per_partition
        return [_FileBatch(found[i:i + step]) for i in range(0, len(found), step)] or [_FileBatch([])]

    def read(self, partition):
        def moment(seconds):
            return None if seconds is None else _dt.datetime.fromtimestamp(seconds, _dt.timezone.utc)

        born = creation_times([os.path.join(self.root, rel) for rel in partition.paths])
        for rel in partition.paths:
            full = os.path.join(self.root, rel)
            data = modified = created = None
            try:
                st = os.stat(full)
                modified, created = st.st_mtime, getattr(st, "st_birthtime", born.get(full))
                with open(full, "rb") as fh:
                    data = fh.read()
            except FileNotFoundError:
                if not os.path.islink(full):
                    continue  # deleted since the folder was listed
            except OSError:
                pass
            yield (rel, data, None if data is None else len(data), moment(created), moment(modified), self.scanned_at)


class VaultFolderSource(DataSource):
    """``format("vault_folder")``: one row per file below ``path`` (relative path, bytes, size, times)."""

    @classmethod
    def name(cls):
        return "vault_folder"

    def schema(self):
        return schemas.VAULT_FILES

    def reader(self, schema):
        root = self.options["path"]
        stamp = self.options.get("scanned_at")
        scanned = (_dt.datetime.fromisoformat(stamp) if stamp else _dt.datetime.now(_dt.timezone.utc))
        if scanned.tzinfo is None:
            scanned = scanned.replace(tzinfo=_dt.timezone.utc)
        per = int(self.options.get("files_per_partition", FILES_PER_PARTITION))
        return _VaultReader(root, scanned, per)


def read_vault_folder(spark, path: str, scanned_at: str | None = None):
    """``vault_files`` rows for every file below ``path``, hidden and empty ones included."""
    from mdlake.config import ensure_importable

    ensure_importable(spark)
    spark.dataSource.register(VaultFolderSource)
    reader = spark.read.format("vault_folder").option("path", path)
    if scanned_at:
        reader = reader.option("scanned_at", scanned_at)
    return reader.load()
