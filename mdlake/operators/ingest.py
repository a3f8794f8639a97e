"""From raw file reads to note rows: decoding, latest reads, derived fields.

A vault scan delivers one row per read of one file (``vault_files``).  A path
is read by many scans and older reads can arrive late, so every job first
finds the greatest ``scanned_at`` per path from those two columns alone, then
decodes only the reads that carry it, and quarantines what cannot be decoded
instead of failing the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdlake.functions import markdown as md
from mdlake.functions.text import char_count, file_name, normalize_newlines
from mdlake.functions.yaml_props import properties_json
from mdlake.sources.staging import staged

NOTE_SUFFIX = ".md"

READ_COLUMNS = ["file_path", "content", "file_created_at", "file_modified_at", "scanned_at"]


def note_reads(vault_files: DataFrame, suffix: str = NOTE_SUFFIX) -> DataFrame:
    """Reads of note files (paths ending in ``suffix``, case-sensitive) with decoding verdicts.

    Adds ``text`` (decoded, line ends normalized; null when rejected),
    ``reason`` ('unreadable' for a file without bytes, 'invalid_utf8', 'nul_character' or null) and ``size_bytes``.
    """
    raw = F.col("content").cast("string")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    has_nul = F.instr(raw, "\u0000") > 0
    reason = (
        F.when(F.col("content").isNull(), F.lit("unreadable")).when(~valid, F.lit("invalid_utf8")).when(has_nul, F.lit("nul_character")).otherwise(F.lit(None).cast("string"))
    )
    return (
        vault_files.filter(F.col("file_path").endswith(suffix))
        .withColumn("reason", reason)
        .withColumn("text", F.when(F.col("reason").isNull(), normalize_newlines(raw)))
        .withColumn("size_bytes", F.octet_length("content").cast("bigint"))
    )


def newest_reads(vault_files: DataFrame, suffix: str = NOTE_SUFFIX) -> DataFrame:
    """The reads with their path's greatest ``scanned_at``; a read listed twice stays twice."""
    reads = vault_files.filter(F.col("file_path").endswith(suffix))
    newest = reads.groupBy("file_path").agg(F.max("scanned_at").alias("scanned_at"))
    return reads.join(newest, ["file_path", "scanned_at"], "left_semi")


def accepted_reads(vault_files: DataFrame) -> DataFrame:
    """The reads of note files that decode."""
    return note_reads(vault_files).filter(F.col("reason").isNull()).select(*vault_files.columns)


def latest_reads(vault_files: DataFrame, suffix: str = NOTE_SUFFIX) -> DataFrame:
    """Per note path, its read with the greatest ``scanned_at``, accepted or not."""
    return note_reads(newest_reads(vault_files, suffix), suffix).select(
        "file_path", "text", "reason", "file_created_at", "file_modified_at", "scanned_at", "size_bytes"
    ).dropDuplicates(["file_path"])


def vault_scan(vault_files: DataFrame) -> DataFrame:
    """Current note files: the latest read of every '.md' path, if it decodes."""
    return (
        latest_reads(vault_files)
        .filter(F.col("reason").isNull())
        .select("file_path", F.col("text").alias("content"), "file_created_at", "file_modified_at", "scanned_at")
    )


def rejected_files(vault_files: DataFrame) -> DataFrame:
    """Quarantine: every distinct read of a note file that cannot be decoded, with the reason."""
    return (
        note_reads(vault_files)
        .filter(F.col("reason").isNotNull())
        .select("file_path", "scanned_at", "size_bytes", "reason")
        .dropDuplicates(["file_path", "scanned_at"])
    )


def note_titles(vault_files: DataFrame) -> DataFrame:
    """Title of every current note file: first level-one heading, else the file name."""
    return vault_scan(vault_files).select("file_path", md.title_of("content", "file_path").alias("title"))


def path_metadata(vault_files: DataFrame) -> DataFrame:
    """Folder structure of every distinct note path."""
    paths = vault_files.filter(F.col("file_path").endswith(NOTE_SUFFIX)).select("file_path").distinct()
    return paths.select("file_path", md.path_metadata("file_path").alias("path_metadata"))


def frontmatter_properties(vault_files: DataFrame) -> DataFrame:
    """Frontmatter of every current note file as a JSON object, or null."""
    scan = vault_scan(vault_files)
    return scan.select("file_path", properties_json(md.frontmatter_block("content")).alias("properties"))


def derive_note_fields(files: DataFrame, content: str = "content") -> DataFrame:
    """Add title, properties and path_metadata to decoded note files."""
    return (
        files.withColumn("title", md.title_of(content, "file_path"))
        .withColumn("properties", properties_json(md.frontmatter_block(content)))
        .withColumn("path_metadata", md.path_metadata("file_path"))
    )


def content_digest(c) -> Column:
    """A 256-bit digest of a text, so that comparisons shuffle 64 bytes instead of the text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col, 256)


def note_change_log(vault_files: DataFrame, slice_unit: str = "hour") -> DataFrame:
    """Reads where a note file first appeared or its text changed, in scan order.

    Only a 256-bit digest of each text crosses the shuffle.  A path that is
    read constantly must not land in one task, so each path's reads are
    split into time slices (``slice_unit``): a window compares reads within
    a slice, and the first read of a slice is compared with the last read of
    the path's previous slice, found on a table with one row per (path, slice).
    """
    reads = (
        note_reads(vault_files)
        .filter(F.col("reason").isNull())
        .select(
            "file_path",
            "scanned_at",
            "file_modified_at",
            content_digest("text").alias("digest"),
            char_count("text").alias("content_chars"),
        )
        .dropDuplicates(["file_path", "scanned_at"])
        .withColumn("slice", F.date_trunc(slice_unit, "scanned_at"))
    )
    within = Window.partitionBy("file_path", "slice").orderBy("scanned_at")
    reads = reads.withColumn("_prev", F.lag("digest").over(within))
    lasts = reads.groupBy("file_path", "slice").agg(F.max_by("digest", "scanned_at").alias("_last"))
    by_path = Window.partitionBy("file_path").orderBy("slice")
    carried = lasts.select("file_path", "slice", F.lag("_last").over(by_path).alias("_carry"))
    j = reads.join(carried, ["file_path", "slice"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    change = F.when(prev.isNull(), F.lit("added")).when(prev != F.col("digest"), F.lit("modified"))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "file_path", "scanned_at", "file_modified_at", "change", "content_chars")


def vault_diff(vault_files: DataFrame, notes: DataFrame) -> DataFrame:
    """New, changed, unchanged, missing and rejected paths between the vault and the notes table."""
    latest = note_reads(newest_reads(vault_files)).select(
        "file_path",
        F.col("reason").isNull().alias("accepted"),
        content_digest("text").alias("digest"),
    ).distinct()
    known = notes.select("file_path", F.col("id").alias("note_id"), content_digest("content").alias("note_digest"))
    j = latest.join(known, "file_path", "full_outer")
    status = (
        F.when(F.col("note_id").isNull() & F.col("accepted"), F.lit("new"))
        .when(F.col("note_id").isNull(), F.lit(None).cast("string"))
        .when(F.col("accepted").isNull(), F.lit("missing"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("note_digest").isNotNull() & (F.col("digest") == F.col("note_digest")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select("file_path", status.alias("status"), "note_id").filter(F.col("status").isNotNull())


def load_note_files(vault_files: DataFrame, paths: DataFrame) -> DataFrame:
    """Load the listed note files for a scratch run; title is the base name with its extension.

    ``paths`` has a ``file_path`` column.  A listed path with no read, or
    whose latest read does not decode, fails the job with an error naming it.
    """
    # Both tables are read more than once; stored, they are worked out once.
    wanted = staged(paths.select("file_path").dropDuplicates(), "listed-files")
    listed = F.col("file_path")
    latest = latest_reads(vault_files.join(wanted, "file_path", "left_semi"), suffix="").select(
        "file_path", F.struct("text", "reason").alias("r"))
    checked = staged(wanted.join(latest, "file_path", "left"), "loaded-files")
    bad = checked.filter(F.col("r.text").isNull()).select("file_path", F.coalesce("r.reason", F.lit("no read")).alias("why"))
    problems = bad.limit(20).collect()
    if problems:
        detail = ", ".join(f"{r.file_path} ({r.why})" for r in problems)
        raise ValueError(f"cannot load note files: {detail}")
    return checked.select(listed, file_name(listed).alias("title"), F.col("r.text").alias("content"))
