"""Table upkeep: creation, constraint checks, cascading deletes, clearing,
stale sections and a health summary.

Parquet tables enforce no keys, so the constraints the notes store relies
on (unique ids and paths, required columns, references between tables,
vector width, section types) are checked here as one violations table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdlake import schemas
from mdlake.sources.tables import TableStore

VECTOR_WIDTH = 1536
STORED_TABLES = {"notes": "notes", "note_embeddings": "note_sections", "relationships": "note_links"}
REQUIRED_COLUMNS = {
    "notes": {"id", "file_path"},
    "note_embeddings": {"id", "note_id", "type", "raw_content"},
    "relationships": {"id", "start_node_id", "start_node_title", "end_node_title"},
}


def init_tables(spark: SparkSession, store: TableStore, templates: dict[str, DataFrame]) -> DataFrame:
    """Create notes, note_embeddings and relationships if missing (idempotent); list their columns.

    ``templates`` maps each created table to the DataFrame whose column
    names, order and types it takes (the stored notes, note_sections and
    note_links).  A table that exists keeps its rows.
    """
    for table, source in STORED_TABLES.items():
        if not store.exists(table):
            empty = templates[source].limit(0)
            store.write_version(empty, table)
    rows = []
    for table in STORED_TABLES:
        for pos, field in enumerate(store.read(table).schema.fields, start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString(), field.name in REQUIRED_COLUMNS[table]))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, required boolean")


def validate_tables(notes: DataFrame, note_sections: DataFrame, note_links: DataFrame) -> DataFrame:
    """Every constraint violation as (table_name, row_id, rule, column_name)."""
    def dup(df, table, key, rule, column):
        g = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        return g.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(rule).alias("rule"),
                        F.lit(column).alias("column_name"))

    def nulls(df, table, cols):
        out = None
        for c in cols:
            part = df.filter(F.col(c).isNull()).select(
                F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("null_required").alias("rule"),
                F.lit(c).alias("column_name"))
            out = part if out is None else out.unionByName(part)
        return out

    ids = notes.select(F.col("id").alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()

    def orphans(df, table, col):
        refs = df.filter(F.col(col).isNotNull())
        missing = refs.join(ids, refs[col] == ids["_ref"], "left_anti")
        return missing.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                              F.lit("orphan_reference").alias("rule"), F.lit(col).alias("column_name"))

    parts = [
        dup(notes, "notes", "id", "duplicate_key", "id"),
        dup(note_sections, "note_sections", "id", "duplicate_key", "id"),
        dup(note_links, "note_links", "id", "duplicate_key", "id"),
        dup(notes, "notes", "file_path", "duplicate_path", "file_path"),
        nulls(notes, "notes", schemas.REQUIRED["notes"]),
        nulls(note_sections, "note_sections", schemas.REQUIRED["note_sections"]),
        nulls(note_links, "note_links", schemas.REQUIRED["note_links"]),
        orphans(note_sections, "note_sections", "note_id"),
        orphans(note_links, "note_links", "start_node_id"),
        orphans(note_links, "note_links", "end_node_id"),
        note_sections.filter(F.col("embedding").isNotNull() & (F.size("embedding") != VECTOR_WIDTH)).select(
            F.lit("note_sections").alias("table_name"), F.col("id").alias("row_id"),
            F.lit("bad_vector_length").alias("rule"), F.lit("embedding").alias("column_name")),
        note_sections.filter(~F.col("type").isin("title", "content") | F.col("type").isNull()).select(
            F.lit("note_sections").alias("table_name"), F.col("id").alias("row_id"),
            F.lit("bad_section_type").alias("rule"), F.lit("type").alias("column_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def deletion_plan(note_deletions: DataFrame, notes: DataFrame, note_sections: DataFrame,
                  note_links: DataFrame) -> DataFrame:
    """Rows a cascading delete removes: (table_name, row_id)."""
    d = note_deletions.select(F.col("note_id").alias("_del")).distinct()
    gone_notes = notes.join(d, notes.id == d._del, "left_semi").select(F.lit("notes").alias("table_name"), F.col("id").alias("row_id"))
    gone_secs = note_sections.join(d, note_sections.note_id == d._del, "left_semi").select(
        F.lit("note_sections").alias("table_name"), F.col("id").alias("row_id"))
    by_start = note_links.join(d, note_links.start_node_id == d._del, "left_semi").select("id")
    by_end = note_links.join(d, note_links.end_node_id == d._del, "left_semi").select("id")
    gone_links = by_start.unionByName(by_end).distinct().select(F.lit("note_links").alias("table_name"), F.col("id").alias("row_id"))
    return gone_notes.unionByName(gone_secs).unionByName(gone_links)


def apply_deletions(note_deletions, notes, note_sections, note_links):
    """The three tables without the rows a cascading delete removes."""
    d = note_deletions.select(F.col("note_id").alias("_del")).distinct()
    kept_notes = notes.join(d, notes.id == d._del, "left_anti")
    kept_secs = note_sections.join(d, note_sections.note_id == d._del, "left_anti")
    kept_links = note_links.join(d, note_links.start_node_id == d._del, "left_anti")
    kept_links = kept_links.join(d, kept_links.end_node_id == d._del, "left_anti")
    return kept_notes, kept_secs, kept_links


def stale_sections(note_sections: DataFrame, notes: DataFrame) -> DataFrame:
    """Sections to re-embed or remove, with the first reason: orphan, copy or stale."""
    n = notes.select(F.col("id").alias("note_id"), F.col("file_modified_at").alias("_mod"), F.lit(True).alias("_exists"))
    j = note_sections.join(n, "note_id", "left")
    w = Window.partitionBy("note_id", "section_order").orderBy(F.desc_nulls_last("created_at"), F.desc_nulls_last("id"))
    j = j.withColumn("_pos", F.row_number().over(w))
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("orphan"))
        .when(F.col("_pos") > 1, F.lit("copy"))
        .when(F.col("_mod") > F.col("created_at"), F.lit("stale"))
    )
    return j.select(F.col("id").alias("section_id"), "note_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def table_counts(notes: DataFrame, note_links: DataFrame, note_sections: DataFrame) -> DataFrame:
    """One-row health summary of the stored tables."""
    n = notes.agg(F.count(F.lit(1)).alias("notes"),
                  F.count(F.when(F.col("content").isNotNull() & (F.col("content") != ""), 1)).alias("notes_with_content"))
    e = note_links.agg(F.count(F.lit(1)).alias("edges"), F.count(F.when(F.col("end_node_id").isNull(), 1)).alias("dangling_edges"))
    s = note_sections.agg(F.count(F.lit(1)).alias("sections"),
                          F.count(F.when(F.col("type") == "content", 1)).alias("content_sections"))
    with_notes = note_sections.select("note_id").distinct().join(
        notes.select(F.col("id").alias("note_id")), "note_id", "left_semi").agg(F.count(F.lit(1)).alias("notes_with_sections"))
    per_note = note_sections.filter(F.col("type") == "content").groupBy("note_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.max("c"), F.lit(0)).alias("max_chunks_per_note"))
    metrics = ["notes", "notes_with_content", "edges", "dangling_edges", "sections", "notes_with_sections",
               "content_sections", "max_chunks_per_note"]
    long = None
    for part in (n, e, s, with_notes, per_note):
        rows = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in part.columns]), F.array(*[F.col(c).cast("bigint") for c in part.columns])
        )).alias("metric", "value"))
        long = rows if long is None else long.unionByName(rows)
    return long.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
