"""Explicit schemas of the vault tables; nothing is inferred."""

from pyspark.sql import types as T

PATH_METADATA = T.StructType([
    T.StructField("directories", T.ArrayType(T.StringType())),
    T.StructField("filename", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("directory_levels", T.MapType(T.StringType(), T.StringType())),
])

VAULT_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("file_created_at", T.TimestampType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("scanned_at", T.TimestampType()),
])

NOTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("path_metadata", PATH_METADATA),
    T.StructField("file_created_at", T.TimestampType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("sync_modified_at", T.TimestampType()),
])

NOTE_SECTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("note_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("raw_content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("section_order", T.IntegerType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("character_count", T.IntegerType()),
    T.StructField("token_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

NOTE_LINKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("start_node_id", T.StringType()),
    T.StructField("start_node_title", T.StringType()),
    T.StructField("end_node_id", T.StringType()),
    T.StructField("end_node_title", T.StringType()),
    T.StructField("relationship_type", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("query_embedding", T.ArrayType(T.FloatType())),
    T.StructField("folder_path", T.StringType()),
    T.StructField("match_threshold", T.DoubleType()),
    T.StructField("match_count", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

NOTE_DELETIONS = T.StructType([
    T.StructField("note_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("deleted_at", T.TimestampType()),
])

#: Table name -> schema, for the tables a vault store holds.
TABLES = {
    "vault_files": VAULT_FILES,
    "notes": NOTES,
    "note_sections": NOTE_SECTIONS,
    "note_links": NOTE_LINKS,
    "search_requests": SEARCH_REQUESTS,
    "live_requests": SEARCH_REQUESTS,
    "note_deletions": NOTE_DELETIONS,
}

#: Columns that may never be null, per table (the stored-table constraints).
REQUIRED = {
    "notes": ["id", "file_path"],
    "note_sections": ["id", "note_id", "type", "raw_content"],
    "note_links": ["id", "start_node_id", "start_node_title", "end_node_title"],
}

#: Output of the link graph job: the stored edge columns plus the link offset.
RELATIONSHIPS = T.StructType(
    NOTE_LINKS.fields[:8] + [T.StructField("match_start", T.IntegerType())] + NOTE_LINKS.fields[8:]
)
