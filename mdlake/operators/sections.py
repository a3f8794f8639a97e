"""Note sections: a title row plus token-sized content chunks, counted and embedded.

Chunking and token counting run in Arrow UDFs (BPE has no JVM
implementation); each note's text is tokenized once, in the task that
scanned it.  Embedding calls the configured model once per distinct text
in a batch.  Section ids are UUIDs derived from (note, order, run time), so
a retried task writes the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdlake.config import as_timestamp, ensure_importable
from mdlake.functions.embedders import embedding_col
from mdlake.functions.text import char_count, uuid_from, word_count
from mdlake.functions.tokens import CHUNK_TARGET, chunks_col, sections_col, token_count_col
from mdlake.operators.keywords import VECTOR_WIDTH
from mdlake.sources.staging import staged

SECTION_OUT = ["note_id", "section_order", "type", "raw_content", "word_count", "character_count", "token_count"]
STORED_ORDER = ["id", "note_id", "type", "raw_content", "embedding", "section_order", "word_count",
                "character_count", "token_count", "created_at", "updated_at"]


def chunk_by_tokens(spark: SparkSession, notes: DataFrame, encoding=None, target: int = CHUNK_TARGET) -> DataFrame:
    """Consecutive chunks of about ``target`` tokens per note, a short remainder spread over them."""
    ensure_importable(spark)
    n = notes.filter(F.col("content").isNotNull()).select(F.col("id").alias("note_id"), "content")
    return n.select("note_id", F.posexplode(chunks_col(F.col("content"), encoding, target))).select(
        "note_id", (F.col("pos") + 1).cast("int").alias("chunk_index"), "col.slice_tokens", "col.chunk_text"
    )


def note_sections(spark: SparkSession, notes: DataFrame, encoding=None, target: int = CHUNK_TARGET) -> DataFrame:
    """Title section (order 0) and content chunks (order 1..n) with word, character and token counts.

    One Arrow UDF call per batch of notes tokenizes each content once and
    recounts each chunk; word and character counts stay in the JVM.
    """
    ensure_importable(spark)
    base = notes.select(F.col("id").alias("note_id"), "title", "content")
    has_title = (F.col("title").isNotNull() & (F.col("title") != "")).cast("int")
    rows = base.select("note_id", has_title.alias("_t"),
                       F.posexplode(sections_col(F.col("title"), F.col("content"), encoding, target)))
    rows = rows.select(
        "note_id",
        (F.col("pos") + 1 - F.col("_t")).cast("int").alias("section_order"),
        F.col("col.type").alias("type"),
        F.col("col.text").alias("raw_content"),
        F.col("col.tokens").alias("token_count"),
    )
    return rows.select(
        *SECTION_OUT[:4],
        word_count("raw_content").alias("word_count"),
        char_count("raw_content").alias("character_count"),
        "token_count",
    )


def token_counts(spark: SparkSession, note_sections_df: DataFrame, encoding=None) -> DataFrame:
    """Recounted tokens of every stored section beside the stored count."""
    ensure_importable(spark)
    return note_sections_df.select(
        F.col("id").alias("section_id"), F.col("token_count").alias("stored_token_count"),
        token_count_col(F.col("raw_content"), encoding).alias("token_count"),
    )


def word_counts(notes: DataFrame) -> DataFrame:
    """Words in each note's title and content (runs of non-white-space)."""
    return notes.select(F.col("id").alias("note_id"), word_count("title").alias("title_words"),
                        word_count("content").alias("content_words"))


def character_counts(notes: DataFrame) -> DataFrame:
    """Code points in each note's title and content."""
    return notes.select(F.col("id").alias("note_id"), char_count("title").alias("title_chars"),
                        char_count("content").alias("content_chars"))


def token_summary(spark: SparkSession, notes: DataFrame, encoding=None) -> DataFrame:
    """Tokens in each note's title, content and both."""
    ensure_importable(spark)
    t = token_count_col(F.col("title"), encoding)
    c = token_count_col(F.col("content"), encoding)
    out = notes.select(F.col("id").alias("note_id"), "title", "file_path", t.alias("title_tokens"), c.alias("content_tokens"))
    return out.withColumn("total_tokens", (F.col("title_tokens") + F.col("content_tokens")).cast("bigint"))


def embed_text(spark: SparkSession, search_requests: DataFrame, model=None) -> DataFrame:
    """Query vectors for requests whose text has a non-white-space character; retries count once."""
    ensure_importable(spark)
    req = search_requests.dropDuplicates(["query_id"]).filter(F.col("query_text").rlike(r"(?U)[^\s\x1c-\x1f]"))
    return req.select("query_id", "query_text", embedding_col(F.col("query_text"), model).alias("embedding")).filter(
        F.col("embedding").isNotNull()
    )


def blank_query_texts(search_requests: DataFrame) -> DataFrame:
    """Requests whose text is present but blank: reported as errors, not embedded."""
    return (
        search_requests.dropDuplicates(["query_id"])
        .filter(F.col("query_text").isNotNull() & ~F.col("query_text").rlike(r"(?U)[^\s\x1c-\x1f]"))
        .select("query_id", F.lit("blank_query_text").alias("error"))
    )


def _with_embeddings(sections: DataFrame, run_ts, model=None) -> DataFrame:
    ts = as_timestamp(run_ts)
    out = sections.withColumn("embedding", embedding_col(F.col("raw_content"), model))
    return out.withColumn("id", uuid_from("note_id", "section_order", ts.cast("string"))).withColumn(
        "created_at", ts
    ).withColumn("updated_at", ts)


def embed_notes(spark: SparkSession, notes: DataFrame, run_ts=None, model=None, encoding=None) -> DataFrame:
    """Sections of every note with their vectors; a section whose embedding fails carries a null vector.

    Callers store rows with vectors and report the others
    (``embedding IS NULL``), see ``plans.sections``.
    """
    secs = note_sections(spark, notes, encoding)
    out = _with_embeddings(secs, run_ts, model)
    return out.select(*SECTION_OUT, "id", "embedding", "created_at", "updated_at")


def sections_reusing_vectors(spark: SparkSession, notes: DataFrame, stored: DataFrame, run_ts=None, model=None, encoding=None) -> DataFrame:
    """Sections of every note, with the vector stored last for the same text; the model embeds each other text once.

    ``reused_section_id`` names the stored section that gave the vector. A text on which the model fails has a null vector.
    """
    ts = as_timestamp(run_ts)
    found = staged(note_sections(spark, notes, encoding).withColumn("_text", F.sha2("raw_content", 256)), "sections")
    texts = found.select("_text").distinct()
    usable = stored.filter(F.size("embedding") == VECTOR_WIDTH)
    source = usable.select(F.sha2("raw_content", 256).alias("_text"), F.struct("created_at", "id").alias("_row")).join(
        texts, "_text", "left_semi").groupBy("_text").agg(F.max("_row").getField("id").alias("reused_section_id"))
    vectors = usable.select(F.col("id").alias("reused_section_id"), F.sha2("raw_content", 256).alias("_text"), "embedding")
    known = staged(source.join(vectors, ["reused_section_id", "_text"]).dropDuplicates(["_text"]), "known-vectors")
    new = found.join(known.select("_text"), "_text", "left_anti").groupBy("_text").agg(F.min("raw_content").alias("raw_content"))
    fresh = staged(new.select("_text", F.lit(None).cast("string").alias("reused_section_id"), embedding_col(F.col("raw_content"), model).alias("embedding")),
                   "new-vectors")
    out = found.join(known.unionByName(fresh), "_text")
    return out.select(*SECTION_OUT, uuid_from("note_id", "section_order", ts.cast("string")).alias("id"), "embedding", ts.alias("created_at"),
                      ts.alias("updated_at"), "reused_section_id")


def stored_and_failed(embedded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Freshly embedded sections to store, and note_id and section_order of those that the model failed on."""
    return embedded.filter(F.col("embedding").isNotNull()), embedded.filter(F.col("embedding").isNull()).select("note_id", "section_order")


def fill_missing_embeddings(spark: SparkSession, note_sections_df: DataFrame, run_ts=None, model=None) -> DataFrame:
    """Vectors for stored sections that have none; every other row unchanged."""
    ensure_importable(spark)
    ts = as_timestamp(run_ts)
    missing = F.col("embedding").isNull()
    fresh = embedding_col(F.when(missing & (F.col("raw_content") != ""), F.col("raw_content")), model)
    out = note_sections_df.withColumn("_new", F.when(missing, fresh))
    out = out.withColumn("updated_at", F.when(missing & F.col("_new").isNotNull(), ts).otherwise(F.col("updated_at")))
    out = out.withColumn("embedding", F.coalesce(F.col("embedding"), F.col("_new")))
    return out.select(*STORED_ORDER)


def reembed_changed_notes(spark: SparkSession, notes: DataFrame, note_sections_df: DataFrame, run_ts=None,
                          model=None, encoding=None) -> DataFrame:
    """Rebuild sections only for notes that are new or edited since embedding; drop orphans and copies.

    ``rebuilt`` tells the new rows from the kept ones; a new row on which the model failed has a null vector.
    """
    secs = note_sections_df
    per_note = secs.groupBy("note_id").agg(F.min("created_at").alias("_oldest"), F.count(F.lit(1)).alias("_n"))
    status = notes.select(F.col("id").alias("note_id"), "file_modified_at").join(per_note, "note_id", "left")
    needs = status.filter(
        F.col("_n").isNull() | (F.col("file_modified_at").isNotNull() & F.col("_oldest").isNotNull()
                                & (F.col("file_modified_at") > F.col("_oldest")))
    ).select("note_id")
    rebuilt_notes = notes.join(needs.withColumnRenamed("note_id", "id"), "id", "left_semi")
    rebuilt = embed_notes(spark, rebuilt_notes, run_ts, model, encoding)
    keep = secs.join(notes.select(F.col("id").alias("note_id")), "note_id", "left_semi").join(needs, "note_id", "left_anti")
    w = Window.partitionBy("note_id", "section_order").orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
    keep = keep.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    cols = SECTION_OUT + ["id", "embedding", "created_at", "updated_at"]
    return keep.select(*cols, F.lit(False).alias("rebuilt")).unionByName(rebuilt.select(*cols, F.lit(True).alias("rebuilt")))
