"""The link graph: wiki links with context and section, resolved by title.

Extraction runs inside each note row (see ``functions.markdown``), so note
bodies never cross a shuffle.  Resolution reduces the notes to one winner per
lower-cased title (smallest ``file_path``) before joining, so a title shared
by many notes or linked from everywhere costs one row on the small side; AQE
broadcasts that side when it is measured small and splits skewed partitions
of the link side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import as_timestamp
from mdlake.functions import markdown as md
from mdlake.functions.text import file_name, uuid_from
from mdlake.operators.reports import property_strings

RELATIONSHIP_COLUMNS = [
    "id", "start_node_id", "start_node_title", "end_node_id", "end_node_title", "relationship_type",
    "context", "section", "match_start", "created_at", "updated_at",
]


def note_structure(notes: DataFrame) -> DataFrame:
    """Notes with non-null content plus their ``headings`` and ``links`` arrays."""
    return md.with_structure(notes.filter(F.col("content").isNotNull()), "content")


def link_occurrences(notes: DataFrame, *fields: str) -> DataFrame:
    """One row per kept wiki link: the note's id, the link's target and these fields of it."""
    found = notes.filter(F.col("content").isNotNull()).select("id", "content")
    if "section" in fields:
        found = md.with_headings(found)
    return md.with_links(found, fields=fields).select("id", F.inline("links"))


def note_headings(notes: DataFrame) -> DataFrame:
    """Every heading of every note with its offset."""
    s = md.with_headings(notes.filter(F.col("content").isNotNull()).select("id", "content"))
    return s.select(F.col("id").alias("note_id"), F.inline("headings")).select(
        "note_id", F.col("start").alias("heading_start"), F.col("text").alias("heading_text")
    )


def wiki_links(notes: DataFrame) -> DataFrame:
    """Every wiki link with its offset, raw text and cleaned target."""
    return link_occurrences(notes, "start", "raw").select(
        F.col("id").alias("note_id"), F.col("start").alias("match_start"), F.col("raw").alias("raw_link"),
        F.col("target").alias("target_title"),
    )


def link_context(notes: DataFrame) -> DataFrame:
    """Fifty code points each side of every wiki link, on one line."""
    return link_occurrences(notes, "start", "context").select(
        F.col("id").alias("note_id"), F.col("start").alias("match_start"), "context"
    )


def link_sections(notes: DataFrame) -> DataFrame:
    """The heading each wiki link falls under."""
    return link_occurrences(notes, "start", "section").select(
        F.col("id").alias("note_id"), F.col("start").alias("match_start"), "section"
    )


def title_winners(notes: DataFrame) -> DataFrame:
    """One row per lower-cased title: the note with the smallest file_path, and how many share it."""
    return (
        notes.filter(F.col("title").isNotNull())
        .groupBy(F.lower("title").alias("title_key"))
        .agg(
            F.min(F.struct("file_path", "id", "title")).alias("w"),
            F.count(F.lit(1)).alias("candidates"),
        )
        .select("title_key", F.col("w.id").alias("end_node_id"), F.col("w.title").alias("end_node_title"),
                F.col("w.file_path").alias("winner_path"), "candidates")
    )


def resolve_links(notes: DataFrame) -> DataFrame:
    """Every distinct link target with the note it resolves to, if any."""
    targets = link_occurrences(notes).select(F.col("target").alias("target_title")).distinct()
    winners = title_winners(notes)
    j = targets.join(winners, F.lower("target_title") == winners.title_key, "left")
    return j.select(
        "target_title",
        "end_node_id",
        F.coalesce("end_node_title", "target_title").alias("end_node_title"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def relationships_from(sources: DataFrame, all_notes: DataFrame, run_ts=None, run_id: str = "") -> DataFrame:
    """Edges for the links of ``sources``, resolved against ``all_notes``; edge ids differ between ``run_id`` values."""
    ts = as_timestamp(run_ts)
    src = sources.filter(
        F.col("title").isNotNull() & F.col("content").isNotNull() & (F.col("content") != "")
    ).select("id", "title", "content")
    occ = note_structure(src).select("id", "title", F.inline("links"))
    winners = title_winners(all_notes).select("title_key", "end_node_id", "end_node_title")
    j = occ.join(winners, F.lower("target") == winners.title_key, "left")
    return j.select(
        uuid_from("id", "start", F.concat(ts.cast("string"), F.lit(run_id))).alias("id"),
        F.col("id").alias("start_node_id"),
        F.col("title").alias("start_node_title"),
        "end_node_id",
        F.coalesce("end_node_title", "target").alias("end_node_title"),
        F.lit("default").alias("relationship_type"),
        "context",
        "section",
        F.col("start").alias("match_start"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def build_relationships(notes: DataFrame, run_ts=None) -> DataFrame:
    """Whole link graph: one edge per wiki link of every note."""
    return relationships_from(notes, notes, run_ts)


def extraction_issues(notes: DataFrame) -> DataFrame:
    """Notes the link graph skips, with the reason (reported, never fatal)."""
    reason = (
        F.when(F.col("content").isNull(), F.lit("null_content"))
        .when(F.col("content") == "", F.lit("empty_content"))
        .when(F.col("title").isNull(), F.lit("null_title"))
    )
    return notes.select(F.col("id").alias("note_id"), "file_path", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def note_by_title(notes: DataFrame, titles: DataFrame) -> DataFrame:
    """One note per requested title (``titles.title``), ignoring letter case."""
    req = titles.select(F.col("title").alias("requested_title")).filter(F.col("requested_title").isNotNull()).distinct()
    winners = title_winners(notes)
    j = req.join(winners, F.lower("requested_title") == winners.title_key, "inner")
    return j.select(
        "requested_title", F.col("end_node_id").alias("id"), F.col("end_node_title").alias("title"),
        F.col("winner_path").alias("file_path"),
    )


def relationships_for_titles(notes: DataFrame, titles: DataFrame, run_ts=None, run_id: str = "") -> DataFrame:
    """Edges of the notes chosen by title only, targets resolved against every note."""
    chosen = note_by_title(notes, titles).select("id").distinct()
    sources = notes.join(chosen, "id", "left_semi")
    return relationships_from(sources, notes, run_ts, run_id)


def related_notes(notes: DataFrame) -> DataFrame:
    """Per note, the sorted distinct link targets exactly as written."""
    s = md.with_links(notes.filter(F.col("content").isNotNull()).select("id", "file_path", "content"), fields=())
    return s.select(
        F.col("id").alias("note_id"),
        "file_path",
        F.array_sort(F.array_distinct(F.transform("links", lambda l: l["target"]))).alias("targets"),
    )


def to_relink(notes: DataFrame, note_links: DataFrame) -> DataFrame:
    """Notes without a stored edge of their own, or modified after one of their edges was made."""
    linked = note_links.groupBy(F.col("start_node_id").alias("id")).agg(F.min("created_at").alias("_linked"), F.lit(True).alias("_any"))
    return notes.join(linked, "id", "left").filter(
        F.col("_any").isNull() | (F.col("file_modified_at") > F.col("_linked"))).select(notes.columns)


def relink_changed_notes(notes: DataFrame, note_links: DataFrame, run_ts=None, run_id: str = "") -> DataFrame:
    """The stored edges, with those of edited or never linked notes built anew.

    Edges that start or end at a note that is gone are dropped; all others keep every column.
    """
    work = to_relink(notes, note_links)
    settled = notes.select("id").join(work.select("id"), "id", "left_anti")
    kept = note_links.join(settled, note_links.start_node_id == settled.id, "left_semi")
    # Edges without an end skip the join, as they would all share one null key.
    ended = kept.filter("end_node_id IS NOT NULL").join(notes.select(F.col("id").alias("_end")), F.col("end_node_id") == F.col("_end"), "left_semi")
    fresh = relationships_from(work, notes, run_ts, run_id).select(note_links.columns)
    return kept.filter("end_node_id IS NULL").unionByName(ended).unionByName(fresh)


def links_by_file_name(notes: DataFrame) -> DataFrame:
    """Link targets that match no title but name a note's file or one of its aliases, and how often they are linked."""
    targets = link_occurrences(notes).groupBy(F.col("target").alias("target_title")).agg(F.count(F.lit(1)).alias("links"))
    titles = title_winners(notes).select("title_key")
    missed = targets.join(titles, F.lower("target_title") == F.col("title_key"), "left_anti")
    note = ("file_path", "id", "title")
    files = notes.select(F.lit(0).alias("rank"), *note, F.regexp_replace(file_name("file_path"), r"\.md\z", "").alias("name"))
    aliases = property_strings(notes, "aliases").withColumnRenamed("value", "name").join(notes.select(*note), "id")
    named = files.unionByName(aliases.select(F.lit(1).alias("rank"), *note, "name"))
    winners = named.groupBy(F.lower("name").alias("name_key")).agg(F.min(F.struct("rank", *note)).alias("w"))
    return missed.join(winners, F.lower("target_title") == F.col("name_key")).select(
        "target_title", F.when(F.col("w.rank") == 0, "file").otherwise("alias").alias("matched_by"),
        F.col("w.id").alias("end_node_id"), F.col("w.title").alias("end_node_title"), "links")


EDGE_KEY = ["start_node_id", "end_node_title", "context", "section"]


def link_drift(notes: DataFrame, note_links: DataFrame) -> DataFrame:
    """Per note, how far the stored edges have drifted from a fresh extraction of its links.

    Edges compare as a multiset of (target title as resolved, context,
    section): ``missing`` counts fresh edges the store lacks, ``extra``
    stored edges no longer extracted.  Notes whose edges agree give no row,
    so the result lists exactly the notes to re-link.  Both sides are
    counted per key before the join, so a hub with many identical links
    costs one row per key.
    """
    fresh = relationships_from(notes, notes).groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("fresh_n"))
    stored = note_links.groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("stored_n"))
    j = fresh.join(stored, [fresh[c].eqNullSafe(stored[c]) for c in EDGE_KEY], "full_outer").select(
        F.coalesce(fresh.start_node_id, stored.start_node_id).alias("note_id"),
        F.coalesce("fresh_n", F.lit(0)).alias("fresh_n"), F.coalesce("stored_n", F.lit(0)).alias("stored_n"))
    per_note = j.groupBy("note_id").agg(
        F.sum("stored_n").cast("bigint").alias("stored_edges"),
        F.sum("fresh_n").cast("bigint").alias("fresh_edges"),
        F.sum(F.greatest(F.col("fresh_n") - F.col("stored_n"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("stored_n") - F.col("fresh_n"), F.lit(0))).cast("bigint").alias("extra"),
    )
    return per_note.filter((F.col("missing") > 0) | (F.col("extra") > 0))
