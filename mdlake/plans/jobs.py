"""One job per query over a folder of vault tables (``<dir>/<table>.parquet``).

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
maintain stored tables also write a new table version under the session's
checkpoint folder (``spark.checkpoint.dir``).  Parameters that a job needs
beyond the tables (run time, titles, seeds) have documented defaults;
parameter lists are taken from the tables themselves so that the work
grows with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mdlake.config import apply_session_conf, workspace
from mdlake.operators import answers, graph, ingest, keywords, links, maintenance, mentions, reports, search, sections, upsert, vector_index, vector_joins
from mdlake.sources.staging import staged
from mdlake.sources.tables import TableStore, VaultTables

#: Run time stamped on rows written by the jobs when none is given.
DEFAULT_RUN_TS = "2026-01-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str) -> VaultTables:
    apply_session_conf(spark)
    return VaultTables(spark, tables_dir)


def _column(spark: SparkSession, values: list[str], name: str):
    return spark.createDataFrame([(value,) for value in values], f"`{name}` string")


# --- ingest -----------------------------------------------------------------

def vault_scan(spark, tables_dir):
    return ingest.vault_scan(_t(spark, tables_dir).vault_files)


def rejected_files(spark, tables_dir):
    return ingest.rejected_files(_t(spark, tables_dir).vault_files)


def note_titles(spark, tables_dir):
    return ingest.note_titles(_t(spark, tables_dir).vault_files)


def path_metadata(spark, tables_dir):
    return ingest.path_metadata(_t(spark, tables_dir).vault_files)


def frontmatter_properties(spark, tables_dir):
    from mdlake.config import ensure_importable

    ensure_importable(spark)
    return ingest.frontmatter_properties(_t(spark, tables_dir).vault_files)


def note_change_log(spark, tables_dir):
    return ingest.note_change_log(_t(spark, tables_dir).vault_files)


def vault_diff(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.vault_diff(t.vault_files, t.notes)


def load_note_files(spark, tables_dir, paths: list[str] | None = None):
    """Loads the files at ``paths``; without them, every note file whose latest read decodes."""
    t = _t(spark, tables_dir)
    paths = ingest.vault_scan(t.vault_files).select("file_path") if paths is None else _column(spark, paths, "file_path")
    return ingest.load_note_files(t.vault_files, paths)


def sync_notes(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """Whole sync, written as a new version of the ``notes`` table."""
    from mdlake.config import ensure_importable

    ensure_importable(spark)
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "sync_notes"))
    quarantine = ingest.rejected_files(t.vault_files)
    store.write_version(quarantine, "rejected_files")
    merged = upsert.sync_notes(t.vault_files, t.notes, run_ts)
    return store.write_version(merged, "notes", sort_by="file_path")


def sync_folder(spark, vault_dir: str, notes_dir: str | None = None, run_ts=DEFAULT_RUN_TS,
                store_root: str | None = None):
    """Sync a vault folder into the notes table: read every file, then upsert by path.

    ``notes_dir`` holds the current ``notes.parquet`` (omit it for a first
    sync); the result is written as a new table version.
    """
    from mdlake import schemas
    from mdlake.config import ensure_importable
    from mdlake.sources.vault_folder import read_vault_folder

    ensure_importable(spark)
    apply_session_conf(spark)
    files = read_vault_folder(spark, vault_dir)
    if notes_dir:
        notes = spark.read.schema(schemas.NOTES).parquet(f"{notes_dir}/notes.parquet")
    else:
        notes = spark.createDataFrame([], schemas.NOTES)
    store = TableStore(spark, store_root or workspace(spark, "sync_folder"))
    store.write_version(ingest.rejected_files(files), "rejected_files")
    return store.write_version(upsert.sync_notes(files, notes, run_ts), "notes", sort_by="file_path")


def moved_notes(spark, tables_dir, store_root: str | None = None):
    """Moved or renamed files, and the notes table with their new paths."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "moved_notes"))
    moves = store.write_version(upsert.moved_notes(t.vault_files, t.notes), "moved_notes")
    store.write_version(upsert.apply_moves(t.notes, moves), "notes", sort_by="file_path")
    return moves


def refresh_vault(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """Sync the file reads into the notes, rebuild the link graph over them, and return its edges by path."""
    store_root = store_root or workspace(spark, "refresh_vault")
    notes = sync_notes(spark, tables_dir, run_ts, store_root)
    edges = TableStore(spark, store_root).write_version(links.build_relationships(notes, run_ts), "relationships", sort_by="start_node_id")
    starts = notes.select(F.col("id").alias("start_node_id"), F.col("file_path").alias("start_path"))
    winners = links.title_winners(notes).select("end_node_id", F.col("winner_path").alias("end_path"))
    return edges.join(starts, "start_node_id").join(winners, "end_node_id", "left").select(
        "start_path", "match_start", "start_node_title", "end_path", "end_node_title", "context", "section")


def upsert_notes(spark, tables_dir, from_ts=None, to_ts=None, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """Upsert one window of reads; by default the window spans every read in the table."""
    from mdlake.config import ensure_importable

    ensure_importable(spark)
    t = _t(spark, tables_dir)
    if from_ts is None or to_ts is None:
        lo, hi = t.vault_files.agg(F.min("scanned_at"), F.max("scanned_at")).collect()[0]
        from_ts = from_ts or lo
        to_ts = to_ts or (hi + __import__("datetime").timedelta(microseconds=1) if hi else hi)
    store = TableStore(spark, store_root or workspace(spark, "upsert_notes"))
    merged = upsert.upsert_notes(t.vault_files, t.notes, from_ts, to_ts, run_ts)
    return store.write_version(merged, "notes", sort_by="file_path")


# --- link graph ---------------------------------------------------------------

def build_relationships(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """Whole link graph written as the ``relationships`` table (a rerun replaces it)."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "build_relationships"))
    store.write_version(links.extraction_issues(t.notes), "link_extraction_issues")
    return store.write_version(links.build_relationships(t.notes, run_ts), "relationships", sort_by="start_node_id")


def link_extraction_issues(spark, tables_dir):
    """Notes the link graph skips, with the reason."""
    return links.extraction_issues(_t(spark, tables_dir).notes)


def link_drift(spark, tables_dir):
    """Notes whose stored edges differ from a fresh extraction of their links."""
    t = _t(spark, tables_dir)
    return links.link_drift(t.notes, t.note_links)


def note_headings(spark, tables_dir):
    return links.note_headings(_t(spark, tables_dir).notes)


def wiki_links(spark, tables_dir):
    return links.wiki_links(_t(spark, tables_dir).notes)


def link_context(spark, tables_dir):
    return links.link_context(_t(spark, tables_dir).notes)


def link_sections(spark, tables_dir):
    return links.link_sections(_t(spark, tables_dir).notes)


def resolve_links(spark, tables_dir):
    return links.resolve_links(_t(spark, tables_dir).notes)


def note_by_title(spark, tables_dir, titles: list[str] | None = None):
    """Looks up notes by title; without ``titles``, every target title of the stored edges."""
    t = _t(spark, tables_dir)
    wanted = t.note_links.select(F.col("end_node_title").alias("title")) if titles is None else _column(spark, titles, "title")
    return links.note_by_title(t.notes, wanted)


def relationships_for_titles(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None,
                             titles: list[str] | None = None):
    """Edges of the notes with these titles, appended to the store's relationships table.

    Without ``titles``, those of the notes named as sources in the stored edges.
    """
    t = _t(spark, tables_dir)
    if titles is None:
        chosen = t.note_links.select(F.col("start_node_title").alias("title"))
    else:
        chosen = _column(spark, titles, "title")
    store = TableStore(spark, store_root or workspace(spark, "relationships_for_titles"))
    edges = store.write_version(links.relationships_for_titles(t.notes, chosen, run_ts, uuid.uuid4().hex), "added_relationships")
    store.append(edges, "relationships")
    return edges


def relink_changed_notes(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """The relationships table with the edges of edited or never linked notes built anew."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "relink_changed_notes"))
    store.write_version(links.extraction_issues(links.to_relink(t.notes, t.note_links)), "link_extraction_issues")
    return store.write_version(links.relink_changed_notes(t.notes, t.note_links, run_ts, uuid.uuid4().hex), "relationships")


def links_by_file_name(spark, tables_dir):
    return links.links_by_file_name(_t(spark, tables_dir).notes)


def unlinked_mentions(spark, tables_dir):
    """Notes named in other notes' texts by their title, but not linked there."""
    return mentions.unlinked_mentions(_t(spark, tables_dir).notes)


def touch_updated_at(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    """Carries the titles of the notes synced last into the stored edges and stamps every edge so updated."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "touch_updated_at"))
    return store.write_version(graph.update_relationships(t.note_links, graph.titles_of_last_sync(t.note_links, t.notes), run_ts), "relationships")


def related_notes(spark, tables_dir):
    return links.related_notes(_t(spark, tables_dir).notes)


# --- stored graph -------------------------------------------------------------

def note_neighbors(spark, tables_dir, ids: list[str] | None = None):
    """Edges into and out of the notes with these ids; without ``ids``, of all notes."""
    t = _t(spark, tables_dir)
    return graph.note_neighbors(t.note_links, t.notes.select("id") if ids is None else _column(spark, ids, "id"))


def backlink_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.backlink_counts(t.note_links, t.notes)


def dangling_link_report(spark, tables_dir):
    return graph.dangling_link_report(_t(spark, tables_dir).note_links)


def title_collisions(spark, tables_dir):
    return graph.title_collisions(_t(spark, tables_dir).notes)


def dedupe_relationships(spark, tables_dir, store_root: str | None = None):
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "dedupe_relationships"))
    return store.write_version(graph.dedupe_relationships(t.note_links), "relationships")


def reresolve_dangling_links(spark, tables_dir, run_ts=DEFAULT_RUN_TS, store_root: str | None = None):
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "reresolve_dangling_links"))
    return store.write_version(graph.reresolve_dangling_links(t.note_links, t.notes, run_ts), "relationships")


def link_reachability(spark, tables_dir, k: int = 2):
    t = _t(spark, tables_dir)
    return graph.link_reachability(t.note_links, t.notes.select("id"), k)


def note_components(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.note_components(t.note_links, t.notes)


def note_rank(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.note_rank(spark, t.note_links, t.notes)


def orphan_notes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.orphan_notes(t.note_links, t.notes)


def popular_link_targets(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.popular_link_targets(t.note_links, t.notes)


def approx_distinct_targets(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.approx_distinct_targets(t.note_links, t.notes)


def folder_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.folder_summary(t.notes, t.note_links)


# --- search -------------------------------------------------------------------

def match_notes_by_similarity(spark, tables_dir):
    t = _t(spark, tables_dir)
    return search.match_notes_by_similarity(t.search_requests, t.note_sections, t.notes)


def search_linked_notes(spark, tables_dir):
    """Notes that match each live request, and the notes these link to."""
    t = _t(spark, tables_dir)
    hits = search.match_notes_by_similarity(t.live_requests, t.note_sections, t.notes)
    return graph.with_linked_notes(staged(hits, "live-hits"), t.note_links, t.notes)


def keyword_search(spark, tables_dir):
    t = _t(spark, tables_dir)
    return keywords.keyword_search(t.live_requests, t.notes)


def hybrid_search(spark, tables_dir):
    """Best notes for each live request by words and by meaning together."""
    t = _t(spark, tables_dir)
    return answers.hybrid_search(t.live_requests, t.note_sections, t.notes)


def answer_passages(spark, tables_dir):
    """Readable passages around the sections that match each live request."""
    t = _t(spark, tables_dir)
    return answers.answer_passages(t.live_requests, t.note_sections, t.notes)


def request_errors(spark, tables_dir, store_root: str | None = None):
    """Faulty live requests with the reason, written as the ``request_errors`` table."""
    store = TableStore(spark, store_root or workspace(spark, "request_errors"))
    return store.write_version(keywords.request_errors(_t(spark, tables_dir).live_requests), "request_errors")


def sql_match_function(spark, tables_dir):
    """Registers the SQL table function and applies it laterally to every request."""
    from mdlake.operators.sql_functions import match_via_sql_function

    t = _t(spark, tables_dir)
    return match_via_sql_function(spark, t.search_requests, t.note_sections, t.notes)


def search_candidates(spark, tables_dir):
    t = _t(spark, tables_dir)
    return search.search_candidates(t.search_requests, t.note_sections, t.notes)


def adaptive_search(spark, tables_dir, initial: float = 0.8, minimum: float = 0.3, step: float = 0.1, min_results: int = 1, max_results: int = 5):
    """Sections for each request above the first threshold, from ``initial`` down to ``minimum``, that ``min_results`` of them reach."""
    t = _t(spark, tables_dir)
    return search.adaptive_search(t.search_requests, t.note_sections, t.notes, initial=initial, minimum=minimum, step=step,
                                  min_results=min_results, max_results=max_results)


def adaptive_search_sections(spark, tables_dir):
    t = _t(spark, tables_dir)
    return search.adaptive_search_sections(t.search_requests, t.note_sections)


def sections_with_notes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return search.sections_with_notes(t.note_sections, t.notes)


def folder_filter(spark, tables_dir):
    t = _t(spark, tables_dir)
    return search.folder_filter(t.search_requests, t.notes)


def similarity_histogram(spark, tables_dir):
    return search.similarity_histogram(search_candidates(spark, tables_dir))


def search_report(spark, tables_dir):
    return search.search_report(adaptive_search(spark, tables_dir))


def score_quantiles(spark, tables_dir):
    t = _t(spark, tables_dir)
    return vector_joins.score_quantiles(t.search_requests, t.note_sections)


def near_duplicate_sections(spark, tables_dir):
    t = _t(spark, tables_dir)
    return vector_joins.near_duplicate_sections(spark, t.note_sections)


def similar_notes(spark, tables_dir):
    t = _t(spark, tables_dir)
    return vector_joins.similar_notes(spark, t.note_sections, t.notes)


def section_clusters(spark, tables_dir):
    t = _t(spark, tables_dir)
    clusters, _ = vector_joins.section_clusters(spark, t.note_sections)
    return clusters


def ann_cosine_search(spark, tables_dir, index: str | None = None, area_share: float = 1.0, cell_share: float = 0.5):
    """About the ten nearest sections by cosine for each request.

    index: folder of a stored vector index, to which sections it lacks are added first; without it, cells are made for this search alone.
    """
    t = _t(spark, tables_dir)
    if index is None:
        return vector_joins.ann_cosine_search(spark, t.search_requests, t.note_sections, workspace(spark, "ann_cosine_search"), probe_fraction=cell_share)
    known = vector_index.indexed_sections(spark, index).select(F.col("section_id").alias("id"))
    vector_index.add_sections(t.note_sections.join(known, "id", "left_anti"), index)
    return vector_index.search_index(t.search_requests, index, area_share=area_share, cell_share=cell_share)


def text_query_search(spark, tables_dir, model=None, texts: list[str] | None = None):
    """Embeds query texts with the configured model, then runs adaptive search on their vectors.

    texts: what to search for, numbered from 1 in the result; a blank one is an error. Without them, the texts of the stored requests.
    """
    t = _t(spark, tables_dir)
    requests = t.search_requests
    if texts is not None:
        if not all(text.strip() for text in texts):
            raise ValueError("a query text is blank")
        requests = spark.createDataFrame([(i, text) for i, text in enumerate(texts, 1)], "query_id long, query_text string")
        requests = requests.unionByName(t.search_requests.limit(0), allowMissingColumns=True)
    vecs = sections.embed_text(spark, requests, model)
    req = requests.dropDuplicates(["query_id"]).drop("query_embedding").join(
        vecs.select("query_id", F.col("embedding").alias("query_embedding")), "query_id")
    return search.adaptive_search(req, t.note_sections, t.notes)


# --- sections -----------------------------------------------------------------

def note_sections(spark, tables_dir):
    return sections.note_sections(spark, _t(spark, tables_dir).notes)


def chunk_by_tokens(spark, tables_dir):
    return sections.chunk_by_tokens(spark, _t(spark, tables_dir).notes)


def token_counts(spark, tables_dir):
    return sections.token_counts(spark, _t(spark, tables_dir).note_sections)


def word_counts(spark, tables_dir):
    return sections.word_counts(_t(spark, tables_dir).notes)


def character_counts(spark, tables_dir):
    return sections.character_counts(_t(spark, tables_dir).notes)


def token_summary(spark, tables_dir):
    return sections.token_summary(spark, _t(spark, tables_dir).notes)


def embed_text(spark, tables_dir, model=None, store_root: str | None = None):
    """Vectors of the requests' texts; requests with blank text are written as the ``blank_query_texts`` table."""
    requests = _t(spark, tables_dir).search_requests
    store = TableStore(spark, store_root or workspace(spark, "embed_text"))
    store.write_version(sections.blank_query_texts(requests), "blank_query_texts")
    return sections.embed_text(spark, requests, model)


def embed_notes(spark, tables_dir, run_ts=DEFAULT_RUN_TS, model=None, store_root: str | None = None):
    """Embeds every note's sections; stores those with vectors, reports the failed ones."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "embed_notes"))
    stored, failed = sections.stored_and_failed(staged(sections.embed_notes(spark, t.notes, run_ts, model), "embedded-sections"))
    store.write_version(failed, "embedding_failures")
    return store.write_version(stored, "note_sections")


def fill_missing_embeddings(spark, tables_dir, run_ts=DEFAULT_RUN_TS, model=None, store_root: str | None = None):
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "fill_missing_embeddings"))
    out = store.write_version(sections.fill_missing_embeddings(spark, t.note_sections, run_ts, model), "note_sections")
    store.write_version(out.filter(F.col("embedding").isNull()).select("id", "note_id"), "embedding_failures")
    return out


def reembed_changed_notes(spark, tables_dir, run_ts=DEFAULT_RUN_TS, model=None, store_root: str | None = None):
    """Embeds new and edited notes anew and keeps the other sections; reports those the model failed on."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "reembed_changed_notes"))
    found = staged(sections.reembed_changed_notes(spark, t.notes, t.note_sections, run_ts, model), "current-sections")
    stored, failed = sections.stored_and_failed(found.filter("rebuilt"))
    store.write_version(failed, "embedding_failures")
    return store.write_version(found.filter("NOT rebuilt").unionByName(stored).drop("rebuilt"), "note_sections")


def refresh_search_index(spark, tables_dir, run_ts=DEFAULT_RUN_TS, model=None, store_root: str | None = None):
    """Sync the file reads, rebuild every note's sections, and embed only texts that no stored section has a vector for."""
    store_root = store_root or workspace(spark, "refresh_search_index")
    notes = sync_notes(spark, tables_dir, run_ts, store_root)
    found = staged(sections.sections_reusing_vectors(spark, notes, _t(spark, tables_dir).note_sections, run_ts, model), "refreshed-sections")
    stored, failed = sections.stored_and_failed(found)
    store = TableStore(spark, store_root)
    store.write_version(failed, "embedding_failures")
    store.write_version(stored.select(*sections.STORED_ORDER), "note_sections")
    return stored.join(notes.select(F.col("id").alias("note_id"), "file_path"), "note_id").select(
        "file_path", "section_order", "type", "raw_content", "reused_section_id", "embedding")


# --- tables -------------------------------------------------------------------

def init_tables(spark, tables_dir, store_root: str | None = None):
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "init_tables"))
    templates = {"notes": t.notes, "note_sections": t.note_sections, "note_links": t.note_links}
    maintenance.init_tables(spark, store, templates)
    return maintenance.init_tables(spark, store, templates)


def validate_tables(spark, tables_dir, store_root: str | None = None):
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "validate_tables"))
    return store.write_version(maintenance.validate_tables(t.notes, t.note_sections, t.note_links), "violations")


def delete_notes_cascade(spark, tables_dir, store_root: str | None = None):
    """Lists the removed rows and writes the three tables without them as one snapshot."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "delete_notes_cascade"))
    removed = store.write_version(
        maintenance.deletion_plan(t.note_deletions, t.notes, t.note_sections, t.note_links), "removed_rows")
    kept = maintenance.apply_deletions(t.note_deletions, t.notes, t.note_sections, t.note_links)
    store.write_snapshot(dict(zip(["notes", "note_sections", "note_links"], kept)))
    return removed


def clear_embeddings(spark, tables_dir, store_root: str | None = None):
    """Counts the stored sections, then replaces the sections table with an empty version."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_root or workspace(spark, "clear_embeddings"))
    current = store.write_version(t.note_sections, "note_sections")
    removed = current.count()
    store.write_version(current.limit(0), "note_sections")
    return spark.createDataFrame([(removed,)], "sections_removed bigint")


def stale_sections(spark, tables_dir):
    t = _t(spark, tables_dir)
    return maintenance.stale_sections(t.note_sections, t.notes)


def table_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return maintenance.table_counts(t.notes, t.note_links, t.note_sections)


# --- reports ------------------------------------------------------------------

def random_notes(spark, tables_dir, n: int = 10, seed: int = 42):
    return reports.random_notes(_t(spark, tables_dir).notes, n, seed)


def note_cards(spark, tables_dir):
    return reports.note_cards(_t(spark, tables_dir).notes)


def property_key_counts(spark, tables_dir):
    return reports.property_key_counts(_t(spark, tables_dir).notes)


def tag_counts(spark, tables_dir):
    return reports.tag_counts(_t(spark, tables_dir).notes)


def metadata_filter(spark, tables_dir, prop_key="status", prop_value="active", level=1, level_name="Projects"):
    return reports.metadata_filter(_t(spark, tables_dir).notes, prop_key, prop_value, level, level_name)


# --- streams ------------------------------------------------------------------

def sync_notes_stream(spark, tables_dir, root: str | None = None):
    """Streams the file reads into the notes table; returns the table once drained."""
    from mdlake.streaming.sync_stream import sync_notes_stream as run

    return run(spark, tables_dir, root or workspace(spark, "sync_notes_stream"))


def search_requests_stream(spark, tables_dir, root: str | None = None):
    """Answers streamed search requests once each; returns every answer once drained."""
    from mdlake.streaming.search_stream import search_requests_stream as run

    return run(spark, tables_dir, root or workspace(spark, "search_requests_stream"))


def relationships_stream(spark, tables_dir, root: str | None = None):
    """Streams the notes into the link graph; returns the edges once drained."""
    from mdlake.streaming.links_stream import relationships_stream as run

    return run(spark, tables_dir, root or workspace(spark, "relationships_stream"))


def embeddings_stream(spark, tables_dir, root: str | None = None, model=None):
    """Streams the notes into embedded sections; returns them once drained."""
    from mdlake.config import ensure_importable
    from mdlake.streaming.sections_stream import embeddings_stream as run

    ensure_importable(spark)
    return run(spark, tables_dir, root or workspace(spark, "embeddings_stream"), model)
