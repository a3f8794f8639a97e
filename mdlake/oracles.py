"""Reference SQL (DuckDB dialect) stating what some queries return; the tests compare each query with it.

The tables are registered as views under their own names.  Each constant is
named for what it computes; ``ORACLE_SQL`` maps query names to them.
"""

_REQUESTS = """
req AS (SELECT DISTINCT ON (query_id) * FROM search_requests WHERE query_embedding IS NOT NULL ORDER BY query_id)
"""

_SCORED_WITH_NOTES = """
scored AS (
  SELECT r.query_id, s.id AS section_id, s.note_id, s.raw_content, s.type AS section_type, s.section_order,
         n.title AS note_title, n.file_path AS note_path,
         1 - list_distance(r.query_embedding::DOUBLE[], s.embedding::DOUBLE[]) AS similarity,
         r.match_threshold, least(coalesce(r.match_count, 200), 200) AS k
  FROM req r
  JOIN note_sections s ON s.embedding IS NOT NULL AND len(s.embedding) = len(r.query_embedding)
  JOIN notes n ON s.note_id = n.id
  WHERE r.folder_path IS NULL OR n.file_path LIKE r.folder_path || '%'
)
"""

SECTIONS_ABOVE_THRESHOLD_PER_REQUEST = f"""
WITH {_REQUESTS}, {_SCORED_WITH_NOTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, section_id) AS rank
  FROM scored WHERE similarity > match_threshold
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, section_id, note_id, raw_content, section_type, section_order,
       note_title, note_path, similarity
FROM ranked WHERE rank <= k
"""

BEST_FIFTY_SECTIONS_PER_REQUEST = f"""
WITH {_REQUESTS}, {_SCORED_WITH_NOTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, section_id) AS rank FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, section_id, note_id, raw_content, section_type, section_order,
       note_title, note_path, similarity
FROM ranked WHERE rank <= 50
"""

CANDIDATE_SCORE_BUCKETS = f"""
WITH cands AS ({BEST_FIFTY_SECTIONS_PER_REQUEST})
SELECT query_id, trunc(round(similarity, 2) * 10) / 10.0 AS bucket, count(*) AS candidates
FROM cands GROUP BY ALL
"""

SECTIONS_JOINED_TO_NOTES = """
SELECT s.id AS section_id, s.note_id, s.raw_content, s.type AS section_type, s.section_order,
       n.title AS note_title, n.file_path AS note_path
FROM note_sections s JOIN notes n ON s.note_id = n.id
"""

EDGE_COUNTS_PER_NOTE = """
SELECT n.id AS note_id, n.title,
  (SELECT count(*) FROM note_links l WHERE l.end_node_id = n.id) AS in_edges,
  (SELECT count(DISTINCT start_node_id) FROM note_links l WHERE l.end_node_id = n.id) AS in_sources,
  (SELECT count(*) FROM note_links l WHERE l.start_node_id = n.id) AS out_edges,
  (SELECT count(*) FROM note_links l WHERE l.start_node_id = n.id AND l.end_node_id IS NULL) AS out_dangling
FROM notes n
"""

UNRESOLVED_TARGETS_BY_LOWER_TITLE = """
SELECT lower(end_node_title) AS target_key, count(*) AS edges, count(DISTINCT start_node_id) AS source_notes,
       count(DISTINCT end_node_title) AS spellings, min(end_node_title) AS example_title
FROM note_links WHERE end_node_id IS NULL GROUP BY 1
"""

NOTES_WITHOUT_EDGES = """
SELECT id, file_path, title FROM notes n
WHERE NOT EXISTS (SELECT 1 FROM note_links l WHERE l.start_node_id = n.id OR l.end_node_id = n.id)
"""

MOST_LINKED_NOTES = """
WITH g AS (
  SELECT end_node_id, count(*) AS edges, count(DISTINCT start_node_id) AS sources
  FROM note_links WHERE end_node_id IS NOT NULL GROUP BY 1
), r AS (SELECT *, row_number() OVER (ORDER BY edges DESC, end_node_id) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, r.end_node_id, n.title, edges, sources
FROM r LEFT JOIN notes n ON n.id = r.end_node_id WHERE rank <= 20
"""

NOTES_AND_LINKS_PER_FOLDER = """
WITH f AS (
  SELECT id, CASE WHEN strpos(file_path, '/') > 0 THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
         properties, content FROM notes
)
SELECT folder, count(*) AS notes, count(properties) AS with_properties,
       sum(coalesce(length(content), 0)) AS content_chars,
       coalesce(sum((SELECT count(*) FROM note_links l WHERE l.start_node_id = f.id)), 0) AS out_edges,
       coalesce(sum((SELECT count(*) FROM note_links l WHERE l.start_node_id = f.id AND l.end_node_id IS NULL)), 0) AS dangling_edges
FROM f GROUP BY folder
"""

STORED_TABLE_HEALTH = """
SELECT (SELECT count(*) FROM notes) AS notes,
       (SELECT count(*) FROM notes WHERE content IS NOT NULL AND content <> '') AS notes_with_content,
       (SELECT count(*) FROM note_links) AS edges,
       (SELECT count(*) FROM note_links WHERE end_node_id IS NULL) AS dangling_edges,
       (SELECT count(*) FROM note_sections) AS sections,
       (SELECT count(DISTINCT note_id) FROM note_sections WHERE note_id IN (SELECT id FROM notes)) AS notes_with_sections,
       (SELECT count(*) FROM note_sections WHERE type = 'content') AS content_sections,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM note_sections WHERE type = 'content' GROUP BY note_id)) AS max_chunks_per_note
"""

FIRST_COPY_OF_EACH_EDGE = """
SELECT id, start_node_id, start_node_title, end_node_id, end_node_title, relationship_type, context, section,
       created_at, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY start_node_id, start_node_title, end_node_id, end_node_title, relationship_type, context, section
    ORDER BY created_at ASC NULLS LAST, id) AS r
  FROM note_links)
WHERE r = 1
"""

EDGES_IN_AND_OUT_OF_EVERY_NOTE = """
SELECT n.id AS note_id, 'out' AS direction, l.id AS edge_id, l.end_node_id AS other_node_id,
       l.end_node_title AS other_node_title, l.context, l.section
FROM notes n JOIN note_links l ON l.start_node_id = n.id
UNION ALL
SELECT n.id, 'in', l.id, l.start_node_id, l.start_node_title, l.context, l.section
FROM notes n JOIN note_links l ON l.end_node_id = n.id
"""

SECTIONS_TO_REBUILD = """
WITH s AS (
  SELECT s.*, n.id IS NOT NULL AS has_note, n.file_modified_at AS note_modified,
         row_number() OVER (PARTITION BY s.note_id, s.section_order
                            ORDER BY s.created_at DESC NULLS LAST, s.id DESC NULLS LAST) AS pos
  FROM note_sections s LEFT JOIN notes n ON n.id = s.note_id
)
SELECT id AS section_id, note_id,
       CASE WHEN NOT has_note THEN 'orphan' WHEN pos > 1 THEN 'copy'
            WHEN note_modified > created_at THEN 'stale' END AS reason
FROM s
WHERE NOT has_note OR pos > 1 OR note_modified > created_at
"""

WORDS_PER_NOTE = """
SELECT id AS note_id,
  CAST(coalesce(len(regexp_extract_all(title, '[^\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')), 0) AS INTEGER) AS title_words,
  CAST(coalesce(len(regexp_extract_all(content, '[^\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')), 0) AS INTEGER) AS content_words
FROM notes
"""

CHARACTERS_PER_NOTE = """
SELECT id AS note_id, CAST(coalesce(length(title), 0) AS INTEGER) AS title_chars,
       CAST(coalesce(length(content), 0) AS INTEGER) AS content_chars
FROM notes
"""

SHARED_TITLES = """
WITH t AS (SELECT lower(title) AS title_key, id, file_path FROM notes WHERE title IS NOT NULL)
SELECT title_key, count(*) AS notes, arg_min(id, file_path) AS winner_id, list_sort(list(file_path)) AS file_paths
FROM t GROUP BY title_key HAVING count(*) >= 2
"""

# White space as the notes' rules define it (Unicode White_Space plus U+001C..U+001F),
# spelled out because RE2's \s is ASCII only.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WS_CHARS = ("chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(28) || chr(29) || chr(30) || chr(31)"
             " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
             " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
             " || chr(8239) || chr(8287) || chr(12288)")
_LINK = r"\[\[([^\]]+)\]\]"
_HEAD = r"(?m)^(#{1,6})" + _WS + r"*(.+)$"

_LINK_ROWS = f"""
parts AS (
  SELECT id, content,
         regexp_extract_all(content, '{_LINK}', 0) AS m,
         regexp_extract_all(content, '{_LINK}', 1) AS g,
         string_split_regex(content, '{_LINK}') AS p
  FROM notes WHERE content IS NOT NULL
),
occ AS (
  SELECT id, content, i, m[i] AS whole, g[i] AS raw,
         coalesce(list_sum(list_transform(list_slice(p, 1, i), lambda x: length(x))), 0)
         + coalesce(list_sum(list_transform(list_slice(m, 1, i - 1), lambda x: length(x))), 0) AS start
  FROM (SELECT *, unnest(range(1, len(m) + 1)) AS i FROM parts)
),
links AS (
  SELECT id AS note_id, CAST(start AS INTEGER) AS match_start, raw AS raw_link,
         trim(split_part(split_part(raw, '|', 1), '#', 1), {_WS_CHARS}) AS target_title,
         content, CAST(start AS BIGINT) AS start, CAST(start + length(whole) AS BIGINT) AS stop
  FROM occ
)
"""

_HEADING_ROWS = f"""
hparts AS (
  SELECT id,
         regexp_extract_all(content, '{_HEAD}', 0) AS m,
         regexp_extract_all(content, '{_HEAD}', 2) AS t,
         string_split_regex(content, '{_HEAD}') AS p
  FROM notes WHERE content IS NOT NULL
),
heads AS (
  SELECT id AS note_id,
         CAST(coalesce(list_sum(list_transform(list_slice(p, 1, i), lambda x: length(x))), 0)
              + coalesce(list_sum(list_transform(list_slice(m, 1, i - 1), lambda x: length(x))), 0) AS INTEGER) AS heading_start,
         trim(t[i], {_WS_CHARS}) AS heading_text
  FROM (SELECT *, unnest(range(1, len(m) + 1)) AS i FROM hparts)
)
"""

EVERY_WIKI_LINK = f"""
WITH {_LINK_ROWS}
SELECT note_id, match_start, raw_link, target_title FROM links WHERE target_title <> ''
"""

EVERY_HEADING = f"""
WITH {_HEADING_ROWS}
SELECT note_id, heading_start, heading_text FROM heads
"""

LINK_SNIPPETS = f"""
WITH {_LINK_ROWS}
SELECT note_id, match_start,
       trim(replace(substring(content, greatest(start - 50, 0) + 1, stop + 50 - greatest(start - 50, 0)), chr(10), ' '),
            {_WS_CHARS}) AS context
FROM links WHERE target_title <> ''
"""

HEADING_ABOVE_EACH_LINK = f"""
WITH {_LINK_ROWS}, {_HEADING_ROWS}
SELECT l.note_id, l.match_start,
       coalesce((SELECT h.heading_text FROM heads h WHERE h.note_id = l.note_id AND h.heading_start <= l.match_start
                 ORDER BY h.heading_start DESC LIMIT 1), 'No Section') AS section
FROM links l WHERE l.target_title <> ''
"""

TARGET_RESOLUTION = f"""
WITH {_LINK_ROWS},
targets AS (SELECT DISTINCT target_title FROM links WHERE target_title <> ''),
winners AS (
  SELECT lower(title) AS k, arg_min(id, file_path) AS end_node_id, arg_min(title, file_path) AS end_node_title,
         count(*) AS candidates
  FROM notes WHERE title IS NOT NULL GROUP BY 1
)
SELECT t.target_title, w.end_node_id, coalesce(w.end_node_title, t.target_title) AS end_node_title,
       coalesce(w.candidates, 0) AS candidates
FROM targets t LEFT JOIN winners w ON lower(t.target_title) = w.k
"""

DISTINCT_TARGETS_PER_NOTE = f"""
WITH {_LINK_ROWS},
per AS (SELECT note_id, list_sort(list(DISTINCT target_title)) AS targets FROM links WHERE target_title <> '' GROUP BY 1)
SELECT n.id AS note_id, n.file_path, coalesce(per.targets, []) AS targets
FROM notes n LEFT JOIN per ON per.note_id = n.id
WHERE n.content IS NOT NULL
"""

LINKED_TITLE_LOOKUP = """
WITH req AS (SELECT DISTINCT end_node_title AS requested_title FROM note_links WHERE end_node_title IS NOT NULL),
w AS (SELECT lower(title) AS k, arg_min(id, file_path) AS id, arg_min(title, file_path) AS title, min(file_path) AS file_path
      FROM notes WHERE title IS NOT NULL GROUP BY 1)
SELECT r.requested_title, w.id, w.title, w.file_path FROM req r JOIN w ON lower(r.requested_title) = w.k
"""

DANGLING_EDGES_RESOLVED_NOW = """
WITH w AS (SELECT lower(title) AS k, arg_min(id, file_path) AS id, arg_min(title, file_path) AS title
           FROM notes WHERE title IS NOT NULL GROUP BY 1)
SELECT l.id, l.start_node_id, l.start_node_title,
       CASE WHEN l.end_node_id IS NULL AND w.id IS NOT NULL THEN w.id ELSE l.end_node_id END AS end_node_id,
       CASE WHEN l.end_node_id IS NULL AND w.id IS NOT NULL THEN w.title ELSE l.end_node_title END AS end_node_title,
       l.relationship_type, l.context, l.section, l.created_at,
       CASE WHEN l.end_node_id IS NULL AND w.id IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE l.updated_at END AS updated_at
FROM note_links l LEFT JOIN w ON l.end_node_id IS NULL AND lower(l.end_node_title) = w.k
"""

ROWS_REMOVED_BY_DELETION = """
WITH d AS (SELECT DISTINCT note_id FROM note_deletions)
SELECT 'notes' AS table_name, id AS row_id FROM notes WHERE id IN (SELECT note_id FROM d)
UNION ALL
SELECT 'note_sections', id FROM note_sections WHERE note_id IN (SELECT note_id FROM d)
UNION ALL
SELECT 'note_links', id FROM note_links WHERE start_node_id IN (SELECT note_id FROM d) OR end_node_id IN (SELECT note_id FROM d)
"""

CONSTRAINT_VIOLATIONS = """
WITH ids AS (SELECT DISTINCT id FROM notes WHERE id IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'notes' AS table_name, id AS row_id, 'duplicate_key' AS rule, 'id' AS column_name FROM notes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'note_sections', id, 'duplicate_key', 'id' FROM note_sections WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'note_links', id, 'duplicate_key', 'id' FROM note_links WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'notes', file_path, 'duplicate_path', 'file_path' FROM notes WHERE file_path IS NOT NULL GROUP BY file_path HAVING count(*) > 1
  UNION ALL SELECT 'notes', id, 'null_required', 'id' FROM notes WHERE id IS NULL
  UNION ALL SELECT 'notes', id, 'null_required', 'file_path' FROM notes WHERE file_path IS NULL
  UNION ALL SELECT 'note_sections', id, 'null_required', 'id' FROM note_sections WHERE id IS NULL
  UNION ALL SELECT 'note_sections', id, 'null_required', 'note_id' FROM note_sections WHERE note_id IS NULL
  UNION ALL SELECT 'note_sections', id, 'null_required', 'type' FROM note_sections WHERE type IS NULL
  UNION ALL SELECT 'note_sections', id, 'null_required', 'raw_content' FROM note_sections WHERE raw_content IS NULL
  UNION ALL SELECT 'note_links', id, 'null_required', 'id' FROM note_links WHERE id IS NULL
  UNION ALL SELECT 'note_links', id, 'null_required', 'start_node_id' FROM note_links WHERE start_node_id IS NULL
  UNION ALL SELECT 'note_links', id, 'null_required', 'start_node_title' FROM note_links WHERE start_node_title IS NULL
  UNION ALL SELECT 'note_links', id, 'null_required', 'end_node_title' FROM note_links WHERE end_node_title IS NULL
  UNION ALL SELECT 'note_sections', id, 'orphan_reference', 'note_id' FROM note_sections WHERE note_id IS NOT NULL AND note_id NOT IN (SELECT id FROM ids)
  UNION ALL SELECT 'note_links', id, 'orphan_reference', 'start_node_id' FROM note_links WHERE start_node_id IS NOT NULL AND start_node_id NOT IN (SELECT id FROM ids)
  UNION ALL SELECT 'note_links', id, 'orphan_reference', 'end_node_id' FROM note_links WHERE end_node_id IS NOT NULL AND end_node_id NOT IN (SELECT id FROM ids)
  UNION ALL SELECT 'note_sections', id, 'bad_vector_length', 'embedding' FROM note_sections WHERE embedding IS NOT NULL AND len(embedding) <> 1536
  UNION ALL SELECT 'note_sections', id, 'bad_section_type', 'type' FROM note_sections WHERE type IS NULL OR type NOT IN ('title', 'content')
)
"""

FRONTMATTER_TAGS = """
WITH t AS (
  SELECT id, json_extract(properties, '$.tags') AS tags FROM notes
  WHERE properties IS NOT NULL AND json_valid(properties) AND json_type(properties) = 'OBJECT'
), tags AS (
  SELECT id, unnest(json_extract_string(tags, '$[*]')) AS tag, unnest(json_transform(json_extract(tags, '$[*]'), '["JSON"]')) AS raw
  FROM t WHERE json_type(tags) = 'ARRAY'
  UNION ALL
  SELECT id, json_extract_string(tags, '$') AS tag, tags AS raw FROM t WHERE json_type(tags) = 'VARCHAR'
)
SELECT tag, count(DISTINCT id) AS notes FROM tags WHERE json_type(raw) = 'VARCHAR' GROUP BY tag
"""

FRONTMATTER_KEYS = """
WITH o AS (SELECT id, properties FROM notes
           WHERE properties IS NOT NULL AND json_valid(properties) AND json_type(properties) = 'OBJECT'),
k AS (SELECT id, unnest(json_keys(properties)) AS key, properties FROM o),
kv AS (SELECT id, key, json_type(json_extract(properties, '$."' || replace(key, '"', '\\"') || '"')) AS kind FROM k)
SELECT key, count(DISTINCT id) AS notes,
       count(DISTINCT id) FILTER (WHERE kind NOT IN ('ARRAY', 'OBJECT')) AS scalar_notes,
       count(DISTINCT id) FILTER (WHERE kind = 'ARRAY') AS list_notes
FROM kv GROUP BY key
"""

NOTES_UNDER_EACH_FOLDER_PREFIX = """
WITH r AS (SELECT DISTINCT ON (query_id) query_id, folder_path FROM search_requests
           WHERE folder_path IS NOT NULL ORDER BY query_id)
SELECT r.query_id, n.id AS note_id, n.file_path FROM r JOIN notes n ON n.file_path LIKE r.folder_path || '%'
"""

# Thresholds tried by adaptive search: 0.8 minus 0.1 repeatedly, in double arithmetic, while >= 0.3.
_STEPS = [0.8, 0.7000000000000001, 0.6000000000000001, 0.5000000000000001, 0.40000000000000013,
          0.30000000000000016]
_CHOSEN = "CASE " + " ".join(f"WHEN best >= {t!r} THEN {t!r}" for t in _STEPS) + " END"
_TRIED = "CASE " + " ".join(f"WHEN best >= {t!r} THEN {i + 1}" for i, t in enumerate(_STEPS)) + f" ELSE {len(_STEPS)} END"

ADAPTIVE_THRESHOLD_RESULTS = f"""
WITH cands AS ({BEST_FIFTY_SECTIONS_PER_REQUEST}),
per AS (SELECT query_id, max(similarity) AS best, count(*) AS n FROM cands GROUP BY query_id),
ch AS (SELECT query_id, n, {_CHOSEN} AS t, {_TRIED} AS tried FROM per)
SELECT c.query_id, c.rank, c.section_id, c.note_id, c.raw_content, c.section_type, c.section_order, c.note_title,
       c.note_path, c.similarity, coalesce(ch.t, 0.20000000000000015) AS final_threshold,
       CAST(ch.tried AS INTEGER) AS thresholds_tried, CAST(ch.n AS INTEGER) AS candidate_count,
       ch.t IS NULL AS fallback
FROM cands c JOIN ch USING (query_id)
WHERE c.rank <= 5 AND (ch.t IS NULL OR c.similarity >= ch.t)
"""

ADAPTIVE_RESULTS_FOR_DISPLAY = f"""
WITH a AS ({ADAPTIVE_THRESHOLD_RESULTS})
SELECT query_id, rank, round(similarity * 100, 1) AS percent, note_title, note_path,
       upper(left(section_type, 1)) || lower(substr(section_type, 2)) AS type_label,
       CASE WHEN length(raw_content) <= 300 THEN raw_content ELSE left(raw_content, 297) || '...' END AS snippet,
       printf('%.2f', final_threshold) AS threshold_label
FROM a
"""

ADAPTIVE_CANDIDATES_OF_SECTIONS = f"""
WITH {_REQUESTS},
scored AS (
  SELECT r.query_id, s.id AS section_id, s.note_id, s.raw_content, s.type AS section_type, s.section_order,
         list_distance(r.query_embedding::DOUBLE[], s.embedding::DOUBLE[]) AS distance
  FROM req r JOIN note_sections s ON s.embedding IS NOT NULL AND len(s.embedding) = len(r.query_embedding)
),
cands AS (
  SELECT *, 1 - distance AS similarity,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, section_id) AS INTEGER) AS rank
  FROM scored QUALIFY rank <= 50
),
per AS (SELECT query_id, max(similarity) AS best FROM cands GROUP BY query_id),
ch AS (SELECT query_id, {_CHOSEN} AS t FROM per)
SELECT c.query_id, c.rank, c.section_id, c.note_id, c.raw_content, c.section_type, c.section_order, c.distance,
       c.similarity, c.rank <= 5 AND (ch.t IS NULL OR c.similarity >= ch.t) AS selected,
       coalesce(ch.t, 0.20000000000000015) AS final_threshold
FROM cands c JOIN ch USING (query_id)
"""

UNREADABLE_NOTE_READS = """
SELECT DISTINCT file_path, scanned_at, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       CASE WHEN try(decode(content)) IS NULL THEN 'invalid_utf8' ELSE 'nul_character' END AS reason
FROM vault_files
WHERE ends_with(file_path, '.md') AND (try(decode(content)) IS NULL OR strpos(try(decode(content)), chr(0)) > 0)
"""

_LATEST_DECODED = """
latest AS (
  SELECT * FROM vault_files WHERE ends_with(file_path, '.md')
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY scanned_at DESC) = 1
),
decoded AS (
  SELECT file_path, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS content,
         file_created_at, file_modified_at, scanned_at
  FROM latest
  WHERE try(decode(content)) IS NOT NULL AND strpos(try(decode(content)), chr(0)) = 0
)
"""

LATEST_READABLE_NOTE_FILES = f"""
WITH {_LATEST_DECODED}
SELECT file_path, content, file_created_at, file_modified_at, scanned_at FROM decoded
"""

_TITLE = r"(?m)^#" + _WS + r"+(.+)$"

FIRST_HEADING_OR_FILE_NAME = f"""
WITH {_LATEST_DECODED},
named AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM decoded)
SELECT file_path,
       CASE WHEN regexp_matches(content, '{_TITLE}') THEN trim(regexp_extract(content, '{_TITLE}', 1), {_WS_CHARS})
            WHEN name = '.md' THEN name
            ELSE regexp_replace(name, '\\.md$', '') END AS title
FROM named
"""

CHANGES_IN_SCAN_ORDER = """
WITH r AS (
  SELECT DISTINCT file_path, scanned_at, file_modified_at,
         regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS t
  FROM vault_files
  WHERE ends_with(file_path, '.md') AND try(decode(content)) IS NOT NULL AND strpos(try(decode(content)), chr(0)) = 0
),
l AS (
  SELECT *, lag(t) OVER (PARTITION BY file_path ORDER BY scanned_at) AS prev,
         row_number() OVER (PARTITION BY file_path ORDER BY scanned_at) AS rn
  FROM r
)
SELECT file_path, scanned_at, file_modified_at, CASE WHEN rn = 1 THEN 'added' ELSE 'modified' END AS change,
       CAST(length(t) AS INTEGER) AS content_chars
FROM l WHERE rn = 1 OR t <> prev
"""

VAULT_AGAINST_NOTES = """
WITH latest AS (
  SELECT * FROM vault_files WHERE ends_with(file_path, '.md')
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY scanned_at DESC) = 1
),
d AS (
  SELECT file_path,
         try(decode(content)) IS NOT NULL AND strpos(try(decode(content)), chr(0)) = 0 AS accepted,
         regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS t
  FROM latest
),
j AS (
  SELECT coalesce(d.file_path, n.file_path) AS file_path,
         CASE WHEN n.id IS NULL AND d.accepted THEN 'new'
              WHEN n.id IS NULL THEN NULL
              WHEN d.file_path IS NULL THEN 'missing'
              WHEN NOT d.accepted THEN 'rejected'
              WHEN n.content IS NOT NULL AND d.t = n.content THEN 'unchanged'
              ELSE 'changed' END AS status,
         n.id AS note_id
  FROM d FULL OUTER JOIN notes n ON d.file_path = n.file_path
)
SELECT file_path, status, note_id FROM j WHERE status IS NOT NULL
"""

PASSAGES_AROUND_MATCHING_SECTIONS = f"""
WITH {_REQUESTS.replace("search_requests", "live_requests")}, {_SCORED_WITH_NOTES},
hits AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, section_id) AS place FROM scored WHERE similarity > match_threshold
),
near AS (
  SELECT query_id, note_id, section_order + step AS part, max(similarity) AS similarity
  FROM hits, (VALUES (-1), (0), (1)) steps(step) WHERE place <= k AND section_order + step > 0 GROUP BY ALL
),
texts AS (
  SELECT DISTINCT ON (note_id, section_order) note_id, section_order AS part, raw_content
  FROM note_sections ORDER BY note_id, section_order, created_at DESC NULLS LAST, id DESC
),
runs AS (
  SELECT *, part - row_number() OVER (PARTITION BY query_id, note_id ORDER BY part) AS run FROM near JOIN texts USING (note_id, part)
),
passages AS (
  SELECT query_id, note_id, CAST(min(part) AS INTEGER) AS first_order, CAST(max(part) AS INTEGER) AS last_order,
         string_agg(raw_content, '' ORDER BY part) AS passage, max(similarity) AS similarity
  FROM runs GROUP BY query_id, note_id, run
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, note_id, first_order) AS INTEGER) AS rank,
       note_id, first_order, last_order, passage, title AS note_title, file_path AS note_path, similarity
FROM passages JOIN notes ON note_id = id
"""

ORACLE_SQL: dict[str, str] = {
    "answer_passages": PASSAGES_AROUND_MATCHING_SECTIONS,
    "match_notes_by_similarity": SECTIONS_ABOVE_THRESHOLD_PER_REQUEST,
    "sql_match_function": SECTIONS_ABOVE_THRESHOLD_PER_REQUEST,
    "search_candidates": BEST_FIFTY_SECTIONS_PER_REQUEST,
    "similarity_histogram": CANDIDATE_SCORE_BUCKETS,
    "sections_with_notes": SECTIONS_JOINED_TO_NOTES,
    "backlink_counts": EDGE_COUNTS_PER_NOTE,
    "dangling_link_report": UNRESOLVED_TARGETS_BY_LOWER_TITLE,
    "orphan_notes": NOTES_WITHOUT_EDGES,
    "popular_link_targets": MOST_LINKED_NOTES,
    "folder_summary": NOTES_AND_LINKS_PER_FOLDER,
    "table_counts": STORED_TABLE_HEALTH,
    "dedupe_relationships": FIRST_COPY_OF_EACH_EDGE,
    "note_neighbors": EDGES_IN_AND_OUT_OF_EVERY_NOTE,
    "stale_sections": SECTIONS_TO_REBUILD,
    "word_counts": WORDS_PER_NOTE,
    "character_counts": CHARACTERS_PER_NOTE,
    "title_collisions": SHARED_TITLES,
    "wiki_links": EVERY_WIKI_LINK,
    "note_headings": EVERY_HEADING,
    "link_context": LINK_SNIPPETS,
    "link_sections": HEADING_ABOVE_EACH_LINK,
    "resolve_links": TARGET_RESOLUTION,
    "related_notes": DISTINCT_TARGETS_PER_NOTE,
    "note_by_title": LINKED_TITLE_LOOKUP,
    "reresolve_dangling_links": DANGLING_EDGES_RESOLVED_NOW,
    "delete_notes_cascade": ROWS_REMOVED_BY_DELETION,
    "validate_tables": CONSTRAINT_VIOLATIONS,
    "tag_counts": FRONTMATTER_TAGS,
    "property_key_counts": FRONTMATTER_KEYS,
    "folder_filter": NOTES_UNDER_EACH_FOLDER_PREFIX,
    "adaptive_search": ADAPTIVE_THRESHOLD_RESULTS,
    "search_report": ADAPTIVE_RESULTS_FOR_DISPLAY,
    "adaptive_search_sections": ADAPTIVE_CANDIDATES_OF_SECTIONS,
    "rejected_files": UNREADABLE_NOTE_READS,
    "vault_scan": LATEST_READABLE_NOTE_FILES,
    "note_titles": FIRST_HEADING_OR_FILE_NAME,
    "note_change_log": CHANGES_IN_SCAN_ORDER,
    "vault_diff": VAULT_AGAINST_NOTES,
}
