"""Chunk sizes, counts and embeddings."""
from mdlake.operators import sections


def test_note_sections_rows(spark):
    notes = spark.createDataFrame(
        [("n1", "T", "body text here"), ("n2", "", "x"), ("n3", None, None)], "id string, title string, content string")
    got = sorted((r.note_id, r.section_order, r.type, r.word_count) for r in sections.note_sections(spark, notes).collect())
    assert got == [("n1", 0, "title", 1), ("n1", 1, "content", 3), ("n2", 1, "content", 1)]


def test_embed_text_skips_blank_and_counts_retries_once(spark):
    from mdlake import schemas
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up search requests; request 1 is retried, request 3 is blank.
    rows = [(1, "alpha beta", None, None, 0.5, 5, t0), (1, "alpha beta", None, None, 0.5, 5, t0),
            (2, " padded ", None, None, 0.5, 5, t0), (3, "   ", None, None, 0.5, 5, t0), (4, None, [0.1], None, 0.5, 5, t0)]
    req = spark.createDataFrame(rows, schemas.SEARCH_REQUESTS)
    got = {r.query_id: r for r in sections.embed_text(spark, req).collect()}
    assert sorted(got) == [1, 2]
    assert got[2].query_text == " padded " and len(got[2].embedding) == 1536
    assert [r.query_id for r in sections.blank_query_texts(req).collect()] == [3]
