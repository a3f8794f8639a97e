"""Blocks of requests and sections: what a task holds, and how often a search runs."""

import numpy as np
import pyarrow as pa

from mdlake.functions import vectors as V
from mdlake.operators import request_blocks, search
from mdlake.sources.tables import VaultTables
from tests.conftest import data_dir


def test_requests_reach_a_block_in_batches(spark):
    requests = spark.range(50).selectExpr("id AS query_id", "CAST(NULL AS STRING) AS folder_path", "0D AS match_threshold", "5 AS match_count",
                                          "array(1F, CAST(id AS FLOAT)) AS query_embedding")
    sections = spark.range(30).selectExpr("CAST(id AS STRING) AS section_id", "array(CAST(id AS FLOAT), 2F) AS embedding")

    def visit(asked, held):
        yield pa.record_batch([pa.array([len(asked)], pa.int64()), pa.array([len(held[2].ids)], pa.int64())], ["asked", "held"])

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        rows = request_blocks.meet(requests, sections, visit, "asked long, held long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
    assert sum(r.asked for r in rows) == 50 and max(r.asked for r in rows) <= 8 and {r.held for r in rows} == {30}


def test_stored_floats_score_like_doubles():
    rng = np.random.default_rng(5)
    q, s = rng.normal(size=(7, 12)), rng.normal(size=(50, 12)).astype(np.float32)
    got = V.block_similarity(q, s, np.einsum("ij,ij->i", s, s, dtype=np.float64), rows=16)
    assert np.allclose(got, [V.exact_similarity(x, s.astype(np.float64)) for x in q], atol=1e-6)


def test_blocks_keep_their_size_where_files_pack_vectors_well(spark, tmp_path, monkeypatch):
    """A table made up here, whose 20,000 equal vectors take a few kilobytes as a file."""
    monkeypatch.setattr(request_blocks, "SECTION_BYTES", 1 << 20)
    spark.range(20_000).selectExpr("CAST(id AS STRING) AS section_id", "array_repeat(1F, 64) AS embedding").write.parquet(f"{tmp_path}/sections")
    requests = spark.sql("SELECT 1L AS query_id, CAST(NULL AS STRING) AS folder_path, 0D AS match_threshold, 1 AS match_count, array_repeat(1F, 64) AS query_embedding")

    def visit(batch, held):
        yield pa.record_batch({"held": pa.array([sections.vectors.nbytes for sections in held.values()])})

    found = request_blocks.meet(requests, spark.read.parquet(f"{tmp_path}/sections"), visit, "held long", width=64).collect()
    assert sum(r.held for r in found) == 20_000 * 64 * 4 and max(r.held for r in found) < 2 << 20


def test_requests_that_match_nothing_reach_no_block(spark, monkeypatch):
    t = VaultTables(spark, data_dir("sf0.01"))
    requests = t.search_requests.filter("query_embedding IS NOT NULL").limit(1)
    asked = spark.createDataFrame([(1, 0.2, 5), (2, None, 5), (3, 1.0, 5), (4, 0.2, 0), (5, 0.2, None)], "query_id long, match_threshold double, match_count int")
    asked = requests.drop("query_id", "match_threshold", "match_count").crossJoin(asked)
    met = []
    monkeypatch.setattr(search, "meet", lambda found, *rest, **more: met.append(found) or request_blocks.meet(found, *rest, **more))
    search.match_notes_by_similarity(asked, t.note_sections, t.notes)
    assert {r.query_id for r in met[0].collect()} == {1, 5}
