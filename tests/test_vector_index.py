"""The stored vector index against a full comparison, on clustered vectors made up here."""

import numpy as np

from mdlake.operators.vector_index import add_sections, build_index, indexed_sections, search_index


def test_search_finds_neighbours_in_few_cells_and_later_sections(spark, tmp_path):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(60, 24))
    vectors = (middles[rng.integers(0, 60, 6000)] + rng.normal(scale=0.25, size=(6000, 24))).astype(np.float32)
    odd = [("null", None), ("zero", [0.0] * 24), ("short", [1.0] * 3), ("nan", [float("nan")] * 24)]
    sections = spark.createDataFrame([*[(f"s{i:05}", v.tolist()) for i, v in enumerate(vectors)], *odd], "id string, embedding array<float>")
    path = f"{tmp_path}/index"
    build_index(sections.filter("id < 's05000'"), path, width=24)
    before = indexed_sections(spark, path).count()
    add_sections(sections.filter("id >= 's05000'"), path, width=24)
    index = indexed_sections(spark, path)
    assert before + 1000 == index.count() == 6000

    asked = [(i, (vectors[i * 50] + 0.01).tolist()) for i in range(100)] + [(100, None), (101, [1.0] * 3), (102, [0.0] * 24)]
    requests = spark.createDataFrame(asked, "query_id long, query_embedding array<float>")
    got = search_index(requests, path, top=10, area_share=0.4, cell_share=0.2).toPandas()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for i in range(100):
        query = np.array(asked[i][1], np.float32).astype(float)
        cosine = units @ query / np.linalg.norm(query)
        mine = got[got.query_id == i]
        rows = mine.section_id.str[1:].astype(int).to_numpy()
        assert len(set(rows)) == 10 and np.allclose(mine.cosine, cosine[rows])
        hits += len(set(np.argsort(-cosine)[:10]) & set(rows))
    assert hits >= 900 and set(got.query_id) == set(range(100))


def test_requests_get_all_sections_of_a_small_index(spark, tmp_path):
    sections = spark.createDataFrame([(f"s{i}", [1.0, float(i)]) for i in range(7)], "id string, embedding array<float>")
    build_index(sections, f"{tmp_path}/index", width=2)
    requests = spark.createDataFrame([(1, [1.0, 1.0]), (1, [1.0, 1.0])], "query_id long, query_embedding array<float>")
    assert search_index(requests, f"{tmp_path}/index", area_share=0.01, cell_share=0.01).count() == 7
