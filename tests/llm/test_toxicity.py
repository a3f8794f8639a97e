"""Toxicity by nearest examples: exact search against brute force, and accuracy on held-out rows, on texts made up here."""

import numpy as np

from mdlake.llm.toxicity import build_index, nearest_examples, toxicity_scores

#: Mild made-up insults stand for toxic language.
INSULTS = ["nitwit", "dunderhead", "blockhead", "numbskull"]


def test_index_returns_the_nearest_examples_exactly():
    rng = np.random.default_rng(1)
    dense = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    dense[np.arange(500), rng.integers(0, 40, 500)] += 0.5
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = build_index([(np.flatnonzero(row), row[row > 0]) for row in dense], 40)
    for query in dense[::25]:
        terms = np.flatnonzero(query)
        near, similarity = nearest_examples(index, terms, query[terms], 15)
        every = np.round(dense @ query, 12)
        assert near.tolist() == [i for i in np.lexsort((np.arange(500), -every))[:15] if every[i] > 0]
        assert np.allclose(similarity, every[near])


def _documents():
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        text, toxic = rng.choice(words, rng.integers(20, 80)).tolist(), int(i % 6 == 0)
        if toxic:
            for insult in rng.choice(INSULTS, 3):
                text.insert(int(rng.integers(len(text))), insult.upper() + "!")
        rows.append((i, " ".join(text), "x"))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_documents_are_told_apart(spark):
    rows, labels = _documents()
    docs = spark.createDataFrame(rows + [(None, None, "x"), (9000, "", "x"), (9000, "You NITWIT, you dunderhead", "x")], "doc_id long, text string, score string")
    known = [row for row in labels if row[0] % 4] + [(1, None), (77777, 1)]
    got = toxicity_scores(docs, spark.createDataFrame(known, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got)
    toxic = dict(labels)
    held_out = [r for r in got if r.doc_id in toxic and r.doc_id % 4 == 0]
    assert np.mean([(r.score >= 0.3) == (toxic[r.doc_id] == 1) for r in held_out]) > 0.98
    assert all(e.toxic in (0, 1) and e.doc_id % 4 for r in held_out for e in r.evidence)
    assert sorted(r.score > 0.3 for r in got if r.doc_id in (None, 9000)) == [False, False, True]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a nitwit")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, none).collect()] == [0.0]
    assert toxicity_scores(docs.limit(0), none).count() == 0
