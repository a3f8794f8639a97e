"""Search operators: the reference SQL on the stored tables, and the adaptive threshold rules."""

import math

import duckdb
import pytest

from mdlake import oracles
from mdlake.operators import search
from mdlake.plans import jobs
from tests.conftest import data_dir

TABLES = ["vault_files", "notes", "note_sections", "note_links", "search_requests", "live_requests", "note_deletions"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf, cols):
    return sorted((tuple(_norm(x) for x in r) for r in pdf[cols].itertuples(index=False)), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_query_equals_reference_sql(spark, sf, name):
    folder = data_dir(sf)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.sql(oracles.ORACLE_SQL[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    cols = list(want.columns)
    assert set(cols) == set(got.columns)
    for c in cols:
        for df in (want, got):
            if str(df[c].dtype).startswith("datetime64"):
                col = df[c]
                df[c] = (col.dt.tz_convert("UTC").dt.tz_localize(None) if col.dt.tz is not None else col).astype("datetime64[us]")
        if want[c].dtype.kind in "iuf" or got[c].dtype.kind in "iuf":
            want[c] = want[c].astype("float64")
            got[c] = got[c].astype("float64")
    assert _rows(got, cols) == _rows(want, cols)


def test_thresholds_by_float_subtraction():
    tried, after = search.adaptive_thresholds()
    assert tried == [0.8, 0.7000000000000001, 0.6000000000000001, 0.5000000000000001,
                     0.40000000000000013, 0.30000000000000016]
    assert after == 0.20000000000000015


@pytest.mark.parametrize("scores,min_results,final,returned", [
    ([0.85, 0.82, 0.75], 1, 0.8, 2),
    ([0.85, 0.75, 0.65], 2, 0.7000000000000001, 2),
    ([0.7], 1, 0.6000000000000001, 1),
    ([0.3, 0.1], 1, 0.20000000000000015, 2),
])
def test_choose_threshold(spark, scores, min_results, final, returned):
    rows = [(1, i + 1, f"s{i}", s) for i, s in enumerate(scores)]
    cands = spark.createDataFrame(rows, "query_id long, rank int, section_id string, similarity double")
    out = search.choose_threshold(cands, min_results=min_results).collect()
    assert {r.final_threshold for r in out} == {final}
    assert sum(r.selected for r in out) == returned


def test_histogram_buckets(spark):
    df = spark.createDataFrame([(1, s) for s in [0.85, 0.796, 0.04, -0.04, -0.15]], "query_id long, similarity double")
    got = {r.bucket: r.candidates for r in search.similarity_histogram(df).collect()}
    assert got == {0.8: 2, 0.0: 2, -0.1: 1}


def test_like_prefix_rule():
    from mdlake.functions.vectors import like_prefix_regex

    rx = like_prefix_regex("Work")
    assert rx.match("Workshop/b.md") and rx.match("Work/a.md") and not rx.match("work/a.md")
    assert like_prefix_regex("W_rk").match("Wark/x.md")
    assert like_prefix_regex("a%b").match("a/x/b.md")


def test_bucketed_layout_joins_without_a_shuffle(spark):
    import tempfile

    from mdlake.sources.tables import TableStore, VaultTables

    t = VaultTables(spark, data_dir("sf0.01"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="mdlake-layout-"))
    notes, secs = search.search_layout(store, t.notes, t.note_sections, 4)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = [spark.conf.get(k, None) for k in keys]
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        joined = search.sections_with_notes(secs, notes, with_embedding=True)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == search.sections_with_notes(t.note_sections, t.notes).count()
    finally:
        for k, v in zip(keys, old):
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_folder_prefix_with_a_backslash(spark):
    from mdlake.operators.search import folder_filter

    requests = spark.createDataFrame([(1, "Work\\a"), (2, "Wo_k"), (3, "x\\%")], "query_id long, folder_path string")
    notes = spark.createDataFrame([("n1", "Worka/b.md"), ("n2", "x%/c.md"), ("n3", "xy/c.md")], "id string, file_path string")
    assert sorted((r.query_id, r.note_id) for r in folder_filter(requests, notes).collect()) == [(1, "n1"), (2, "n1"), (3, "n2")]
