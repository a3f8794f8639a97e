"""Physical plans keep the properties the jobs are designed for."""

from mdlake.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_graph_runs_in_the_jvm_and_never_joins_note_bodies(spark):
    from mdlake.operators import links
    from mdlake.sources.tables import VaultTables

    notes = VaultTables(spark, data_dir("sf0.01")).notes
    plan = _plan(links.build_relationships(notes, "2026-01-01"))
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan
    for line in plan.splitlines():
        if "Join" in line:
            assert "content#" not in line
    assert "PushedFilters: [IsNotNull(title), IsNotNull(content)" in plan


def test_link_queries_work_out_only_what_they_return(spark):
    parts = {"headings": "#{1,6}", "contexts": "_seq"}
    for job, needed in {"note_headings": {"headings"}, "wiki_links": set(), "link_context": {"contexts"}, "link_sections": {"headings"},
                        "resolve_links": set(), "related_notes": set()}.items():
        plan = _plan(getattr(jobs, job)(spark, data_dir("sf0.01")))
        assert {name for name, sign in parts.items() if sign in plan} == needed, job


def test_search_scores_in_place_without_pairing_everything(spark):
    plan = _plan(jobs.match_notes_by_similarity(spark, data_dir("sf0.01")))
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "IsNotNull(embedding)" in plan


def test_sampling_is_a_top_n_not_a_global_sort(spark):
    plan = _plan(jobs.random_notes(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
