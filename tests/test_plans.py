"""Physical plans: no Python in any job, no needless shuffles, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from grimoire.operators import crawl as C
from grimoire.operators import extract as X
from grimoire.operators import graph as G
from grimoire.operators import search as Q
from grimoire.plans import extraction as E
from grimoire.plans import ranking as R
from grimoire.plans.tables import load

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges_outside_cache(df) -> int:
    """Shuffles the plan would run: exchanges inside cached tables' plans are skipped."""
    count, cached_at = 0, None
    for line in plan_text(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-|"))
        if cached_at is not None and depth > cached_at:
            continue
        cached_at = depth if "InMemoryTableScan" in line else None
        count += "Exchange" in line
    return count


@pytest.fixture(scope="module")
def frames(spark, sf001):
    files = E.page_files(spark, sf001)
    recs = X.build_records(files, keep_flag=True)
    log = load(spark, sf001, "crawl_log")
    edges = G.link_edges(load(spark, sf001, "page_links"))
    fetches = C.dedup_fetches(log)
    return {
        "file_records": X.file_records(files),
        "records": recs,
        "search": Q.search(recs),
        "search_sql": Q.search_records_sql(recs, "records_plan_check"),
        "saved_searches": Q.match_saved_searches(recs, load(spark, sf001, "saved_searches")),
        "class_index": Q.class_index(recs),
        "in_degree": G.in_degree(edges),
        "latest_status": C.latest_status(fetches),
        "hourly": C.hourly_windows(log),
        "agents": C.agent_daily_status(fetches),
        "latency": C.latency_quantiles(fetches),
        "quarantine": E.quarantine_reason(files),
    }


def test_no_python_runs_in_any_plan(frames):
    for name, df in frames.items():
        text = plan_text(df)
        assert not [n for n in PYTHON_NODES if n in text], name


def test_per_file_extraction_is_narrow(frames):
    assert exchanges_outside_cache(frames["file_records"]) == 0
    assert exchanges_outside_cache(frames["class_index"]) == 1   # the newest record per page only


def test_search_of_stored_records_reads_only_matching_rows(spark, sf001, tmp_path):
    stored = E.build_records_table(E.page_files(spark, sf001), str(tmp_path / "records"))
    found = Q.search(stored)
    text = formatted_plan(found)
    assert exchanges_outside_cache(found) == 0
    assert "EqualTo(components, V)" in text and "StringContains(levels,sorcerer)" in text
    assert "StringContains(levels,sorcerer/wizard )" in text
    assert "ReadSchema: struct<page_id:bigint,levels:string,name:string,components:string>" in text


def test_pagerank_round_shuffles_once(spark, sf001):
    vertices, edges = R.graph(spark, sf001)
    vertices = vertices.persist()
    with G.fixed_plan(spark):
        prepared = G.PreparedEdges(edges, vertices)
        try:
            first = G.rank_round(prepared, vertices, G.init_ranks(vertices), G.DAMPING).checkpoint()
            second = G.rank_round(prepared, vertices, first, G.DAMPING)
            assert exchanges_outside_cache(second) == 1
            assert "ShuffledHashJoin" in plan_text(second)
        finally:
            prepared.release()
            vertices.unpersist()


def test_a_page_with_many_links_adds_no_shuffle_to_a_round(spark):
    edges = spark.range(1, 12_000).selectExpr("0L as src", "id as dst")
    vertices = G.edge_vertices(edges).persist()
    with G.fixed_plan(spark):
        prepared = G.PreparedEdges(edges, vertices)
        try:
            first = G.rank_round(prepared, vertices, G.init_ranks(vertices), G.DAMPING).checkpoint()
            assert exchanges_outside_cache(G.rank_round(prepared, vertices, first, G.DAMPING)) == 1
        finally:
            prepared.release()
            vertices.unpersist()
