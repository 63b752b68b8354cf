"""PageRank and the graph operators, against hand-worked values and a brute-force loop."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import os
import pytest
from pyspark.sql import functions as F

from grimoire.operators import graph as G
from grimoire.plans import ranking as R

SMALL = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C")]
# Round-by-round ranks of the four-vertex graph, worked out in exact fractions.
GOLDEN = {
    1: {"A": 1.0, "B": 0.575, "C": 2.275, "D": 0.15},
    2: {"A": 2.08375, "B": 0.575, "C": 1.19125, "D": 0.15},
    3: {"A": 1.1625625, "B": 1.03559375, "C": 1.65184375, "D": 0.15},
    10: {"A": 1.500217529208, "B": 0.779748235366, "C": 1.570034235426, "D": 0.15},
    19: {"A": 1.490012403107, "B": 0.783368824634, "C": 1.576618772259, "D": 0.15},
    20: {"A": 1.490125956420, "B": 0.783255271320, "C": 1.576618772259, "D": 0.15},
}


def brute_force(vertices, edges, rounds=20, d=0.85, exact=False):
    """Plain-Python PageRank with the same un-normalised formula."""
    one = Fraction(1) if exact else 1.0
    dd = Fraction(d).limit_denominator() if exact else d
    out = Counter(s for s, _ in edges)
    rank = {v: one for v in vertices}
    trace = []
    for _ in range(rounds):
        new = {v: one - dd for v in vertices}
        for s, t in edges:
            new[t] += dd * rank[s] / out[s]
        rank = new
        trace.append(dict(rank))
    return trace


def edges_df(spark, edges, typ="string"):
    return spark.createDataFrame(edges, f"src {typ}, dst {typ}")


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def test_golden_rounds(spark):
    e = edges_df(spark, SMALL)
    v = G.edge_vertices(e)
    for k, want in GOLDEN.items():
        got = ranks_of(G.pagerank(v, e, iterations=k))
        assert got == pytest.approx(want, abs=1e-9)


def test_golden_matches_exact_fractions():
    trace = brute_force("ABCD", SMALL, exact=True)
    for k, want in GOLDEN.items():
        assert {v: float(x) for v, x in trace[k - 1].items()} == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("adj,rounds,want", [
    ({"A": ["B"], "B": []}, 1, {"A": 0.15, "B": 1.0}),
    ({"A": ["B"], "B": []}, 5, {"A": 0.15, "B": 0.2775}),
    ({"A": []}, 3, {"A": 0.15}),
    ({"A": ["A"]}, 7, {"A": 1.0}),
    ({"A": ["B", "B", "C"], "B": ["A"], "C": ["A"]}, 1, {"A": 1.85, "B": 43 / 60, "C": 13 / 30}),
])
def test_adjacency_cases(spark, adj, rounds, want):
    df = spark.createDataFrame(list(adj.items()), "id string, adj array<string>")
    v, e = G.graph_from_adjacency(df)
    assert ranks_of(G.pagerank(v, e, iterations=rounds)) == pytest.approx(want, abs=1e-12)


def test_unknown_target_is_named(spark):
    v = spark.createDataFrame([("A",)], "id string")
    e = edges_df(spark, [("A", "Z")])
    with pytest.raises(ValueError, match="Z"):
        G.pagerank(v, e, validate=True)


def test_hot_sources_split_into_buckets_give_same_ranks(spark):
    # One source holds most edges, including many repeats of one target.
    edges = [(0, t % 40) for t in range(400)] + [(0, 1)] * 300 + [(t, (t * 7) % 40) for t in range(1, 40)]
    e = edges_df(spark, edges, "bigint")
    v = G.edge_vertices(e)
    plain = ranks_of(G.pagerank(v, e))
    prep = G.PreparedEdges(e, v, hot_limit=8, min_threshold=1)
    assert prep.hot_count >= 1 and prep.salts is not None
    salted = ranks_of(G.pagerank(v, e, prepared=prep))
    prep.release()
    want = brute_force(range(40), edges)[-1]
    assert salted == pytest.approx(want, rel=1e-12)
    assert plain == pytest.approx(want, rel=1e-12)


def test_a_source_is_looked_up_once_for_all_its_targets(spark):
    e = edges_df(spark, [(0, t) for t in range(1, 50)] + [(1, 0), (1, 0), (1, 2)], "bigint")
    prepared = G.PreparedEdges(e, G.edge_vertices(e))
    lists = {(r.src, len(r.targets)) for r in prepared.pairs.where("w > 0").collect()}
    prepared.release()
    assert lists == {(0, 49), (1, 1)}


def test_partition_count_does_not_change_ranks(spark):
    edges = [(i, (i * 3 + 1) % 50) for i in range(50)] + [(i, 0) for i in range(0, 50, 3)]
    e = edges_df(spark, edges, "bigint")
    v = G.edge_vertices(e)
    a = ranks_of(G.pagerank(v, e, prepared=G.PreparedEdges(e, v, partitions=1)))
    b = ranks_of(G.pagerank(v, e, prepared=G.PreparedEdges(e, v, partitions=13)))
    assert a == pytest.approx(b, rel=1e-12)


@pytest.fixture(scope="module")
def link_graph(spark, sf001):
    links = [(r["src_id"], r["dst_id"]) for r in spark.read.parquet(f"{sf001}/page_links.parquet").collect()]
    vertices = {s for s, _ in links} | {t for _, t in links if t is not None}
    edges = [(s, t) for s, t in links if t is not None]
    return vertices, edges


def test_link_graph_against_brute_force(spark, sf001, link_graph):
    vertices, edges = link_graph
    trace = brute_force(vertices, edges)
    got = ranks_of(R.pagerank(spark, sf001))
    assert set(got) == vertices
    assert got == pytest.approx(trace[-1], rel=1e-9)
    assert min(got.values()) >= 0.15 - 1e-12
    rounds = R.pagerank_trace(spark, sf001).collect()
    assert len(rounds) == 20 * len(vertices)
    by_round = defaultdict(dict)
    for r in rounds:
        by_round[r["iteration"]][r["id"]] = r["rank"]
    for k in (1, 7, 20):
        assert by_round[k] == pytest.approx(trace[k - 1], rel=1e-9)
    first = ranks_of(R.sum_messages(spark, sf001))
    assert first == pytest.approx(trace[0], rel=1e-12)


def test_degrees_and_messages(spark, sf001, link_graph):
    vertices, edges = link_graph
    out = Counter(s for s, _ in edges)
    assert {r["src"]: r["out_degree"] for r in R.out_degree(spark, sf001).collect()} == out
    ind = {r["dst"]: (r["in_degree"], r["sources"]) for r in R.in_degree(spark, sf001).collect()}
    srcs = defaultdict(set)
    for s, t in edges:
        srcs[t].add(s)
    assert ind == {t: (sum(1 for _, x in edges if x == t), len(ss)) for t, ss in srcs.items()}
    msgs = R.messages(spark, sf001)
    assert msgs.count() == len(edges) + len(vertices)
    contrib = R.contributions(spark, sf001).groupBy("id").agg(F.sum("amount").alias("a")).collect()
    assert sum(r["a"] for r in contrib) == pytest.approx(0.85 * len(out), rel=1e-12)
    adj = {r["id"]: r["adj"] for r in R.link_adjacency(spark, sf001).collect()}
    assert set(adj) == vertices
    assert sum(len(a) for a in adj.values()) == len(edges)
    assert all(a == sorted(a) for a in adj.values())


def test_adjacency_input_equals_edge_input(spark, sf001):
    by_edges = ranks_of(R.pagerank(spark, sf001))
    by_adj = ranks_of(R.pagerank_adjacency(spark, sf001))
    assert by_adj == pytest.approx({str(k): x for k, x in by_edges.items()}, rel=1e-12)


def test_trace_resumes_after_last_complete_round(spark, tmp_path):
    e = edges_df(spark, SMALL)
    v = G.edge_vertices(e)
    path = str(tmp_path / "trace")
    G.pagerank_trace(v, e, path, iterations=3).collect()
    full = G.pagerank_trace(v, e, path, iterations=20)
    got = {(r["iteration"], r["id"]): r["rank"] for r in full.collect()}
    assert len(got) == 80
    for k, want in GOLDEN.items():
        assert {x: got[(k, x)] for x in "ABCD"} == pytest.approx(want, abs=1e-9)


def test_round_changes(spark):
    e = edges_df(spark, SMALL)
    v = G.edge_vertices(e)
    rows = {r["iteration"]: r for r in G.rank_changes(G.pagerank_trace(
        v, e, str(spark.conf.get("spark.checkpoint.dir")) + "/changes-trace")).collect()}
    assert sorted(rows) == list(range(1, 21))
    assert rows[1]["total"] == pytest.approx(4.0)
    assert rows[1]["max_change"] == pytest.approx(1.275)
    assert rows[1]["changed"] == 3


def test_top_ranked_orders_by_rank_then_id(spark):
    df = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, 1.0), (4, 0.5)], "id bigint, rank double")
    got = [(r["position"], r["id"]) for r in G.top_ranked(df, 3).collect()]
    assert sorted(got) == [(1, 1), (2, 2), (3, 3)]


def test_adjacency_rows_split_big_lists_without_changing_ranks(spark):
    from collections import Counter

    links = ([(1, d) for d in range(2, 40)] + [(2, 3)] * 25       # a hub source and many copies of one link
             + [(3, 1), (4, None), (5, 5), (6, 1)])               # a source without targets, a self-link
    df = spark.createDataFrame(links, "src_id bigint, dst_id bigint")
    rows = G.adjacency_rows(df, max_targets=10).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r["id"], Counter()).update(r["adj"])
    want = {}
    for s, d in links:
        c = want.setdefault(str(s), Counter())
        if d is not None:
            c[str(d)] += 1
    assert lists == want
    assert max(sum(1 for r in rows if r["id"] == k) for k in ("1", "2")) > 1
    v, e = G.graph_from_adjacency(G.adjacency_rows(df, max_targets=10))
    by_rows = ranks_of(G.pagerank(v, e))
    by_edges = ranks_of(G.pagerank(G.link_vertices(df), G.link_edges(df)))
    assert by_rows == pytest.approx({str(k): x for k, x in by_edges.items()}, abs=1e-12)


def test_anchor_texts_trim_count_and_skip_empty(spark):
    long_text = "Pale Ward " * 500
    links = [(1, 2, " see also "), (1, 2, "see also"), (1, 2, "see also"), (3, 2, "see also"),
             (3, 2, "   "), (3, 2, ""), (3, 2, None), (4, None, "Pale Ward"),   # blank, null and unresolved
             (5, 2, long_text), (2, 2, "Pale Ward")]                           # a very long text, a self-link
    df = spark.createDataFrame(links, "src_id bigint, dst_id bigint, anchor string")
    got = sorted(tuple(r) for r in G.anchor_texts(df).collect())
    assert got == sorted([(2, "see also", 4, 2), (2, long_text.strip(), 1, 1), (2, "Pale Ward", 1, 1)])


def test_adjacency_rows_keep_small_sources_whole(spark):
    links = [(1, d) for d in range(100)] + [(s, d) for s in range(2, 40) for d in range(3)]
    rows = G.adjacency_rows(spark.createDataFrame(links, "src_id bigint, dst_id bigint"), max_targets=10).collect()
    assert sum(r["id"] == "1" for r in rows) > 1
    assert sorted(int(r["id"]) for r in rows if r["id"] != "1") == list(range(2, 40))


def test_trace_resumes_after_a_write_that_was_cut_off(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src bigint, dst bigint")
    path = str(tmp_path / "trace")
    G.pagerank_trace(G.edge_vertices(edges), edges, path, iterations=2)
    os.makedirs(f"{path}/003-cut/_temporary/0")
    rounds = G.pagerank_trace(G.edge_vertices(edges), edges, path, iterations=5).collect()
    assert sorted(r["iteration"] for r in rounds) == sorted([1, 2, 3, 4, 5] * 3)


def test_hub_source_is_split_in_the_contributions_join(spark):
    """Four fifths of all edges leave one source; no task may read them all."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = spark.range(0, 100_000, numPartitions=8).selectExpr("if(id % 5 = 0, id, 7) as src", "id as dst")
        sent = G.contributions(edges, G.init_ranks(G.edge_vertices(edges)))
        assert sent.count() == 100_000
        sent.collect()
        assert "skew=true" in sent._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
