"""Mutual groups and core numbers against plain Python on made-up graphs and the link table."""

from __future__ import annotations

import random

import pytest

from grimoire.operators.link_groups import _fallen_bounds, core_numbers, mutual_groups
from grimoire.plans.ranking import graph


def _reach(start, edges):
    seen, todo = {start}, [start]
    while todo:
        for other in edges.get(todo.pop(), ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def _groups(ids, pairs):
    ahead, back = {}, {}
    for a, b in pairs:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    found, left = [], set(ids)
    while left:
        start = min(left)
        group = _reach(start, ahead) & _reach(start, back)
        found += [(i, start, len(group)) for i in group]
        left -= group
    return sorted(found)


def _cores(ids, pairs):
    near = {i: set() for i in ids}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    degrees, core, left, k = {i: len(near[i]) for i in ids}, {}, set(ids), 0
    while left:
        least = min(left, key=lambda i: degrees[i])
        k = max(k, degrees[least])
        core[least] = k
        left.remove(least)
        for other in near[least] & left:
            degrees[other] -= 1
    return sorted((i, len(near[i]), core[i]) for i in ids)


def _random_graph():
    draw = random.Random(4)
    pairs = [(draw.randrange(60), draw.randrange(60)) for _ in range(70)]
    pairs += [(100 + a, 100 + b) for a in range(8) for b in range(8) if draw.random() < 0.7]
    pairs += [(200 + i, 201 + i) for i in range(12)] + [(201 + i, 200 + i) for i in range(0, 12, 2)] + [(100, 200), (7, 7), (300, 300)]
    return set(range(65)) | {i for pair in pairs for i in pair}, pairs


@pytest.fixture(scope="module", params=["made up", "links"])
def case(request, spark, sf0001):
    if request.param == "links":
        vertices, edges = graph(spark, sf0001)
        return vertices, edges, {r.id for r in vertices.collect()}, [tuple(r) for r in edges.collect()]
    ids, pairs = _random_graph()
    return spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(pairs * 2, "src long, dst long"), ids, pairs


def test_mutual_groups_equal_reach_both_ways(case):
    vertices, edges, ids, pairs = case
    assert sorted(tuple(r) for r in mutual_groups(vertices, edges).collect()) == _groups(ids, pairs)
    assert {r.group_size for r in mutual_groups(vertices, edges.limit(0)).collect()} == {1}


def test_core_numbers_equal_peeling(case):
    vertices, edges, ids, pairs = case
    assert sorted(tuple(r) for r in core_numbers(vertices, edges).collect()) == _cores(ids, pairs)


def test_fallen_bounds_go_only_where_they_matter(spark):
    pairs = spark.createDataFrame([(1, 2, 3), (1, 3, 9), (1, 4, 20), (5, 4, 20)], "src long, dst long, most int")
    fallen = spark.createDataFrame([(1, 5, 12), (5, 5, 12)], "src long, core int, old int")
    assert sorted(tuple(r) for r in _fallen_bounds(pairs, fallen).collect()) == [(3, 5, None, 1), (4, 5, 12, 2)]
