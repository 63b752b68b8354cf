"""Nearest vectors against brute force on made-up rows."""

from __future__ import annotations

import math

import numpy as np

from grimoire.operators import vectors as V

SCHEMA = "vec_id long, embedding array<float>, vector string"


def _check(found, rows, k, least_share):
    """Each usable row has k neighbours, at right distances and in order; most are truly among the k nearest."""
    got = {}
    for row in found.orderBy("vec_id", "position").collect():
        got.setdefault(row.vec_id, []).append(row)
    good = total = 0
    for size in {len(vector) for _, vector in rows}:
        ids = np.array([vec_id for vec_id, vector in rows if len(vector) == size])
        matrix = np.array([vector for _, vector in rows if len(vector) == size], dtype=np.float32).astype(float)
        places = {vec_id: at for at, vec_id in enumerate(ids)}
        for at, vec_id in enumerate(ids):
            distances = np.sqrt(((matrix - matrix[at]) ** 2).sum(axis=1))
            others = np.sort(np.delete(distances, at))[:k]
            mine = got.pop(vec_id, [])
            assert [r.position for r in mine] == list(range(1, len(others) + 1))
            assert len({r.neighbour_id for r in mine} - {vec_id}) == len(mine)
            assert np.allclose([r.distance for r in mine], [distances[places[r.neighbour_id]] for r in mine], atol=1e-6)
            assert [(r.distance, r.neighbour_id) for r in mine] == sorted((r.distance, r.neighbour_id) for r in mine)
            good, total = good + sum(r.distance <= others[-1] + 1e-9 for r in mine), total + len(mine)
    assert not got and good >= least_share * total
    return good / total


def test_small_tables_are_searched_exactly(spark):
    dice = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(dice.normal(size=(300, 8)))]
    rows += [(1000 + i, rows[5][1]) for i in range(40)] + [(2000 + i, [float(i), 1.0]) for i in range(4)] + [(3000, [1.0])]
    odd = [(4000, None), (4001, []), (4002, [1.0, None]), (4003, [math.nan] * 8), (4004, [math.inf] + [0.0] * 7), (None, [1.0, 2.0]), (7, rows[7][1])]
    table = spark.createDataFrame([(*row, "other") for row in rows + odd], SCHEMA)
    _check(V.nearest_vectors(table, k=5), rows, 5, 1)
    assert V.nearest_vectors(table.limit(0)).isEmpty()


def test_lists_find_most_neighbours(spark, monkeypatch):
    """Many lists and blocks: vectors in groups, vectors without structure, and near copies that fill one list."""
    monkeypatch.setattr(V, "LIST_ROWS", 100)
    monkeypatch.setattr(V, "BLOCK_NUMBERS", 512)
    dice = np.random.default_rng(2)
    middles = dice.normal(size=(40, 16)) * 5
    grouped = middles[dice.integers(40, size=1500)] + dice.normal(size=(1500, 16))
    copies = dice.normal(size=16) + dice.normal(size=(700, 16)) * 1e-3
    for matrix in (np.concatenate([grouped, copies]), dice.normal(size=(1200, 16))):
        rows = [(int(i), v.tolist()) for i, v in enumerate(matrix)]
        _check(V.nearest_vectors(spark.createDataFrame([(*row, "") for row in rows], SCHEMA)), rows, 10, 0.9)
    rows = spark.createDataFrame([(i, v.tolist(), 16) for i, v in enumerate(grouped)], "vec_id long, vector array<double>, size int")
    centroids = V.fit_lists(rows)
    near = V.lists_to_search(V.in_lists(rows, centroids), centroids, 10)[16]
    assert max(map(len, near)) < len(near) / 2


def test_blocks_are_searched_for_in_few_groups(spark):
    """However many blocks there are, each is sent to a bounded number of groups."""
    for count in (5, 500):
        blocks = spark.createDataFrame([(n, 8, n // 3) for n in range(count)], "block long, size int, list int")
        groups = V._groups(blocks)
        assert groups.count() == count
        assert groups.select("group").distinct().count() <= V.GROUPS
