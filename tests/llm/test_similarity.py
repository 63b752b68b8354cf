"""Importance sampling, vector clusters and languages on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import documents, frame

from grimoire.llm import importance, languages, vector_clusters
from grimoire.session import shared_dir


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[at : at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks_equal_brute_force(spark, longest):
    rows = documents()
    target = [(1, rows[0][1]), (2, None), (3, rows[5][1]), (4, "ÉTÉ Été 7up")]
    found = [(doc_id, *_features(text, longest)) for doc_id, text in rows]
    corpus, wanted = (Counter(bucket for buckets in lists for bucket in buckets) for lists in (
        [buckets for _, _, buckets in found], [_features(text, longest)[1] for _, text in target]))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500)))) for b in range(500)}
    expected = []
    for doc_id, n_words, buckets in found:
        draw = int(hashlib.sha256(f"9:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in buckets)
        expected.append([doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    long_enough = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    for rank, row in enumerate(long_enough[: len(long_enough) * 30 // 100], 1):
        row[5] = rank
    options = {"percent": 30, "longest": longest, "buckets": 500, "seed": 9}
    docs, like = frame(spark, rows).withColumnRenamed("row", "score"), spark.createDataFrame(target, "item_id long, text string")
    assert sorted(map(repr, map(tuple, importance.importance_ranks(docs, like, **options).collect()))) == sorted(repr(tuple(row)) for row in expected)
    drawn = importance.resample(docs, like, **options)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {row[0] for row in expected if row[5] and row[0] is not None}
    assert importance.importance_ranks(docs.limit(0), like.limit(0)).isEmpty()


def test_places_follow_the_order_across_partitions(spark):
    shared_dir(spark)
    placed = importance._placed(spark.range(5000).selectExpr("id", "pmod(hash(id), 50) as score").repartition(20), "score", "id").collect()
    assert [r.place for r in sorted(placed, key=lambda r: (r.score, r.id))] == list(range(1, 5001))


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = vector_clusters.hilbert_keys(cells, 0, (1 << bits) - 1, bits)
    steps = np.abs(np.diff(cells[sorted(range(len(cells)), key=keys.__getitem__)], axis=0)).sum(axis=1)
    assert len(set(keys)) == len(cells) and (steps == 1).all()


def _clusters(rows, clusters, rounds):
    """Brute force with Python's own integers."""
    kept = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
            if vector is not None and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)]
    centroids = [vector for _, vector in sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True)), at) for at, centroid in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        for at, vectors in groups.items():
            centroids[at] = [sum(column) // len(vectors) for column in zip(*vectors, strict=True)]
    found = [(vec_id, *nearest(vector)[::-1]) for vec_id, vector in kept]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    return [(*row, inertia[row[1]], inertia.total(), hashlib.sha256(",".join(map(str, centroids[row[1]])).encode()).hexdigest()) for row in found]


def test_clusters_equal_brute_force(spark):
    dice = random.Random(2)
    middles = [[dice.uniform(-3, 3) for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + dice.gauss(0, 0.3) for x in dice.choice(middles)]) for i in range(1500)]
    rows += [(2000 + i, [0.5, 0.5, -0.25, 0.0]) for i in range(700)] + [(3, rows[3][1])]
    rows += [(5000, None), (5001, []), (5002, [1.0] * 3), (5003, [1.0, None, 1.0, 1.0]), (5004, [math.nan] * 4), (5005, [math.inf, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int")
    found = vector_clusters.cluster_vectors(vectors, clusters=7, rounds=4, components=4)
    assert sorted(map(tuple, found.collect())) == sorted(_clusters(rows, 7, 4))
    few = vector_clusters.cluster_vectors(vectors.where("vec_id < 3"), clusters=7, components=4)
    assert {r.distance for r in few.collect()} == {0}
    assert vector_clusters.cluster_vectors(vectors.limit(0), components=4).isEmpty()


def test_boxes_leave_out_far_centroids_only():
    centroids = np.array([[0, 0], [100, 0], [9, 9]])
    assert vector_clusters.candidates(np.array([-1, -1]), np.array([2, 2]), centroids).tolist() == [0]
    assert vector_clusters.candidates(np.array([0, 0]), np.array([9, 9]), centroids).tolist() == [0, 2]


def _rank_file(tokens):
    return [f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(tokens)]


def test_forward_pass_sums_all_ways_to_cut_a_word():
    dice = random.Random(4)
    pieces = languages.letter_pieces(_rank_file([b" a", b"ab", b"aba", b"b", b"x1", b"ba b", b" Ba", b"abab"]))
    assert b"x1" not in pieces and b"ba b" not in pieces and b" ba" in pieces
    table = languages.PieceTable.build(pieces)
    chances = np.array([[dice.random(), dice.random()] for _ in pieces])
    number = {piece: at for at, piece in enumerate(pieces)}

    def ways(text):
        if not text:
            yield []
        for size in range(1, len(text) + 1):
            if text[:size] in number:
                yield from ([number[text[:size]], *rest] for rest in ways(text[size:]))

    words = [b"abab", b"b", b"babaab", "é".encode()]
    counts = np.array([[3, 1], [0, 2], [1, 1], [5, 0]])
    sums, used = np.zeros((4, 2)), np.zeros_like(chances)
    for at, word in enumerate(words):
        found = [(way, chances[way].prod(axis=0)) for way in ways(b" " + word)]
        sums[at] = sum(chance for _, chance in found)
        for way, chance in found:
            np.add.at(used, way, chance / sums[at] * counts[at])
    lattice = languages.Lattice(words, table)
    assert lattice.forward(chances)[lattice.last] == pytest.approx(sums)
    assert lattice.expected(chances, counts) == pytest.approx(used)


def test_languages_of_held_out_documents(spark):
    """Invented languages that share letters but not syllables."""
    shared_dir(spark)
    dice = random.Random(7)
    syllables = {"xa": "lomi rato sen tiva kur".split(), "xb": "olim otar nes avit ruk".split(), "xc": "да не ко ми ру".split()}

    def text(lang, n=30):
        return " ".join("".join(dice.choices(syllables[lang], k=3)) for _ in range(n)).upper()

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 … 3!", None), (903, text("xb") + " 12", None), (904, "lomirato" * 9000, "xa"), (0, rows[0][1], "xa")]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows + odd], "doc_id long, text string, lang string, score double")
    pieces = languages.letter_pieces(_rank_file([s.encode() for s in "lo mi ra to se ti va li im ot ar ne av it да не ру".split()]))
    found = languages.identify_languages(docs, languages.train_languages(docs.where("doc_id < 120"), pieces))
    assert found.count() == len(rows) + len(odd)
    said = {r.doc_id: r for r in found.collect()}
    assert [i for i, _, lang in rows if said[i].lang_pred != lang] == []
    assert [said[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "xb", "xa"]
    assert said[900].score == 0 and 0.9 < said[903].score <= 1
    nothing = languages.train_languages(docs.where("lang is null"), pieces)
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}
