"""Near-duplicate groups and repeated passages against brute force on made-up documents."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import documents, frame, words_of

from grimoire.llm import near_duplicates, repeated_passages
from grimoire.llm.components import connected_components
from grimoire.llm.textarrays import BLOCK_TEXTS, block_of


def _groups(rows, size):
    sets, group = {}, {}
    for doc_id, text in rows:
        words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        if doc_id is not None:
            sets[doc_id], group[doc_id] = shingles, doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(spark, size):
    rows = documents()
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == _groups(rows, size)
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    once = near_duplicates.drop_near_duplicates(frame(spark, rows + rows[:3]))
    kept = sorted(r.doc_id for r in once.collect() if r.doc_id is not None)
    assert kept == sorted(doc_id for doc_id, (_, group) in _groups(rows, 5).items() if doc_id == group)
    assert once.columns == frame(spark, rows).columns


def test_different_texts_with_one_id_stay(spark):
    texts = {name: " ".join(f"{name}{at}" for at in range(30)) for name in "abcd"}
    rows = [(9, texts["a"]), (9, texts["b"]), (9, ""), (9, texts["b"]), (3, texts["a"]), (3, texts["c"]), (3, None), (5, texts["d"]), (None, texts["a"])]
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows)).collect()
    expected = [(9, texts["b"]), (9, ""), (3, texts["a"]), (3, texts["c"]), (3, None), (5, texts["d"]), (None, texts["a"])]
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(expected, key=repr)


def test_family_of_edited_copies(spark):
    """Copies of one text with a few own edits each: links between them are found, whichever is smallest."""
    base = [f"b{i}" for i in range(150)]
    rows = []
    for at in range(60):
        words = list(base)
        for edit in range(at % 7):
            words[(at * 13 + edit * 29) % 150] = f"e{at // 2}x{edit}"
        rows.append((at, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(rows, 4)


def test_copies_at_the_border_of_a_full_block(spark):
    """Short texts fill a block by their number; its last document has its shingles and copies like any other."""
    rows = [(at, " ".join(f"w{at}x{word}" for word in range(6))) for at in range(5_000)]
    last = near_duplicates.shingle_sets(block_of(pa.array([text for _, text in rows[:BLOCK_TEXTS]])), 4)[1]
    assert np.diff(last).tolist() == [3] * BLOCK_TEXTS
    copies = {4_500: BLOCK_TEXTS - 1, 4_501: BLOCK_TEXTS}
    rows = [(at, rows[copies.get(at, at)][1]) for at, _ in rows]
    found = near_duplicates.near_duplicate_groups(frame(spark, rows).coalesce(1), 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {at: (3, copies.get(at, at)) for at, _ in rows}


def test_components_of_a_chain_and_a_star(spark):
    near_duplicates.shared_dir(spark)
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found.get(i, i) for i in range(21)} == {0} and {found.get(i, i) for i in range(100, 140)} == {100}


@pytest.mark.parametrize("bucket_runs", [1, 5_000])
def test_repeated_words_equal_brute_force(spark, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", bucket_runs)
    rows = documents()
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = words_of(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        hit = [False] * len(words)
        for i in range(len(words) - 49):
            if doc_id is not None and first[tuple(words[i : i + 50])] < doc_id:
                hit[i : i + 50] = [True] * 50
        expected.append((doc_id, len(words), sum(hit), [w for w, h in zip(words, hit, strict=True) if not h]))
    cut = repeated_passages.cut_repeated_passages(frame(spark, rows))
    found = [(r.doc_id, r.repeats.n_words, r.repeats.n_removed, words_of(r.text)) for r in cut.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert cut.columns == [*frame(spark, rows).columns, "repeats"]


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert repeated_passages.cut_repeated_passages(empty).isEmpty()
