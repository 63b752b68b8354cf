"""The corpus pipeline's stages and the digests of the whole-table jobs, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import corpus_pipeline
from made_up import words_of

from grimoire.llm import queries

PASSAGE = [f"shared{i}" for i in range(60)]
ITEM = [f"exam{i}" for i in range(30)]


def _documents():
    """Clean texts of two sources; 100 to 139 have an invented insult; 200 and up are copies, passages and a benchmark item."""
    dice = random.Random(1)

    def text(size=80):
        return [f"w{dice.randrange(3000)}" for _ in range(size)]

    rows = [(i, text(), "ab"[i % 2]) for i in range(100)]
    rows += [(100 + i, [*text(), dice.choice(["zarkol", "grumf"])], "a") for i in range(40)]
    near = list(rows[3][1])
    near[0] = "other"
    rows += [(200, rows[2][1], "b"), (201, near, "b"), (202, text(40) + PASSAGE, "a"), (203, PASSAGE + text(30), "b"), (204, text(20) + ITEM, "a")]
    return [(doc_id, " ".join(words), "en", source, len(" ".join(words))) for doc_id, words, source in rows] + [(205, None, "en", None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 140)) for i in range(0, 140, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("exam", " ".join(ITEM))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert found.columns[: len(docs.columns)] == docs.columns
    return {row.doc_id: row for row in found.collect()}


EVERY = {row[0] for row in _documents()}


@pytest.mark.parametrize("stage, gone", [
    ("toxicity", set(range(100, 140))), ("near_duplicates", {200, 201}), ("repeated_passages", {200}), ("benchmark_overlap", {204}),
])
def test_each_stage_drops_its_documents_only(spark, tables, stage, gone):
    assert set(_kept(spark, tables, stage)) == EVERY - gone


def test_later_passages_are_cut_and_measured(spark, tables):
    texts = {row[0]: row[1] for row in _documents()}
    kept = _kept(spark, tables, "repeated_passages")
    assert words_of(kept[203].text) == words_of(texts[203])[60:] and kept[203].n_chars == len(kept[203].text)
    assert [i for i in kept if i not in (201, 203) and kept[i].text != texts[i]] == []


def test_the_whole_pipeline(spark, tables):
    final = corpus_pipeline.run(spark, tables).collect()
    sizes = Counter()
    for row in final:
        sizes[row.source] += len(words_of(row.text))
    assert {row.doc_id for row in final} <= EVERY - set(range(100, 140)) - {200, 201, 204}
    assert sizes["b"] == pytest.approx(2 * sizes["a"], rel=0.02)
    assert max(Counter(row.doc_id for row in final).values()) <= 3


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_whole_table_jobs(spark, tables):
    texts = {row[0]: words_of(row[1]) for row in _documents()}
    overlap = {row.doc_id: row for row in queries.benchmark_overlap(spark, tables).collect()}
    assert (overlap[204].n_hit, overlap[204].n_items, overlap[204].items_sha256, overlap[204].contaminated) == (30, 1, _sha("exam"), True)
    assert (overlap[5].n_items, overlap[5].items_sha256, overlap[205].n_words) == (0, _sha(""), 0)
    cut = {row.doc_id: row for row in queries.repeated_words(spark, tables).collect()}
    assert (cut[203].n_removed, cut[203].kept_sha256) == (60, _sha(" ".join(texts[203][60:])))
    assert (cut[200].n_removed, cut[200].kept_sha256, cut[7].kept_sha256) == (80, _sha(""), _sha(" ".join(texts[7])))
    groups = {row.doc_id: row for row in queries.similar_documents(spark, tables).collect()}
    assert [(groups[i].component_id, groups[i].kept) for i in (2, 200, 201, 205)] == [(2, True), (2, False), (3, False), (205, True)]
    assert groups[2].n_shingles == 77 and groups[205].n_shingles == 0


def test_held_out_documents_are_marked(spark, tables):
    scores = queries.quality_estimates(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in scores} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in EVERY}
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    found = queries.document_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in found} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in EVERY}
    assert {row.lang_pred for row in found} == {"en", "und"}


def test_token_counts_name_what_is_missing(spark, tables, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        queries.document_tokens(spark, tables)
