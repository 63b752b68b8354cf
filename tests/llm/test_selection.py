"""Benchmark overlap, source mixing, toxicity, quality rules and scores on made-up documents."""

from __future__ import annotations

import os
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import documents, frame, words_of

from grimoire.llm import contamination, mixing, quality_rules, quality_scores, statistics, toxicity
from grimoire.session import shared_dir


def _plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_overlap_equals_brute_force(spark):
    rows = documents()
    words = [_plain(text) for _, text in rows]
    items = [(1, " ".join(words[0][5:40])), (2, " ".join(words[2][12:25])), (3, "two, words!"), (4, None), (5, "..."),
             (10, " ".join(words[2][12:25])), (None, " ".join(words[7][:20])), (6, " ".join(words[3][:12] + ["new"] + words[3][13:30])), (1, "one")]
    windows = {}
    for item_id, text in items:
        item = _plain(text)
        size = min(13, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            windows.setdefault(tuple(item[i : i + size]), set()).add(None if item_id is None else str(item_id))
    expected = []
    for (doc_id, _), text in zip(rows, words, strict=True):
        hit, found = set(), set()
        for window, ids in windows.items():
            for i in range(len(text) - len(window) + 1):
                if tuple(text[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected.append((doc_id, len(text), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(text)))
    result = contamination.contamination(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, *r.overlap[:4]) for r in result.collect()]
    assert all(set(r.overlap["items"]) <= set(r.overlap.near_items) for r in result.collect())
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    nothing = contamination.contamination(frame(spark, rows), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.where("overlap.n_hit > 0").isEmpty()


def test_proximity_allows_words_between(spark):
    shared_dir(spark)
    docs = spark.createDataFrame([(1, "a b c".split()), (2, "a x b c".split()), (3, "a x x x x b c".split())], "key long, words array<string>")
    terms = spark.createDataFrame([("a",), ("b",)], "term string")
    lookup = spark.createDataFrame([(9, [(1, 0, "a"), (1, 1, "b")])], "item long, terms array<struct<n:long,offset:int,term:string>>")
    index = contamination.postings(docs, terms)
    assert {r.key for r in contamination.aligned(index, lookup).collect()} == {1}
    assert {r.key for r in contamination.aligned(index, lookup, slack=1).collect()} == {1, 2}


def test_a_word_put_in_is_a_proximity_match(spark):
    item = [f"term{i}" for i in range(13)]
    texts = [item, item[:6] + ["new"] + item[6:], " a b ".join(item).split(), item[:5]]
    docs = spark.createDataFrame([(at, " ".join(["so", *text, "on"])) for at, text in enumerate(texts)], "doc_id long, text string")
    found = contamination.contamination(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.overlap.n_hit, r.overlap.near_items) for r in found.collect()} == {0: (13, ["7"]), 1: (0, ["7"]), 2: (0, []), 3: (0, [])}


def test_a_word_that_a_document_repeats_very_often(spark):
    docs = spark.createDataFrame([(1, "again " * 100_000 + "and more"), (2, "more")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Again"), (2, "again, again"), (3, "again and more")], "item_id long, text string")
    found = {r.doc_id: r.overlap for r in contamination.contamination(docs, items).collect()}
    assert found[1].n_hit == 100_002 and found[1]["items"] == ["1", "2", "3"] and found[2].n_hit == 0


def test_water_filling_reshares_the_excess(spark):
    sources = spark.createDataFrame([("a", 1.0, 10), ("b", 1.0, 100), ("c", 2.0, 90)], "source string, weight double, source_size long")
    targets = {r.source: r.target for r in mixing.water_filled(sources, 200.0).collect()}
    assert targets["a"] == 30 and targets["b"] == pytest.approx(170 / 3) and targets["c"] == pytest.approx(340 / 3)


def test_mix_comes_near_the_targets(spark):
    dice = random.Random(3)
    rows = [(i, " ".join("w" for _ in range(int(dice.paretovariate(1.2) * 20) % 3000))) for i in range(600)]
    docs = frame(spark, rows + [(None, None)])
    size = F.size(F.split("text", " "))
    mixed = mixing.mix_sources(docs, size, mixing.cycled_weights(docs))
    sums = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")), F.first("mix.target"), F.max("mix.copies")).collect()
    for _, taken, target, copies in sums:
        assert taken == pytest.approx(target, rel=0.03, abs=30) and copies <= 3
    assert mixed.count() == 601
    again = mixing.mix_sources(docs.repartition(5), size, mixing.cycled_weights(docs))
    assert sorted(map(repr, again.select("doc_id", "mix").collect())) == sorted(map(repr, mixed.select("doc_id", "mix").collect()))
    assert mixing.mix_sources(frame(spark, []), size, mixing.cycled_weights(frame(spark, []))).isEmpty()


def test_toxicity_on_held_out_documents(spark):
    """The insults are made-up words that only toxic texts have."""
    shared_dir(spark)
    dice = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{dice.randrange(300)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[dice.randrange(40)] = dice.choice(["Grumf!", "zarkol", "blenth***"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 2 == 0), int(toxic)))
    known = spark.createDataFrame(labels, "doc_id long, odd int, toxic int")
    docs = frame(spark, rows + [(1000, None), (1001, "")])
    chain = toxicity.train_chain(docs, known.where("doc_id < 400"), ("odd", "toxic"))
    found = {r.doc_id: r.toxicity.verdict for r in toxicity.score_toxicity(docs, chain).collect()}
    assert [i for i in range(400, 600) if found[i] != (i % 5 == 0)] == [] and not found[1000] and not found[1001]
    silent = toxicity.train_chain(docs, known.where("doc_id < 0"), ("odd", "toxic"))
    assert toxicity.score_toxicity(docs, silent).where("toxicity.verdict").isEmpty()


def test_statistics_and_rules(spark):
    rows = documents() + [(500, "a line here\na line here\n\n \n\na line here"), (501, "# <b> | &")]
    found = {r.doc_id: r for r in statistics.describe_documents(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        if doc_id is None:
            continue
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words_of(text)), sum(map(len, words_of(text)))), doc_id
        assert (row.n_lines, row.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert found[66].n_repeat_words == 300
    english = "the house of the king was in a town and he was there for it with his people as they are"
    plain = [(i, f"{english} {' '.join(f'word{chr(97 + j // 26)}{chr(97 + j % 26)}' for j in range(60))}") for i in range(30)]
    judged = quality_rules.judge_documents(
        spark.createDataFrame([*plain, (90, "## $$ %% ** || " * 8 + " ".join(f"#{i}$" for i in range(90))), (91, None)], "doc_id long, text string")
        .withColumn("lang", F.lit("en"))
    )
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(30))


def test_clean_documents_of_every_language_stay(spark):
    """Made-up sentences: frequent words of a language between invented ones in its script."""
    dice = random.Random(3)
    scripts = {
        "en": ("the of and to in a is that it was", "abcdefghijklmnopqrstuvwxyz"), "ru": ("и в не на я что он с это как", "абвгдежзиклмнопрстуфхцчшыэюя"),
        "el": ("και το να του η της με που την από", "αβγδεζηθικλμνξοπρστυφχψω"), "ka": ("და რომ ეს არ მე", "აბგდევზთიკლმნოპრსტუფქ"),
        None: ("и в не на я что он с это как", "абвгдежзиклмнопрстуфхцчшыэюя"),
    }

    def text(common, letters):
        return " ".join(dice.choice(common.split()) if at % 2 else "".join(dice.choices(letters, k=7)) for at in range(160)) + "."

    rows = [(100 * at + i, lang, text(*script)) for at, (lang, script) in enumerate(scripts.items()) for i in range(3 if lang == "ka" else 30)]
    junk = [(900 + i, lang, " ".join(f"#{dice.randrange(10**6)}$|" for _ in range(160))) for i, lang in enumerate(["en", "ru", "el", None])]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows + junk, "doc_id long, lang string, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {doc_id for doc_id, _, _ in rows}


def test_isotonic_pools_neighbours():
    assert quality_scores.isotonic([0.1, 0.5, 0.3, 0.9], [1, 1, 3, 1]).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_quality_scores_separate_held_out_documents(spark):
    shared_dir(spark)
    dice = random.Random(6)
    rows = [(i, " ".join((f"w{dice.randrange(90)}" if i % 3 else f"W{dice.randrange(90)}##") for _ in range(50))) for i in range(300)]
    described = statistics.describe_documents(frame(spark, [*rows, (999, None)]))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_scores.score_quality(described, quality_scores.train_quality(described, labels)).collect()}
    assert min(scores[i] for i in range(200, 300) if i % 3) > max(scores[i] for i in range(200, 300) if not i % 3)
    assert 0 <= scores[999] <= 1
    unknown = quality_scores.train_quality(described, labels.where("doc_id < 0"))
    assert {r.score for r in quality_scores.score_quality(described, unknown).collect()} == {0.5}
