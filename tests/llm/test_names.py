"""Every operator on a table whose column names clash with results or hold a dot, with texts as ids."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import documents

from grimoire.llm import (
    contamination, importance, languages, main_text, mixing, near_duplicates, quality_rules, quality_scores, repeated_passages, statistics,
    token_counts, toxicity,
)
from grimoire.session import shared_dir

RESULTS = ("overlap mix repeats toxicity score n_tokens N_Words classes common base_failed kept class_distance word_distance row rest key "
           "component_id rank weight lang_pred").split()


@pytest.fixture(scope="module")
def docs(spark):
    shared_dir(spark)
    rows = [(f"d{at}", text, "en" if at % 3 else None, f"s{at % 2}") for at, (_, text) in enumerate(documents(n=20))]
    table = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    return table.select("*", *(F.lit("mine").alias(name) for name in RESULTS), F.lit("dot").alias("a.b"))


OPERATORS = {
    "overlap": lambda docs: contamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(3)),
    "mix": lambda docs: mixing.mix_sources(docs, F.length("text"), mixing.cycled_weights(docs)),
    "repeats": repeated_passages.cut_repeated_passages,
    "n_tokens": lambda docs: token_counts.count_tokens(docs, [bytes([byte]) for byte in range(256)]),
    "common": statistics.describe_documents,
    "kept": quality_rules.judge_documents,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train_chain(docs, docs.selectExpr("doc_id", "cast(null as int) as toxic"), ("toxic",))),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_results_replace_columns_of_their_name(docs, result):
    found = OPERATORS[result](docs)
    assert len({name.lower() for name in found.columns}) == len(found.columns)
    assert {"doc_id", "a.b", "source"} <= set(found.columns) and found.count() == docs.count()
    assert found.where(F.col(result).cast("string") == "mine").isEmpty()
    assert {row["a.b"] for row in found.collect()} == {"dot"}


def test_operators_that_return_or_drop_rows(docs):
    described = statistics.describe_documents(docs)
    unknown = quality_scores.train_quality(described, docs.selectExpr("doc_id", "1 as label").limit(0))
    assert {row.score for row in quality_scores.score_quality(described, unknown).collect()} == {0.5}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert {row.component_id for row in near_duplicates.near_duplicate_groups(docs).collect()} == {None}
    assert importance.resample(docs, docs.limit(2)).columns == docs.columns
    model = languages.train_languages(docs, languages.letter_pieces([]))
    assert languages.identify_languages(docs, model).count() == docs.count()
    pages = main_text.extract_main_text(docs.withColumn("html", F.lit("<p>x")), main_text.BoostedTrees())
    assert {row.text for row in pages.collect()} == {""}
