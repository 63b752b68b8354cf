"""Each operator over its whole table: functions of (spark, tables folder).

They leave texts out of their results where a digest or a count says enough.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm import (
    contamination, importance, languages, main_text, mixing, near_duplicates, quality_rules, quality_scores, repeated_passages, statistics,
    token_counts, toxicity, vector_clusters,
)
from grimoire.llm.textarrays import SPACES_PATTERN, word_array
from grimoire.session import shared_dir

#: A text too poor to read says little about its tone, so the chain learns that first.
TOXICITY_CATEGORIES = ("low_quality", "toxic")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the path of a rank file, or set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy longest-match tokens of every document, to plan a training run's length.

    ``vocabulary`` is the path of a rank file; the default is the 50,000-token
    file in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or _vocabulary_file("byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as ranks:
        tokens = token_counts.read_ranks(ranks)
    return token_counts.count_tokens(_table(spark, tables, "documents").select("doc_id", "text"), tokens).select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all sources by weights 1, 2 and 3 in turn, none above three times its words."""
    shared_dir(spark)
    words = F.size(word_array(F.col("text"))).alias("words")
    docs = _table(spark, tables, "documents").select("doc_id", "source", words).checkpoint()
    mixed = mixing.mix_sources(docs, F.col("words"), mixing.cycled_weights(docs))
    taken = F.col("mix.size") * F.col("mix.copies")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "source")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.train_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.judge_documents(_table(spark, tables, "documents").select("doc_id", "lang", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance")


def quality_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that a reader would call each document good, learnt from four fifths of the labels.

    The other fifth, ``held_out``, is there to measure the scores.
    """
    shared_dir(spark)
    described = statistics.describe_documents(_table(spark, tables, "documents").select("doc_id", "text")).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores.score_quality(described, quality_scores.train_quality(described, labels))
    predicted = F.when(F.col("score") >= 0.3, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_labels(tables_labels: DataFrame) -> DataFrame:
    """The labels as the toxicity chain's categories."""
    return tables_labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Probability and verdict of toxicity for every document, learnt from the labelled ones."""
    shared_dir(spark)
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    chain = toxicity.train_chain(docs, toxicity_labels(_table(spark, tables, "labels")), TOXICITY_CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain)
    chances = [F.col(f"toxicity.{name}").alias(f"{name}_probability") for name in TOXICITY_CATEGORIES]
    return scored.select("doc_id", *chances, F.col("toxicity.verdict").alias("toxic"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document consists of passages that benchmark items also have."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.contamination(docs, _table(spark, tables, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        F.size("overlap.near_items").cast("long").alias("n_near_items"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables, "documents").select("doc_id", "text"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document an earlier one already has, and a digest of the others."""
    cut = repeated_passages.cut_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES_PATTERN, " "))
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learnt from two thirds of those with a known one.

    The others, ``held_out``, are there to measure the predictions. ``vocabulary``
    is the path of a rank file; the default is the 50,000-token file for many
    languages in the folder that the environment variable TOKENIZER_DIR names.
    """
    shared_dir(spark)
    with open(vocabulary or _vocabulary_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as ranks:
        pieces = languages.letter_pieces(ranks)
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages.identify_languages(docs, languages.train_languages(docs.where(~held_out), pieces))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of all documents to draw so that their words resemble the benchmark's, and how all others scored."""
    ranks = importance.importance_ranks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, by three rounds over 16 centroids."""
    return vector_clusters.cluster_vectors(_table(spark, tables, "embeddings"))
