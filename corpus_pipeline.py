"""Clean a corpus for training: five stages over a documents table.

Every stage takes ``(spark, docs, tables)`` and returns what it keeps. ``run``
stores each stage's result as Parquet under the shared checkpoint folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm import contamination, mixing, near_duplicates, repeated_passages, toxicity
from grimoire.llm.queries import TOXICITY_CATEGORIES, toxicity_labels
from grimoire.llm.textarrays import word_array
from grimoire.session import new_work_dir, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier chain calls toxic."""
    shared_dir(spark)
    labels = toxicity_labels(spark.read.parquet(f"{tables}/labels.parquet"))
    chain = toxicity.train_chain(docs, labels, TOXICITY_CATEGORIES)
    return toxicity.score_toxicity(docs, chain).where("not toxicity.verdict").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 on five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop what is left empty."""
    cut = repeated_passages.cut_repeated_passages(docs)
    changed = F.col("repeats.n_removed") > 0
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    cut = cut.where(~changed | (F.col("repeats.n_removed") < F.col("repeats.n_words")))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    found = contamination.contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.where("not overlap.contaminated").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words have weights 1, 2 and 3 in turn.

    A document that is taken several times has a row for each, numbered by ``epoch``.
    """
    mixed = mixing.mix_sources(docs, F.size(word_array(F.col("text"))), mixing.cycled_weights(docs))
    epochs = F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))
    return mixed.where("mix.copies > 0").select(*docs.columns, epochs.alias("epoch"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table of the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
