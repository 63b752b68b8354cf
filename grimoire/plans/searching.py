"""Jobs that search and count the records table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import class_level as level_of
from grimoire.operators import extract as X
from grimoire.operators import search as Q
from grimoire.operators import words as W
from grimoire.plans.extraction import build_records_table, page_files, records
from grimoire.plans.ranking import pagerank
from grimoire.plans.tables import load
from grimoire.session import new_work_dir, shared_dir
from grimoire.sources.files import numeric_files
from grimoire.sources.tables import write_results

RECORD_COLUMNS = list(Q.RECORD_COLUMNS)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).select(*RECORD_COLUMNS)


def class_level(spark: SparkSession, folder: str, cls: str = Q.ARCANE_CLASS) -> DataFrame:
    """``page_id, levels, level``: each record's one-character level for ``cls``."""
    recs = records(spark, folder)
    return recs.select("page_id", "levels", level_of(F.col("levels"), cls).alias("level"))


def class_level_counts(spark: SparkSession, folder: str, cls: str = Q.ARCANE_CLASS) -> DataFrame:
    """Spells per level of ``cls``, and how many of them are verbal-only."""
    recs = records(spark, folder)
    return (recs.select(level_of(F.col("levels"), cls).alias("level"), "components")
            .where(F.col("level").isNotNull())
            .groupBy("level")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(F.col("components") == F.lit(Q.VERBAL), 1)).alias("verbal_only")))


def components_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many records hold each exact components value (null and 'Error' included)."""
    return records(spark, folder).groupBy("components").agg(F.count(F.lit(1)).alias("pages"))


def filter_components_equals(spark: SparkSession, folder: str, value: str = Q.VERBAL) -> DataFrame:
    """Records whose components equal ``value`` exactly."""
    return Q.filter_equals(_records(spark, folder), "components", value)


def filter_levels_contains(spark: SparkSession, folder: str, text: str = Q.ARCANE_TEXT) -> DataFrame:
    """Records whose level list contains ``text``, case-sensitive."""
    return Q.filter_contains(_records(spark, folder), "levels", text)


def filter_level_in(spark: SparkSession, folder: str, cls: str = Q.ARCANE_CLASS,
                    allowed: Iterable[str] = Q.LOW_LEVELS) -> DataFrame:
    """Records whose one-character level for ``cls`` is in ``allowed``."""
    return Q.filter_level_in(_records(spark, folder), cls, allowed)


def filter_levels_like_any(spark: SparkSession, folder: str,
                           patterns: Sequence[str] | None = None) -> DataFrame:
    """Records whose level list matches any ``LIKE`` pattern."""
    return Q.filter_like_any(_records(spark, folder), "levels", patterns or Q.arcane_patterns())


def project_names(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, name`` of every record, repeated names kept."""
    return Q.project(records(spark, folder), ["page_id", "name"])


def search_records(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship search with DataFrame filters."""
    return Q.search(records(spark, folder))


def search_records_sql(spark: SparkSession, folder: str, view: str = "spell_records") -> DataFrame:
    """The flagship search as SQL over a temporary view of the records."""
    return Q.search_records_sql(records(spark, folder), view)


def search_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pages the DataFrame and SQL forms of the flagship search disagree on.

    The records are checkpointed once, so both searches read them without
    extracting the pages twice.
    """
    recs = records(spark, folder).checkpoint()
    return Q.search_disagreement(Q.search(recs), Q.search_records_sql(recs, "spell_records_checked"))


def verbal_arcane_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole flagship job: page files to records table to the stored search result."""
    base = new_work_dir(spark, "verbal_arcane")
    table = build_records_table(page_files(spark, folder), f"{base}/records")
    found = Q.search(table)
    write_results(found, f"{base}/results")
    return spark.read.parquet(f"{base}/results")


def verbal_arcane_search_sql_job(spark: SparkSession, folder: str, view: str = "spell_records") -> DataFrame:
    """Whole flagship job in SQL: the stored records as a view, searched with bound parameters."""
    base = new_work_dir(spark, "verbal_arcane_sql")
    table = build_records_table(page_files(spark, folder), f"{base}/records")
    found = Q.search_records_sql(table, view)
    write_results(found, f"{base}/results")
    return spark.read.parquet(f"{base}/results")


def saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "saved_searches")


def search_matches(spark: SparkSession, folder: str) -> DataFrame:
    """``search_id, page_id, name`` for every saved search and record that match."""
    recs = records(spark, folder, keep_flag=True)
    return Q.match_saved_searches(recs, saved_searches(spark, folder)).select("search_id", "page_id", "name")


def write_per_search(results: DataFrame, path: str) -> DataFrame:
    """Stores ``results`` in order of searches and reads them back.

    A search's rows lie together, and files' own statistics lead to them, so the
    number of files does not grow with the number of searches. A search with very
    many results is written by several tasks.
    """
    ordered = results.repartitionByRange("search_id", "page_id").sortWithinPartitions("search_id", "page_id")
    return results.sparkSession.read.parquet(write_results(ordered, path))


def saved_search_run(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: every saved search over the current records, matches written per search."""
    shared_dir(spark)
    return write_per_search(search_matches(spark, folder).checkpoint(), new_work_dir(spark, "saved_search_run"))


def saved_search_top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Batch job: each saved search's ``k`` best matching pages by PageRank, written per search."""
    top = Q.top_matches(search_matches(spark, folder), pagerank(spark, folder), k).checkpoint()
    return write_per_search(top, new_work_dir(spark, "saved_search_top_pages"))


def search_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matching pages per saved search, zero included.

    Zero rows come from a union with the search ids, not an outer join.
    """
    hits = search_matches(spark, folder).select("search_id", F.lit(1).alias("hit"))
    ids = saved_searches(spark, folder).select("search_id", F.lit(0).alias("hit"))
    return (hits.unionByName(ids).groupBy("search_id")
            .agg(F.sum("hit").cast("bigint").alias("matches")))


def named_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of real spells: not blank and with a name."""
    recs = records(spark, folder, keep_flag=True)
    return recs.where(~F.col("is_blank") & F.col("name").isNotNull())


def duplicate_spell_names(spark: SparkSession, folder: str) -> DataFrame:
    """Spell names held by two or more pages, with those page ids ascending."""
    return (named_records(spark, folder).groupBy("name")
            .agg(F.count(F.lit(1)).alias("pages"), F.array_sort(F.collect_list("page_id")).alias("page_ids"))
            .where(F.col("pages") >= 2))


def approx_distinct_spell_names(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct spell names (HyperLogLog++, ``rsd`` relative error) and the record count."""
    return named_records(spark, folder).agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("distinct_names"),
        F.count(F.lit(1)).alias("records"))


def class_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``class N`` entry of every record's level list, one row each.

    An index for searches by any class and level: a filter on ``class`` and
    ``level`` replaces a substring scan of the raw list.
    """
    return Q.class_index(records(spark, folder))


def class_level_search(spark: SparkSession, folder: str, cls: str = Q.ARCANE_CLASS,
                       lowest: int = 1, highest: int = 4) -> DataFrame:
    """Spells that ``cls`` learns at levels ``lowest`` to ``highest``, read as whole numbers."""
    return Q.class_level_search(records(spark, folder), cls, lowest, highest)


#: What the description search asks for by default: a word, two words, and a text as people type it.
EXAMPLE_TEXTS = ("han", "brillshaeth lov", "Maer, nystis theil")


def description_search(spark: SparkSession, folder: str, texts: Sequence[str] = EXAMPLE_TEXTS, k: int = 10) -> DataFrame:
    """The ``k`` best matching pages for each text, by the words of their descriptions, with their spell names.

    Only the files of the pages found are reduced to records; there are at most
    ``k`` of those for each text.
    """
    shared_dir(spark)
    files = page_files(spark, folder)
    asked = spark.createDataFrame([(text,) for text in texts], "text string")
    best = W.best_pages(W.page_words(files).checkpoint(), asked, k).checkpoint()
    wanted = numeric_files(files).join(best.select("page_id").distinct(), "page_id", "left_semi")
    names = X.build_records(wanted.drop("page_id")).select("page_id", "name")
    return best.join(names, "page_id").select("text", "position", "page_id", "name", "score")
