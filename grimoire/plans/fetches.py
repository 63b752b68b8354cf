"""Batch reports over the fetch log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators import crawl as C
from grimoire.plans.extraction import page_files
from grimoire.plans.tables import load
from grimoire.session import new_work_dir, shared_dir
from grimoire.sources.files import numeric_files
from grimoire.sources.tables import write_results


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "crawl_log")


def approx_fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per HTTP status: attempts and approximate p50, p95 and p99 latency."""
    fetches = C.dedup_fetches(fetch_log(spark, folder).select("fetch_id", "status", "elapsed_ms"))
    return C.latency_quantiles(fetches)


def crawl_status_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawler version and day: attempts, outcomes, mean latency and bytes.

    Redelivered log lines count once. A release that fails more often or runs
    slower than the others stands out by its rows.
    """
    cols = ("fetch_id", "agent", "status", "elapsed_ms", "bytes", "fetched_at")
    return C.agent_daily_status(C.dedup_fetches(fetch_log(spark, folder).select(*cols)))


def _fetches(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of each fetch once, stored."""
    shared_dir(spark)
    return C.dedup_fetches(fetch_log(spark, folder).select("fetch_id", *columns)).checkpoint()


def site_outages(spark: SparkSession, folder: str, min_fetches: int = 2) -> DataFrame:
    """Batch job: when the crawled site was down, one stored row per run of failed fetches."""
    fetches = _fetches(spark, folder, "page_id", "status", "fetched_at")
    out = write_results(C.outages(fetches, min_fetches), new_work_dir(spark, "site_outages"))
    return spark.read.parquet(out)


def fetch_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawler version: failed fetches, those recovered within a day, and recoveries it made."""
    return C.retry_outcomes(_fetches(spark, folder, "page_id", "status", "fetched_at", "agent"))


def fetched_page_version(spark: SparkSession, folder: str) -> DataFrame:
    """For every fetch, the saved version of its page that was newest then: how old the stored copy was."""
    files = numeric_files(page_files(spark, folder).select("path", "modified_at"))
    return C.fetched_versions(_fetches(spark, folder, "page_id", "fetched_at"), files)


def files_saved_in_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Page files written while the site was down, which may hold an error page instead of a spell."""
    return C.saved_in_outages(page_files(spark, folder), site_outages(spark, folder))


def crawl_status_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches and pages by crawler version, status and day with all subtotals, for a dashboard."""
    return C.status_cube(_fetches(spark, folder, "page_id", "status", "fetched_at", "agent"))


def distinct_pages_by_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """About how many different pages were fetched in any range of days, read from small stored daily summaries.

    ``ranges`` are first and last days; by default, the 28 days up to each day with a fetch.
    """
    fetches = C.dedup_fetches(fetch_log(spark, folder).select("fetch_id", "page_id", "fetched_at"))
    out = write_results(C.daily_page_sketches(fetches), new_work_dir(spark, "daily_pages"))
    sketches = spark.read.parquet(out)
    if ranges is None:
        asked = sketches.select(F.date_sub("day", 27).alias("first_day"), F.col("day").alias("last_day"))
    else:
        asked = spark.createDataFrame(list(ranges), "first_day date, last_day date")
    return C.pages_in_ranges(sketches, asked)
