"""The streaming jobs run over a tables folder, to the end of what has arrived.

Each function starts its stream on the table's files with a fresh output and
checkpoint folder, processes everything available, and returns the output
table. Run again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grimoire.plans.tables import load, stream
from grimoire.session import new_work_dir
from grimoire.sources.tables import write_results
from grimoire.streaming import crawl as SC
from grimoire.streaming import links as SL
from grimoire.streaming import records as SR


def spell_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records table kept up to date from arriving page files."""
    base = new_work_dir(spark, "records_stream")
    SR.run_records_stream(stream(spark, folder, "page_files"), f"{base}/table", f"{base}/checkpoint")
    return SR.read_records(spark, f"{base}/table")


def saved_search_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for saved searches met by arriving page versions."""
    base = new_work_dir(spark, "search_alerts")
    SR.run_alerts_stream(stream(spark, folder, "page_files"), load(spark, folder, "saved_searches"),
                         f"{base}/alerts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/alerts")


def crawl_log_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log with redelivered lines dropped."""
    base = new_work_dir(spark, "fetches")
    log = stream(spark, folder, "crawl_log")
    SC.run_dedup_stream(log, f"{base}/fetches", f"{base}/checkpoint")
    return SC.read_fetches(spark, f"{base}/fetches", log.schema)


def crawl_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches whose log line came more than an hour late."""
    base = new_work_dir(spark, "late_fetches")
    log = stream(spark, folder, "crawl_log")
    SC.run_late_stream(log, f"{base}/late", f"{base}/checkpoint")
    return SC.read_fetches(spark, f"{base}/late", SC.late_fetches(log).schema)


def crawl_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the outcome of its newest fetch and its attempt counts."""
    base = new_work_dir(spark, "latest_status")
    SC.run_latest_status_stream(stream(spark, folder, "crawl_log"), f"{base}/table", f"{base}/checkpoint")
    return SC.read_latest_status(spark, f"{base}/table")


def crawl_hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fetch counts with a two-hour allowance for late log lines."""
    base = new_work_dir(spark, "hourly")
    SC.run_hourly_stream(stream(spark, folder, "crawl_log"), f"{base}/table", f"{base}/checkpoint")
    return SC.read_hourly(spark, f"{base}/table")


def link_in_degree_stream(spark: SparkSession, folder: str) -> DataFrame:
    """In-link counts per page kept up to date from arriving link rows."""
    base = new_work_dir(spark, "in_degree")
    SL.run_in_degree_stream(stream(spark, folder, "page_links"), f"{base}/table", f"{base}/checkpoint")
    return SL.read_in_degrees(spark, f"{base}/table")


def crawl_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each crawler version was at work, as stored sessions that end after 30 idle minutes."""
    base = new_work_dir(spark, "sessions")
    SC.run_session_stream(stream(spark, folder, "crawl_log"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(write_results(SC.read_sessions(spark, f"{base}/table"), f"{base}/sessions"))
