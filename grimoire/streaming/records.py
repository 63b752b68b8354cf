"""Streaming jobs over arriving page files: the records table and saved-search alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grimoire.operators import extract as X
from grimoire.operators.search import match_saved_searches
from grimoire.sources.tables import RECORDS_TABLE_SCHEMA
from grimoire.streaming.sinks import append_to, appended, run_available

ALERT_COLUMNS = ["search_id", "path", "page_id", "name", "modified_at"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Per page id, the stored record of its newest file, whenever that arrived."""
    rows = appended(spark, path, RECORDS_TABLE_SCHEMA).withColumnRenamed("source_path", "path")
    return X.latest_records(rows).select(*RECORDS_TABLE_SCHEMA.fieldNames())


def run_records_stream(files: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Extracts a record from every arriving file and keeps the records table up to date.

    Extraction is stateless, per file. Each micro-batch appends the newest record
    per page id among its files; readers keep the record of a page's newest file,
    so neither a late-arriving older file nor a repeated micro-batch changes it.
    """
    return run_available(X.file_records(files).writeStream.foreachBatch(append_to(table_path, X.latest_records)), checkpoint)


def run_alerts_stream(files: DataFrame, searches: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Alerts every saved search met by an arriving page version.

    The stream of file records is joined with the static search table, which Spark
    broadcasts if it is small; the file sink appends each micro-batch once,
    recorded in its own commit log, so a restart neither loses nor repeats
    alerts.
    """
    recs = X.file_records(files, keep_flag=True)
    alerts = match_saved_searches(recs, searches).select(*ALERT_COLUMNS)
    writer = alerts.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return run_available(writer, checkpoint)
