"""The crawl's tables and their declared schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, never inferred, so a job fails early on a changed layout
and a streaming read can start before any file exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grimoire.sources import fs
from grimoire.sources.files import PAGE_FILE_SCHEMA

PAGE_LINKS_SCHEMA = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("dst_id", T.LongType()),
    T.StructField("anchor", T.StringType()),
    T.StructField("found_at", T.TimestampType()),
])

CRAWL_LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("agent", T.StringType()),
])

SAVED_SEARCHES_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("components", T.StringType()),
    T.StructField("levels", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "page_files": PAGE_FILE_SCHEMA,
    "page_links": PAGE_LINKS_SCHEMA,
    "crawl_log": CRAWL_LOG_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to give a file stream: a folder as it is, a single file as a glob.

    Spark's file stream source lists a folder; a table stored as one file is
    matched by a one-file glob instead.
    """
    if fs.is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Reads table ``name`` as a stream of arriving Parquet files."""
    return stream_files(spark, table_path(folder, name), SCHEMAS[name], files_per_batch)


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Reads the Parquet files under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))
