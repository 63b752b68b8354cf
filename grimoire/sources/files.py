"""Saved page files: reading them, keeping the numbered ones, decoding them.

A page file row has the shape Spark's ``binaryFile`` reader gives:
``path, modified_at, length, content``. The same rows can come from a folder of
raw files or from a Parquet table that already holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grimoire.functions.text import decode_utf8, file_name, page_id_of

PAGE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_binary_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Reads every file under ``folder`` as one row of raw bytes.

    Spark's ``binaryFile`` source splits the listing across tasks and reads
    each file once; the column ``modificationTime`` becomes ``modified_at``.
    Spark drops zero-byte files here; ``scan_pages(..., max_id=...)`` can bring
    those page ids back as blank pages.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content")


def read_page_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads page file rows stored as a table, with the declared schema."""
    return spark.read.schema(PAGE_FILE_SCHEMA).parquet(path)


def with_page_id(files: DataFrame) -> DataFrame:
    """Adds ``page_id``: the file name as a number, null for other names."""
    return files.withColumn("page_id", page_id_of(file_name("path")))


def numeric_files(files: DataFrame) -> DataFrame:
    """The files named by a number, each with its ``page_id``."""
    return with_page_id(files).where(F.col("page_id").isNotNull())


def scan_pages(files: DataFrame, max_id: int | None = None, fill_missing: bool = False) -> DataFrame:
    """Rows ``path, page_id, content`` for files named by a number <= ``max_id``.

    Ids compare as numbers, so file ``10`` is left out when ``max_id`` is 2.
    With ``fill_missing`` and a ``max_id``, every id from 1 to ``max_id``
    without a file gets one row with empty content and a null path, so that it
    becomes a blank record.
    """
    pages = numeric_files(files)
    if max_id is not None:
        pages = pages.where(F.col("page_id") <= F.lit(max_id))
    pages = pages.select("path", "page_id", "content")
    if fill_missing and max_id is not None:
        spark = files.sparkSession
        wanted = spark.range(1, max_id + 1).select(F.col("id").alias("page_id"))
        missing = wanted.join(pages.select("page_id"), "page_id", "left_anti")
        pages = pages.unionByName(missing.select(
            F.lit(None).cast("string").alias("path"), "page_id",
            F.lit(b"").cast("binary").alias("content")))
    return pages


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replaces ``content`` by ``html``, decoded as UTF-8 with replacement."""
    cols = [c for c in pages.columns if c != "content"]
    return pages.select(*cols, decode_utf8("content").alias("html"))
