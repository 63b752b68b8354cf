"""Record tables: declared schema, SQL views, Parquet sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The stored record: one spell page reduced to four fields.
RECORD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("levels", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("components", T.StringType()),
    T.StructField("resistant", T.BooleanType()),
])

# The records table kept by the build, merge and stream jobs: the record plus
# the file it came from, so newer files can replace older ones.
RECORDS_TABLE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("source_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])


def record_table(spark: SparkSession, rows: Iterable, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """A distributed table with a declared schema from in-memory rows."""
    return spark.createDataFrame(list(rows), schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects and casts ``df`` to exactly ``schema``'s columns and types."""
    return df.to(schema)


def register_view(df: DataFrame, name: str, replace: bool = True) -> str:
    """Exposes ``df`` to SQL under ``name``; fails on a taken name unless ``replace``."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return name


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> str:
    """Writes a result table; ``mode`` follows Spark's save modes."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reads a stored table back with its declared schema."""
    return spark.read.format(fmt).schema(schema).load(path)
