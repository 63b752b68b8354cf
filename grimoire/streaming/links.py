"""Streaming in-link counts over arriving link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grimoire.streaming.sinks import append_to, appended, run_available

IN_DEGREE_SCHEMA = T.StructType([
    T.StructField("dst", T.LongType()),
    T.StructField("in_degree", T.LongType()),
])


def read_in_degrees(spark: SparkSession, path: str) -> DataFrame:
    """The newest count per target: counts only grow, so it is the greatest."""
    return appended(spark, path, IN_DEGREE_SCHEMA).groupBy("dst").agg(F.max("in_degree").alias("in_degree"))


def run_in_degree_stream(links: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Counts in-links per target as link rows arrive.

    The count per target lives in the state store and combines partially in
    every task, so a hub target costs one state row; each micro-batch appends
    the new counts of the targets it touched.
    """
    counts = (links.where(F.col("dst_id").isNotNull())
              .groupBy(F.col("dst_id").alias("dst")).agg(F.count(F.lit(1)).alias("in_degree")))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(append_to(table_path)), checkpoint)
