"""Plain Parquet tables that streams append to.

After a stop, Spark runs the last micro-batch again, and its rows may be appended
twice. So every reader reduces a table in a way that repeated rows do not change:
it keeps the newest or the greatest row of a key, or one row per key and batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grimoire.sources import fs


def append(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the table at ``path``, which the first rows create."""
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended to ``path`` so far, repeats included; none before the first batch."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_to(path: str, changes: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends what ``changes`` makes of each micro-batch."""
    return lambda rows, batch: append(changes(rows), path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Runs a stream over everything available now, then stops; progress is
    kept in ``checkpoint`` so the next run resumes where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
