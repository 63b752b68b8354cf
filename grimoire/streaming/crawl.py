"""Streaming jobs over the fetch log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grimoire.functions.text import utc_date
from grimoire.operators import crawl as C
from grimoire.sources import fs
from grimoire.streaming.sinks import append, appended, run_available

LATEST_STATUS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("failures", T.LongType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("ok", T.LongType()),
    T.StructField("not_found", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("bytes", T.LongType()),
])


FETCH_DAY, BATCH = "fetch_day", "batch"


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(FETCH_DAY, T.DateType())])


def read_fetches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return appended(spark, path, _stored_schema(schema)).select(*schema.fieldNames())


def store_new_fetches(lines: DataFrame, batch: int, path: str) -> DataFrame:
    """Append the fetches of a micro-batch that are not stored yet, and return all that this batch brought.

    A redelivered log line repeats the whole row, so its copy lies in the
    partition of the same day. A micro-batch is compared with the days it
    touches, however late its lines arrive, and no fetch id stays in streaming
    state. A repeated micro-batch finds its own rows there.
    """
    spark, schema = lines.sparkSession, _stored_schema(lines.schema)
    once = C.dedup_fetches(lines).withColumns({BATCH: F.lit(batch).cast("long"), FETCH_DAY: utc_date("fetched_at")})

    def of_days(days: list[str]) -> DataFrame:
        return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{day}" for day in days))

    before = fs.child_dirs(spark, path)
    touched = {f"{FETCH_DAY}={row[0]}" for row in once.select(FETCH_DAY).distinct().collect()} if before else set()
    if known := sorted(touched.intersection(before)):
        once = once.join(of_days(known).select(FETCH_DAY, "fetch_id"), [FETCH_DAY, "fetch_id"], "left_anti")
    append(once.select(*schema.fieldNames()), path, [FETCH_DAY])
    days = sorted(touched.intersection(fs.child_dirs(spark, path))) if before else fs.child_dirs(spark, path)
    brought = of_days(days) if days else spark.createDataFrame([], schema)
    return brought.where(F.col(BATCH) == batch)


def run_dedup_stream(log: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Appends each fetch attempt once to a Parquet table, partitioned by the day of the fetch."""
    return run_available(log.writeStream.foreachBatch(lambda lines, batch: store_new_fetches(lines, batch, out_path)), checkpoint)


def late_fetches(log: DataFrame, delay_s: int = 3600) -> DataFrame:
    """Log lines of fetches that were logged more than ``delay_s`` after they happened."""
    return log.where(C.is_late(delay_s)).select(
        "fetch_id", "page_id", "fetched_at", "logged_at", C.delay_seconds().alias("delay_seconds"))


def run_late_stream(log: DataFrame, out_path: str, checkpoint: str, delay_s: int = 3600) -> StreamingQuery:
    """Side table of late fetches, each once."""
    return run_dedup_stream(late_fetches(log, delay_s), out_path, checkpoint)


def _run_counted(log: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Appends ``count`` of every micro-batch's new fetches, with the batch's number."""

    def handle(lines: DataFrame, batch: int) -> None:
        counts = count(store_new_fetches(lines, batch, f"{path}/fetches"))
        append(counts.withColumn(BATCH, F.lit(batch).cast("long")), f"{path}/counts")

    return run_available(log.writeStream.foreachBatch(handle), checkpoint)


def _read_counts(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """One row per key and batch; a repeated micro-batch has the same ones."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return appended(spark, f"{path}/counts", stored).dropDuplicates([*keys, BATCH])


def read_latest_status(spark: SparkSession, path: str) -> DataFrame:
    """Per page, its newest fetch of all batches and the sums of their counts."""
    newest = F.max(F.struct("fetched_at", "fetch_id", "status")).alias("latest")
    sums = [F.sum(name).alias(name) for name in ("attempts", "failures")]
    return _read_counts(spark, path, LATEST_STATUS_SCHEMA, ["page_id"]).groupBy("page_id").agg(newest, *sums).select(*C.status_columns())


def run_latest_status_stream(log: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keeps per page the outcome of its newest fetch and its attempt counts.

    Each micro-batch stores the sums of its new fetches per page; reading adds
    them up and takes the greatest ``(fetched_at, fetch_id)``, so neither arrival
    order nor the split into batches matters.
    """
    return _run_counted(log, C.latest_status, table_path, checkpoint)


def read_hourly(spark: SparkSession, path: str, allowance_hours: int = 2, finished_only: bool = False) -> DataFrame:
    """Counts per window; ``finished_only`` holds back those for which the log may still bring lines in time.

    A log in order of ``logged_at`` brings none once it has a line from after the allowance.
    """
    stored = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("logged_at", T.TimestampType())])
    rows = _read_counts(spark, path, stored, ["window_end"])
    sums = [F.sum(name).alias(name) for name in ("attempts", "ok", "not_found", "failed", "bytes")]
    windows = rows.groupBy("window_start", "window_end").agg(*sums)
    if finished_only:
        newest = rows.agg(F.max("logged_at")).first()[0]
        windows = windows.withColumn("logged_at", F.lit(newest)).where(~C.in_allowance(allowance_hours)).drop("logged_at")
    return windows


def run_hourly_stream(log: DataFrame, table_path: str, checkpoint: str, allowance_hours: int = 2,
                      hours: int = 1) -> StreamingQuery:
    """Hourly fetch counts, accepting log lines up to ``allowance_hours`` after a window ends.

    Whether a line counts is decided by its own times, never by when it
    arrives, and each micro-batch adds the counts of its new fetches. So the
    table is the same for any arrival order, batch split, restart or replay.
    """
    accepted = log.withColumn("window_end", C.window_end("fetched_at", hours)).where(C.in_allowance(allowance_hours))

    def count(fetches: DataFrame) -> DataFrame:
        newest = F.max("logged_at").alias("logged_at")
        return fetches.groupBy("window_end").agg(*C.window_aggregates(), newest).select(*C.window_columns(hours), "logged_at")

    return _run_counted(accepted, count, table_path, checkpoint)


SESSION_SCHEMA = T.StructType([
    T.StructField("agent", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("fetches", T.LongType()),
    T.StructField("failed", T.LongType()),
])


def read_sessions(spark: SparkSession, path: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions of all batches, those that belong together joined."""
    parts = _read_counts(spark, path, SESSION_SCHEMA, ["agent", "started_at"]).drop(BATCH)
    return C.joined_sessions(parts, ["agent"], gap_minutes)


def run_session_stream(log: DataFrame, table_path: str, checkpoint: str, gap_minutes: int = 30, delay_s: int = 7200) -> StreamingQuery:
    """When each crawler version was at work; fetches logged more than ``delay_s`` late go to the side table ``late``.

    Each micro-batch stores the sessions that its own new fetches make. Parts of a
    session that several batches brought lie no farther apart than its fetches, so
    joining near parts gives the same sessions for any order and batch split.
    """

    def handle(lines: DataFrame, batch: int) -> None:
        store_new_fetches(lines.where(C.is_late(delay_s)), batch, f"{table_path}/late")
        fetches = store_new_fetches(lines.where(~C.is_late(delay_s)), batch, f"{table_path}/fetches")
        append(C.crawler_sessions(fetches, gap_minutes).withColumn(BATCH, F.lit(batch).cast("long")), f"{table_path}/counts")

    return run_available(log.writeStream.foreachBatch(handle), checkpoint)
