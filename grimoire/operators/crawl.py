"""The fetch log: deduplication, outcomes per page, hourly monitoring, latency.

These are the batch forms of the streaming jobs in ``grimoire.streaming``; the
stream jobs reuse the same column expressions, so batch and stream agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grimoire.functions.text import utc_date
from grimoire.operators.runs import as_of, time_bucket, with_running_count

HOUR_MICROS = 3_600_000_000


def dedup_fetches(log: DataFrame) -> DataFrame:
    """One row per fetch attempt: a redelivered log line repeats its whole row."""
    return log.dropDuplicates(["fetch_id"])


def delay_seconds(fetched_at: str = "fetched_at", logged_at: str = "logged_at") -> Column:
    """Whole seconds, rounded down, from the fetch to its log line."""
    micros = F.unix_micros(F.col(logged_at)) - F.unix_micros(F.col(fetched_at))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_late(delay_s: int = 3600) -> Column:
    """The log line arrived more than ``delay_s`` seconds after the fetch."""
    micros = F.unix_micros(F.col("logged_at")) - F.unix_micros(F.col("fetched_at"))
    return micros > F.lit(delay_s * 1_000_000)


def late_arrivals(log: DataFrame, delay_s: int = 3600) -> DataFrame:
    """Fetches logged more than ``delay_s`` after they happened, once each.

    The filter runs before the deduplication, so only late lines are shuffled.
    """
    late = log.where(is_late(delay_s)).select("fetch_id", "page_id", "fetched_at", "logged_at")
    return dedup_fetches(late).select("fetch_id", "page_id", "fetched_at", "logged_at",
                                      delay_seconds().alias("delay_seconds"))


def is_failure(status: Column, not_found_fails: bool) -> Column:
    """Timeouts (null status), 429 and 5xx, and 404 when ``not_found_fails``."""
    test = status.isNull() | (status == 429) | (status >= 500)
    if not_found_fails:
        test = test | (status == 404)
    return test


def status_aggregates() -> list[Column]:
    """Aggregates of a page's fetches: latest outcome, attempts, failures.

    The latest fetch is the ``max`` of ``(fetched_at, fetch_id, status)``, an
    order-independent pick that also combines on the map side.
    """
    return [F.max(F.struct("fetched_at", "fetch_id", "status")).alias("latest"),
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(is_failure(F.col("status"), True), 1)).alias("failures")]


def status_columns() -> list[Column]:
    return [F.col("page_id"), F.col("latest.fetch_id").alias("fetch_id"), F.col("latest.status").alias("status"),
            F.col("latest.fetched_at").alias("fetched_at"), "attempts", "failures"]


def latest_status(fetches: DataFrame) -> DataFrame:
    """Per page: its most recent fetch (ties by fetch id), attempts and failures."""
    return fetches.groupBy("page_id").agg(*status_aggregates()).select(*status_columns())


def window_end(ts: str = "fetched_at", hours: int = 1) -> Column:
    """The end of the UTC-aligned tumbling window of ``hours`` holding ``ts``."""
    size = hours * HOUR_MICROS
    start = F.floor(F.unix_micros(F.col(ts)) / F.lit(size)) * F.lit(size)
    return F.timestamp_micros((start + F.lit(size)).cast("bigint"))


def in_allowance(allowance_hours: int = 2) -> Column:
    """The fetch was logged before its window's end plus the allowance."""
    return F.unix_micros(F.col("logged_at")) < F.unix_micros(F.col("window_end")) + F.lit(allowance_hours * HOUR_MICROS)


def window_aggregates() -> list[Column]:
    status = F.col("status")
    return [F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(status == 200, 1)).alias("ok"),
            F.count(F.when(status == 404, 1)).alias("not_found"),
            F.count(F.when(is_failure(status, False), 1)).alias("failed"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")]


def window_columns(hours: int = 1) -> list[Column]:
    start = F.timestamp_micros(F.unix_micros(F.col("window_end")) - F.lit(hours * HOUR_MICROS))
    return [start.alias("window_start"), "window_end", "attempts", "ok", "not_found", "failed", "bytes"]


def hourly_windows(log: DataFrame, allowance_hours: int = 2, hours: int = 1) -> DataFrame:
    """Per window of fetch time: attempts, successes, not found, failures and bytes.

    A fetch counts once, and only if logged before its window's end plus the
    allowance. The rule is on the row's own times, so the result does not
    depend on the order the log lines arrive in.
    """
    counted = (log.withColumn("window_end", window_end("fetched_at", hours))
               .where(in_allowance(allowance_hours)))
    return (dedup_fetches(counted).groupBy("window_end").agg(*window_aggregates())
            .select(*window_columns(hours)))


def latency_quantiles(fetches: DataFrame, probabilities=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per status (null its own group): attempts and approximate latency percentiles.

    ``percentile_approx`` keeps a mergeable summary per group, so a status
    holding most of the fetches is combined partially on every task.
    """
    q = F.percentile_approx("elapsed_ms", list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    agg = fetches.groupBy("status").agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return agg.select("status", "attempts", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def agent_daily_status(fetches: DataFrame) -> DataFrame:
    """Per crawler version and UTC day of the fetch: outcomes, latency and volume.

    ``fetches`` holds one row per fetch attempt. The grouping keys are few and
    some hold most fetches, so the aggregation combines partially on every
    task and only one row per key and task is shuffled.
    """
    status = F.col("status")
    return (fetches.groupBy("agent", utc_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(status == 200, 1)).alias("ok"),
                 F.count(F.when(status == 304, 1)).alias("not_modified"),
                 F.count(F.when(status == 404, 1)).alias("not_found"),
                 F.count(F.when(is_failure(status, False), 1)).alias("failures"),
                 F.avg("elapsed_ms").alias("mean_elapsed_ms"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def outages(fetches: DataFrame, min_fetches: int = 2, bucket_seconds: int = 600) -> DataFrame:
    """Times when the site was down: runs of at least ``min_fetches`` neighbouring failed fetches of any pages.

    ``fetches`` holds one row per attempt, ordered by ``fetched_at, fetch_id``. A
    timeout or a status of 500 and above is a failure; any other status shows
    that the site answered. All failures between two answers have the same
    number of answers before them, and so has the answer that ends them, so one
    aggregation by that number gives the runs. No task sorts more than the
    fetches of ``bucket_seconds``.
    """
    answered = ~(F.col("status").isNull() | (F.col("status") >= 500))
    rows = fetches.select("fetch_id", "page_id", "fetched_at", answered.alias("answered"),
                          time_bucket("fetched_at", bucket_seconds).alias("bucket"))
    counted = with_running_count(rows, "answered", ["fetched_at", "fetch_id"], "bucket")
    run = F.col("running") - F.col("answered").cast("long")
    failed = ~F.col("answered")
    per_page = counted.groupBy(run.alias("run"), F.when(failed, F.col("page_id")).alias("page_id")).agg(
        F.min(F.when(failed, F.struct("fetched_at", "fetch_id"))).alias("first"),
        F.max(F.when(failed, F.col("fetched_at"))).alias("last"),
        F.min(F.when(~failed, F.col("fetched_at"))).alias("ended_at"),
        F.count_if(failed).alias("fetches"))
    return (per_page.groupBy("run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last_failed_at"),
                 F.min("ended_at").alias("ended_at"), F.sum("fetches").alias("fetches"),
                 F.count("page_id").alias("pages"))
            .where(F.col("fetches") >= min_fetches)
            .select(F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("started_at"),
                    "last_failed_at", "ended_at", "fetches", "pages"))


def retry_outcomes(fetches: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per crawler version: failed fetches, how many a later success recovered, and successes that did so.

    A failed fetch (timeout, 429, 500 and above) is recovered by the page's
    earliest later fetch with status 200, by any version, at most
    ``within_hours`` after it; ties go to the smallest fetch id. A page's
    fetches are split into spans of that length. The first success of a span is
    also put at the end of the span before, so each span finds its recoveries
    alone and a page that is fetched all the time is not one task's work.
    """
    span = within_hours * 3600
    times = F.unix_micros("fetched_at").alias("at")
    success = F.when(F.col("status") == 200, F.struct("at", "fetch_id", "agent")).alias("success")
    rows = (fetches.select("*", times, time_bucket("fetched_at", span).alias("span"))
            .select("page_id", "span", "at", "agent", is_failure(F.col("status"), False).alias("failed"), success))
    rows = rows.where(F.col("failed") | F.col("success").isNotNull())
    firsts = rows.groupBy("page_id", "span").agg(F.min("success").alias("success")).where("success is not null")
    firsts = firsts.select("page_id", (F.col("span") - 1).alias("span"), F.col("success.at").alias("at"),
                           F.col("success.agent").alias("agent"), F.lit(False).alias("failed"), "success")
    later = (Window.partitionBy("page_id", "span").orderBy(F.col("at").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    found = rows.unionByName(firsts).withColumn("next", F.min("success").over(later)).where("failed")
    in_time = F.col("next.at") - F.col("at") <= F.lit(span * 1_000_000)
    rescuer = F.when(in_time, F.struct(F.col("next.agent").alias("agent")))
    found = found.select("agent", rescuer.alias("rescuer"))

    def counts(agent: str, failures: Column, recovered: Column, rescues: Column) -> list[Column]:
        return [F.col(agent).alias("agent"), failures.cast("long").alias("failures"),
                recovered.cast("long").alias("recovered"), rescues.cast("long").alias("rescues")]

    none, one = F.lit(0), F.lit(1)
    parts = (fetches.select("agent").distinct().select(counts("agent", none, none, none))
             .unionByName(found.select(counts("agent", one, F.col("rescuer").isNotNull(), none)))
             .unionByName(found.where("rescuer is not null").select(counts("rescuer.agent", none, none, one))))
    sums = parts.groupBy("agent").agg(*(F.sum(name).alias(name) for name in ("failures", "recovered", "rescues")))
    share = F.when(F.col("failures") > 0, F.col("recovered") / F.col("failures"))
    return sums.select("agent", "failures", "recovered", share.alias("recovered_share"), "rescues")


def fetched_versions(fetches: DataFrame, files: DataFrame) -> DataFrame:
    """For each fetch, its page's newest file at that time: ``fetch_id, page_id, fetched_at, path, modified_at``.

    ``files`` holds ``page_id, modified_at, path``. A fetch from before the first
    file has a null ``path`` and ``modified_at``.
    """
    known = as_of(fetches.select("fetch_id", "page_id", "fetched_at"), "fetched_at", files, "modified_at", ["page_id"])
    return known.select("fetch_id", "page_id", "fetched_at", "version.path", "version.modified_at")


def saved_in_outages(files: DataFrame, found: DataFrame) -> DataFrame:
    """The ``files(path, modified_at)`` written between an outage's start and its end, with that outage.

    Outages never overlap, so only the last one that began before a file was
    written can hold it, however long it lasts. One without an end holds all later files.
    """
    last = as_of(files.select("path", "modified_at"), "modified_at", found.select("started_at", "first_fetch_id", "ended_at"), "started_at")
    inside = F.col("version").isNotNull() & (F.col("version.ended_at").isNull() | (F.col("modified_at") < F.col("version.ended_at")))
    return last.where(inside).select("path", "modified_at", "version.first_fetch_id", "version.started_at")


def status_cube(fetches: DataFrame) -> DataFrame:
    """Fetches and distinct pages by ``agent``, ``status`` and ``day``, with all subtotals and the total.

    ``all_agents``, ``all_statuses`` and ``all_days`` tell a subtotal from a group of
    real nulls, such as the timeouts. Fetches are first counted per page, so each
    grouping counts its pages as rows and no task holds a set of pages.
    """
    names = ["agent", "status", "day"]
    counted = fetches.groupBy("agent", "status", utc_date("fetched_at").alias("day"), "page_id").agg(F.count("*").alias("fetches"))
    sets = [[name for at, name in enumerate(names) if choice >> at & 1] for choice in range(8)]
    flags = [F.grouping(name).cast("boolean").alias(flag) for name, flag in zip(names, ("all_agents", "all_statuses", "all_days"), strict=True)]
    per_page = counted.groupingSets([["page_id", *chosen] for chosen in sets], "page_id", *names).agg(*flags, F.sum("fetches").alias("fetches"))
    keys = [*names, "all_agents", "all_statuses", "all_days"]
    return per_page.groupBy(*keys).agg(F.sum("fetches").alias("fetches"), F.count("*").alias("pages"))


def daily_page_sketches(fetches: DataFrame, log2_size: int = 14) -> DataFrame:
    """``day, fetches, pages``: each UTC day's fetches, and a HyperLogLog sketch of the pages fetched.

    A sketch takes at most about ``2 ** log2_size`` bytes. With the default, estimates
    are off by 0.8% on average; small numbers are nearly exact.
    """
    return fetches.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count("*").alias("fetches"), F.hll_sketch_agg("page_id", F.lit(log2_size)).alias("pages"))


def pages_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fetches and estimated distinct pages of each of ``ranges(first_day, last_day)``, from daily sketches alone.

    Both days belong to the range, and a page fetched on several of its days counts
    once. A range without fetches has 0 in both columns.
    """
    ends = ["first_day", "last_day"]
    ranges = ranges.select(*ends).distinct()
    first, last = (F.lit(day).cast("date") for day in sketches.agg(F.min("day"), F.max("day")).first())
    begin, end = F.greatest("first_day", first), F.least("last_day", last)
    days = ranges.where(begin <= end).select(*ends, F.explode(F.sequence(begin, end)).alias("day"))
    found = days.join(sketches, "day").groupBy(*ends).agg(
        F.sum("fetches").alias("fetches"), F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("pages"))
    return ranges.join(found, ends, "left").fillna(0, ["fetches", "pages"])


def joined_sessions(parts: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join ``parts(started_at, ended_at, fetches, failed)`` of equal ``keys`` that are at most ``gap_minutes`` apart."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.unix_micros("started_at") - F.unix_micros(before) > gap_minutes * 60_000_000)
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("session", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed")).drop("session")


def crawler_sessions(fetches: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Per crawler version, its runs of fetches without a pause of more than ``gap_minutes``.

    Fetches are first joined within short spans of time, which leaves a few parts of
    each; so a version that makes most fetches is many tasks' work.
    """
    one, failed = F.lit(1).cast("long"), is_failure(F.col("status"), False).cast("long")
    parts = fetches.select("agent", F.col("fetched_at").alias("started_at"), F.col("fetched_at").alias("ended_at"), one.alias("fetches"),
                           failed.alias("failed"), time_bucket("fetched_at", bucket_seconds).alias("bucket"))
    return joined_sessions(joined_sessions(parts, ["agent", "bucket"], gap_minutes).drop("bucket"), ["agent"], gap_minutes)
