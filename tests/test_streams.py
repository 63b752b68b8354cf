"""Streaming jobs: split input, a stop and a restart, against the batch results."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from grimoire.operators import crawl as C
from grimoire.operators import graph as G
from grimoire.plans import extraction as E
from grimoire.plans import searching as S
from grimoire.plans.tables import SCHEMAS, load, stream_files
from grimoire.streaming import crawl as SC
from grimoire.streaming import links as SL
from grimoire.streaming import records as SR


def split_table(src: str, dest: str, parts: int, start: int, stop: int) -> None:
    """Copies row slices ``start..stop`` of ``parts`` equal slices of a table as separate files."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), f"{dest}/part-{i:04d}.parquet")
        time.sleep(0.01)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def run(tmp_path):
    """Feeds a table in two arrivals, running the job after each; returns its output folder."""
    def go(spark, folder, table, job, parts=6):
        src = f"{folder}/{table}.parquet"
        incoming = str(tmp_path / "incoming")
        out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
        split_table(src, incoming, parts, 0, parts // 2)
        job(stream_files(spark, incoming, SCHEMAS[table], files_per_batch=1), out, ckpt)
        split_table(src, incoming, parts, parts // 2, parts)
        job(stream_files(spark, incoming, SCHEMAS[table], files_per_batch=1), out, ckpt)
        return out
    return go


def test_fetch_dedup_stream(spark, sf001, run):
    out = run(spark, sf001, "crawl_log", SC.run_dedup_stream)
    got = spark.read.parquet(out)
    want = C.dedup_fetches(load(spark, sf001, "crawl_log"))
    cols = want.columns
    assert rows(got, *cols) == rows(want, *cols)
    assert got.count() == got.select("fetch_id").distinct().count()


def test_late_arrivals_stream(spark, sf001, run):
    out = run(spark, sf001, "crawl_log", SC.run_late_stream)
    want = []
    seen = set()
    for r in bf.read(sf001, "crawl_log"):
        d = (r["logged_at"] - r["fetched_at"])
        if r["fetch_id"] not in seen and d.total_seconds() > 3600:
            seen.add(r["fetch_id"])
            want.append((r["fetch_id"], r["page_id"], int(d.days * 86400 + d.seconds)))
    assert rows(spark.read.parquet(out), "fetch_id", "page_id", "delay_seconds") == sorted(want)


def test_latest_status_stream(spark, sf001, run):
    out = run(spark, sf001, "crawl_log", SC.run_latest_status_stream)
    got = SC.read_latest_status(spark, out)
    fetches = {r["fetch_id"]: r for r in bf.read(sf001, "crawl_log")}
    per_page = defaultdict(list)
    for r in fetches.values():
        per_page[r["page_id"]].append(r)
    want = []
    for p, fs in per_page.items():
        last = max(fs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        fail = sum(1 for r in fs if r["status"] is None or r["status"] in (429, 404) or r["status"] >= 500)
        want.append((p, last["fetch_id"], last["status"], len(fs), fail))
    assert rows(got, "page_id", "fetch_id", "status", "attempts", "failures") == sorted(want)
    batch = C.latest_status(C.dedup_fetches(load(spark, sf001, "crawl_log")))
    assert rows(got, *batch.columns) == rows(batch, *batch.columns)


def test_hourly_windows_stream(spark, sf001, run):
    out = run(spark, sf001, "crawl_log", SC.run_hourly_stream)
    got = SC.read_hourly(spark, out)
    counts = defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = set()
    for r in bf.read(sf001, "crawl_log"):
        start = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
        end_s = start.timestamp() + 3600
        if r["fetch_id"] in seen or r["logged_at"].timestamp() >= end_s + 7200:
            continue
        seen.add(r["fetch_id"])
        c = counts[int(start.timestamp())]
        st = r["status"]
        c[0] += 1
        c[1] += st == 200
        c[2] += st == 404
        c[3] += st is None or st == 429 or st >= 500
        c[4] += r["bytes"] or 0
    got_d = {int(r["window_start"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp()):
             [r["attempts"], r["ok"], r["not_found"], r["failed"], r["bytes"]] for r in got.collect()}
    assert got_d == dict(counts)
    batch = C.hourly_windows(load(spark, sf001, "crawl_log"))
    assert rows(got, *batch.columns) == rows(batch, *batch.columns)


def test_in_degree_stream(spark, sf001, run):
    out = run(spark, sf001, "page_links", SL.run_in_degree_stream)
    got = SL.read_in_degrees(spark, out)
    want = G.in_degree(G.link_edges(load(spark, sf001, "page_links"))).select("dst", "in_degree")
    assert rows(got, "dst", "in_degree") == rows(want, "dst", "in_degree")


def test_records_stream(spark, sf001, run):
    out = run(spark, sf001, "page_files", SR.run_records_stream, parts=5)
    got = SR.read_records(spark, out)
    want = E.spell_records_build(spark, sf001)
    assert rows(got, *want.columns) == rows(want, *want.columns)


def test_records_stream_late_old_file_does_not_win(spark, sf001, tmp_path):
    """Files arriving newest first still leave the newest record per page."""
    table = pq.read_table(f"{sf001}/page_files.parquet")
    order = sorted(range(table.num_rows), key=lambda i: table["modified_at"][i].as_py(), reverse=True)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for k, chunk in enumerate([order[i:i + 60] for i in range(0, len(order), 60)]):
        pq.write_table(table.take(chunk), str(incoming / f"part-{k:04d}.parquet"))
        time.sleep(0.01)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SR.run_records_stream(stream_files(spark, str(incoming), SCHEMAS["page_files"], 1), out, ckpt)
    want = E.spell_records_build(spark, sf001)
    assert rows(SR.read_records(spark, out), *want.columns) == rows(want, *want.columns)


def test_alerts_stream(spark, sf001, run):
    searches = load(spark, sf001, "saved_searches")
    out = run(spark, sf001, "page_files",
              lambda s, o, c: SR.run_alerts_stream(s, searches, o, c), parts=4)
    got = rows(spark.read.parquet(out), "search_id", "path", "page_id", "name")
    ss = bf.read(sf001, "saved_searches")
    want = sorted((s["search_id"], r["path"], r["page_id"], r["name"]) for r in bf.file_records(sf001)
                  for s in ss if bf.search_matches(r, s))
    assert got == want
    assert len(got) == len(set((a, b) for a, b, _, _ in got))
    assert S.search_match_counts(spark, sf001).count() == len(ss)


def test_repeated_micro_batches_change_nothing(spark, sf0001, tmp_path):
    """A stop after the rows were written makes Spark run the batch again; a stop in between leaves part of them."""
    log = load(spark, sf0001, "crawl_log")
    first, second = log.where("fetch_id % 3 = 0"), log.where("fetch_id % 2 = 0")
    path = str(tmp_path / "fetches")
    brought = SC.store_new_fetches(first, 0, path).count()
    SC.store_new_fetches(second.where("fetch_id % 4 = 0"), 1, path)
    again = SC.store_new_fetches(second, 1, path)
    assert rows(again, "fetch_id") == rows(C.dedup_fetches(second.where("fetch_id % 3 != 0")), "fetch_id")
    assert SC.store_new_fetches(first, 0, path).count() == brought
    assert SC.store_new_fetches(first.limit(0), 2, path).isEmpty()
    want = C.dedup_fetches(first.unionByName(second))
    assert rows(SC.read_fetches(spark, path, log.schema), "fetch_id") == rows(want, "fetch_id")


def test_counts_of_a_repeated_batch_count_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    SC.run_latest_status_stream(stream_files(spark, f"{sf0001}/crawl_log.parquet", SCHEMAS["crawl_log"]), out, str(tmp_path / "c"))
    before = rows(SC.read_latest_status(spark, out), "page_id", "attempts")
    spark.read.parquet(f"{out}/counts").limit(50).write.mode("append").parquet(f"{out}/counts")
    assert rows(SC.read_latest_status(spark, out), "page_id", "attempts") == before


def test_unfinished_windows_can_be_held_back(spark, sf0001, tmp_path):
    log, out = load(spark, sf0001, "crawl_log"), str(tmp_path / "out")
    SC.run_hourly_stream(stream_files(spark, f"{sf0001}/crawl_log.parquet", SCHEMAS["crawl_log"]), out, str(tmp_path / "c"))
    every, finished = (rows(SC.read_hourly(spark, out, finished_only=only), "window_end") for only in (False, True))
    newest = max(r.logged_at for r in log.withColumn("window_end", C.window_end()).where(C.in_allowance()).collect())
    assert finished == [row for row in every if row[0] + dt.timedelta(hours=2) <= newest] and len(finished) < len(every)


def test_alerts_stream_with_shuffled_searches(spark, sf001, tmp_path):
    from grimoire.operators.search import match_saved_searches

    searches = load(spark, sf001, "saved_searches")
    files = stream_files(spark, f"{sf001}/page_files.parquet", SCHEMAS["page_files"])
    alerts = match_saved_searches(SR.X.file_records(files, keep_flag=True), searches.hint("shuffle_hash"), salts=3)
    out = str(tmp_path / "alerts")
    query = (alerts.select(*SR.ALERT_COLUMNS).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = rows(spark.read.parquet(out), "search_id", "path")
    want = rows(spark.read.parquet(str(run_batch_alerts(spark, sf001, tmp_path))), "search_id", "path")
    assert got == want


def run_batch_alerts(spark, folder, tmp_path):
    from grimoire.operators.extract import file_records
    from grimoire.operators.search import match_saved_searches

    out = tmp_path / "batch_alerts"
    recs = file_records(load(spark, folder, "page_files"), keep_flag=True)
    match_saved_searches(recs, load(spark, folder, "saved_searches")).select(*SR.ALERT_COLUMNS).write.parquet(str(out))
    return out


def test_latest_status_stream_any_arrival_order(spark, sf001, tmp_path):
    """Log lines arriving newest first, in small batches, leave the same status table."""
    table = pq.read_table(f"{sf001}/crawl_log.parquet")
    order = sorted(range(table.num_rows), key=lambda i: table["fetched_at"][i].as_py(), reverse=True)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for k, chunk in enumerate([order[i:i + 400] for i in range(0, len(order), 400)]):
        pq.write_table(table.take(chunk), str(incoming / f"part-{k:04d}.parquet"))
        time.sleep(0.01)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SC.run_latest_status_stream(stream_files(spark, str(incoming), SCHEMAS["crawl_log"], 1), out, ckpt)
    want = C.latest_status(C.dedup_fetches(load(spark, sf001, "crawl_log")))
    assert rows(SC.read_latest_status(spark, out), *want.columns) == rows(want, *want.columns)


def test_fetch_log_newest_first(spark, sf001, tmp_path):
    """Files arriving newest first, with a stop between them, give the batch results."""
    incoming = str(tmp_path / "incoming")
    for jobs in (range(4, 1, -1), range(1, -1, -1)):
        for at in jobs:
            split_table(f"{sf001}/crawl_log.parquet", incoming, 5, at, at + 1)
            log = stream_files(spark, incoming, SCHEMAS["crawl_log"], files_per_batch=1)
            SC.run_hourly_stream(log, str(tmp_path / "hourly"), str(tmp_path / "c1"))
            SC.run_dedup_stream(log, str(tmp_path / "fetches"), str(tmp_path / "c2"))
    want = C.hourly_windows(load(spark, sf001, "crawl_log"))
    assert rows(SC.read_hourly(spark, str(tmp_path / "hourly")), *want.columns) == rows(want, *want.columns)
    fetches = SC.read_fetches(spark, str(tmp_path / "fetches"), SCHEMAS["crawl_log"])
    assert rows(fetches, "fetch_id", "fetched_at") == rows(C.dedup_fetches(load(spark, sf001, "crawl_log")), "fetch_id", "fetched_at")


def test_sessions_join_across_batches(spark, sf0001, tmp_path):
    """Files arriving newest first give the same sessions and side table as the whole log at once."""
    incoming = str(tmp_path / "incoming")
    for at in (3, 1, 0, 2):
        split_table(f"{sf0001}/crawl_log.parquet", incoming, 4, at, at + 1)
        SC.run_session_stream(stream_files(spark, incoming, SCHEMAS["crawl_log"], 1), str(tmp_path / "out"), str(tmp_path / "c"), gap_minutes=300)
    log = load(spark, sf0001, "crawl_log")
    want = C.crawler_sessions(C.dedup_fetches(log.where(~C.is_late(7200))), 300)
    cols = ["agent", "started_at", "ended_at", "fetches", "failed"]
    assert rows(SC.read_sessions(spark, str(tmp_path / "out"), 300), *cols) == rows(want, *cols) and want.count() > 3
    late = SC.read_fetches(spark, str(tmp_path / "out" / "late"), log.schema)
    assert rows(late, "fetch_id") == rows(C.late_arrivals(log, 7200), "fetch_id")
