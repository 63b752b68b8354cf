"""Sources and sinks: page files from disk, declared record tables, stored tables read back."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.errors import AnalysisException

from grimoire.functions.text import is_numeric_name
from grimoire.operators import crawl as C
from grimoire.plans.streams_sql import LATE_FETCHES_SQL
from grimoire.plans.tables import load
from grimoire.sources import files as S
from grimoire.sources.tables import RECORD_SCHEMA, conform, read_table, record_table, register_view, write_results


def test_binary_files_become_page_rows(spark, tmp_path):
    # Made-up page files: a page, a non-UTF-8 page, a page in a dated folder and a note.
    pages = {"12": b"<B>Level</b> sorcerer/wizard 1</p>", "7": b"a\xffb", "2026/04/01/x/3": b"\r\nLevel",
             "notes.txt": b"not a page"}
    for name, data in pages.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    files = S.read_binary_files(spark, str(tmp_path))
    assert files.columns == ["path", "modified_at", "length", "content"]
    got = {os.path.relpath(r["path"].removeprefix("file:"), tmp_path): (r["length"], bytes(r["content"]))
           for r in files.collect()}
    assert got == {k: (len(v), v) for k, v in pages.items()}
    scanned = sorted((r["page_id"], bytes(r["content"])) for r in S.scan_pages(files, max_id=10).collect())
    assert scanned == [(3, b"\r\nLevel"), (7, b"a\xffb")]
    only_pages = S.read_binary_files(spark, str(tmp_path), glob="[0-9]*")
    assert only_pages.count() == 3
    (tmp_path / "5").write_bytes(b"")
    files = S.read_binary_files(spark, str(tmp_path))
    assert files.count() == len(pages)
    refilled = S.scan_pages(files, max_id=7, fill_missing=True)
    assert sorted(r["page_id"] for r in refilled.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_scan_fills_missing_ids_as_blank_pages(spark, sf0001):
    files = load(spark, sf0001, "page_files")
    filled = S.scan_pages(files, max_id=3, fill_missing=True)
    ids = sorted(r["page_id"] for r in filled.where("path IS NULL").collect())
    present = {r["page_id"] for r in S.scan_pages(files, max_id=3).collect()}
    assert ids == sorted({1, 2, 3} - present)


def test_page_table_round_trip(spark, sf0001, tmp_path):
    files = load(spark, sf0001, "page_files")
    out = write_results(files, str(tmp_path / "pages"))
    back = S.read_page_table(spark, out)
    assert back.schema == S.PAGE_FILE_SCHEMA
    key = lambda r: (r["path"], r["modified_at"], r["length"], bytes(r["content"]))
    assert sorted(map(key, back.collect())) == sorted(map(key, files.collect()))


def test_record_table_declared_schema_and_views(spark, tmp_path):
    rows = [(1, " sorcerer/wizard 2", "Pale Ward ", " V", True), (2, None, None, None, False),
            (3, "Error", "Error", "Error", False)]
    table = record_table(spark, rows)
    assert table.schema == RECORD_SCHEMA
    wider = table.selectExpr("CAST(page_id AS INT) AS page_id", "levels", "name", "components", "resistant",
                             "'x' AS extra")
    assert conform(wider, RECORD_SCHEMA).schema == RECORD_SCHEMA
    register_view(table, "records_under_test")
    with pytest.raises(AnalysisException):
        register_view(table, "records_under_test", replace=False)
    assert spark.sql("SELECT count(*) AS n FROM records_under_test WHERE components = ' V'").first()["n"] == 1
    out = write_results(table, str(tmp_path / "records"))
    assert sorted(read_table(spark, out, RECORD_SCHEMA).collect()) == sorted(table.collect())


def test_numeric_names(spark):
    df = spark.createDataFrame([("12",), ("012",), ("12.bak",), ("",), ("99999999999999999999999",), ("1 ",)], "n string")
    got = [r["ok"] for r in df.select(is_numeric_name("n").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False]


def test_batch_late_arrivals(spark, data_root):
    folder = f"{data_root}/odd"
    got = sorted(tuple(r) for r in C.late_arrivals(load(spark, folder, "crawl_log")).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW crawl_log AS SELECT * FROM '{folder}/crawl_log.parquet'")
    want = sorted((r[0], r[1], r[2].replace(tzinfo=None), r[3].replace(tzinfo=None), r[4])
                  for r in con.execute(LATE_FETCHES_SQL).fetchall())
    assert got == want
