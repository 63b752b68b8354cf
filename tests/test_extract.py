"""Record extraction and the flagship searches on invented pages."""

from __future__ import annotations

import datetime as dt

import pytest

from grimoire.operators import extract as X
from grimoire.operators import search as Q
from grimoire.sources.files import PAGE_FILE_SCHEMA, decode_pages, read_binary_files, scan_pages

# An invented spell page in the layout the extractor reads.
BASE = ("<div class='heading'><P>Quiet Step</p></div>\n"
        "<P><B>Level</b> bard 1, sorcerer/wizard 2</p>\n"
        "<P><b>Components</b> V</p>\n"
        "<P><b>Spell Resistance</b> yes</p>\n")
BASE_RECORD = (" bard 1, sorcerer/wizard 2", "Quiet Step", " V", True)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def files_df(spark, pages):
    """Page file rows for (page_id, html) pairs; bytes are UTF-8 unless given as bytes."""
    rows = []
    for i, (pid, html) in enumerate(pages):
        content = html if isinstance(html, bytes) or html is None else html.encode("utf-8")
        content = b"" if content is None else content
        rows.append((f"file:/data/spells/2026/01/01/f{i:011d}/{pid}", T0, len(content), content))
    return spark.createDataFrame(rows, PAGE_FILE_SCHEMA)


def record_of(spark, html):
    rec = X.file_records(files_df(spark, [(1, html)])).first()
    return (rec["levels"], rec["name"], rec["components"], rec["resistant"])


def searches(spark, pages):
    recs = X.build_records(files_df(spark, pages)).select("page_id", "levels", "name", "components", "resistant")
    a = sorted(r["page_id"] for r in Q.search(recs).collect())
    b = sorted(r["page_id"] for r in Q.search_records_sql(recs, "test_records").collect())
    return a, b


CASES = [
    # (change to the base page, expected record or None for unchanged, flagship match, SQL match)
    ("none", BASE, None, True, True),
    ("crlf inside class", BASE.replace("sorcerer/wizard", "sorcerer/\r\nwizard"), None, True, True),
    ("second heading", BASE + "<div class='heading'><P>Ascended Quiet Step</p></div>", None, True, True),
    ("decoy label first", "<b>Level</b> 9</p>" + BASE, None, True, True),
    ("components V, S", BASE.replace("</b> V<", "</b> V, S<"), (BASE_RECORD[0], "Quiet Step", " V, S", True), False, False),
    ("components V or S", BASE.replace("</b> V<", "</b> V or S<"), (BASE_RECORD[0], "Quiet Step", " V or S", True), False, False),
    ("components V unspaced", BASE.replace("</b> V<", "</b>V<"), (BASE_RECORD[0], "Quiet Step", "V", True), False, False),
    ("level 0", BASE.replace("wizard 2", "wizard 0"), (" bard 1, sorcerer/wizard 0", "Quiet Step", " V", True), False, False),
    ("level 5", BASE.replace("wizard 2", "wizard 5"), (" bard 1, sorcerer/wizard 5", "Quiet Step", " V", True), False, False),
    ("level 10", BASE.replace("wizard 2", "wizard 10"), (" bard 1, sorcerer/wizard 10", "Quiet Step", " V", True), True, True),
    ("wizard only", BASE.replace(" bard 1, sorcerer/wizard 2", " wizard 2"), (" wizard 2", "Quiet Step", " V", True), False, False),
    ("class twice", BASE.replace(" bard 1, sorcerer/wizard 2", " sorcerer/wizard 7, sorcerer/wizard 2"),
     (" sorcerer/wizard 7, sorcerer/wizard 2", "Quiet Step", " V", True), False, True),
    ("resistance Yes", BASE.replace("</b> yes", "</b> Yes"), BASE_RECORD[:3] + (False,), True, True),
    ("resistance no", BASE.replace("</b> yes", "</b> no"), BASE_RECORD[:3] + (False,), True, True),
    ("resistance removed", BASE.replace("<P><b>Spell Resistance</b> yes</p>\n", ""), BASE_RECORD[:3] + (False,), True, True),
    ("resistance no and yes", BASE.replace("</b> yes", "</b> no and yes"), BASE_RECORD, True, True),
    ("named Spell Resistance", BASE.replace("Quiet Step", "Spell Resistance"),
     (BASE_RECORD[0], "Spell Resistance", " V", False), True, True),
    ("no Level", BASE.replace("Level", "Lvl"), ("Error", "Error", "Error", False), False, False),
    ("lower-case level only", BASE.replace("Level", "level"), ("Error", "Error", "Error", False), False, False),
    ("empty", "", ("Error", "Error", "Error", False), False, False),
    ("components label removed", BASE.replace("<b>Components</b>", "<b>Parts</b>"),
     (BASE_RECORD[0], "Quiet Step", None, True), False, False),
    ("bad bytes in name", BASE.encode().replace(b"Quiet", b"Qu\xffet"),
     (BASE_RECORD[0], "Qu�et Step", " V", True), True, True),
]


@pytest.mark.parametrize("label,html,expected,q1,q2", CASES, ids=[c[0] for c in CASES])
def test_unit_cases(spark, label, html, expected, q1, q2):
    assert record_of(spark, html) == (expected or BASE_RECORD)
    a, b = searches(spark, [(7, html)])
    assert a == ([7] if q1 else [])
    assert b == ([7] if q2 else [])


def test_same_page_under_two_ids(spark):
    assert searches(spark, [(3, BASE), (4, BASE)]) == ([3, 4], [3, 4])


def test_null_content_is_blank(spark):
    df = spark.createDataFrame([("file:/x/5", T0, None, None)], PAGE_FILE_SCHEMA)
    rec = X.file_records(df).first()
    assert (rec["levels"], rec["name"], rec["components"], rec["resistant"]) == ("Error", "Error", "Error", False)


def test_one_record_per_file_and_latest_per_page(spark):
    old = BASE.replace("Quiet Step", "Old Step")
    rows = [("file:/d/2026/01/01/f1/9", T0, old), ("file:/d/2026/01/02/f2/9", T0 + dt.timedelta(days=2), BASE),
            ("file:/d/2026/01/03/f3/9", T0 + dt.timedelta(days=1), old),
            ("file:/d/2026/01/01/f4/notes", T0, BASE)]
    df = spark.createDataFrame([(p, t, len(h), h.encode()) for p, t, h in rows], PAGE_FILE_SCHEMA)
    assert X.file_records(df).count() == 3
    latest = X.build_records(df).collect()
    assert len(latest) == 1 and latest[0]["name"] == "Quiet Step"
    assert latest[0]["source_path"] == "file:/d/2026/01/02/f2/9"


def test_ties_on_time_go_to_greatest_path(spark):
    rows = [("file:/d/a/9", BASE.replace("Quiet", "A")), ("file:/d/b/9", BASE.replace("Quiet", "B"))]
    df = spark.createDataFrame([(p, T0, len(h), h.encode()) for p, h in rows], PAGE_FILE_SCHEMA)
    assert X.build_records(df).first()["name"] == "B Step"


def test_merge_keeps_newest_and_is_idempotent(spark):
    day1 = files_df(spark, [(1, BASE), (2, BASE)])
    table = X.build_records(day1)
    newer = spark.createDataFrame(
        [("file:/d/2026/02/01/f9/1", T0 + dt.timedelta(days=31), 10, BASE.replace("Quiet", "New").encode()),
         ("file:/d/2025/01/01/f8/2", T0 - dt.timedelta(days=365), 10, BASE.replace("Quiet", "Stale").encode()),
         ("file:/d/2026/02/01/f7/3", T0, 10, BASE.encode())], PAGE_FILE_SCHEMA)
    once = X.merge_latest(table, X.build_records(newer))
    twice = X.merge_latest(once, X.build_records(newer))
    names = {r["page_id"]: r["name"] for r in once.collect()}
    assert names == {1: "New Step", 2: "Quiet Step", 3: "Quiet Step"}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_file_cases_from_disk(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "1").write_bytes(b"a\r\nb\rc\nd\xffe")
    (folder / "2").write_bytes(b"")
    (folder / "10").write_bytes(b"x")
    (folder / "notes").write_bytes(b"y")
    files = read_binary_files(spark, str(folder))
    got = {r["page_id"]: r["html"] for r in X.join_lines(decode_pages(scan_pages(files, max_id=2))).collect()}
    assert got == {1: "abcd�e"}
    filled = scan_pages(files, max_id=2, fill_missing=True)
    assert sorted(r["page_id"] for r in filled.collect()) == [1, 2]
    recs = X.extract_records(decode_pages(filled))
    rec2 = [r for r in recs.collect() if r["page_id"] == 2][0]
    assert rec2["levels"] == "Error" and rec2["resistant"] is False
    assert sorted(r["page_id"] for r in scan_pages(files).collect()) == [1, 10]


def test_extraction_is_narrow(spark):
    """Per-file extraction is one stage: no shuffle and no Python in the plan."""
    plan = X.file_records(files_df(spark, [(1, BASE)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
