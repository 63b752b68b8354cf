"""Page-file jobs over the real tables, against plain-Python brute-force versions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from grimoire.plans import extraction as E
from grimoire.plans import searching as S
from grimoire.sources.tables import RECORD_SCHEMA

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_file_records(spark, folder):
    want = sorted((r["path"], r["page_id"], r["levels"], r["name"], r["components"], r["resistant"])
                  for r in bf.file_records(folder))
    got = rows(E.extract_records(spark, folder), "path", "page_id", "levels", "name", "components", "resistant")
    assert got == want


def test_records_table(spark, folder):
    want = sorted((pid, r["levels"], r["name"], r["components"], r["resistant"], r["path"])
                  for pid, r in bf.records(folder).items())
    got = rows(E.spell_records_build(spark, folder), "page_id", "levels", "name", "components", "resistant",
               "source_path")
    assert got == want


def test_records_round_trip(spark, folder):
    stored = E.records_table_write(spark, folder)
    assert stored.schema == RECORD_SCHEMA
    want = sorted((pid, r["levels"], r["name"], r["components"], r["resistant"])
                  for pid, r in bf.records(folder).items())
    assert rows(stored, *RECORD_SCHEMA.fieldNames()) == want


def test_merge_equals_build(spark, folder):
    merged = rows(E.spell_records_merge(spark, folder), "page_id", "name", "source_path", "modified_at")
    built = rows(E.spell_records_build(spark, folder), "page_id", "name", "source_path", "modified_at")
    assert merged == built


def test_flagship_searches(spark, folder):
    recs = bf.records(folder)
    assert rows(S.search_records(spark, folder), "page_id", "name") == sorted(
        (p, r["name"]) for p, r in recs.items() if bf.flagship(r))
    assert rows(S.search_records_sql(spark, folder), "page_id", "name") == sorted(
        (p, r["name"]) for p, r in recs.items() if bf.flagship_sql(r))
    assert rows(S.verbal_arcane_search_job(spark, folder), "page_id", "name") == rows(
        S.search_records(spark, folder), "page_id", "name")
    diff = {(p, "sql_only") for p, r in recs.items() if bf.flagship_sql(r) and not bf.flagship(r)}
    diff |= {(p, "dataframe_only") for p, r in recs.items() if bf.flagship(r) and not bf.flagship_sql(r)}
    assert set(rows(S.search_disagreement(spark, folder), "page_id", "side")) == diff


def test_saved_searches(spark, folder):
    recs = bf.records(folder)
    searches = bf.read(folder, "saved_searches")
    want = sorted((s["search_id"], p, r["name"]) for s in searches for p, r in recs.items()
                  if bf.search_matches(r, s))
    assert rows(S.saved_search_run(spark, folder), "search_id", "page_id", "name") == want
    counts = Counter(s for s, _, _ in want)
    assert dict(rows(S.search_match_counts(spark, folder), "search_id", "matches")) == {
        s["search_id"]: counts.get(s["search_id"], 0) for s in searches}


def test_counts_over_records(spark, folder):
    recs = bf.records(folder)
    assert dict(rows(S.components_counts(spark, folder), "components", "pages")) == Counter(
        r["components"] for r in recs.values())
    levels = defaultdict(lambda: [0, 0])
    for r in recs.values():
        lvl = bf.class_level(r["levels"], "sorcerer/wizard")
        if lvl is not None:
            levels[lvl][0] += 1
            levels[lvl][1] += r["components"] == " V"
    assert {k: [a, b] for k, a, b in rows(S.class_level_counts(spark, folder), "level", "pages", "verbal_only")} == \
        dict(levels)
    names = defaultdict(list)
    for p, r in recs.items():
        if not r["is_blank"] and r["name"] is not None:
            names[r["name"]].append(p)
    dup = {n: sorted(ps) for n, ps in names.items() if len(ps) > 1}
    got = {n: ids for n, k, ids in rows(S.duplicate_spell_names(spark, folder), "name", "pages", "page_ids")}
    assert got == dup
    est = S.approx_distinct_spell_names(spark, folder).first()
    assert est["records"] == sum(len(v) for v in names.values())
    assert abs(est["distinct_names"] - len(names)) <= 0.05 * len(names)


def test_summary_and_quarantine(spark, folder):
    files = bf.read(folder, "page_files")
    recs = bf.records(folder)
    s = E.extraction_summary(spark, folder).first().asDict()
    assert s == {"pages": len(recs), "blank": sum(r["is_blank"] for r in recs.values()),
                 "resistant": sum(r["resistant"] for r in recs.values()),
                 "null_levels": sum(r["levels"] is None for r in recs.values()),
                 "null_names": sum(r["name"] is None for r in recs.values()),
                 "null_components": sum(r["components"] is None for r in recs.values()),
                 "skipped_files": sum(bf.page_id(f["path"]) is None for f in files)}
    want = []
    for f in files:
        pid = bf.page_id(f["path"])
        html = bf.html_of(f["content"])
        try:
            f["content"].decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        fields_ok = all(bf.between(html, a, b) is not None for a, b in
                        [("<B>Level</b>", "</p"), ("heading'><P>", "<"), ("<b>Components</b>", "<")])
        reason = ("bad_name" if pid is None else "empty" if f["length"] == 0 else "bad_utf8" if not valid
                  else "blank" if "Level" not in html else None if fields_ok else "missing_field")
        if reason:
            want.append((f["path"], pid, reason, f["length"]))
    assert rows(E.page_quarantine(spark, folder), "path", "page_id", "reason", "length") == sorted(
        want, key=lambda t: (t[0], t[1] or 0, t[2], t[3]))


def test_versions_and_duplicates(spark, folder):
    files = [f for f in bf.read(folder, "page_files") if bf.page_id(f["path"]) is not None]
    by_page = defaultdict(list)
    for f in files:
        by_page[bf.page_id(f["path"])].append(f)
    want = sorted((p, len(fs), min(f["modified_at"] for f in fs), max(f["modified_at"] for f in fs),
                   len({f["content"] for f in fs}), sum(f["length"] for f in fs)) for p, fs in by_page.items())
    got = rows(E.page_versions(spark, folder), "page_id", "files", "first_modified", "last_modified",
               "distinct_contents", "total_bytes")
    assert [g[:1] + g[1:2] + g[4:] for g in got] == [w[:1] + w[1:2] + w[4:] for w in want]
    latest = {p: max(fs, key=lambda f: (f["modified_at"], f["path"])) for p, fs in by_page.items()}
    groups = defaultdict(list)
    for p, f in latest.items():
        if f["length"] > 0:
            groups[hashlib.sha256(f["content"]).hexdigest()].append(p)
    dup = sorted((p, min(ps), len(ps)) for ps in groups.values() if len(ps) > 1 for p in ps)
    assert rows(E.duplicate_page_content(spark, folder), "page_id", "group_id", "group_size") == dup


def test_single_field_queries_agree_with_records(spark, folder):
    per_file = {r["path"]: r for r in bf.file_records(folder)}
    lv = dict(rows(E.extract_levels(spark, folder), "path", "levels"))
    blank = dict(rows(E.flag_blank(spark, folder), "path", "is_blank"))
    for path, r in per_file.items():
        assert blank[path] == r["is_blank"]
        if not r["is_blank"]:
            assert lv[path] == r["levels"]
    filled = rows(E.fill_blank(spark, folder), "path", "levels", "name", "components", "resistant")
    assert filled == sorted((p, r["levels"], r["name"], r["components"], r["resistant"]) for p, r in per_file.items())


def test_quarantine_keeps_good_files_flowing(spark, folder, tmp_path):
    files = E.page_files(spark, folder)
    _, stored = E.quarantine_job(files, str(tmp_path / "quarantine"), str(tmp_path / "records"))
    good = E.quarantine_reason(files).where("reason IS NULL").drop("page_id", "reason")
    cols = ("page_id", "levels", "name", "components", "resistant", "source_path", "modified_at")
    assert rows(stored, *cols) == rows(E.build_records_table(good, str(tmp_path / "expected")), *cols)


def test_saved_searches_match_alike_broadcast_or_shuffled(spark):
    from grimoire.operators.search import match_saved_searches

    recs = [(1, " sorcerer/wizard 2, cleric 1", " V", False), (2, " sorcerer/wizard 10", " V, S", False),
            (3, "Error", "Error", True), (4, None, None, False), (5, " wizard 3", "", False),
            (6, " cleric 1, sorcerer/wizard 2", " V", False)]
    searches = [(10, "sorcerer/wizard", " V", ["1", "2"]), (11, None, None, None), (12, "wizard", None, ["3"]),
                (13, "sorcerer/wizard", None, []), (14, None, "", None), (15, "cleric", " V", None),
                (16, None, " V, S", ["1"]), (17, "sorcerer/wizard", " V, S", ["1"])]
    rdf = spark.createDataFrame(recs, "page_id bigint, levels string, components string, is_blank boolean")
    sdf = spark.createDataFrame(searches, "search_id bigint, class_name string, components string, "
                                          "levels array<string>")
    want = sorted((s[0], r[0]) for s in searches for r in recs
                  if bf.search_matches(dict(zip(("page_id", "levels", "components", "is_blank"), r)),
                                       dict(zip(("search_id", "class_name", "components", "levels"), s))))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold, salts in ((before, 32), ("-1", 32), ("-1", 3), ("-1", 1)):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            got = sorted((row["search_id"], row["page_id"])
                         for row in match_saved_searches(rdf, sdf, salts=salts).collect())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        assert got == want, (threshold, salts)


def test_records_do_not_depend_on_partitioning(spark, folder):
    from grimoire.operators.extract import build_records

    files = E.page_files(spark, folder)
    cols = ("page_id", "levels", "name", "components", "resistant", "source_path", "modified_at")
    one = rows(build_records(files.coalesce(1)), *cols)
    assert rows(build_records(files.repartition(7)), *cols) == one
    assert rows(build_records(files.repartition(3, "length")), *cols) == one
    assert len({r[0] for r in one}) == len(one)


def test_merge_accepts_paths_without_a_valid_date(spark):
    paths = ["file:/data/2026/02/31/f1/5", "file:/data/undated/6", "file:/data/2026/03/01/f1/7", "a/2026/05/01/f/8"]
    dates = spark.createDataFrame([(p,) for p in paths], "path string").select(E.arrival_date().alias("d")).collect()
    assert [str(r.d) for r in dates] == ["None", "None", "2026-03-01", "2026-05-01"]
