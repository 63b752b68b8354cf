"""Jobs that depend on the order of rows, against plain Python on made-up rows.

The time buckets are shorter than the gaps between some rows and longer than
others, so results cross bucket borders in every way.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

from pyspark.sql import functions as F

from grimoire.operators import crawl as C
from grimoire.operators import extract as X
from grimoire.operators import graph as G
from grimoire.operators import search as Q
from grimoire.operators.runs import as_of
from grimoire.operators.spelling import near_names
from grimoire.operators.words import _may_be_among, description_words, name_mentions

START = dt.datetime(2026, 3, 1)


def made_up_fetches(count: int = 400) -> list[tuple]:
    draw = random.Random(5)
    status = [200, 200, 304, 404, 429, 500, 503, None, None]
    return [(n, draw.choice([1, 1, 1, 2, 3]), draw.choice(status),
             START + dt.timedelta(minutes=20 * draw.randrange(600)), draw.choice("abc")) for n in range(count)]


FETCHES = "fetch_id bigint, page_id bigint, status int, fetched_at timestamp, agent string"


def test_outages_are_the_longest_runs_of_failures(spark):
    fetches = made_up_fetches()
    runs, run = [], []
    for fetch in sorted(fetches, key=lambda f: (f[3], f[0])):
        if fetch[2] is None or fetch[2] >= 500:
            run.append(fetch)
            continue
        runs.append((run, fetch[3]))
        run = []
    runs.append((run, None))
    want = {(r[0][0], r[0][3], r[-1][3], end, len(r), len({f[1] for f in r})) for r, end in runs if len(r) >= 2}
    df = spark.createDataFrame(fetches, FETCHES)
    for seconds in (60, 86_400, 10 ** 9):
        assert {tuple(row) for row in C.outages(df, bucket_seconds=seconds).collect()} == want, seconds
    assert C.outages(df.where("false")).count() == 0


def test_retries_credit_the_earliest_success_within_a_day(spark):
    fetches = made_up_fetches() + [(1000, 9, 200, START, "never fails")]
    want = {f[4]: [0, 0, 0] for f in fetches}
    for fetch in fetches:
        if fetch[2] is None or fetch[2] == 429 or fetch[2] >= 500:
            want[fetch[4]][0] += 1
            later = [f for f in fetches if f[1] == fetch[1] and f[2] == 200
                     and dt.timedelta(0) < f[3] - fetch[3] <= dt.timedelta(days=1)]
            if later:
                want[fetch[4]][1] += 1
                want[min(later, key=lambda f: (f[3], f[0]))[4]][2] += 1
    got = C.retry_outcomes(spark.createDataFrame(fetches, FETCHES)).collect()
    assert {r.agent: [r.failures, r.recovered, r.rescues] for r in got} == want
    assert {r.agent: r.recovered_share for r in got} == {a: n[1] / n[0] if n[0] else None for a, n in want.items()}


def test_record_history_finds_every_version(spark):
    draw = random.Random(7)
    records = [(draw.choice([1, 1, 1, 2]), f"f{n:03d}", START + dt.timedelta(hours=7 * draw.randrange(60)),
                draw.choice(["cleric 1", None]), "Name", draw.choice([" V", None]), False) for n in range(150)]
    want = {}
    for page in (1, 2):
        versions = []
        for record in sorted((r for r in records if r[0] == page), key=lambda r: r[2:0:-1]):
            if not versions or versions[-1][0] != record[3:]:
                versions.append([record[3:], record[2], 0])
            versions[-1][2] += 1
        for n, (fields, since, files) in enumerate(versions):
            until = versions[n + 1][1] if n + 1 < len(versions) else None
            want[page, n + 1] = (*fields, since, until, files)
    schema = ("page_id bigint, path string, modified_at timestamp, levels string, name string, components string, "
              "resistant boolean")
    df = spark.createDataFrame(records, schema)
    for seconds in (3600, 86_400, 10 ** 9):
        got = {(r.page_id, r.version): tuple(r)[2:] for r in X.record_history(df, bucket_seconds=seconds).collect()}
        assert got == want, seconds


def test_link_depth_is_breadth_first_distance(spark):
    draw = random.Random(3)
    links = [(draw.randrange(40), draw.randrange(80)) for _ in range(90)] + [(n, n + 1) for n in range(100, 112)]
    links += [(5, 100), (5, 5), (0, 5), (0, 5), (200, 201), (300, None)]
    depths, waiting = {0: 0}, deque([0])
    while waiting:
        at = waiting.popleft()
        for src, dst in links:
            if src == at and dst is not None and dst not in depths:
                depths[dst] = depths[at] + 1
                waiting.append(dst)
    ids = {v for link in links for v in link if v is not None}
    df = spark.createDataFrame(links, "src_id bigint, dst_id bigint")
    graph = G.link_vertices(df), G.link_edges(df)
    assert {r.id: r.depth for r in G.link_depth(*graph, start=0).collect()} == {i: depths.get(i) for i in ids}
    assert max(depths.values()) >= 13
    assert {r.depth for r in G.link_depth(*graph, start=-1).collect()} == {None}


def test_class_level_search_reads_whole_entries(spark):
    levels = {1: " sorcerer/wizard 10, cleric 1", 2: "wizard 3", 3: "sorcerer/wizard 3 ,sorcerer/wizard  02", 4: None,
              5: "Error", 6: "sorcerer/wizard 99999999999", 7: "Sorcerer/wizard 1", 8: "sorcerer/wizard 4th"}
    df = spark.createDataFrame([(k, "n", v) for k, v in levels.items()], "page_id bigint, name string, levels string")
    assert [tuple(r) for r in Q.class_level_search(df).collect()] == [(3, "n", 2)]
    assert [r.page_id for r in Q.class_level_search(df, lowest=5, highest=10).collect()] == [1]


def test_description_words_split_at_tags_and_punctuation(spark):
    html = ("<div class='desc'>Fire<b>ball</b>, �Étude 3d6<br</div> outside <div class='desc'>fire > x</div>"
            "<div class='desc'>never closed")
    df = spark.createDataFrame([(html,), ("plain",), (None,), ("<div class='desc'>" + "-" * 50_000 + "a</div>",)], "html string")
    got = [r.words for r in df.select(description_words(df.html).alias("words")).collect()]
    assert got == [["fire", "ball", "étude", "3d6", "br", "fire", "x"], [], None, ["a"]]


def test_as_of_finds_the_last_version_across_buckets(spark):
    draw = random.Random(3)

    def at():
        return START + dt.timedelta(minutes=draw.randrange(4000))

    versions = [(draw.choice([1, 1, 2]), at(), f"v{n}") for n in range(60)]
    rows = [(n, draw.choice([1, 1, 2, 3]), at()) for n in range(300)] + [(900, 1, versions[0][1]), (901, 2, START - dt.timedelta(days=9))]
    want = {n: max(((since, name) for other, since, name in versions if other == key and since <= when), default=None) for n, key, when in rows}
    known = spark.createDataFrame(versions, "key int, since timestamp, name string")
    asked = spark.createDataFrame(rows, "n int, key int, asked timestamp")
    for seconds in (60, 7200, 10 ** 9):
        got = as_of(asked, "asked", known, "since", ["key"], seconds).collect()
        assert {r.n: tuple(r.version) if r.version else None for r in got} == want
    assert as_of(asked, "asked", known.limit(0), "since").where("version is not null").isEmpty()


def _edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    names = {"".join(draw.choices("abcé𝒳 ", k=draw.randint(1, 12))) for _ in range(150)} | {"a", "ab", "Fireball", "Fire Ball"}
    texts = {"".join(draw.choices("abcé𝒳 ", k=draw.randint(1, 14))) for _ in range(150)} | {"", "x" * 5000, "ifreball", "Fireball", "bc"}
    for name in sorted(names)[:100]:
        changed = list(name)
        for _ in range(draw.randint(1, 3)):
            changed[draw.randrange(len(changed)):draw.choice([0, 1]) or None] = draw.choice(["", "a", "é"])
            changed = changed or ["a"]
        texts.add("".join(changed))
        spoiled = list(name)
        spoiled[draw.randrange(len(spoiled))] = draw.choice(["", "c", "bb", "𝒳"])
        texts.add("".join(spoiled))
    frames = [spark.createDataFrame([(x,) for x in sorted(rows)] * 2 + [(None,)], f"{column} string") for rows, column in ((texts, "text"), (names, "name"))]
    for most in (1, 2, 3):
        want = {(t, n, _edits(t, n)) for t in texts - names - {""} for n in names if abs(len(t) - len(n)) <= most}
        assert sorted(tuple(r) for r in near_names(*frames, most).collect()) == sorted(row for row in want if row[2] <= most)


def test_page_sketches_answer_any_range_of_days(spark):
    draw = random.Random(3)
    fetches = [(n, 1 if n % 3 else draw.randrange(9_000), START + dt.timedelta(minutes=draw.randrange(40 * 1440))) for n in range(20_000)]
    day = START.date()
    ranges = [(day + dt.timedelta(days=a), day + dt.timedelta(days=b)) for a, b in [(0, 0), (3, 9), (-400, 2), (5, 900), (-9, -1), (50, 60), (8, 4), (3, 9)]]
    sketches = C.daily_page_sketches(spark.createDataFrame(fetches, "fetch_id bigint, page_id bigint, fetched_at timestamp")).checkpoint()
    asked = spark.createDataFrame(ranges, "first_day date, last_day date")
    got = {(r.first_day, r.last_day): (r.fetches, r.pages) for r in C.pages_in_ranges(sketches, asked).collect()}
    assert set(got) == set(ranges)
    for (first, last), (count, pages) in got.items():
        inside = [page for _, page, at in fetches if first <= at.date() <= last]
        assert count == len(inside)
        assert abs(pages - len(set(inside))) <= max(2, 0.05 * len(set(inside)))
    empty = C.pages_in_ranges(sketches.where("false"), asked).collect()
    assert {(r.fetches, r.pages) for r in empty} == {(0, 0)} and len(empty) == len(set(ranges))


def test_field_changes_compare_neighbouring_files(spark):
    def file(path, page, hours, fields, blank=False):
        return path, page, START + dt.timedelta(hours=hours), blank, fields

    versions = spark.createDataFrame([
        file("c", 1, 30, [("Range", "far"), ("Note", "x")]), file("a", 1, 0, [("Range", "near"), ("Note", "x"), ("Note", "")]),
        file("b", 1, 1, [], True), file("d", 1, 30, [("Note", "x"), ("Range", "far")]), file("e", 1, 90, []), file("f", 2, 0, [("Range", "near")]),
    ], "path string, page_id bigint, modified_at timestamp, is_blank boolean, fields array<struct<label:string,value:string>>")
    want = {("c", "Range", 1, "near", "far"), ("c", "Note", 2, "", None), ("e", "Note", 1, "x", None), ("e", "Range", 1, "far", None)}
    for seconds in (60, 86_400, 10 ** 9):
        got = X.field_changes(versions, seconds).collect()
        assert {(r.path, r.label, r.occurrence, r.old_value, r.new_value) for r in got} == want and len(got) == len(want)


def test_names_are_found_word_after_word(spark):
    descriptions = spark.createDataFrame([(1, "fire ball fire ball fire"), (1, "ball"), (2, "a fire"), (3, "aa aa aa")], "page_id bigint, description string")
    names = spark.createDataFrame([(2, "fire"), (4, "ball fire"), (5, "fire ball fire"), (6, "aa aa"), (7, "ball fire"), (8, "")], "page_id bigint, name string")
    links = spark.createDataFrame([(1, 7), (1, 7), (3, 2), (1, None)], "src_id bigint, dst_id bigint")
    got = {tuple(row) for row in name_mentions(descriptions, names, links).collect()}
    assert got == {(1, "fire", 3, False), (1, "ball fire", 2, True), (1, "fire ball fire", 2, False), (3, "aa aa", 2, False)}
    assert name_mentions(descriptions, names.where("false"), links).count() == 0


def test_few_other_runs_are_compared_with_names(spark):
    known = spark.createDataFrame([(f"name {n}",) for n in range(500)], "name string")
    others = spark.createDataFrame([(f"other {n}",) for n in range(5000)], "name string")
    may_be_name = _may_be_among(known, 500)
    assert known.where(may_be_name(F.col("name"))).count() == 500
    assert others.where(may_be_name(F.col("name"))).count() < 1000


def test_link_depth_follows_long_chains(spark):
    edges = [(n, n + 1) for n in range(45)] + [(45, 100 + n) for n in range(30)] + [(100 + n, 200) for n in range(30)]
    graph = spark.createDataFrame([(n,) for n in {v for edge in edges for v in edge}], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint")
    depths = {r.id: r.depth for r in G.link_depth(*graph, start=0).collect()}
    assert depths == {n: n for n in range(46)} | {100 + n: 46 for n in range(30)} | {200: 47}
