"""Column expressions: markers, levels, file names, decoding, dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from grimoire.functions.text import (between, class_level, decode_utf8, file_name, has_between,
                                     page_id_of, remove_line_breaks, utc_date)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_between_first_start_next_end(spark):
    v = F.col("v")
    assert one(spark, between(v, "<a>", "<"), "x<a>one<b><a>two<") == "one"
    assert one(spark, between(v, "<a>", "</p"), "<a> bard 1</p>") == " bard 1"
    assert one(spark, between(v, "<a>", "<"), "<a><") == ""
    assert one(spark, between(v, "<a>", "<"), "no start < here") is None
    assert one(spark, between(v, "<a>", "</p"), "<a> no end") is None
    assert one(spark, between(v, "<a>", "<"), None) is None
    # the end marker is searched only after the start marker
    assert one(spark, between(v, "S", "<"), "< S x<") == " x"


def test_has_between(spark):
    v = F.col("v")
    assert one(spark, has_between(v, "<a>", "<"), "<a>x<") is True
    assert one(spark, has_between(v, "<a>", "<"), "<<a>x") is False
    assert one(spark, has_between(v, "<a>", "<"), None) is False


def test_class_level(spark):
    v = F.col("v")
    cls = "sorcerer/wizard"
    assert one(spark, class_level(v, cls), " bard 1, sorcerer/wizard 2") == "2"
    assert one(spark, class_level(v, cls), " sorcerer/wizard 10") == "1"
    assert one(spark, class_level(v, cls), " sorcerer/wizard 7, sorcerer/wizard 2") == "7"
    assert one(spark, class_level(v, cls), " Sorcerer/Wizard 3") is None
    assert one(spark, class_level(v, cls), " wizard 3") is None
    assert one(spark, class_level(v, cls), " sorcerer/wizard ") is None
    assert one(spark, class_level(v, cls), "Error") is None
    assert one(spark, class_level(v, cls), None) is None


def test_file_names_and_ids(spark):
    p = F.col("v")
    assert one(spark, file_name(p), "file:/data/spells/2026/01/01/f1/17") == "17"
    assert one(spark, page_id_of(file_name(p)), "file:/x/00012") == 12
    for name in ["notes", "index.html", "12.bak", "", "1 2", "12\n", "99999999999999999999999"]:
        assert one(spark, page_id_of(file_name(p)), "file:/x/" + name) is None, name


def test_line_breaks_removed_without_separator(spark):
    assert one(spark, remove_line_breaks(F.col("v")), "a\r\nb\rc\nd e") == "abcd e"


def test_decode_replaces_maximal_invalid_subparts(spark):
    cases = [b"a\xffb", b"\xe2\x82", b"\xe2\x82\xac", b"\xf0\x9f\x98x", b"\xed\xa0\x80", b"", b"\xc3\xa9\r\n"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, b binary")
    got = {r["i"]: r["s"] for r in df.select("i", decode_utf8("b").alias("s")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == c.decode("utf-8", "replace")


def test_decode_agrees_with_python_on_random_bytes(spark):
    import random

    # Made-up byte strings: valid, truncated, overlong, surrogate and stray sequences mixed.
    pieces = [b"a", b"\xff", b"\xc3\xa9", b"\xe2\x82", b"\xe2\x82\xac", b"\xf0\x9f\x98", b"\xf0\x9f\x98\x80",
              b"\xed\xa0\x80", b"\xc0\xaf", b"\x80", b"\xf4\x90\x80\x80", b"\xe0\x80\x80", b"\r\n",
              b"\xf8\x88\x80\x80\x80", b"\xe0\xa0", b"\xf1\x80\x80", b"\xef\xbf\xbd", b"Level"]
    rnd = random.Random(7)
    cases = [b"".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8)))
             + bytes(rnd.randint(0, 255) for _ in range(rnd.randint(0, 4))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(cases)), "i int, b binary")
    got = dict(df.select("i", decode_utf8("b")).collect())
    bad = [c for i, c in enumerate(cases) if got[i] != c.decode("utf-8", "replace")]
    assert bad == []
    # An ASCII marker occurs in the raw bytes exactly when it occurs in the repaired text.
    raw = df.select("i", F.col("b").cast("string").contains("Level").alias("raw"),
                    decode_utf8("b").contains("Level").alias("text"))
    assert raw.where("raw <> text").count() == 0
    assert raw.where("raw").count() > 0


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.createDataFrame([(ts,)], "v timestamp").select(utc_date("v").alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2026, 3, 1)


def test_class_index_reads_every_entry(spark):
    from grimoire.operators.search import class_index
    rows = [(1, " sorcerer/wizard 3, cleric 2"),
            (2, " sorcerer/wizard 10,  druid  4 , bard"),   # a whole level, spaces, an entry without one
            (3, " wizard 2, sorcerer/wizard 7, sorcerer/wizard 2,"),  # a class twice, a trailing comma
            (4, "Error"),                                    # a blank record
            (5, None),
            (6, " <i>hexblade</i> 5, see text"),             # inner tags stay part of the class
            (7, " loreseeker/sage 99999999999")]             # a level too large for an int
    df = spark.createDataFrame(rows, "page_id bigint, levels string")
    got = sorted(tuple(r) for r in class_index(df).collect())
    assert got == [(1, 1, "sorcerer/wizard", 3), (1, 2, "cleric", 2),
                   (2, 1, "sorcerer/wizard", 10), (2, 2, "druid", 4),
                   (3, 1, "wizard", 2), (3, 2, "sorcerer/wizard", 7), (3, 3, "sorcerer/wizard", 2),
                   (6, 1, "<i>hexblade</i>", 5), (7, 1, "loreseeker/sage", None)]


def test_marker_expressions_agree_with_python_on_random_text(spark):
    import random

    import brute_force as bf

    pieces = ["<B>Level</b>", "</p", "<", "sorcerer/wizard ", "sorcerer/wizard", "1", "10", " ", "é", "�", "x",
              "<b>Level</b>", "Level"]
    rnd = random.Random(11)
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 7))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r for r in df.select(
        "i", between("t", "<B>Level</b>", "</p").alias("b"), has_between("t", "<B>Level</b>", "<").alias("h"),
        class_level("t", "sorcerer/wizard").alias("c")).collect()}
    for i, t in enumerate(texts):
        want_b = bf.between(t, "<B>Level</b>", "</p") if t is not None else None
        want_h = t is not None and bf.between(t, "<B>Level</b>", "<") is not None
        want_c = bf.class_level(t, "sorcerer/wizard") if t is not None else None
        assert (got[i]["b"], got[i]["h"], got[i]["c"]) == (want_b, want_h, want_c), t
