"""Benchmark passages in training documents, found through a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import unpacked
from grimoire.session import shared_dir

#: An item is searched for by every run of this many words.
WINDOW_WORDS = 13
#: So many of a window's rarest terms have their postings intersected before texts are compared.
RAREST_TERMS = 3
#: In a proximity match, these terms may each stand this many words nearer or farther.
SLACK_WORDS = 1
#: Up to this many terms (a few megabytes) are broadcast; more are joined by a shuffle.
BROADCAST_TERMS = 50_000
#: A document is contaminated if at least one in this many of its words is hit.
LEAST_SHARE = 20

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z in lower case; none for a null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _NO_WORD), "")


def _bounded(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms(term)`` occurs in ``docs(words)``: ``(term, n)``, without terms that never do."""
    return docs.select(F.explode("words").alias("term")).join(_bounded(terms), "term").groupBy("term").agg(F.count("*").alias("n"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``docs(key, words)`` for ``terms(term)``: one row ``(term, key, position)`` per occurrence."""
    placed = docs.select("key", F.posexplode("words").alias("position", "term"))
    return placed.join(_bounded(terms), "term")


def rarest_terms(items: DataFrame, counts: DataFrame) -> DataFrame:
    """What to look up for ``items(item, words)``: distinct ``(item, terms)``.

    ``terms`` are the rarest terms of a window with their offsets in the item. A
    window with a term that no document has cannot occur and is left out.
    """
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = items.where(F.size("words") > 0).withColumn("first", F.explode(F.sequence(F.lit(0), F.size("words") - size)))
    terms = windows.select("item", "first", F.posexplode(F.slice("words", F.col("first") + 1, size)).alias("at", "term"))
    terms = terms.join(counts, "term", "left").groupBy("item", "first").agg(
        F.min(F.coalesce("n", F.lit(0))).alias("least"),
        F.array_sort(F.collect_list(F.struct("n", (F.col("first") + F.col("at")).alias("offset"), "term"))).alias("terms"),
    )
    return terms.where("least > 0").select("item", F.slice("terms", 1, RAREST_TERMS).alias("terms")).distinct()


def aligned(index: DataFrame, lookups: DataFrame, slack: int = 0) -> DataFrame:
    """Intersect offset-adjusted posting lists, the rarest term's first.

    Returns distinct ``(key, item, start)``: where in a document the item would
    begin for the looked-up terms to stand where they do. With a ``slack``, the
    other terms may stand that many words nearer or farther: a proximity match.
    """
    found = lookups.withColumn("rarest", F.col("terms")[0]).join(index, F.col("rarest.term") == F.col("term"))
    found = found.select("key", "item", "terms", (F.col("position") - F.col("rarest.offset")).alias("start"))
    for rank in range(1, RAREST_TERMS):
        other = F.get("terms", F.lit(rank))
        listed = index.select(F.col("key").alias("in_key"), F.col("term").alias("in_term"), F.col("position").alias("at"))
        single = found.where(other.isNull())
        expected = F.explode(F.sequence(F.col("start") + other["offset"] - slack, F.col("start") + other["offset"] + slack))
        several = found.where(other.isNotNull()).withColumn("expected", expected).join(
            listed, (F.col("key") == F.col("in_key")) & (other["term"] == F.col("in_term")) & (F.col("at") == F.col("expected")), "left_semi"
        ).drop("expected").distinct()
        found = several.unionByName(single)
    return found.select("key", "item", "start").distinct()


def _matched_windows(words: Column, items: Column) -> Column:
    """The windows of aligned items that a document has word for word: start, size and item_id."""

    def windows(item: Column, start: Column) -> Column:
        size = F.least(F.size(item["words"]), F.lit(WINDOW_WORDS))

        def window(first: Column) -> Column:
            same = F.slice(words, start + first + 1, size) == F.slice(item["words"], first + 1, size)
            return F.struct(
                (start + first).alias("start"), size.alias("size"), item["item_id"].alias("item_id"),
                F.when(start + first >= 0, same).otherwise(False).alias("same"),
            )

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(item["words"]) - size), window), lambda window: window["same"])

    return F.flatten(F.transform(items, lambda item: F.flatten(F.transform(item["starts"], lambda start: windows(item, start)))))


def _ids(found: str) -> Column:
    """Different ids in order, without nulls; an empty list for a null."""
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(found, F.isnotnull))), F.array().cast("array<string>"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the rows of ``docs(doc_id, text)`` that hold passages of ``benchmark(item_id, text)``.

    Returns all columns of ``docs`` and a last one, ``overlap``, which replaces one of that name: ``n_words``,
    ``n_hit`` (words inside any run of 13 words that an item also has; a shorter
    item counts as a whole), ``items`` (ids of those items as sorted strings),
    ``contaminated`` (a word is hit, and at least a twentieth of all) and
    ``near_items``. These also have the items with a proximity match: the rarest terms
    of a run, each at most a word from its place, as if one was put in. Null texts
    have no words, and items without words are never found. An item without an id
    hits words but is not listed. Repeated items and rows change nothing.
    """
    shared_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    key = F.xxhash64(F.col("doc_id").cast("string"), text)
    worded = docs.select(key.alias("key"), plain_words(text).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string"), plain_words(F.col("text").cast("string")).alias("words"))
    items = items.withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]).checkpoint()

    terms = items.select(F.explode("words").alias("term")).distinct().checkpoint()
    lookups = rarest_terms(items, term_counts(worded, terms).checkpoint()).checkpoint()
    wanted = lookups.select(F.explode("terms.term").alias("term")).distinct().checkpoint()
    index = postings(worded, wanted).checkpoint()
    starts = aligned(index, lookups, SLACK_WORDS).groupBy("key", "item").agg(F.collect_list("start").alias("starts"))
    starts = starts.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "words", "starts")).alias("items"))

    whole = docs.select(F.struct("*").alias("row"), key.alias("key")).join(starts.hint("shuffle_hash"), "key", "left")
    whole = whole.select("row", "items", plain_words(F.col("row.text").cast("string")).alias("words"))
    matched = F.when(F.col("items").isNotNull(), _matched_windows(F.col("words"), F.col("items")))
    whole = whole.select("row", F.size("words").cast("long").alias("n_words"), F.col("items.item_id").alias("near"), matched.alias("windows"))
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))
    whole = whole.select(
        "row",
        "n_words",
        F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long").alias("n_hit"),
        _ids("windows.item_id").alias("items"),
        _ids("near").alias("near_items"),
    )
    verdict = (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))
    return whole.select(
        *unpacked(docs, ["overlap"]),
        F.struct("n_words", "n_hit", "items", verdict.alias("contaminated"), "near_items").alias("overlap"),
    )
