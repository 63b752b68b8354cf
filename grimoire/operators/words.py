"""The word index of page descriptions, and searches by free words over it."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grimoire.functions.text import decode_utf8
from grimoire.operators.extract import latest_records
from grimoire.sources.files import numeric_files

#: A description stands between this marker and the next end marker.
DESCRIPTION_START, DESCRIPTION_END = "<div class='desc'>", "</div>"
#: Everything between words: tags, and what is no letter, combining mark or digit.
_BETWEEN_WORDS = r"<[^>]*>|[^\p{L}\p{M}\p{Nd}<]+|<"
#: Bits for each name in the filter that runs of words pass first, and the most it has in all (four megabytes).
BITS_PER_NAME, MOST_BITS = 16, 1 << 25


def _descriptions(html: Column, start: str, end: str) -> Column:
    return F.regexp_extract_all(html, F.lit(f"(?s){re.escape(start)}(.*?){re.escape(end)}"), 1)


def description_words(html: Column, start: str = DESCRIPTION_START, end: str = DESCRIPTION_END) -> Column:
    """The words of all descriptions of a page in lower case, repeats kept; empty without a description."""
    words = F.flatten(F.transform(_descriptions(html, start, end), lambda text: F.split(text, _BETWEEN_WORDS)))
    return F.transform(F.array_remove(words, ""), lambda word: F.lower(word))


def word_sequence(text: Column) -> Column:
    """The words of any text, split and lower-cased like those of descriptions, joined by single spaces."""
    return F.lower(F.array_join(F.array_remove(F.split(text, _BETWEEN_WORDS), ""), " "))


def page_descriptions(files: DataFrame, start: str = DESCRIPTION_START, end: str = DESCRIPTION_END) -> DataFrame:
    """``page_id, description``: the word sequence of each description in each page's newest file."""
    text = F.translate(decode_utf8("content"), "\r\n", "  ")
    found = numeric_files(files).select("page_id", "modified_at", "path", F.transform(_descriptions(text, start, end), word_sequence).alias("found"))
    newest = latest_records(found, fields=(), extra=("found",))
    return newest.select("page_id", F.explode("found").alias("description")).where("description != ''")


def _may_be_among(known: DataFrame, count: int) -> Callable[[Column], Column]:
    """A test that is true for each of ``known(name)``, and for few other texts.

    Each name sets one bit by its hash. A filter of bounded size holds the bits; with
    very many names more other texts pass, so what passes must still be compared.
    """
    bits = min(MOST_BITS, 64 << max(0, (count * BITS_PER_NAME // 64).bit_length()))

    def spot(text: Column) -> Column:
        return F.pmod(F.xxhash64(text), F.lit(bits))

    def place(text: Column) -> Column:
        return F.shiftright(spot(text), 6).cast("int")

    masks = known.select(place(F.col("name")).alias("place"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(name), {bits}L) & 63 as int))").alias("mask"))
    every = known.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("place"), F.lit(0).cast("long").alias("mask"))
    whole = masks.unionByName(every).groupBy("place").agg(F.bit_or("mask").alias("mask"))
    found = whole.agg(F.array_sort(F.collect_list(F.struct("place", "mask"))).alias("all")).select("all.mask").scalar()
    return lambda text: F.getbit(F.get(found, place(text)), spot(text).bitwiseAND(63).cast("int")) == 1


def name_mentions(descriptions: DataFrame, names: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, name, mentions, linked``: the names of other pages that a page's descriptions contain.

    ``names(page_id, name)`` and ``descriptions`` hold word sequences; a name is
    found wherever all its words follow one another, also inside a longer name.
    ``linked`` tells whether ``links(src_id, dst_id)`` lead from the page to any page
    of that name. ``names`` should be stored.

    Descriptions are cut into runs of as many words as any name has, and equal runs
    and names meet in one join. Names have few different lengths, however many there are.
    Most runs are no name; a small filter drops nearly all of those before the join, so
    they are never shuffled.
    """
    names = names.where("name != ''")
    known = names.select("name").distinct().checkpoint()
    lengths = dict(known.groupBy(F.size(F.split("name", " "))).count().collect())
    may_be_name = _may_be_among(known, sum(lengths.values()))
    words = F.col("words")

    def runs(length: int) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, length), " "))

    split = descriptions.select("page_id", F.split("description", " ").alias("words"))
    every = split.select("page_id", F.explode(F.flatten(F.array(*map(runs, sorted(lengths) or [1])))).alias("name")).where(may_be_name(F.col("name")))
    # Counted before the names are compared: a page's descriptions lie together, so this moves nothing.
    counts = every.groupBy("page_id", "name").agg(F.count("*").alias("mentions"))
    no, yes, none = F.lit(False), F.lit(True), F.lit(0).cast("long").alias("mentions")
    mentions = counts.join(known, "name").select("page_id", "name", "mentions", no.alias("linked"), no.alias("own"))
    own = names.select("page_id", "name", none, no.alias("linked"), yes.alias("own"))
    targets = names.select(F.col("page_id").alias("dst_id"), "name")
    linked = links.select("src_id", "dst_id").distinct().join(targets, "dst_id")
    linked = linked.select(F.col("src_id").alias("page_id"), "name", none, yes.alias("linked"), no.alias("own"))
    both = mentions.unionByName(own).unionByName(linked).groupBy("page_id", "name").agg(
        F.sum("mentions").alias("mentions"), F.bool_or("linked").alias("linked"), F.bool_or("own").alias("own"))
    return both.where("mentions > 0 and not own").drop("own")


def page_words(files: DataFrame, start: str = DESCRIPTION_START) -> DataFrame:
    """``word, page_id, occurrences`` for the descriptions of each page's newest file.

    Line breaks separate words. A file is reduced to its words in the scan's
    stage, so no page bytes are shuffled.
    """
    text = F.translate(decode_utf8("content"), "\r\n", "  ")
    words = numeric_files(files).select("page_id", "modified_at", "path", description_words(text, start).alias("words"))
    newest = latest_records(words, fields=(), extra=("words",))
    return (newest.select("page_id", F.explode("words").alias("word"))
            .groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("occurrences")))


def word_index(counts: DataFrame) -> DataFrame:
    """Add ``pages``, the number of pages that have the word, to the rows of ``page_words``.

    ``counts`` is read twice, so it should be stored. The page counts are
    checkpointed: both sides of the join are then plain shuffles, and adaptive
    execution can split a word that nearly every page has.
    """
    pages = counts.groupBy("word").agg(F.count(F.lit(1)).alias("pages")).checkpoint()
    return counts.join(pages, "word").select("word", "page_id", "occurrences", "pages")


def text_words(text: Column) -> Column:
    """The different words of any text, split and lower-cased like those of descriptions."""
    return F.array_distinct(F.transform(F.array_remove(F.split(text, _BETWEEN_WORDS), ""), lambda word: F.lower(word)))


def best_pages(counts: DataFrame, texts: DataFrame, k: int = 10, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The ``k`` best pages for each of ``texts(text)``: ``text, position, page_id, score``.

    ``counts`` are the stored rows of ``page_words``. A page scores for every word
    that it shares with the text: more for a word that few pages have, and less for
    each further occurrence, the sooner the longer the page is (Okapi BM25 with the
    usual constants). Only the texts' words are looked up; each task then keeps
    the best pages of a text before any are brought together.
    """
    lengths = counts.groupBy("page_id").agg(F.sum("occurrences").alias("length")).checkpoint()
    pages, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    asked = texts.select("text").distinct().select("text", F.explode(text_words(F.col("text"))).alias("word"))
    found = counts.join(asked.select("word").distinct(), "word", "left_semi").checkpoint()
    having = found.groupBy("word").agg(F.count("*").alias("having"))
    rarity = F.log(1 + (pages - F.col("having") + 0.5) / (F.col("having") + 0.5))
    weighed = asked.join(having, "word").select("text", "word", rarity.alias("rarity"))
    damping = saturation * (1 - length_share + length_share * F.col("length") / F.lit(mean))
    gain = F.col("rarity") * (saturation + 1) * F.col("occurrences") / (F.col("occurrences") + damping)
    scores = found.join(lengths, "page_id").join(weighed, "word").groupBy("text", "page_id").agg(F.sum(gain).alias("score"))
    place = F.row_number().over(Window.partitionBy("text").orderBy(F.col("score").desc(), "page_id"))
    return scores.withColumn("position", place).where(F.col("position") <= k).select("text", "position", "page_id", "score")
