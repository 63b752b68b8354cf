"""Find texts that are nearly, but not exactly, one of many names.

Comparing every text with every name is out of the question. If at most ``n`` edits
turn a name into a text, then of the name's ``n + 1`` segments one stands unchanged
in the text, near its own place. So texts and names meet on equal segments, and
only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: int, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a name's segment; the last ones are a character longer if need be."""
    short = F.floor(length / segments)
    longer = length - short * segments
    first = F.greatest(F.lit(0), longer - (segments - number))
    return short * number + first, short + (F.lit(number) >= segments - longer).cast("int")


def _probe(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(number), text)


def name_segments(names: DataFrame, max_edits: int) -> DataFrame:
    """``name, probe``: a row for each of the name's ``max_edits + 1`` segments."""
    length = F.length("name")
    parts = [_segment(length, number, max_edits + 1) for number in range(max_edits + 1)]
    probes = [_probe(length, number, F.col("name").substr(start.cast("int") + 1, size.cast("int"))) for number, (start, size) in enumerate(parts)]
    return names.select("name", F.explode(F.array(*probes)).alias("probe"))


def text_probes(texts: DataFrame, max_edits: int) -> DataFrame:
    """``text, probe``: where the segments of a name within ``max_edits`` edits can stand in the text.

    Take the first segment that, with all before it, has no more edits than its
    number. It is unchanged, and its number bounds how far the edits before it moved
    it; the edits after it make up the rest of the difference in length. So a text
    has a few probes for each length a name can have, however long it is.
    """
    size = F.length("text")
    probes = []
    for longer in range(-max_edits, max_edits + 1):
        length = size - longer
        for number in range(max_edits + 1):
            start, width = _segment(length, number, max_edits + 1)
            for moved in range(max(-number, longer - (max_edits - number)), min(number, longer + (max_edits - number)) + 1):
                at = (start + moved).cast("int")
                fits = (length > 0) & (at >= 0) & (at + width <= size)
                probes.append(F.when(fits, _probe(length, number, F.col("text").substr(at + 1, width.cast("int")))))
    return texts.select("text", F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("probe"))


def near_names(texts: DataFrame, names: DataFrame, max_edits: int = 2) -> DataFrame:
    """``text, name, edits`` for every pair of different ``texts(text)`` and ``names(name)`` 1 to ``max_edits`` edits apart.

    An edit inserts, deletes or replaces one character. Texts that equal a name are
    right and left out, and so are empty ones. A text much longer than the longest
    name is near none and makes no probes.
    """
    names = names.where("name != ''").distinct()
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    wrong = texts.where(F.length("text").between(1, longest + max_edits)).distinct().join(names, F.col("text") == F.col("name"), "left_anti")
    pairs = text_probes(wrong, max_edits).join(name_segments(names, max_edits), "probe").select("text", "name")
    edits = F.levenshtein("text", "name", max_edits)
    return pairs.withColumn("edits", edits).where("edits > 0").distinct()
