"""Counts and shares that describe a document's form, for quality rules and scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import packed
from grimoire.llm.textarrays import LETTER_BYTES, Block, block_of, byte_set, mix, per_block, span_hashes

#: Frequent words of some languages; their share tells prose from lists and menus.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that it was for on are as with his they at be this".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
#: Classes of characters; a byte beyond ASCII stands for a character of its own class.
CLASSES = {
    "space": b" \t\n\v\f\r",
    "digit": b"0123456789",
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "symbol": b"#*$%&|<>",
    "beyond": bytes(range(192, 256)),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_different")
#: Words inside windows of this length that occur twice count as repeated.
REPEAT_WINDOW = 8

_LENGTHS = np.ones(256, dtype=np.int8)
_LENGTHS[128:192] = 0
_CLASS_TABLES = [byte_set(members) for members in CLASSES.values()]


def repeated_words(block: Block, hashes: np.ndarray) -> np.ndarray:
    """True for words inside a window that the same text has at least twice."""
    starts, found = block.windows(hashes, REPEAT_WINDOW)
    keys = mix(found ^ mix(block.word_owners()[starts].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.append(same, False) | np.append(False, same)]] if len(order) else starts
    edges = np.bincount(twice, minlength=len(hashes) + 1) - np.bincount(twice + REPEAT_WINDOW, minlength=len(hashes) + 1)
    return np.cumsum(edges)[: len(hashes)] > 0


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that have a word, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(block.data == ord("\n"))
    starts = np.unique(np.concatenate([block.text_bounds[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - (block.data[ends - 1] == ord("\n")) if len(ends) else ends
    worded = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    starts, ends = starts[worded], ends[worded]
    owners = np.searchsorted(block.text_bounds, starts, side="right") - 1
    lines = np.bincount(owners, minlength=len(block))
    keys = mix(span_hashes(block.data, starts, ends) ^ mix(owners.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return lines, lines - np.bincount(owners[first], minlength=len(block))


def letter_words(texts: pa.Array) -> Block:
    """Some texts' words of letters and digits, in lower case."""
    return block_of(pc.utf8_lower(pc.fill_null(texts, "")), LETTER_BYTES)


def _common_words(texts: pa.Array) -> np.ndarray:
    """Per text, how often each of WORDS occurs in it, in any case."""
    names = block_of(pa.array(WORDS), LETTER_BYTES).word_hashes()
    order = np.argsort(names)
    joined = letter_words(texts)
    hashes = joined.word_hashes()
    at = np.minimum(np.searchsorted(names[order], hashes), len(names) - 1)
    hit = names[order][at] == hashes
    cells = joined.word_owners()[hit] * len(WORDS) + order[at[hit]]
    return np.bincount(cells, minlength=len(texts) * len(WORDS)).reshape(len(texts), len(WORDS))


def _lists(values: np.ndarray) -> pa.Array:
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel().astype(np.int64)))


def describe_block(rows: pa.RecordBatch, block: Block) -> dict:
    """The columns ``row``, COUNTS and ``classes`` of a block's texts."""
    hashes = block.word_hashes()
    codes = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(_LENGTHS[block.data], out=codes[1:])
    lines, repeated_lines = _lines(block)
    different = np.unique(mix(hashes ^ mix(block.word_owners().astype(np.uint64))), return_index=True)[1]
    classes = np.stack([block.sums(table[block.data]) for table in _CLASS_TABLES], axis=1)
    counts = {
        "n_words": block.word_counts,
        "word_chars": block.sums(codes[block.ends] - codes[block.starts], block.word_bounds),
        "n_symbols": classes[:, list(CLASSES).index("symbol")],
        "n_dup_lines": repeated_lines,
        "n_repeat_words": block.sums(repeated_words(block, hashes), block.word_bounds),
        "n_lines": lines,
        "n_different": np.bincount(block.word_owners()[different], minlength=len(block)),
    }
    return {
        "row": rows.column("row"),
        **{name: pa.array(counts[name].astype(np.int64)) for name in COUNTS},
        "classes": _lists(classes),
    }


def _describe(rows: pa.RecordBatch, block: Block) -> dict:
    return describe_block(rows, block) | {"common": _lists(_common_words(rows.column("text")))}


def describe_documents(docs: DataFrame) -> DataFrame:
    """Measure every whole text of ``docs``: its other columns, then COUNTS, ``classes`` and ``common``.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in 8-word windows
    that the text has at least twice, ``classes`` the characters of each of CLASSES
    and ``common`` the occurrences of each of WORDS. A null text counts as empty.
    Input columns with the names of results are replaced.
    """
    rows = docs.select(packed(docs, ["text", *COUNTS, "classes", "common"]), F.col("text").cast("string").alias("text"))
    zero, many = F.lit(0).cast("long"), F.array().cast("array<bigint>")
    schema = rows.select("row", *(zero.alias(name) for name in COUNTS), many.alias("classes"), many.alias("common")).schema
    return rows.mapInArrow(per_block("text", _describe), schema).select("row.*", *COUNTS, "classes", "common")
