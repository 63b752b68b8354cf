"""Long passages that an earlier document already has, found through super-k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import column, other_names
from grimoire.llm.textarrays import Block, blocks, mix, per_block
from grimoire.session import shared_dir

#: Passages count from this many words in a row.
WINDOW_WORDS = 50
#: A window travels to the bucket of its smallest run of this many words.
MINIMISER_WORDS = 12
#: A bucket with more runs than this gets single windows, which Spark combines before they move.
BUCKET_RUNS = 5_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def super_kmers(block: Block, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share a minimiser: first window, window after the last, minimiser."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < WINDOW_WORDS:
        return none, none, none.astype(np.uint64)
    grams = np.full(len(hashes) - MINIMISER_WORDS + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    starts, found = block.windows(hashes, MINIMISER_WORDS)
    grams[starts] = found
    least = _sliding_least(grams, WINDOW_WORDS - MINIMISER_WORDS + 1)
    owners = block.word_owners()
    windows = np.flatnonzero(owners[: len(least)] == owners[WINDOW_WORDS - 1 :])
    least, owners = least[windows], owners[windows]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owners[1:] != owners[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(windows))
    return windows[firsts], windows[lasts - 1] + 1 if len(windows) else none, least[firsts]


def _find_runs(rows: pa.RecordBatch, block: Block) -> dict:
    firsts, _, minimisers = super_kmers(block, block.word_hashes())
    owners = pa.array(block.word_owners()[firsts])
    return {
        "key": rows.column("key").take(owners),
        "doc_id": rows.column("doc_id").take(owners),
        "minimiser": pa.array(minimisers.view(np.int64)),
    }


def _wanted(rows: pa.RecordBatch, block: Block, minimisers: str) -> tuple[np.ndarray, ...]:
    """Hashes of all words, and the super-k-mers whose minimisers the row's list names."""
    hashes = block.word_hashes()
    firsts, lasts, found = super_kmers(block, hashes)
    owners = block.word_owners()[firsts]
    lists = rows.column(minimisers)
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    named = mix(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.repeat(np.arange(len(rows)), sizes).astype(np.uint64))
    keep = np.isin(mix(found ^ owners.astype(np.uint64)), named)
    return hashes, firsts[keep], lasts[keep], found[keep], owners[keep]


def _pack_runs(rows: pa.RecordBatch, block: Block) -> dict:
    _, firsts, lasts, minimisers, owners = _wanted(rows, block, "narrow")
    taken = pa.array(owners)
    return {
        "minimiser": pa.array(minimisers.view(np.int64)),
        "doc_id": rows.column("doc_id").take(taken),
        "key": rows.column("key").take(taken),
        "first": pa.array(firsts - block.word_bounds[owners]),
        "words": pa.array(
            [block.word_text(a, b + WINDOW_WORDS - 1) for a, b in zip(firsts, lasts, strict=True)], pa.binary()
        ).cast(pa.string()),
    }


def _single_windows(rows: pa.RecordBatch, block: Block) -> dict:
    hashes, firsts, lasts, minimisers, owners = _wanted(rows, block, "wide")
    starts, found = block.windows(hashes, WINDOW_WORDS)
    sizes = lasts - firsts
    at = np.repeat(firsts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(sizes) else firsts
    owners = np.repeat(owners, sizes)
    taken = pa.array(owners)
    return {
        "minimiser": pa.array(np.repeat(minimisers, sizes).view(np.int64)),
        "window": pa.array(found[np.searchsorted(starts, at)].view(np.int64)),
        "doc_id": rows.column("doc_id").take(taken),
        "key": rows.column("key").take(taken),
        "first": pa.array(at - block.word_bounds[owners]),
    }


def _repeats_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that a smaller document also has, from packed runs sorted by minimiser and document.

    Only whole buckets are looked at; an unfinished one waits for the next batch.
    """
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        rows = table.to_batches()[0] if len(table) else batch
        minimisers = rows.column("minimiser").to_numpy()
        whole = int(np.searchsorted(minimisers, minimisers[-1])) if len(rows) else 0
        waiting = rows.slice(whole)
        yield from _repeats(rows.slice(0, whole))
    if waiting is not None:
        yield from _repeats(waiting)


def _repeats(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The sort that finds them: equal windows of a bucket meet, the smallest document first."""
    minimisers = rows.column("minimiser").to_numpy()
    done = 0
    while done < len(rows):
        to = min(len(rows), done + 4 * BUCKET_RUNS)
        to = len(rows) if to == len(rows) else int(np.searchsorted(minimisers, minimisers[to], side="left"))
        part = rows.slice(done, to - done)
        done = to
        owners, firsts, windows = [], [], []
        for first, _, block in blocks(part.column("words")):
            starts, found = block.windows(block.word_hashes(), WINDOW_WORDS)
            owner = block.word_owners()[starts]
            owners.append(owner + first)
            firsts.append(starts - block.word_bounds[owner])
            windows.append(found)
        owner, first, window = map(np.concatenate, (owners, firsts, windows))
        keys = mix(window ^ mix(part.column("minimiser").to_numpy().view(np.uint64), 1)[owner])
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], part.column("doc_id").to_numpy()[owner[order]]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        smallest = np.repeat(ids[heads], np.diff(np.append(heads, len(keys))))
        hit = np.sort(order[ids > smallest])
        if not len(hit):
            continue
        new = np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))
        begin = hit[new]
        end = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
        offset = part.column("first").to_numpy()[owner[begin]]
        yield pa.RecordBatch.from_pydict(
            {
                "key": part.column("key").take(pa.array(owner[begin])),
                "start": pa.array(offset + first[begin]),
                "stop": pa.array(offset + first[end] + WINDOW_WORDS),
            }
        )


def _cut(rows: pa.RecordBatch, block: Block) -> pa.RecordBatch:
    """The rows with the spans' words taken out of the text, and the counts of words."""
    spans = rows.column("spans")
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = spans.flatten()
    base = np.repeat(block.word_bounds[:-1], sizes)
    edges = np.zeros(len(block.starts) + 1, dtype=np.int64)
    np.add.at(edges, flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64) + base, 1)
    np.add.at(edges, flat.field("stop").to_numpy(zero_copy_only=False).astype(np.int64) + base, -1)
    removed = np.cumsum(edges)[:-1] > 0
    text = rows.column("text")
    if removed.any():
        owners = block.word_owners()
        until = np.append(block.starts[1:], 0)
        final = np.append(owners[1:] != owners[:-1], True)
        until[final] = block.text_bounds[owners[final] + 1]
        edges = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.add.at(edges, block.starts[removed], 1)
        np.add.at(edges, until[removed], -1)
        kept = np.cumsum(edges)[:-1] == 0
        bounds = np.concatenate([[0], np.cumsum(kept)])[block.text_bounds].astype(np.int64)
        cut = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(bounds), pa.py_buffer(block.data[kept])).cast(text.type)
        text = pa.compute.if_else(pa.compute.is_null(text), text, cut)
    counts = {"n_words": pa.array(block.word_counts), "n_removed": pa.array(block.sums(removed, block.word_bounds))}
    return pa.RecordBatch.from_pydict({"rest": rows.column("rest"), "text": text, **counts})


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out of ``docs`` every word of a 50-word window that a document with a smaller id also has.

    Returns the rows with their ``text`` cut, the white space around what stays
    as it was, and a last column ``repeats``: ``n_words`` before the cut and
    ``n_removed``. Words are separated by white space and compared unchanged.
    Windows are judged on the input. A null text stays null and has no words. A
    row without an id is neither cut nor a source; rows that share an id never
    cut each other. An id that is no whole number counts as none. All other columns
    pass through, but for one called ``repeats``, which is replaced.

    Neighbouring windows share their smallest 12-word run most of the time, and
    such a series travels to that run's bucket as one string. Only runs whose
    bucket holds several documents travel at all. Where a passage is so common
    that its bucket is large, single window hashes go instead, and Spark takes
    their smallest document before it moves them.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").try_cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.struct(*map(column, (name for name in docs.columns if name != "text"))).alias("rest"),
    )
    runs = rows.where("doc_id is not null").select("doc_id", "text", "key")
    runs = runs.mapInArrow(per_block("text", _find_runs), "key long, doc_id long, minimiser long")
    buckets = runs.groupBy("minimiser").agg(F.count("*").alias("runs"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    buckets = buckets.where("least < most").select("minimiser", (F.col("runs") > BUCKET_RUNS).alias("is_wide")).checkpoint()
    lists = runs.join(buckets, "minimiser").groupBy("key")
    lists = lists.agg(
        F.collect_set(F.when(~F.col("is_wide"), F.col("minimiser"))).alias("narrow"),
        F.collect_set(F.when(F.col("is_wide"), F.col("minimiser"))).alias("wide"),
    )
    told = rows.join(lists.hint("shuffle_hash"), "key")

    packed = told.mapInArrow(per_block("text", _pack_runs), "minimiser long, doc_id long, key long, first long, words string")
    packed = packed.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
    spans = packed.mapInArrow(_repeats_in_buckets, "key long, start long, stop long")

    single = told.where(F.size("wide") > 0).mapInArrow(
        per_block("text", _single_windows), "minimiser long, window long, doc_id long, key long, first long"
    ).checkpoint()
    earliest = single.groupBy("minimiser", "window").agg(F.min("doc_id").alias("earliest")).checkpoint()
    later = single.join(earliest, ["minimiser", "window"]).where("doc_id > earliest")
    spans = spans.unionByName(later.select("key", F.col("first").alias("start"), (F.col("first") + WINDOW_WORDS).alias("stop")))

    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    schema = rows.select("rest", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    cut = rows.join(spans.hint("shuffle_hash"), "key", "left").mapInArrow(per_block("text", _cut), schema)
    columns = [F.col("text") if name == "text" else F.col("rest")[name].alias(name) for name in other_names(docs, ["repeats"])]
    return cut.select(*columns, F.struct("n_words", "n_removed").alias("repeats"))
