"""Draw the documents that look most like a target text collection, by importance weights.

Words and word runs fall into a fixed number of buckets. A bucket's gain says how
much more often the target has it than the corpus; a document's weight is the sum
over its features. Random noise from the document's id turns the highest scores
into a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.llm.textarrays import BLOCK_BYTES
from grimoire.session import shared_dir

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: What separates words: every ASCII character but letters and digits.
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 33


def _whole_texts(column: pa.Array) -> Iterator[pa.Array]:
    """Slices of whole texts with about a megabyte each, so that word lists stay small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield column.slice(first, last - first)
        first = last


def feature_buckets(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of some texts: which text has them, their buckets, and every text's number of words.

    Features are all runs of 1 to ``longest`` words. A run is the run before it and
    one more word: pairs of their numbers tell equal runs apart, and each different
    pair continues its first part's CRC once, so no run is ever put together as text.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=_NO_WORD)
    words, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    encoded, owners = words.filter(filled).dictionary_encode(), owners.filter(filled).to_numpy()
    index = encoded.indices.to_numpy().astype(np.int64)
    vocabulary = [word.encode() for word in encoded.dictionary.to_pylist()]
    sums = np.array([zlib.crc32(word) for word in vocabulary], dtype=np.int64)
    runs = index
    found = [(owners, sums[runs] % buckets)]
    for size in range(2, longest + 1):
        starts = np.flatnonzero(owners[: len(owners) - size + 1] == owners[size - 1 :])
        pairs, numbers = np.unique(runs[starts] * len(vocabulary) + index[starts + size - 1], return_inverse=True)
        before, after = np.divmod(pairs, max(len(vocabulary), 1))
        sums = np.array([zlib.crc32(b" " + vocabulary[word], int(sums[run])) for run, word in zip(before, after, strict=True)], dtype=np.int64)
        runs = np.zeros(len(index), dtype=np.int64)
        runs[starts] = numbers
        found.append((owners[starts], sums[numbers] % buckets))
    return np.concatenate([at for at, _ in found]), np.concatenate([bucket for _, bucket in found]), np.bincount(owners, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends at most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in _whole_texts(batch.column("text")):
                totals += np.bincount(feature_buckets(texts, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(totals[used], pa.int64())})

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between both collections' smoothed shares, rounded down."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], dtype=np.int64)


def _placed(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, each row's number in the order, without bringing all rows into one task.

    The sorted rows are stored, so every row keeps its partition and its position
    there; the partitions' sizes say where each one begins.
    """
    position = F.monotonically_increasing_id()
    rows = rows.orderBy(*order).checkpoint().withColumn("position", position)
    part = F.shiftright("position", _POSITION_BITS)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    place = F.col("before") + F.col("position").bitwiseAND((1 << _POSITION_BITS) - 1) + 1
    return rows.withColumn("part", part).join(offsets, "part").withColumn("place", place).drop("part", "before", "position")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
                     least_words: int = LEAST_WORDS, seed: int = 2024) -> DataFrame:
    """Which of ``docs(doc_id, text)`` to draw so that they resemble ``target(text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``. Of the documents with ``least_words`` or
    more, ``percent`` in a hundred (rounded down) with the highest scores have a
    rank from 1; all others have none. Equal scores go by ``doc_id``. Reruns agree.

    A null or empty text has no words and weight 0. Rows that repeat are each
    scored and ranked; a null id counts as an empty one. Other columns are not
    read, whatever their names. An empty target makes rare words weigh more.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _whole_texts(batch.column("text")):
                owners, found, n_words = feature_buckets(texts, longest, buckets)
                order = np.argsort(owners, kind="stable")
                sums = np.append(0, np.cumsum(gains.take(found[order])))
                bounds = np.searchsorted(owners[order], np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(n_words, pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(sums[bounds]), pa.int64()),
                ], ["doc_id", "n_words", "n_features", "weight"])
                first += len(texts)

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    zero = F.lit(0).cast("long")
    schema = texts.select("doc_id", zero.alias("n_words"), zero.alias("n_features"), zero.alias("weight")).schema
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))
    scored = texts.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise).checkpoint()

    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = _placed(scored, long_enough.desc(), F.col("score").desc(), "doc_id")
    return placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws, with all their columns."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
