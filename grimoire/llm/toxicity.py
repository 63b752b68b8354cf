"""Toxic documents by a chain of linear classifiers over their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import unpacked
from grimoire.llm.textarrays import LETTER_BYTES, Block, blocks

#: A model learns from at most this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 10_000
FOLDS = 5
#: So many words whose share differs most between a category's texts and the others become features.
FEATURES = 1_500
#: A feature's two shares must differ by this many standard errors.
LEAST_DEVIATION = 3.0
_BUCKET_BITS = 20


@dataclass
class LinearModel:
    """Weights of hashed words, of earlier categories' log-odds, and a constant."""

    words: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    constant: float

    def log_odds(self, owners: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << _BUCKET_BITS)
        table[self.words] = self.weights
        return self.constant + earlier @ self.chained + np.bincount(owners, table[words], len(earlier))


@dataclass
class ToxicityChain:
    """One linear model per category, in order, and the last one's threshold."""

    categories: tuple[str, ...]
    models: list[LinearModel]
    threshold: float


def _distinct_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash bucket of every different word of each text."""
    words = (block.word_hashes() >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    pairs = np.unique((block.word_owners() << _BUCKET_BITS) | words)
    return pairs >> _BUCKET_BITS, pairs & ((1 << _BUCKET_BITS) - 1)


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, block in blocks(pc.utf8_lower(batch.column("text")), LETTER_BYTES):
            owners, words = _distinct_words(block)
            bounds = pa.array(np.searchsorted(owners, np.arange(len(block) + 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(bounds, pa.array(words.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("labels").slice(first, last - first), lists], ["labels", "words"])


def _fit(owners: np.ndarray, words: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression on words weighted by their log-ratio, with a small ridge."""
    n, positive = len(labels), int(labels.sum())
    constant = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if positive in (0, n):
        return LinearModel(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(earlier.shape[1]), constant)
    size = 1 << _BUCKET_BITS
    total = np.bincount(words, minlength=size)
    inside = np.bincount(words, labels[owners], size)
    share, other = (inside + 0.5) / (positive + 1), (total - inside + 0.5) / (n - positive + 1)
    mean = (total + 1) / (n + 2)
    deviation = np.abs(share - other) / np.sqrt(mean * (1 - mean) * (1 / positive + 1 / (n - positive)))
    best = np.argsort(-deviation, kind="stable")[:FEATURES]
    best = best[deviation[best] >= LEAST_DEVIATION]
    ratio = np.log(share[best] / other[best])

    column = np.full(size, -1)
    column[best] = np.arange(len(best))
    used = column[words] >= 0
    rows, columns = owners[used], column[words[used]]
    values = ratio[columns]
    dense = np.column_stack([earlier, np.ones(n)])
    weights = np.zeros(len(best) + dense.shape[1])
    weights[-1] = constant

    def apply(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * w[columns], n) + dense @ w[len(best) :]

    def gather(error: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(columns, values * error[rows], len(best)), error @ dense])

    ridge = np.append(np.full(len(weights) - 1, 1.0), 0.0)
    step = np.ones(len(weights))
    for _ in range(12):
        step = gather(apply(step / np.linalg.norm(step)))
    rate = 1 / (0.3 * np.linalg.norm(step) + 1)
    ahead, last = weights.copy(), weights
    for turn in range(100):
        error = 1 / (1 + np.exp(-apply(ahead))) - labels
        weights = ahead - rate * (gather(error) + ridge * ahead)
        ahead, last = weights + turn / (turn + 3) * (weights - last), weights
    chained = weights[len(best) : -1]
    return LinearModel(best, weights[: len(best)] * ratio, chained, float(weights[-1]))


def _best_threshold(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1 score, in the middle of the gap below the last accepted row."""
    if not labels.any():
        return float("inf")
    order = np.argsort(-log_odds)
    hits = np.cumsum(labels[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    last = int(np.argmax(score))
    return float((log_odds[order[last]] + log_odds[order[min(last + 1, len(order) - 1)]]) / 2)


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> ToxicityChain:
    """Learn ``categories``, 0/1 columns of ``labels(doc_id, ...)``, one after the other.

    Each later model also sees the earlier categories' log-odds. In training these
    come from models that did not see the document (five folds), so later models
    learn how far to trust them. Only TRAINING_DOCUMENTS labelled documents are used,
    a bounded sample that is broadcast, so no text is shuffled to find them.
    Labels that are null or without an id are ignored; without any toxic label nothing is toxic.
    """
    known = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
    known = known.select(F.col("doc_id"), F.array(*(F.col(c).cast("int") for c in categories)).alias("labels"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.select("labels", "text").mapInArrow(_word_lists, "labels array<int>, words array<int>").toArrow()

    n = len(rows)
    flat = rows.column("labels").combine_chunks().flatten() if n else pa.array([], pa.int32())
    truth = flat.to_numpy(zero_copy_only=False).reshape(n, len(categories))
    lists = rows.column("words").combine_chunks() if n else pa.array([], pa.list_(pa.int32()))
    owners = np.repeat(np.arange(n), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    words = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    # Rows arrive in any order; folds follow the words, so that copies stay together and reruns agree.
    folds = (np.bincount(owners, words, n) % FOLDS).astype(int)

    earlier, models = np.zeros((n, 0)), []
    for place in range(len(categories)):
        unseen = np.zeros(n)
        for fold in range(FOLDS):
            held = folds == fold
            number = np.cumsum(~held) - 1
            inside = ~held[owners]
            model = _fit(number[owners[inside]], words[inside], earlier[~held], truth[~held, place])
            unseen[held] = model.log_odds(owners, words, earlier)[held]
        models.append(_fit(owners, words, earlier, truth[:, place]))
        earlier = np.column_stack([earlier, np.clip(unseen, -10, 10)])
    threshold = _best_threshold(earlier[:, -1], truth[:, -1]) if n else float("inf")
    return ToxicityChain(tuple(categories), models, threshold)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add ``toxicity`` to ``docs``, or replace it: every category's probability, and ``verdict``, true if the last one applies.

    Whole texts are read, in lower case, as words of letters and digits. A null or
    blank text has the categories' base rates and is not toxic.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            for first, last, block in blocks(pc.utf8_lower(text), LETTER_BYTES):
                owners, words = _distinct_words(block)
                odds = np.zeros((len(block), 0))
                for model in chain.models:
                    found = model.log_odds(owners, words, np.clip(odds, -10, 10))
                    odds = np.column_stack([odds, found])
                chances = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                toxic = (odds[:, -1] > chain.threshold) & (block.word_counts > 0)
                bounds = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(chain.models))
                made = [pa.ListArray.from_arrays(bounds, pa.array(chances.ravel())), pa.array(toxic)]
                rows = batch.column("row").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([rows, *made], ["row", "chances", "verdict"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(score, rows.select("row", F.array(F.lit(0.0)).alias("chances"), F.lit(True).alias("verdict")).schema)
    chances = [F.col("chances")[at].alias(name) for at, name in enumerate(chain.categories)]
    return scored.select(
        *unpacked(docs, ["toxicity"]), F.struct(*chances, "verdict").alias("toxicity")
    )
