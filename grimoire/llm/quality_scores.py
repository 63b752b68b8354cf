"""Quality scores: ridge regression on random Fourier features of a document's statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.names import packed
from grimoire.llm.statistics import CLASSES, COUNTS

#: Random features, the kernel's width in standard deviations, and the ridge.
FEATURES, WIDTH, RIDGE = 160, 3.0, 1e-3
#: Scores are calibrated on documents that the weights did not see.
FOLDS = 4
#: Scores are gathered in so many steps before they are calibrated.
STEPS = 400


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    """One row of shares and logarithms per described document."""
    count = {name: batch.column(name).to_numpy().astype(float) for name in COUNTS}
    classes, common = (batch.column(name).flatten().to_numpy().reshape(len(batch), -1).astype(float) for name in ("classes", "common"))
    words, chars, lines = np.maximum(count["n_words"], 1), np.maximum(classes.sum(axis=1), 1), np.maximum(count["n_lines"], 1)
    return np.column_stack([
        np.log1p(count["n_words"]), count["word_chars"] / words, np.log1p(count["n_words"] / lines),
        count["n_repeat_words"] / words, count["n_dup_lines"] / lines, count["n_different"] / words,
        common.sum(axis=1) / words, np.sqrt(classes / chars[:, None]),
    ])


STATISTICS = 7 + len(CLASSES)


@dataclass
class QualityModel:
    """Scales of the statistics, the random projection, ridge weights and the calibration's steps."""

    mean: np.ndarray
    spread: np.ndarray
    projection: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Their inner products approximate a Gaussian kernel over the scaled statistics; the last one is constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.projection + self.phases)
        return np.column_stack([waves, np.ones(len(statistics))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            high, low = pools[-2], pools.pop()
            total = high[1] + low[1]
            pools[-1] = [(high[0] * high[1] + low[0] * low[1]) / total, total, high[2] + low[2]]
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _summed(rows: DataFrame, summary) -> dict[int, np.ndarray]:
    """Add up a vector per fold over all partitions; only the sums reach the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            statistics, labels = _statistics(batch), batch.column("label").to_numpy().astype(float)
            for fold in np.unique(folds).tolist():
                found = summary(fold, statistics[folds == fold], labels[folds == fold])
                totals[fold] = totals.get(fold, 0) + found
        for fold, total in totals.items():
            yield pa.RecordBatch.from_pydict({"fold": np.full(len(total), fold), "at": np.arange(len(total)), "value": total})

    added = rows.mapInArrow(sums, "fold long, at long, value double").groupBy("fold", "at").agg(F.sum("value").alias("value"))
    table = added.orderBy("fold", "at").toArrow()
    folds, values = table.column("fold").to_numpy(), table.column("value").to_numpy()
    return {int(fold): values[folds == fold] for fold in np.unique(folds)}


def train_quality(described: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Learn ``labels(doc_id, label)``, 0 or 1, from the statistics in ``described``.

    Partitions add up their normal equations, one set per fold, so any number of
    labelled documents fits. The weights come from all folds. For the calibration,
    each fold is scored with the other folds' weights, and isotonic regression
    turns raw scores into the share of label 1 among them. Null labels are
    ignored; without any label every score is one half.
    """
    known = labels.dropna(subset=["doc_id", "label"]).dropDuplicates(["doc_id"])
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    rows = described.join(known.select("doc_id", "label"), "doc_id").select(fold, "label", *COUNTS, "classes", "common").checkpoint()

    moments = _summed(rows, lambda _, x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    total = sum(moments.values()) if moments else np.zeros(1 + 2 * STATISTICS)
    n = max(total[0], 1.0)
    mean = total[1 : STATISTICS + 1] / n
    spread = np.sqrt(np.maximum(total[STATISTICS + 1 :] / n - mean**2, 1e-6))
    random = np.random.default_rng(seed)
    model = QualityModel(mean, spread, random.normal(size=(STATISTICS, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES))
    if not moments:
        model.weights, model.raw, model.calibrated = np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5)
        return model

    def equations(_: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    def solve(sums: np.ndarray) -> np.ndarray:
        gram = sums[: (FEATURES + 1) ** 2].reshape(FEATURES + 1, -1)
        return np.linalg.solve(gram + RIDGE * np.eye(FEATURES + 1), sums[(FEATURES + 1) ** 2 :])

    parts = _summed(rows, equations)
    everything = sum(parts.values())
    model.weights = solve(everything)
    others = {fold: solve(everything - part) for fold, part in parts.items()}
    edges = np.linspace(-0.5, 1.5, STEPS + 1)

    def steps(fold: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip(np.searchsorted(edges, model.features(x) @ others[fold]) - 1, 0, STEPS - 1)
        return np.concatenate([np.bincount(at, minlength=STEPS), np.bincount(at, y, STEPS)])

    counted = sum(_summed(rows, steps).values())
    counts, ones = counted[:STEPS], counted[STEPS:]
    used = counts > 0
    model.raw = (edges[:-1] + edges[1:])[used] / 2
    model.calibrated = isotonic(ones[used] / counts[used], counts[used])
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance of label 1, or replace it in the documents' columns of ``described``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(_statistics(batch)))], ["row", "score"])

    measured = [*COUNTS, "classes", "common"]
    rows = described.select(packed(described, [*measured, "score"]), *measured)
    return rows.mapInArrow(score, rows.select("row", F.lit(0.0).alias("score")).schema).select("row.*", "score")
