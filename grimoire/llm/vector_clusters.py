"""Cluster vectors around centroids, with blocks of near vectors compared against few of them.

Vectors become whole numbers, so every sum, mean and distance is exact and does not
depend on how Spark splits the rows. Ordered along a Hilbert curve, neighbours on
the curve are near in space: a block of them fits a small box, and the box tells
which centroids can be nearest to anything inside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.session import shared_dir

BLOCK_ROWS = 256
#: Bits of every component that place a vector on the curve.
CURVE_BITS = 4
#: Components beyond this, after scaling, would overflow a 64-bit squared distance.
LARGEST = 1 << 26


def hilbert_keys(vectors: np.ndarray, low: int, high: int, bits: int = CURVE_BITS) -> list[bytes]:
    """Where vectors lie on a Hilbert curve through the cube from ``low`` to ``high``, as byte strings that sort alike.

    Coordinates beyond the cube count as its border. From the highest bit down,
    each set bit flips the lower bits of the first coordinate, and each other one
    swaps them with the coordinate's own; a Gray code then gives the position.
    """
    cells = np.clip((vectors - low) * (1 << bits) // max(high - low + 1, 1), 0, (1 << bits) - 1).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in cells:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for at in range(1, len(cells)):
        cells[at] ^= cells[at - 1]
    flips = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= flips
    planes = np.stack([cells >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(-1, len(vectors))
    return [key.tobytes() for key in np.packbits(planes.astype(np.uint8), axis=0).T]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some vector between ``low`` and ``high``.

    A centroid is out if even the box's nearest point is farther from it than the
    box's farthest point is from another centroid.
    """
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def nearest_centroids(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    near = candidates(low, high, centroids)
    distances = np.stack([((vectors - centroids[at]) ** 2).sum(axis=1) for at in near], axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(vectors)), best]


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` of all usable vectors, each component x as the integer floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == components) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    whole = F.transform(scaled, lambda x: F.floor(x).cast("long"))
    return vectors.where(usable).select("vec_id", whole.alias("vector"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.vector for row in whole.orderBy(draw, "vector").limit(clusters).collect()], dtype=np.int64)


def vector_blocks(whole: DataFrame, components: int) -> DataFrame:
    """Blocks of neighbours on the curve: ``(vec_ids, vectors, low, high)``, the last two their box.

    Equal vectors may fill many blocks and tasks: the hash of the id parts them.
    """
    bounds = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = bounds[0] or 0, bounds[1] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hilbert_keys(batch.column("vector").flatten().to_numpy().reshape(-1, components), low, high)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.append(np.arange(0, len(batch), BLOCK_ROWS), len(batch)).astype(np.int32)
            flat = batch.column("vector").flatten()
            rows = flat.to_numpy().reshape(-1, components)
            boxes = [[edge(rows[a:b], axis=0) for a, b in zip(starts[:-1], starts[1:], strict=True)] for edge in (np.min, np.max)]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(starts, batch.column("vec_id")),
                pa.ListArray.from_arrays(starts * components, flat.cast(pa.int32())),
                *(pa.array(box, pa.list_(pa.int32())) for box in boxes),
            ], ["vec_ids", "vectors", "low", "high"])

    keyed = whole.mapInArrow(place, whole.withColumn("key", F.lit(b"")).schema)
    ordered = keyed.repartitionByRange("key", F.xxhash64("vec_id")).sortWithinPartitions("key")
    numbers = F.array(F.lit(0))
    schema = whole.select(F.array("vec_id").alias("vec_ids"), numbers.alias("vectors"), numbers.alias("low"), numbers.alias("high")).schema
    return ordered.select("vec_id", "vector").mapInArrow(pack, schema)


def _compared(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Every block's ids and vectors with their nearest centroids."""
    for batch in batches:
        for at in range(len(batch)):
            ids, vectors, low, high = (column[at].values for column in batch.columns)
            low, high = (edge.to_numpy().astype(np.int64) for edge in (low, high))
            rows = vectors.to_numpy().astype(np.int64).reshape(-1, len(low))
            yield ids, rows, *nearest_centroids(rows, low, high, centroids)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: its vectors' mean, rounded down; one without vectors stays.

    Every task adds up its vectors first, so the driver gets one row per cluster.
    """
    clusters, components = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, components + 1), dtype=np.int64)
        for _, rows, nearest, _ in _compared(batches, centroids):
            np.add.at(sums, nearest, np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = blocks.mapInArrow(add_up, "cluster int, sums array<long>")
    totals = parts.groupBy("cluster").agg(*(F.sum(F.col("sums")[at]).alias(f"sum{at}") for at in range(components + 1)))
    moved = centroids.copy()
    for cluster, *sums, size in totals.collect():
        moved[cluster] = [total // size for total in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each of ``vectors(vec_id, embedding)`` to the nearest of ``clusters`` centroids after ``rounds`` moves.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``, a digest of the centroid's components joined by commas.

    Distances are those of vectors times ``scale``, rounded down to whole numbers.
    A vector is left out if it is null, has not exactly ``components`` numbers, or
    one of them is null, not finite or beyond 2^26 after scaling. Rows that repeat
    are clustered each; fewer vectors than clusters give a cluster each at first.
    Other columns are not read, whatever their names.
    """
    shared_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, components, scale)
    centroids = first_centroids(whole, clusters, seed).reshape(-1, components)
    blocks = vector_blocks(whole, components).checkpoint()
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _compared(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distances, pa.int64())], ["vec_id", "cluster", "distance"])

    schema = whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = blocks.mapInArrow(assign, schema).checkpoint()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    named = vectors.sparkSession.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = vectors.sparkSession.createDataFrame([(at, total, sum(inertia.values())) for at, total in inertia.items()],
                                                "cluster int, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(sums.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
