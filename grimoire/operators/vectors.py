"""The nearest other vectors of every vector, through an index of lists.

Centroids fitted to a bounded sample split all vectors into lists of near ones. A
vector is compared with its own list and the lists around it; how many those must
be is measured on sample vectors, whose true neighbours a scan of all rows finds.
Vectors in clear groups need few lists. Vectors without any structure need most of
them, and then the search is a comparison of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.session import shared_dir

#: A list holds about so many vectors, and there are at most so many lists of one vector length.
LIST_ROWS, MOST_LISTS = 2_000, 2_048
#: The centroids are fitted to about so many vectors for each list.
SAMPLE_PER_LIST = 32
#: So many vectors are searched for among all, to measure how many lists hold this share of their neighbours.
MEASURED, SHARE = 200, 0.97
#: Numbers in one block of vectors (half a megabyte).
BLOCK_NUMBERS = 1 << 16
#: Blocks are searched for in about so many groups, and a group has at most so many blocks.
GROUPS, MOST_BLOCKS = 32, 128


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of both; tiny ones are inexact."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart for each vector length."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of all rows with an id and finite numbers only; one row for each id."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    good = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return good.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _fit(sample: np.ndarray, lists: int, rounds: int = 6) -> np.ndarray:
    """Centroids of a sample by repeated means; the sample comes in random order."""
    centroids = sample[:lists].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_squares(part, centroids).argmin(axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=lists)
        np.add.at(sums, nearest, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def fit_lists(rows: DataFrame) -> dict[int, np.ndarray]:
    """The lists' centroids for each vector length of ``rows(vec_id, vector, size)``; lengths with one list are left out."""
    wanted = {r.size: min(MOST_LISTS, 1 + r.n // LIST_ROWS) for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    split = [(size, lists) for size, lists in wanted.items() if lists > 1]
    if not split:
        return {}
    draw = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id"))
    drawn = rows.withColumn("draw", draw).where(F.col("draw") <= MOST_LISTS * SAMPLE_PER_LIST)
    drawn = drawn.join(F.broadcast(rows.sparkSession.createDataFrame(split, "size int, lists int")), "size")
    sample: dict[int, list] = {}
    for row in drawn.where(F.col("draw") <= F.col("lists") * SAMPLE_PER_LIST).orderBy("size", "draw").select("size", "vector").collect():
        sample.setdefault(row.size, []).append(row.vector)
    return {size: _fit(np.array(sample[size], dtype=np.float64), lists) for size, lists in split}


def in_lists(rows: DataFrame, centroids: dict[int, np.ndarray]) -> DataFrame:
    """Add ``list``, the number of the nearest centroid of the vector's length."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch):
                middles = centroids.get(part.column("size")[0].as_py())
                found = np.zeros(len(part)) if middles is None else _squares(_matrix(part.column("vector")), middles).argmin(axis=1)
                yield part.append_column("list", pa.array(found.astype(np.int32)))

    return rows.mapInArrow(assign, rows.withColumn("list", F.lit(0)).schema)


def lists_to_search(listed: DataFrame, centroids: dict[int, np.ndarray], k: int) -> dict[int, list[list[int]]]:
    """For each vector length and list, the lists to search from the nearest on.

    They are as many as hold ``SHARE`` of the true neighbours of ``MEASURED`` vectors,
    which are compared with all rows, and enough to hold ``k`` others.
    """
    sizes = {size: np.zeros(len(middles), dtype=np.int64) for size, middles in centroids.items()}
    for row in listed.groupBy("size", "list").agg(F.count("*").alias("n")).collect() if centroids else []:
        if row.size in sizes:
            sizes[row.size][row.list] = row.n
    asked = {}
    for size in centroids:
        chosen = listed.where(F.col("size") == size).orderBy(F.xxhash64(F.lit(1), "vec_id"), "vec_id").limit(MEASURED).collect()
        asked[size] = (*(np.array([row[name] for row in chosen]) for name in ("vec_id", "list")), np.array([row.vector for row in chosen], dtype=np.float64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch):
                size = part.column("size")[0].as_py()
                if size not in asked:
                    continue
                ids, _, queries = asked[size]
                squares = _squares(queries, _matrix(part.column("vector")))
                squares[ids[:, None] == part.column("vec_id").to_numpy()] = np.inf
                best = np.argpartition(squares, min(k, len(part)) - 1, axis=1)[:, :k]
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(best.size, size), pa.int32()), "query": np.repeat(np.arange(len(ids)), best.shape[1]),
                    "square": np.take_along_axis(squares, best, axis=1).ravel(), "list": part.column("list").to_numpy()[best].ravel(),
                })

    nearest = F.row_number().over(Window.partitionBy("size", "query").orderBy("square", "list"))
    truth = listed.mapInArrow(scan, "size int, query long, square double, list int").withColumn("n", nearest).where(F.col("n") <= k)
    places: dict[int, list[int]] = {size: [] for size in centroids}
    order = {size: _squares(middles, middles).argsort(axis=1, kind="stable") for size, middles in centroids.items()}
    for row in truth.collect() if centroids else []:
        own = asked[row.size][1][row.query]
        places[row.size].append(int(np.flatnonzero(order[row.size][own] == row.list)[0]))
    near = {}
    for size, lists in order.items():
        measured = 1 + sorted(places[size])[int(SHARE * (len(places[size]) - 1))]
        filled = 1 + (np.cumsum(sizes[size][lists], axis=1) <= k).sum(axis=1)
        near[size] = [row[: max(measured, least)].tolist() for row, least in zip(lists, filled, strict=True)]
    return near


def _blocks(listed: DataFrame, near: dict[int, list[list[int]]]) -> DataFrame:
    """Vectors of one list together: ``block, size, list, near, ids, vectors``; a large list has many blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lists = batch.column("size").to_numpy(), batch.column("list").to_numpy()
            borders = np.flatnonzero((np.diff(sizes, prepend=-1) != 0) | (np.diff(lists, prepend=-1) != 0))
            for first, last in zip(borders, [*borders[1:], len(batch)], strict=True):
                size, number = int(sizes[first]), int(lists[first])
                step = max(1, BLOCK_NUMBERS // size)
                for at in range(first, last, step):
                    part = batch.slice(at, min(step, last - at))
                    ids = part.column("vec_id")
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[0].as_py()]), pa.array([size], pa.int32()), pa.array([number], pa.int32()),
                        pa.array([near[size][number] if size in near else [0]], pa.list_(pa.int32())), pa.ListArray.from_arrays([0, len(part)], ids),
                        pa.ListArray.from_arrays([0, len(part) * size], part.column("vector").flatten()),
                    ], ["block", "size", "list", "near", "ids", "vectors"])

    # The id spreads a list that holds most vectors over many tasks.
    ordered = listed.repartitionByRange("size", "list", "vec_id").sortWithinPartitions("size", "list", "vec_id")
    vector = listed.schema["vector"].dataType.simpleString()
    return ordered.mapInArrow(pack, f"block long, size int, list int, near array<int>, ids array<long>, vectors {vector}")


def _groups(blocks: DataFrame) -> DataFrame:
    """``block, group``: blocks of neighbouring lists together. Only the blocks' numbers are sorted, not their vectors."""
    most = min(MOST_BLOCKS, 1 + blocks.count() // GROUPS)
    number = F.row_number().over(Window.partitionBy("size").orderBy("list", "block")) - 1
    return blocks.select("block", F.xxhash64("size", F.floor(number / most)).alias("group"))


def _search(k: int):
    """Compare the blocks of a group, which come first, with each block that follows, keeping the ``k`` nearest vectors so far."""

    def found(ids: np.ndarray, near: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
        real = np.isfinite(distances)
        position = np.broadcast_to(np.arange(1, distances.shape[1] + 1, dtype=np.int32), distances.shape)
        return pa.RecordBatch.from_pydict({
            "vec_id": np.repeat(ids, real.sum(axis=1)), "position": position[real], "neighbour_id": near[real], "distance": np.sqrt(distances[real]),
        })

    def compare(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
        squares = _squares(vectors, rows)
        if same:
            np.fill_diagonal(squares, np.inf)
        best = np.argpartition(squares, min(k, len(rows)) - 1, axis=1)[:, :k]
        exact = ((vectors[:, None] - rows[best]) ** 2).sum(axis=2)
        exact[np.isinf(np.take_along_axis(squares, best, axis=1))] = np.inf
        near, distances = np.concatenate([near, row_ids[best]], axis=1), np.concatenate([distances, exact], axis=1)
        order = np.lexsort((near, distances), axis=1)[:, :k]
        return np.take_along_axis(near, order, axis=1), np.take_along_axis(distances, order, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asking = None, {}
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].as_py() for name in ("group", "block", "list", "near")}
                row_ids = batch.column("ids")[at].values.to_numpy()
                rows = np.asarray(batch.column("vectors")[at].values, dtype=np.float64).reshape(len(row_ids), -1)
                if row["group"] != group:
                    yield from (found(ids, *best) for _, ids, _, best in asking.values())
                    group, asking = row["group"], {}
                if row["near"] is not None:
                    asking[row["block"]] = [set(row["near"]), row_ids.copy(), rows, (np.zeros((len(rows), 0), dtype=np.int64), np.zeros((len(rows), 0)))]
                    continue
                for block, asked in asking.items():
                    if row["list"] in asked[0]:
                        asked[3] = compare(asked[2], *asked[3], row_ids, rows, block == row["block"])
        yield from (found(ids, *best) for _, ids, _, best in asking.values())

    return run


def nearest_vectors(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest others of each of ``vectors(vec_id, embedding)``: ``vec_id, position, neighbour_id, distance``.

    Distances are Euclidean, exact, and between vectors of equal length only. Some
    nearest vectors may be missed (about one in thirty); up to ``LIST_ROWS`` vectors
    of one length, none is. Rows without an id, null or empty vectors and vectors
    with a null, NaN or infinite number have no neighbours and are none. If an id
    repeats, one of its vectors counts.

    However many rows have equal vectors, ``k + 1`` of them take part in the search:
    they are all the neighbours that the others need.
    """
    shared_dir(vectors.sparkSession)
    same = ["key", "check"]
    keys = {"key": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    every = usable_vectors(vectors).withColumns(keys).checkpoint()
    first = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    rows = every.withColumn("copy", first).where(F.col("copy") <= k + 1).withColumn("size", F.size("vector")).checkpoint()
    searched = rows.select("vec_id", "vector", "size")
    centroids = fit_lists(searched)
    listed = in_lists(searched, centroids).checkpoint()
    blocks = _blocks(listed, lists_to_search(listed, centroids, k)).checkpoint()

    # A block is sent once to each group that needs it, not to each block.
    grouped = blocks.join(F.broadcast(_groups(blocks)), "block")
    asked = grouped.select("group", "size", F.explode("near").alias("list")).distinct()
    pairs = asked.join(blocks.drop("near"), ["size", "list"]).withColumn("near", F.lit(None).cast("array<int>"))
    columns = ["group", "block", "list", "near", "ids", "vectors"]
    tasks = grouped.select(columns).unionByName(pairs.select(columns)).repartition("group")
    tasks = tasks.sortWithinPartitions("group", F.col("near").isNull(), "block")
    found = tasks.mapInArrow(_search(k), "vec_id long, position int, neighbour_id long, distance double")

    crowds = rows.groupBy(*same).agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).where(F.size("ids") > k).checkpoint()
    copies = every.select("vec_id", *same).join(crowds, same).where(~F.array_contains("ids", F.col("vec_id")))
    copies = copies.select("vec_id", F.posexplode(F.slice("ids", 1, k)).alias("position", "neighbour_id"))
    return found.unionByName(copies.select("vec_id", (F.col("position") + 1).alias("position"), "neighbour_id", F.lit(0.0).alias("distance")))
