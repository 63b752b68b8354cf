"""Directed graphs and un-normalised PageRank as DataFrame jobs.

The rank of a vertex after round ``k + 1`` is

    rank[k+1](v) = (1 - d) + sum over edges u -> v of d * rank[k](u) / out(u)

starting from 1 for every vertex. A vertex without out-edges sends nothing and
nothing is redistributed or normalised, so ranks sum to the vertex count only
when every vertex has an out-edge. Each round reads only the previous one.

Plan of a round: the edge table is prepared once, hash-partitioned by source
and kept, so it never moves again; per round only the rank table (one row per
vertex) is shuffled to meet it, and the contributions are summed with a
partial aggregation, so a vertex that receives a large share of all links is
combined on the map side. Sources with a huge fan-out are split into salt
buckets so no task holds all their edges.
"""

from __future__ import annotations

import math
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.session import new_work_dir, shared_dir
from grimoire.sources import fs
from grimoire.sources.tables import write_results

# The damping factor, round count and starting rank of the ranking.
DAMPING = 0.85
ROUNDS = 20
INITIAL_RANK = 1.0
# Parquet looks up this many values one by one; a longer list only gives a range.
FEW_SOURCES = 10


def link_edges(links: DataFrame, src: str = "src_id", dst: str = "dst_id") -> DataFrame:
    """Edges ``src, dst``: one per link row with a known target, repeats and self-links kept."""
    return links.where(F.col(dst).isNotNull()).select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def link_vertices(links: DataFrame, src: str = "src_id", dst: str = "dst_id") -> DataFrame:
    """Vertices ``id``: every source, and every known target."""
    return (links.select(F.col(src).alias("id"))
            .unionByName(links.where(F.col(dst).isNotNull()).select(F.col(dst).alias("id")))
            .distinct())


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Vertices implied by an edge table: every endpoint."""
    return edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()


def graph_from_adjacency(adjacency: DataFrame, key: str = "id", adj: str = "adj") -> tuple[DataFrame, DataFrame]:
    """Vertices and edges from adjacency lists; targets without a row become vertices.

    A key may have several rows; together they form its list.
    """
    edges = adjacency.select(F.col(key).alias("src"), F.explode(F.col(adj)).alias("dst"))
    vertices = (adjacency.select(F.col(key).alias("id"))
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    return vertices, edges


def adjacency_rows(links: DataFrame, src: str = "src_id", dst: str = "dst_id",
                   max_targets: int = 1_000_000) -> DataFrame:
    """Text-keyed adjacency lists ``id, adj`` from link rows, in bounded rows.

    Every source gets a row, with an empty list when none of its links has a
    target; repeated targets stay once per link. Only a source with more than
    ``max_targets`` links has several rows, each with about that many targets,
    which ``graph_from_adjacency`` reads as one list. There are at most
    links / ``max_targets`` such sources, so their table is small.
    """
    large = links.groupBy(F.col(src).alias("large")).agg(F.count(dst).alias("n")).where(F.col("n") > max_targets)
    large = large.select("large", F.ceil(F.col("n") / max_targets).alias("parts"))
    placed = links.withColumn("number", F.monotonically_increasing_id()).join(F.broadcast(large), F.col(src) == F.col("large"), "left")
    part = F.pmod(F.xxhash64("number"), F.coalesce("parts", F.lit(1)))
    return (placed.select(F.col(src).cast("string").alias("id"), F.col(dst).cast("string").alias("dst"), part.alias("part"))
            .groupBy("id", "part").agg(F.collect_list("dst").alias("adj"))
            .select("id", "adj"))


def adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, adj``: every vertex with the sorted list of its targets (empty, never null)."""
    lists = edges.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("adj"))
    return (vertices.join(lists, "id", "left")
            .select("id", F.coalesce(F.col("adj"), F.array().cast(lists.schema["adj"].dataType)).alias("adj")))


def out_degree(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: edge count per source, parallel edges and self-loops included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``dst, in_degree, sources``: in-edges and distinct sources per target.

    Exact distinct counts in two partial aggregations: first per (target,
    source) pair, then per target. The shuffles carry pairs, never a per-target
    set, so a target with a huge share of all links costs no more than others.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("dst").agg(F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("sources"))


def anchor_texts(links: DataFrame) -> DataFrame:
    """``dst, anchor, links, sources``: per target and link text, links and distinct linking pages.

    The text is the anchor with leading and trailing spaces removed, kept
    whole; links without a target, a text or with only spaces are left out.
    Counted by two partial aggregations (per target, text and source, then per
    target and text), so a hub target is combined on the map side.
    """
    text = F.trim(F.col("anchor"))
    pairs = (links.where(F.col("dst_id").isNotNull())
             .select(F.col("dst_id").alias("dst"), text.alias("anchor"), F.col("src_id").alias("src"))
             .where(F.col("anchor") != ""))
    per_source = pairs.groupBy("dst", "anchor", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("dst", "anchor").agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("sources"))


def init_ranks(vertices: DataFrame, value: float = INITIAL_RANK) -> DataFrame:
    """``id, rank``: every vertex at ``value``."""
    return vertices.select("id", F.lit(float(value)).alias("rank"))


def contributions(edges: DataFrame, ranks: DataFrame, d: float = DAMPING) -> DataFrame:
    """``id, amount``: one message per edge, ``d * rank(src) / out_degree(src)`` sent to ``dst``.

    The shares, one row per source, are checkpointed: the join with the edges
    then has a plain shuffle on both sides, and adaptive execution can split
    the edges of a source that has a huge part of them.
    """
    shared_dir(edges.sparkSession)
    deg = out_degree(edges)
    share = ranks.join(deg, ranks["id"] == deg["src"]).select(
        F.col("src"), (F.lit(d) * (F.col("rank") / F.col("out_degree"))).alias("amount")).checkpoint()
    return edges.join(share, "src").select(F.col("dst").alias("id"), "amount")


def teleport(vertices: DataFrame, d: float = DAMPING) -> DataFrame:
    """``id, amount``: ``1 - d`` for every vertex."""
    return vertices.select("id", F.lit(1.0 - d).alias("amount"))


def messages(contribs: DataFrame, tele: DataFrame) -> DataFrame:
    """The bag of all messages of a round (union, duplicates kept)."""
    return contribs.select("id", "amount").unionByName(tele.select("id", "amount"))


def sum_messages(msgs: DataFrame) -> DataFrame:
    """``id, rank``: the sum of each vertex's messages."""
    return msgs.groupBy("id").agg(F.sum("amount").alias("rank"))


def update_ranks(vertices: DataFrame, sums: DataFrame) -> DataFrame:
    """Every vertex's new rank by key: its sum, or 0.0 without one."""
    return vertices.join(sums, "id", "left").select("id", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"))


def unknown_targets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge targets that are not vertices."""
    return edges.select(F.col("dst").alias("id")).distinct().join(vertices, "id", "left_anti")


def check_targets(vertices: DataFrame, edges: DataFrame, show: int = 10) -> None:
    """Raises ``ValueError`` naming up to ``show`` edge targets that are not vertices."""
    bad = [r["id"] for r in unknown_targets(vertices, edges).limit(show).collect()]
    if bad:
        raise ValueError(f"edges lead to unknown vertices: {', '.join(map(str, bad))}")


class PreparedEdges:
    """The edge table laid out for many rounds.

    The edges are hash-partitioned by source and kept, parallel edges merged into one
    weighted pair, ``w = multiplicity / out_degree(src)``. Targets of a source with
    equal weights form one list, so a round looks up a source's rank once, not for
    each pair. The rank table coming out of a round's aggregation is hash-partitioned
    by vertex the same way, so the next round's join needs no shuffle at all: one
    shuffle per round, of partial sums.

    A source is hot when it has more than ``max(min_threshold, E / hot_limit)``
    edges, ``E`` being the edge count. Only its edges are merged before they are
    laid out, so that a pair repeated very often is combined on the map side. Its
    pairs are then spread over ``ceil(out_degree / threshold)`` salt buckets by a hash
    of the target, all pairs are partitioned by ``(src, salt)``, and each round
    replicates the hot ranks to their buckets through a broadcast bucket table. There
    are at most ``hot_limit`` hot sources and ``2 * hot_limit`` buckets, so the
    broadcast has a proven bound. With hot sources the ranks are shuffled once more in
    every round, so a source that one task handles in a few seconds stays whole.

    ``edges`` is read two or three times, so it should be cheap to read.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame | None = None, partitions: int | None = None,
                 hot_limit: int = 10_000, min_threshold: int = 2_000_000):
        spark = edges.sparkSession
        self.partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        deg = out_degree(edges).persist(StorageLevel.MEMORY_AND_DISK)
        n_edges, widest = deg.agg(F.coalesce(F.sum("out_degree"), F.lit(0)), F.coalesce(F.max("out_degree"), F.lit(0))).first()
        self.threshold = max(min_threshold, math.ceil(n_edges / hot_limit))
        hot = (deg.where(F.col("out_degree") > self.threshold)
               .select("src", F.ceil(F.col("out_degree") / self.threshold).cast("int").alias("buckets")))
        self.hot_count = hot.count() if widest > self.threshold else 0
        one, edge = F.lit(1).cast("long").alias("mult"), F.lit(0.0).alias("t")
        if self.hot_count:
            hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
            merged = edges.join(F.broadcast(hot), "src").groupBy("src", "dst", "buckets").agg(F.count(F.lit(1)).alias("mult"))
            placed = edges.join(F.broadcast(hot.select("src")), "src", "left_anti").select(
                "src", F.lit(0).alias("salt"), "dst", one, edge)
            placed = placed.unionByName(merged.select(
                "src", F.pmod(F.xxhash64("dst"), F.col("buckets")).cast("int").alias("salt"), "dst", "mult", edge))
            self.keys = ["src", "salt"]
            self.salts = F.broadcast(hot.select(F.col("src").alias("id"),
                                                F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt")))
        else:
            placed = edges.select("src", "dst", one, edge)
            self.keys = ["src"]
            self.salts = None
        self.teleports = vertices is not None
        if self.teleports:
            salt = [F.lit(0).alias("salt")] if self.salts is not None else []
            placed = placed.unionByName(vertices.select(
                F.col("id").alias("src"), *salt, F.col("id").alias("dst"), F.lit(0).cast("long").alias("mult"),
                F.lit(1.0).alias("t")))
        lists = (placed.repartition(self.partitions, *self.keys)
                 .groupBy(*self.keys, "t", "dst").agg(F.sum("mult").alias("mult"))
                 .groupBy(*self.keys, "t", "mult").agg(F.collect_list("dst").alias("targets")))
        degrees = self._by_keys(deg.withColumnRenamed("src", "id"), "out_degree")
        weight = F.coalesce(F.col("mult") / F.col("out_degree"), F.lit(0.0))
        lists = lists.join(degrees.hint("shuffle_hash"), self.keys, "left").select(*self.keys, weight.alias("w"), "t", "targets")
        self.pairs = lists.persist(StorageLevel.MEMORY_AND_DISK)
        self.pairs.count()
        deg.unpersist()
        self._kept = [hot] if self.hot_count else []

    def _by_keys(self, table: DataFrame, value: str) -> DataFrame:
        """``value`` of each vertex ``id`` under the layout's keys, a hot source's in each of its buckets."""
        if self.salts is None:
            return table.select(F.col("id").alias("src"), value)
        return table.join(self.salts, "id", "left").select(
            F.col("id").alias("src"), F.coalesce(F.col("salt"), F.lit(0)).alias("salt"), value)

    def with_ranks(self, ranks: DataFrame) -> DataFrame:
        """The lists of targets with their sources' ``rank``.

        The ranks are the hash side of a shuffled hash join: a task holds the
        ranks of its own sources and streams its lists, never sorting them.
        """
        return self.pairs.join(self._by_keys(ranks, "rank").hint("shuffle_hash"), self.keys)

    def contributions(self, ranks: DataFrame, d: float) -> DataFrame:
        """``id, amount`` messages of one round from ``ranks``.

        When the layout holds the vertices, each vertex's self-row (``t = 1``)
        carries its teleport share ``1 - d``, so the round needs no union.
        """
        amount = F.lit(d) * F.col("rank") * F.col("w") + F.lit(1.0 - d) * F.col("t")
        return self.with_ranks(ranks).select("targets", amount.alias("amount")).select(F.explode("targets").alias("id"), "amount")

    def release(self) -> None:
        """Drops the cached tables of the layout."""
        self.pairs.unpersist()
        for df in self._kept:
            df.unpersist()


class fixed_plan:
    """Runs a block with adaptive execution off, then restores the setting.

    The round loop is planned for co-partitioning: adaptive coalescing would
    change the partition count of the rank table and force a shuffle of it in
    every round, and skew is already handled by the salt buckets. Where blocks
    of several threads overlap, the last one to end restores the setting.
    """

    _lock = threading.Lock()
    _blocks: dict[str, tuple[int, str]] = {}  # per session: blocks running, setting before the first

    def __init__(self, spark):
        self.spark = spark
        self.session = spark._jsparkSession.sessionUUID()

    def __enter__(self):
        with self._lock:
            running, before = self._blocks.get(self.session, (0, self.spark.conf.get("spark.sql.adaptive.enabled")))
            self._blocks[self.session] = running + 1, before
            self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        return self

    def __exit__(self, *exc):
        with self._lock:
            running, before = self._blocks.pop(self.session)
            if running > 1:
                self._blocks[self.session] = running - 1, before
            else:
                self.spark.conf.set("spark.sql.adaptive.enabled", before)
        return False


def rank_round(prepared: PreparedEdges, vertices: DataFrame, ranks: DataFrame, d: float) -> DataFrame:
    """One round: contributions plus teleport, summed per vertex."""
    if prepared.teleports:
        return sum_messages(prepared.contributions(ranks, d))
    return sum_messages(messages(prepared.contributions(ranks, d), teleport(vertices, d)))


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = ROUNDS, d: float = DAMPING,
             initial: float = INITIAL_RANK, checkpoint_every: int = 5, validate: bool = False,
             prepared: PreparedEdges | None = None) -> DataFrame:
    """``id, rank`` after ``iterations`` rounds, with no early stop.

    The plan grows by one round per iteration; every ``checkpoint_every``
    rounds (and after the last) the ranks are checkpointed to the session's
    checkpoint folder, which bounds the plan and survives executor loss.
    """
    if validate:
        check_targets(vertices, edges)
    spark = vertices.sparkSession
    vertices = vertices.select("id").persist(StorageLevel.MEMORY_AND_DISK)
    own = prepared is None
    try:
        with fixed_plan(spark):
            prepared = prepared or PreparedEdges(edges, vertices)
            ranks = init_ranks(vertices, initial)
            for k in range(1, iterations + 1):
                ranks = rank_round(prepared, vertices, ranks, d)
                if k % checkpoint_every == 0 or k == iterations:
                    ranks = ranks.checkpoint(eager=True)
    finally:
        if own and prepared is not None:
            prepared.release()
        vertices.unpersist()
    return ranks


def pagerank_trace(vertices: DataFrame, edges: DataFrame, path: str, iterations: int = ROUNDS,
                   d: float = DAMPING, initial: float = INITIAL_RANK) -> DataFrame:
    """Writes every round's ranks to a folder of its own under ``path`` and returns ``iteration, id, rank``.

    Each round is read back from its written folder before the next starts,
    which cuts the lineage. A run stopped part way, even within a write,
    resumes after the last complete round found under ``path``.
    """
    spark = vertices.sparkSession
    rounds: dict[int, str] = {}
    for name in fs.child_dirs(spark, path):
        number = name.split("-", 1)[0]
        if number.isdigit() and fs.is_complete(spark, f"{path}/{name}"):
            rounds[int(number)] = f"{path}/{name}"
    last = next(k for k in range(len(rounds) + 1) if k + 1 not in rounds)
    vertices = vertices.select("id").persist(StorageLevel.MEMORY_AND_DISK)
    prepared = None
    try:
        with fixed_plan(spark):
            prepared = PreparedEdges(edges, vertices)
            if last:
                ranks = spark.read.parquet(rounds[last]).select("id", "rank")
            else:
                ranks = init_ranks(vertices, initial)
            for k in range(last + 1, iterations + 1):
                rounds[k] = f"{path}/{k:03d}-{uuid.uuid4().hex[:8]}"
                rank_round(prepared, vertices, ranks, d).withColumn("iteration", F.lit(k)).write.parquet(rounds[k])
                ranks = spark.read.parquet(rounds[k]).select("id", "rank")
    finally:
        if prepared is not None:
            prepared.release()
        vertices.unpersist()
    return spark.read.parquet(*(rounds[k] for k in range(1, iterations + 1))).select("iteration", "id", "rank")


def rank_changes(trace: DataFrame, initial: float = INITIAL_RANK, tolerance: float = 1e-9) -> DataFrame:
    """Per round: total rank, largest change from the round before, vertices changed by more than ``tolerance``.

    Each vertex has one row per round, so the window per vertex holds a fixed
    number of rows however skewed the graph is.
    """
    w = Window.partitionBy("id").orderBy("iteration")
    change = F.abs(F.col("rank") - F.lag("rank", 1, float(initial)).over(w))
    steps = trace.select("iteration", "rank", change.alias("change"))
    return (steps.groupBy("iteration")
            .agg(F.sum("rank").alias("total"), F.max("change").alias("max_change"),
                 F.count(F.when(F.col("change") > tolerance, 1)).alias("changed")))


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks (ties by id) with ``position`` 1..k.

    ``orderBy`` + ``limit`` plans as a per-task top-k merged once, so only
    ``k`` rows per task move; the final numbering runs over ``k`` rows.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "rank")


def link_depth(vertices: DataFrame, edges: DataFrame, start: int) -> DataFrame:
    """``id, depth``: the fewest edges from ``start`` to each vertex, null where no path leads.

    Each round follows the edges of the vertices reached last, until none is new.
    Edges are stored in order of their source. While few vertices are new, as along
    a chain of pages, Parquet's statistics lead to their edges; every vertex is new
    only once, so few rounds read all edges.
    """
    spark = edges.sparkSession
    ordered = edges.select("src", "dst").repartitionByRange("src", "dst").sortWithinPartitions("src", "dst")
    edges = spark.read.parquet(write_results(ordered, new_work_dir(spark, "edges")))
    new = vertices.where(F.col("id") == start).select("id", F.lit(0).alias("depth")).checkpoint()
    found, depth = new, 0
    while few := [row.id for row in new.select("id").take(FEW_SOURCES + 1)]:
        depth += 1
        if len(few) <= FEW_SOURCES:
            onward = edges.where(F.col("src").isin(few))
        else:
            onward = edges.join(new.select(F.col("id").alias("src")), "src", "left_semi")
        reached = onward.select(F.col("dst").alias("id")).distinct()
        new = reached.join(found, "id", "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        found = found.unionByName(new)
        if depth % 20 == 0:
            found = found.coalesce(spark.sparkContext.defaultParallelism).checkpoint()
    return vertices.join(found, "id", "left").select("id", "depth")
