"""Groups of vertices that reach one another, and how deep each sits in dense parts of the graph.

Both are found in rounds of one shuffle and one checkpoint each, in which vertices
pass small values along their edges. A round follows only the vertices whose value
changed in the one before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.operators.graph import fixed_plan
from grimoire.session import shared_dir


def _spread(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label``: the least of ``labels(id, label)`` on any vertex from which edges lead to ``id``, itself included."""
    state = labels.select("id", "label", F.lit(True).alias("changed")).checkpoint()
    while not state.where("changed").isEmpty():
        offers = state.where("changed").join(edges, F.col("id") == F.col("src"))
        offers = offers.select(F.col("dst").alias("id"), "label", F.lit(None).cast(state.schema["label"].dataType).alias("old"))
        state = (state.select("id", "label", F.col("label").alias("old")).unionByName(offers)
                 .groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
                 .select("id", "label", (F.col("label") < F.col("old")).alias("changed")).checkpoint())
    return state.drop("changed")


def _on_circles(edges: DataFrame) -> DataFrame:
    """Leave out edges from vertices that none leads to, and to those that none leaves: they are on no circle."""
    sources, targets = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
    return edges.join(targets, "src", "left_semi").join(sources, "dst", "left_semi").select("src", "dst")


def mutual_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, group_id, group_size``: the strongly connected component of each vertex, named by its smallest id.

    Each vertex draws a number. The least number that reaches a vertex is its
    colour, and those of a colour that also lead back to its first vertex are a
    group. A group never has two colours, so edges between colours go. What is left
    falls into ever smaller parts; the numbers are drawn anew in each round, so that
    long chains of groups are soon cut in the middle too.
    """
    shared_dir(edges.sparkSession)
    left = edges.where("src != dst").select("src", "dst").distinct().checkpoint()
    groups = vertices.select("id", F.col("id").alias("root")).where("false")
    turn = 0
    while not (left := _on_circles(left).checkpoint()).isEmpty():
        ends = left.select(F.col("src").alias("id")).union(left.select("dst")).distinct()
        colours = _spread(ends.select("id", F.struct(F.xxhash64("id", F.lit(turn)).alias("draw"), F.col("id").alias("root")).alias("label")), left)
        colours = colours.select("id", F.col("label.root").alias("root"))
        inside = (left.join(colours.withColumnsRenamed({"id": "src", "root": "from_root"}), "src")
                  .join(colours.withColumnsRenamed({"id": "dst", "root": "to_root"}), "dst")
                  .where("from_root = to_root").select("src", "dst").checkpoint())
        start = colours.select("id", F.when(F.col("id") == F.col("root"), 0).otherwise(1).alias("label"))
        back = _spread(start, inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where("label = 0").select("id")
        groups = groups.unionByName(colours.join(back, "id")).checkpoint()
        left = inside.join(back.withColumnRenamed("id", "src"), "src", "left_anti").join(back.withColumnRenamed("id", "dst"), "dst", "left_anti")
        turn += 1
    every = vertices.select("id").join(groups, "id", "left").select("id", F.coalesce("root", "id").alias("root")).checkpoint()
    named = every.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")).checkpoint()
    return every.join(named, "root").select("id", "group_id", "group_size")


def _fallen_bounds(pairs: DataFrame, fallen: DataFrame) -> DataFrame:
    """``id, core, old, n``: how many neighbours of ``id`` fell from ``old`` to ``core``.

    Only vertices with more neighbours (``most``) than the new bound are told; an old
    bound that they were not told of is null.
    """
    old = F.when(F.col("old") < F.col("most"), F.col("old")).alias("old")
    return pairs.join(fallen, "src").where("core < most").groupBy(F.col("dst").alias("id"), "core", old).agg(F.count("*").alias("n"))


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, neighbours, core``: distinct neighbours in either direction, and the core number.

    A vertex starts with its number of neighbours as an upper bound. A bound is too
    high if fewer neighbours than that have one as high; it falls to the greatest h
    for which h neighbours have at least h. When no bound falls any more, they are
    the core numbers.

    Each vertex keeps count of its neighbours with a lower bound than its own, by
    bound. A round sends only the bounds that fell, and only to neighbours for which
    they can matter: those with more neighbours than the new bound. The pairs are laid
    out once and never move again.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    other = edges.where("src != dst")
    pairs = other.select("src", "dst").union(other.select("dst", "src")).distinct().checkpoint()
    degrees = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").cast("int").alias("neighbours")).checkpoint()
    most = degrees.select(F.col("id").alias("dst"), F.col("neighbours").alias("most"))
    pairs = pairs.join(most, "dst").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK)
    none = F.array().cast("array<struct<core:int,n:bigint>>")
    running = Window.partitionBy("id").orderBy(F.col("core").desc())
    try:
        with fixed_plan(spark):
            state = degrees.select("id", "neighbours", F.col("neighbours").alias("core"), F.lit(None).cast("int").alias("old"),
                                   F.lit(True).alias("fell"), none.alias("lower")).checkpoint()
            while not state.where("fell").isEmpty():
                fallen = state.where("fell").select(F.col("id").alias("src"), "core", "old")
                sent = _fallen_bounds(pairs, fallen)
                # A neighbour leaves the count of its old bound for that of the new one.
                moves = F.array(F.struct("core", "n"), F.struct(F.col("old").alias("core"), (-F.col("n")).alias("n")))
                news = sent.groupBy("id").agg(F.flatten(F.collect_list(moves)).alias("news"))
                counts = (state.join(news, "id", "left")
                          .select("id", "neighbours", F.col("core").alias("own"), F.explode(F.concat("lower", F.coalesce("news", none), F.array(
                              F.struct(F.col("core"), F.lit(0).cast("long").alias("n"))))).alias("x"))
                          .where("x.core is not null")
                          .groupBy("id", "neighbours", "own", F.least("own", "x.core").alias("core"))
                          .agg(F.sum(F.when(F.col("x.core") < F.col("own"), F.col("x.n")).otherwise(0)).alias("n")))
                # All that are not counted as lower are as high as the vertex's own bound.
                lower = F.sum("n").over(Window.partitionBy("id"))
                n = F.when(F.col("core") == F.col("own"), F.col("neighbours") - lower).otherwise(F.col("n"))
                counts = counts.select("id", "neighbours", "own", "core", n.alias("n"))
                counts = counts.withColumn("reach", F.least("core", F.sum("n").over(running)).cast("int"))
                state = counts.groupBy("id", "neighbours", "own").agg(
                    F.max("reach").alias("core"), F.collect_list(F.struct("core", "n")).alias("all"))
                state = state.select("id", "neighbours", "core", F.col("own").alias("old"), (F.col("core") < F.col("own")).alias("fell"),
                                     F.filter("all", lambda x: (x["core"] < F.col("core")) & (x["n"] > 0)).alias("lower")).checkpoint()
    finally:
        pairs.unpersist()
    found = vertices.select("id").join(state.select("id", "neighbours", "core"), "id", "left")
    return found.select("id", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
