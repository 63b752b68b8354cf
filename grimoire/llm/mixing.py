"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grimoire.llm.names import unpacked
from grimoire.session import shared_dir

#: No source is repeated more often than this.
MAX_EPOCHS = 3
#: Documents of a source and size class are numbered in this many separate parts.
PARTS = 256
#: At most so many single documents of each source are exchanged to come nearer to its target.
CORRECTIONS = 6
#: At the end, one of so many documents is taken once less and one of as many once more.
PAIRED = 64
_GOLDEN = 0.6180339887498949


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, weight)`` for every source of ``docs``, the weights repeating in code-point order, null last."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    return docs.select("source").distinct().withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))


def water_filled(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(weight, source_size)``: shares of ``budget`` by weight, capped.

    A share above ``max_epochs`` times its source's size is clamped to that. What
    is left over goes to the other sources by weight, which may clamp more of
    them, until no share is too large. Each pass is one aggregation over the
    sources. If every source is clamped, the rest of the budget stays unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    clamped, level = -1, 0.0
    while True:
        full = cap <= F.col("weight") * level
        sums = sources.agg(
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if sums["clamped"] == clamped or not sums["weight"]:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * level))
        clamped, level = sums["clamped"], (budget - sums["used"]) / sums["weight"]


def _source_key(source: Column) -> Column:
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))


def _numbered(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, each row's number within its source in order of size class, without gathering a source.

    A source's size classes are split into parts by hash; rows are numbered in
    their part, and the parts' counts say where each one begins.
    """
    part = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(PARTS))
    rows = rows.withColumns({"class": F.floor(F.log2(F.col("size") + 1) * 4), "part": part})
    places = ["source", "class", "part"]
    counts = rows.groupBy(*places).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("class", "part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy(*places).orderBy("size", F.xxhash64("key", F.lit(seed))))
    rows = rows.withColumn("number", number).join(counts.select(*places, before.alias("before")), places)
    return rows.withColumn("place", F.col("before") + F.col("number")).drop("class", "part", "number", "before")


def _corrections(chosen: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source, place)`` of single documents whose change brings their source's sum nearer to its target.

    In each pass a source changes the one document that helps most, until none does.
    Then it may exchange two, whose sizes differ by what is still missing. The passes
    only read the documents; what they change is a few rows a source.
    """
    taken = chosen.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    nothing = F.array().cast("array<bigint>").alias("places")
    state = sources.join(taken, "source").select("source", (F.col("target") - F.col("taken")).alias("missing"), nothing).checkpoint()
    for _ in range(CORRECTIONS):
        rest = F.abs(F.abs("missing") - F.col("size"))
        helps = (rest < F.abs("missing")) & (F.col("extra") == (F.col("missing") < 0)) & ~F.array_contains("places", F.col("place"))
        best = F.min_by(F.struct("place", "size"), F.struct(rest, "place")).alias("best")
        found = chosen.join(state, "source").where(helps).groupBy("source").agg(best)
        change = F.signum("missing") * F.coalesce("best.size", F.lit(0))
        places = F.when(F.col("best").isNull(), F.col("places")).otherwise(F.array_append("places", F.col("best.place").cast("long")))
        state = state.join(found, "source", "left").select(
            "source", (F.col("missing") - change).alias("missing"), places.alias("places"), F.col("best").isNotNull().alias("changed")).checkpoint()
        if state.where("changed").isEmpty():
            break
    swaps = state.select("source", F.explode("places").alias("place"))

    drawn = F.row_number().over(Window.partitionBy("source", "extra").orderBy("place"))
    few = chosen.join(swaps, ["source", "place"], "left_anti").withColumn("drawn", drawn).where(F.col("drawn") <= PAIRED)
    few = few.groupBy("source").agg(*(F.collect_list(F.when(extra, F.struct("size", "place"))).alias(name)
                                      for name, extra in (("less", F.col("extra")), ("more", ~F.col("extra")))))

    def with_each(less: Column) -> Column:
        return F.transform("more", lambda more: F.struct(
            F.abs(F.col("missing") + less["size"] - more["size"]).alias("rest"), less["place"].alias("less"), more["place"].alias("more")))

    pairs = few.join(state, "source").withColumn("best", F.array_min(F.flatten(F.transform("less", with_each))))
    pairs = pairs.where(F.col("best.rest") < F.abs("missing"))
    return swaps.unionByName(pairs.select("source", F.explode(F.array("best.less", "best.more")).alias("place")))


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Decide how often each of ``docs(doc_id, source)`` goes into a mix of sources.

    ``size`` measures a document, ``weights(source, weight)`` names every source's
    weight, and the mix holds ``share`` of all sizes. Returns the columns of
    ``docs`` and ``mix``, which replaces one of that name: ``size``, ``source_size``, ``target`` (the source's share
    of the mix) and ``copies`` (how often the document is taken, at most
    ``max_epochs``).

    A source that is taken 2.3 times gives every document twice and three tenths
    of them once more. Those are spread evenly over the source's documents in order
    of size, from a start that the seed sets. A few single documents are then
    exchanged where that brings a small source nearer to its target. Reruns agree.
    A null source is a source of its own; sources without a weight or with only
    empty documents give nothing. Rows with equal id and source are taken alike,
    and a null or negative size counts as 0.
    """
    shared_dir(docs.sparkSession)
    source = _source_key(F.col("source").cast("string"))
    size = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", source).alias("key"))
    rows = docs.select(F.xxhash64("doc_id", source).alias("key"), source.alias("source"), size.alias("size"))
    rows = rows.groupBy("key", "source").agg(F.sum("size").alias("size"), F.max("size").alias("each")).checkpoint()
    weighed = weights.select(_source_key(F.col("source").cast("string")).alias("source"), "weight")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).join(weighed, "source", "left")
    sources = sources.fillna(0.0, ["weight"]).checkpoint()
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = water_filled(sources, budget, max_epochs).drop("weight").checkpoint()

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    spread = F.col("place") * _GOLDEN + start
    chosen = _numbered(rows, seed).join(sources, "source").withColumns(
        {"extra": spread - F.floor(spread) < rate - F.floor(rate), "copies": F.floor(rate)}
    )
    chosen = chosen.withColumn("copies", F.col("copies") + F.col("extra").cast("long")).checkpoint()
    swaps = _corrections(chosen, sources).withColumn("swapped", F.lit(True))
    swapped = F.when(F.col("swapped"), F.when(F.col("extra"), -1).otherwise(1)).otherwise(0)
    chosen = chosen.join(swaps, ["source", "place"], "left").withColumn("copies", F.col("copies") + swapped)
    mix = F.struct(F.col("each").alias("size"), "source_size", "target", "copies").alias("mix")
    return keyed.join(chosen.select("key", mix).hint("shuffle_hash"), "key").select(
        *unpacked(docs, ["mix"]), "mix"
    )
