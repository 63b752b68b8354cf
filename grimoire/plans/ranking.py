"""Jobs over the link graph: loading it, its degrees, PageRank and reports on ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.operators import extract as X
from grimoire.operators import graph as G
from grimoire.operators import link_groups as L
from grimoire.operators.spelling import near_names
from grimoire.operators.words import name_mentions, page_descriptions, word_sequence
from grimoire.plans.extraction import page_files, records
from grimoire.plans.tables import load
from grimoire.session import new_work_dir, shared_dir
from grimoire.sources.files import numeric_files
from grimoire.sources.tables import write_results


def links(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "page_links")


def graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the link graph."""
    lk = links(spark, folder).select("src_id", "dst_id")
    return G.link_vertices(lk), G.link_edges(lk)


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge bag ``src, dst`` of the link graph."""
    return graph(spark, folder)[1]


def link_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``id, adj``: every vertex with its sorted out-link targets."""
    return G.adjacency(*graph(spark, folder))


def init_ranks(spark: SparkSession, folder: str, value: float = G.INITIAL_RANK) -> DataFrame:
    return G.init_ranks(graph(spark, folder)[0], value)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degree(link_edges(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """``dst, in_degree, sources`` per linked-to page."""
    return G.in_degree(link_edges(spark, folder))


def contributions(spark: SparkSession, folder: str, d: float = G.DAMPING) -> DataFrame:
    """First-round messages, one per edge."""
    vertices, edges = graph(spark, folder)
    return G.contributions(edges, G.init_ranks(vertices), d)


def teleport(spark: SparkSession, folder: str, d: float = G.DAMPING) -> DataFrame:
    return G.teleport(graph(spark, folder)[0], d)


def messages(spark: SparkSession, folder: str, d: float = G.DAMPING) -> DataFrame:
    vertices, edges = graph(spark, folder)
    return G.messages(G.contributions(edges, G.init_ranks(vertices), d), G.teleport(vertices, d))


def sum_messages(spark: SparkSession, folder: str, d: float = G.DAMPING) -> DataFrame:
    """Every vertex's rank after one round."""
    return G.sum_messages(messages(spark, folder, d))


def update_ranks(spark: SparkSession, folder: str, d: float = G.DAMPING) -> DataFrame:
    """The first round's sums applied to every vertex by key."""
    vertices, edges = graph(spark, folder)
    sums = G.sum_messages(G.messages(G.contributions(edges, G.init_ranks(vertices), d), G.teleport(vertices, d)))
    return G.update_ranks(vertices, sums)


def pagerank(spark: SparkSession, folder: str, iterations: int = G.ROUNDS, d: float = G.DAMPING) -> DataFrame:
    """``id, rank`` of every page after ``iterations`` rounds."""
    return G.pagerank(*graph(spark, folder), iterations=iterations, d=d)


def pagerank_trace(spark: SparkSession, folder: str, iterations: int = G.ROUNDS,
                   d: float = G.DAMPING) -> DataFrame:
    """``iteration, id, rank`` for every round."""
    return G.pagerank_trace(*graph(spark, folder), path=new_work_dir(spark, "pagerank_trace"),
                            iterations=iterations, d=d)


def pagerank_adjacency(spark: SparkSession, folder: str, iterations: int = G.ROUNDS) -> DataFrame:
    """PageRank from text-keyed adjacency lists, built from the link rows.

    Every source is a key whose list holds the text of each link's target;
    targets that are never a key become vertices with empty lists. The lists are
    checkpointed, since ranking reads them several times.
    """
    shared_dir(spark)
    vertices, edges = G.graph_from_adjacency(G.adjacency_rows(links(spark, folder)).checkpoint())
    return G.pagerank(vertices, edges, iterations=iterations)


def rank_round_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per round: total rank, largest change and changed vertices."""
    return G.rank_changes(pagerank_trace(spark, folder))


def link_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: 20 rounds of PageRank over the link graph, ranks written as a table."""
    out = new_work_dir(spark, "link_ranks")
    write_results(pagerank(spark, folder), out)
    return spark.read.parquet(out)


def link_rank_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: every round's ranks written, one partition per round, resumable."""
    return pagerank_trace(spark, folder)


def unknown_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without any numbered page file: ``dst_id, links, sources``.

    Links are reduced per target first, so the anti-join meets one row per
    target rather than every link to a hub page.
    """
    per_target = G.in_degree(link_edges(spark, folder)).select(
        F.col("dst").alias("dst_id"), F.col("in_degree").alias("links"), "sources")
    known = numeric_files(page_files(spark, folder).select("path")).select(F.col("page_id").alias("dst_id"))
    return per_target.join(known.distinct(), "dst_id", "left_anti")


def ranked_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranked page with its spell name, components and flag (null without a file)."""
    ranks = pagerank(spark, folder)
    recs = records(spark, folder).select(F.col("page_id").alias("id"), "name", "components", "resistant")
    return ranks.join(recs, "id", "left").select("id", "rank", "name", "components", "resistant")


def top_ranked_spells(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages with their spell names.

    The top ``k`` rows are checkpointed, then broadcast (their size is ``k``,
    whatever the graph) into a semi-join with the page files, so only the files
    of those pages are decoded and reduced to records.
    """
    top = G.top_ranked(pagerank(spark, folder), k).checkpoint()
    wanted = F.broadcast(top.select(F.col("id").alias("page_id")))
    files = numeric_files(page_files(spark, folder)).join(wanted, "page_id", "left_semi")
    recs = X.build_records(files.drop("page_id")).select(F.col("page_id").alias("id"), "name")
    return (recs.join(F.broadcast(top), "id", "right")
            .select("position", "id", "rank", "name"))


def approx_rank_quantiles(spark: SparkSession, folder: str, probabilities=(0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the final ranks (relative rank error ``1 / accuracy``)."""
    ranks = pagerank(spark, folder)
    agg = ranks.agg(F.percentile_approx("rank", list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return agg.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("rank"))))


def approx_top_link_targets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most linked-to pages with their link counts.

    The counts here are exact: a partial aggregation per target followed by a
    per-task top-k costs one shuffle of at most one row per target per task,
    which is less than building and merging a frequency sketch, and the bound
    on the count error is then zero.
    """
    counts = link_edges(spark, folder).groupBy("dst").agg(F.count(F.lit(1)).alias("links"))
    top = counts.orderBy(F.col("links").desc(), F.col("dst").asc()).limit(k)
    w = Window.orderBy(F.col("links").desc(), F.col("dst").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "dst", "links")


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked-to page: links and distinct linking pages.

    Counted exactly by two partial aggregations (per pair, then per target); a
    per-target HyperLogLog at the 1% error the estimate needs would keep about
    13 kB of registers for every target, far more than the pair shuffle.
    """
    return G.in_degree(link_edges(spark, folder)).select(
        "dst", F.col("in_degree").alias("links"), "sources")


def anchor_text_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked-to page and link text: links, linking pages, the page's spell name and a match flag.

    The words other pages use for a page are a search key for it, and a link
    whose text names a different spell than its target is a mislabelled link.
    ``target_name`` is the spell name of the target's record (null for a blank
    page or a page without a file); ``name_match`` compares it with the text.
    """
    shared_dir(spark)
    texts = G.anchor_texts(links(spark, folder))
    recs = records(spark, folder, keep_flag=True).select(
        F.col("page_id").alias("dst"), F.when(~F.col("is_blank"), F.col("name")).alias("target_name")).checkpoint()
    return (texts.join(recs, "dst", "left")
            .select("dst", "anchor", "links", "sources", "target_name",
                    (F.col("anchor") == F.col("target_name")).alias("name_match")))


def link_depth(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Fewest clicks from the page ``start`` to every page; null for pages no path leads to."""
    return G.link_depth(*graph(spark, folder), start)


def misspelled_link_texts(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Link texts that are almost a spell's name, with the names that may be meant and how many links have the text."""
    shared_dir(spark)
    texts = links(spark, folder).groupBy(F.trim("anchor").alias("text")).agg(F.count("*").alias("links")).where("text != ''").checkpoint()
    recs = records(spark, folder, keep_flag=True).where("not is_blank")
    names = recs.select(F.trim("name").alias("name")).distinct().checkpoint()
    return near_names(texts.select("text"), names, max_edits).join(texts, "text").select("text", "name", "edits", "links")


def spell_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: which spells a page's description names and whether the page links to them, stored.

    Rows that are not linked are links to add.
    """
    shared_dir(spark)
    recs = records(spark, folder, keep_flag=True).where("not is_blank")
    names = recs.select("page_id", word_sequence(F.col("name")).alias("name")).checkpoint()
    descriptions = page_descriptions(page_files(spark, folder))
    found = name_mentions(descriptions, names, links(spark, folder))
    return spark.read.parquet(write_results(found, new_work_dir(spark, "spell_mentions")))


def mutual_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that can all reach one another by links, under the smallest page id of their group."""
    return L.mutual_groups(*graph(spark, folder))


def link_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each page sits in the densely linked core of the site."""
    return L.core_numbers(*graph(spark, folder))
