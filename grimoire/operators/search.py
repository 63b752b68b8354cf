"""Searching records: filters, the flagship question, saved searches.

Every filter is a built-in predicate that never fails, so Catalyst may reorder
or merge them freely. Equality, substring and ``LIKE`` tests are left as plain
comparisons (a null result drops the row, as false does) so that they reach
the Parquet scan of a stored records table as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.functions.text import class_level
from grimoire.sources.tables import register_view

# The flagship question: verbal-only spells (components exactly " V", leading
# space included) whose sorcerer/wizard level is 1 to 4.
VERBAL = " V"
ARCANE_CLASS = "sorcerer/wizard"
ARCANE_TEXT = "sorcerer"
LOW_LEVELS = ("1", "2", "3", "4")
RECORD_COLUMNS = ("page_id", "levels", "name", "components", "resistant")


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text``, case-sensitive; null never matches."""
    return df.where(F.col(col).contains(text))


def level_in(levels: Column, cls: str, allowed: Iterable[str]) -> Column:
    """True when the one-character level for ``cls`` is in ``allowed``."""
    return F.coalesce(class_level(levels, cls).isin(list(allowed)), F.lit(False))


def filter_level_in(df: DataFrame, cls: str = ARCANE_CLASS, allowed: Iterable[str] = LOW_LEVELS,
                    levels: str = "levels") -> DataFrame:
    """Rows whose level for ``cls``, read as one character, is in ``allowed``.

    The test is safe on every row, so it may run before or after any other.
    The key test in front of it is implied by it and reaches the Parquet scan.
    """
    return df.where(F.col(levels).contains(cls + " ") & level_in(F.col(levels), cls, allowed))


def like_any(col: Column, patterns: Sequence[str]) -> Column:
    """SQL ``LIKE`` against any of ``patterns``, as ORed predicates (null for a null value).

    Separate ``LIKE``s let the optimizer rewrite ``%text%`` into a plain
    substring test, which the Parquet scan accepts as a pushed filter.
    """
    tests = [col.like(p) for p in patterns]
    test = tests[0] if tests else F.lit(False)
    for t in tests[1:]:
        test = test | t
    return test


def arcane_patterns(cls: str = ARCANE_CLASS, allowed: Iterable[str] = LOW_LEVELS) -> list[str]:
    """The ``LIKE`` patterns of the flagship SQL search."""
    return [f"%{cls} {lvl}%" for lvl in allowed]


def filter_like_any(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` matches at least one ``LIKE`` pattern."""
    return df.where(like_any(F.col(col), patterns))


def project(df: DataFrame, cols: Sequence[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Picks (and optionally renames) columns, keeping repeated rows."""
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in cols])


def search(records: DataFrame, components: str = VERBAL, cls: str = ARCANE_CLASS,
           allowed: Iterable[str] = LOW_LEVELS, text: str | None = None) -> DataFrame:
    """The flagship search with DataFrame filters: ``page_id, name``.

    Keeps records whose components equal ``components``, whose levels contain
    ``text`` (the class's first word by default) and whose first ``cls`` level
    is in ``allowed``.
    """
    if text is None:
        text = cls.split("/")[0]
    found = filter_level_in(filter_contains(filter_equals(records, "components", components),
                                            "levels", text), cls, allowed)
    return project(found, ["page_id", "name"])


# The flagship question as SQL text with bound parameters; the view and the
# number of patterns are filled in by ``search_sql``.
SEARCH_SQL = ("SELECT page_id, name FROM IDENTIFIER(:view) "
              "WHERE components = :components AND ({patterns})")


def search_sql(spark: SparkSession, view: str, components: str = VERBAL, cls: str = ARCANE_CLASS,
               allowed: Iterable[str] = LOW_LEVELS) -> DataFrame:
    """The flagship question in SQL over a view: any ``cls`` entry may match."""
    patterns = arcane_patterns(cls, allowed)
    test = " OR ".join(f"levels LIKE :p{i}" for i in range(len(patterns)))
    args = {"view": view, "components": components}
    args.update({f"p{i}": p for i, p in enumerate(patterns)})
    return spark.sql(SEARCH_SQL.format(patterns=test), args=args)


def search_records_sql(records: DataFrame, view: str = "spell_records", **kw) -> DataFrame:
    """Registers ``records`` as ``view`` (replacing it) and runs ``search_sql``."""
    register_view(records, view, replace=True)
    return search_sql(records.sparkSession, view, **kw)


def search_disagreement(by_frame: DataFrame, by_sql: DataFrame) -> DataFrame:
    """Pages found by only one of two searches: ``page_id, name, side``.

    One aggregation over the union, no join: a page found by both sides has
    two rows and drops out.
    """
    both = (by_frame.select("page_id", "name", F.lit("dataframe_only").alias("side"))
            .unionByName(by_sql.select("page_id", "name", F.lit("sql_only").alias("side"))))
    return (both.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("name"),
                 F.first("side").alias("side"))
            .where(F.col("n") == 1).select("page_id", "name", "side"))


def saved_search_match(levels: Column, components: Column, is_blank: Column,
                       s_class: Column, s_components: Column, s_levels: Column) -> Column:
    """Whether a record meets a saved search.

    A null search field means any; components compare exactly; the class must
    occur with one space after it, and the one character after its first
    occurrence must be in the search's levels unless those are null; an empty
    levels list matches nothing; blank records never match.
    """
    comp_ok = s_components.isNull() | F.coalesce(components == s_components, F.lit(False))
    levels_ok = s_levels.isNull() | (F.size(s_levels) > 0)
    key = F.concat(s_class, F.lit(" "))
    has_class = F.coalesce(F.position(key, levels) > 0, F.lit(False))
    lvl = class_level(levels, s_class)
    lvl_ok = s_levels.isNull() | F.coalesce(F.array_contains(s_levels, lvl), F.lit(False))
    class_ok = s_class.isNull() | (has_class & lvl_ok)
    return ~F.coalesce(is_blank, F.lit(False)) & comp_ok & levels_ok & class_ok


def match_saved_searches(records: DataFrame, searches: DataFrame, salts: int = 32) -> DataFrame:
    """Every (saved search, record) pair that matches: ``search_id`` plus the record.

    A search is a set of conditions, not a key, but most fix the components. So
    the join is on a probe key: each record offers two, its own components and
    "any components", and each search has one, its components or "any". A record
    thus meets only the searches with its own components or none; the rest of
    the conditions are checked on those pairs. Spark broadcasts a small search
    table. A large one is shuffled, and since many records share a key, each
    key is spread over ``salts`` parts that all hold its searches.
    ``records`` needs ``is_blank``.
    """
    s = searches.select(F.col("search_id"), F.col("class_name").alias("s_class"),
                        F.col("components").alias("s_components"), F.col("levels").alias("s_levels"),
                        F.col("components").isNull().alias("_any"),
                        F.coalesce(F.col("components"), F.lit("")).alias("_key"),
                        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    keys = F.array(F.struct(F.lit(False).alias("any"), F.col("components").alias("key")),
                   F.struct(F.lit(True).alias("any"), F.lit("").alias("key")))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")
    probes = records.select("*", salt.alias("_salt"), F.explode(keys).alias("_probe")).select(
        "*", F.col("_probe.any").alias("_any"), F.col("_probe.key").alias("_key")).drop("_probe")
    cond = saved_search_match(F.col("levels"), F.col("components"), F.col("is_blank"),
                              F.col("s_class"), F.col("s_components"), F.col("s_levels"))
    found = probes.join(s, ["_any", "_key", "_salt"]).where(cond)
    return found.drop("_any", "_key", "_salt", "s_class", "s_components", "s_levels")


def top_matches(matches: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """Each search's ``k`` best pages by rank: ``search_id, position, page_id, name, rank``.

    Ties go to the smaller page id and pages without a rank come last. Every
    task keeps at most ``k`` rows of a search before they are shuffled.
    """
    ranked = matches.join(ranks.select(F.col("id").alias("page_id"), "rank"), "page_id", "left")
    order = Window.partitionBy("search_id").orderBy(F.col("rank").desc_nulls_last(), "page_id")
    return (ranked.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("search_id", "position", "page_id", "name", "rank"))


# One entry of a level list: a class name, spaces, then the level's digits.
CLASS_ENTRY = r"(?s)^(.*[^ ]) +([0-9]+)\z"


def class_index(records: DataFrame, levels: str = "levels", key: str = "page_id") -> DataFrame:
    """``page_id, position, class, level``: every ``class N`` entry of every level list.

    The list is split on commas and each entry, trimmed of spaces, is read as a
    class name and a whole number (so 10 stays 10). Entries of another form,
    blank records and null lists give no row; a class listed twice gives two.
    The split and the parse are one narrow projection: no shuffle.
    """
    entries = records.select(key, F.posexplode(F.split(F.col(levels), ",")).alias("pos", "entry"))
    entry = F.trim(F.col("entry"))
    cls = F.regexp_extract(entry, CLASS_ENTRY, 1)
    return (entries.select(key, (F.col("pos") + 1).cast("int").alias("position"), cls.alias("class"),
                           F.regexp_extract(entry, CLASS_ENTRY, 2).try_cast("int").alias("level"))
            .where(F.col("class") != ""))


def class_level_search(records: DataFrame, cls: str = ARCANE_CLASS, lowest: int = 1, highest: int = 4) -> DataFrame:
    """Spells that ``cls`` learns at the given levels: ``page_id, name, level``.

    Every entry of the level list is read as a whole class name and a whole
    number; ``level`` is the lowest one in the range. No shuffle.
    """
    entries = F.transform(F.split("levels", ","), lambda entry: F.trim(entry))
    own = F.filter(entries, lambda entry: F.regexp_extract(entry, CLASS_ENTRY, 1) == cls)
    levels = F.transform(own, lambda entry: F.regexp_extract(entry, CLASS_ENTRY, 2).try_cast("int"))
    level = F.array_min(F.filter(levels, lambda n: n.between(lowest, highest)))
    return records.select("page_id", "name", level.alias("level")).where(F.col("level").isNotNull())
