"""Turning decoded pages into records, as narrow projections.

A page is read with ``between`` markers: the text after the first start marker
and before the next end marker. The spell layout below is one preset; any
templated page can be read by passing other fields. Every step is a ``select``
of built-in expressions, so extraction runs in the scan's stage with no shuffle
and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grimoire.functions.text import between, decode_utf8, remove_line_breaks
from grimoire.operators.runs import time_bucket, with_previous, with_running_count
from grimoire.sources.files import numeric_files


@dataclass(frozen=True)
class TextField:
    """A text field: the text between ``start`` and the next ``end``."""

    name: str
    start: str
    end: str

    def expr(self, html: Column) -> Column:
        return between(html, self.start, self.end)


@dataclass(frozen=True)
class FlagField:
    """A yes/no field: true when the text after ``label`` up to ``end`` holds ``token``.

    An absent label or end marker gives false, never null.
    """

    name: str
    label: str
    end: str
    token: str

    def expr(self, html: Column) -> Column:
        return F.coalesce(between(html, self.label, self.end).contains(self.token), F.lit(False))


# The spell page layout: the level list, the first heading, the components and
# the optional spell resistance field (matched without its tags).
SPELL_FIELDS = (
    TextField("levels", "<B>Level</b>", "</p"),
    TextField("name", "heading'><P>", "<"),
    TextField("components", "<b>Components</b>", "<"),
    FlagField("resistant", "Spell Resistance", "</p>", "yes"),
)
# A page without this text holds no spell.
BLANK_MARKER = "Level"
# What the text fields of a blank page read.
SENTINEL = "Error"


def join_lines(pages: DataFrame, html: str = "html") -> DataFrame:
    """Removes every CR and LF from ``html``, leaving nothing in their place."""
    return pages.withColumn(html, remove_line_breaks(html))


def blank_flag(html: Column, marker: str = BLANK_MARKER) -> Column:
    """True when ``marker`` occurs nowhere in ``html`` (or ``html`` is null)."""
    return F.coalesce(~html.contains(marker), F.lit(True))


def flag_blank(pages: DataFrame, marker: str = BLANK_MARKER, html: str = "html") -> DataFrame:
    """Adds ``is_blank``: the page lacks ``marker``, case-sensitive."""
    return pages.withColumn("is_blank", blank_flag(F.col(html), marker))


def extract_field(pages: DataFrame, field: TextField | FlagField, html: str = "html") -> DataFrame:
    """Adds one extracted field to decoded, joined pages."""
    return pages.withColumn(field.name, field.expr(F.col(html)))


def fill_blank(records: DataFrame, fields=SPELL_FIELDS, sentinel: str = SENTINEL,
               flag: str = "is_blank") -> DataFrame:
    """Blank pages keep their row: text fields read ``sentinel``, flags false."""
    blank = F.col(flag)
    out = []
    for f in fields:
        fill = F.lit(sentinel) if isinstance(f, TextField) else F.lit(False)
        out.append(F.when(blank, fill).otherwise(F.col(f.name)).alias(f.name))
    names = {f.name for f in fields}
    keep = [c for c in records.columns if c not in names]
    return records.select(*keep, *out)


def extract_records(pages: DataFrame, fields=SPELL_FIELDS, marker: str = BLANK_MARKER,
                    sentinel: str = SENTINEL, html: str = "html", keep_flag: bool = False) -> DataFrame:
    """Joins lines, flags blanks, extracts ``fields`` and fills blanks: one record per row.

    ``html`` is decoded text; it is replaced by the fields. Other columns pass
    through. With ``keep_flag`` the ``is_blank`` column stays.
    """
    keep = [c for c in pages.columns if c != html]
    joined = pages.select(*keep, remove_line_breaks(html).alias(html))
    text = F.col(html)
    raw = joined.select(*keep, blank_flag(text, marker).alias("is_blank"),
                        *[f.expr(text).alias(f.name) for f in fields])
    filled = fill_blank(raw, fields, sentinel)
    if not keep_flag:
        filled = filled.drop("is_blank")
    return filled


def file_records(files: DataFrame, fields=SPELL_FIELDS, marker: str = BLANK_MARKER,
                 sentinel: str = SENTINEL, keep_flag: bool = False) -> DataFrame:
    """One record per numerically named file, straight from raw page file rows."""
    pages = numeric_files(files)
    keep = [c for c in pages.columns if c not in ("content", "length")]
    decoded = pages.select(*keep, decode_utf8("content").alias("html"))
    return extract_records(decoded, fields, marker, sentinel, keep_flag=keep_flag)


def latest_records(records: DataFrame, fields=SPELL_FIELDS, key: str = "page_id",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Keeps, per ``key``, the record of its newest file.

    Newest means greatest ``modified_at``, ties by greatest ``path``. The pick
    is a ``max`` over a struct, so it combines partially on the map side: a
    page saved millions of times sends one row per task to the shuffle.
    """
    carried = [f.name for f in fields] + list(extra)
    best = F.max(F.struct(F.col("modified_at"), F.col("path").alias("source_path"),
                          *[F.col(c) for c in carried])).alias("best")
    return (records.groupBy(key).agg(best)
            .select(key, *[F.col("best." + c).alias(c) for c in carried],
                    F.col("best.source_path").alias("source_path"),
                    F.col("best.modified_at").alias("modified_at")))


def build_records(files: DataFrame, fields=SPELL_FIELDS, marker: str = BLANK_MARKER,
                  sentinel: str = SENTINEL, keep_flag: bool = False) -> DataFrame:
    """The records table: one record per page id, from its newest numeric file.

    Extraction runs per file before the shuffle, so only the small extracted
    fields cross the network, never the page bytes.
    """
    per_file = file_records(files, fields, marker, sentinel, keep_flag=True)
    extra = ("is_blank",) if keep_flag else ()
    return latest_records(per_file, fields, extra=extra)


def merge_latest(existing: DataFrame, incoming: DataFrame, fields=SPELL_FIELDS) -> DataFrame:
    """Upserts records by page id: across both tables the newest file wins.

    Both inputs have the records table's columns (``source_path`` and
    ``modified_at`` included). The merge is a union reduced per page id, so it
    is idempotent and its result does not depend on the order of arrivals.
    """
    cols = ["page_id"] + [f.name for f in fields] + ["source_path", "modified_at"]
    both = (existing.select(*cols).unionByName(incoming.select(*cols))
            .withColumnRenamed("source_path", "path"))
    return latest_records(both, fields).select(*cols)


# Any labelled field: a label in bold, then its value up to the next tag or the end.
LABELLED_FIELD = r"<[bB]>([^<]*)</b>([^<]*)"


def file_fields(files: DataFrame) -> DataFrame:
    """``page_id, modified_at, path, is_blank, fields``: each numbered file's labelled fields in page order."""
    pages = numeric_files(files).select("page_id", "modified_at", "path",
                                        remove_line_breaks(decode_utf8("content")).alias("html"))
    labels, values = (F.regexp_extract_all("html", F.lit(LABELLED_FIELD), group) for group in (1, 2))
    return pages.select("page_id", "modified_at", "path", blank_flag(F.col("html")).alias("is_blank"),
                        F.arrays_zip(labels.alias("label"), values.alias("value")).alias("fields"))


def page_fields(files: DataFrame) -> DataFrame:
    """``page_id, position, label, value``: every labelled field of each page's newest file.

    Labels are found by their form alone, so new ones appear by themselves.
    Both texts stay as they are. Blank pages give no rows.
    """
    newest = latest_records(file_fields(files), fields=(), extra=("is_blank", "fields")).where(~F.col("is_blank"))
    return (newest.select("page_id", F.posexplode("fields").alias("at", "field"))
            .select("page_id", (F.col("at") + 1).alias("position"), "field.label", "field.value"))


def field_changes(versions: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Every field that differs between a page's file and the one before it, with both values.

    ``versions`` are the stored rows of ``file_fields``. Blank files are passed over.
    A field is known by its label and ``occurrence``, its number among the file's
    fields of that label; a value is null where the file lacks the field.

    Only file names are put in order. Each file's fields then meet those of the file
    before under the later file's name, so a page with very many files is spread
    over many tasks.
    """
    order = ["modified_at", "path"]
    kept = versions.where(~F.col("is_blank"))
    named = kept.select("page_id", *order, time_bucket("modified_at", bucket_seconds).alias("bucket"))
    steps = with_previous(named.withColumn("file", F.col("path")), "file", order, "bucket", ["page_id"])
    steps = steps.where("previous is not null").select("page_id", *order, "previous").checkpoint()
    numbered = kept.select("path", F.posexplode("fields").alias("at", "field")).select("path", "field.*", F.row_number().over(
        Window.partitionBy("path", "field.label").orderBy("at")).alias("occurrence")).checkpoint()

    none = F.lit(None).cast("string")
    new = numbered.select("path", "label", "occurrence", none.alias("old_value"), F.col("value").alias("new_value"))
    later = steps.select(F.col("previous").alias("path"), F.col("path").alias("later"))
    old = numbered.join(later, "path").select(F.col("later").alias("path"), "label", "occurrence", F.col("value").alias("old_value"), none.alias("new_value"))
    values = new.unionByName(old).groupBy("path", "label", "occurrence").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    changed = values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.join(steps, "path").select("path", "page_id", "modified_at", "label", "occurrence", "old_value", "new_value")


def record_history(records: DataFrame, fields=SPELL_FIELDS, bucket_seconds: int = 86_400) -> DataFrame:
    """Every version of each page's record with the time span in which it held.

    ``records`` has one record per file with its ``path`` and ``modified_at``; it
    is read several times, so it should be stored. Neighbouring files with equal
    fields (null equals null) form one version, numbered from 1. ``valid_to`` is
    the next version's ``valid_from``, null for the last; ``files`` counts the
    version's files. No task sorts more of a page's files than those of
    ``bucket_seconds``.
    """
    names = [f.name for f in fields]
    order = ["modified_at", "path"]
    rows = records.select("page_id", *order, F.struct(*names).alias("record"),
                          time_bucket("modified_at", bucket_seconds).alias("bucket"))
    rows = with_previous(rows, "record", order, "bucket", ["page_id"])
    rows = rows.withColumn("is_new", ~F.col("record").eqNullSafe(F.col("previous"))).drop("previous")
    rows = with_running_count(rows.checkpoint(), "is_new", order, "bucket", ["page_id"])
    # A version's first file also ends the version before, so one aggregation gives both times.
    version = F.col("running").cast("int")
    roles = F.array(F.struct(version.alias("version"), F.lit(False).alias("ends")),
                    F.struct(F.when(F.col("is_new"), version - 1).alias("version"), F.lit(True).alias("ends")))
    placed = rows.select("page_id", *order, "record", F.explode(roles).alias("role")).where("role.version > 0")
    ends = F.col("role.ends")
    versions = placed.groupBy("page_id", F.col("role.version").alias("version")).agg(
        F.min(F.when(~ends, F.struct(*order, "record"))).alias("first"),
        F.min(F.when(ends, F.col("modified_at"))).alias("valid_to"),
        F.count_if(~ends).alias("files"))
    return versions.select("page_id", "version", *[F.col(f"first.record.{name}").alias(name) for name in names],
                           F.col("first.modified_at").alias("valid_from"), "valid_to", "files")
