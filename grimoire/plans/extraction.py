"""Jobs over the saved page files: scanning, decoding, extraction, the records table.

Each function takes a session and a tables folder and returns a DataFrame; the
jobs that must store something write it under a fresh folder in the session's
shared folder and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import decode_utf8, has_between, remove_line_breaks, utc_date
from grimoire.operators import extract as X
from grimoire.operators import words as W
from grimoire.plans.tables import load
from grimoire.session import new_work_dir, shared_dir
from grimoire.sources import files as S
from grimoire.sources.tables import RECORD_SCHEMA, RECORDS_TABLE_SCHEMA, read_table, write_results
from grimoire.streaming.records import read_records
from grimoire.streaming.sinks import append


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "page_files")


def scan_pages(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    """Numbered page files as ``path, page_id, content``, up to ``max_id``."""
    return S.scan_pages(page_files(spark, folder), max_id)


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered page files decoded as UTF-8, bad bytes replaced: ``path, page_id, html``."""
    return S.decode_pages(scan_pages(spark, folder))


def join_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded pages with every CR and LF removed."""
    return X.join_lines(decode_pages(spark, folder))


def flag_blank(spark: SparkSession, folder: str, marker: str = X.BLANK_MARKER) -> DataFrame:
    """``path, page_id, is_blank``: pages without ``marker``."""
    return X.flag_blank(join_lines(spark, folder), marker).select("path", "page_id", "is_blank")


def _one_field(spark: SparkSession, folder: str, name: str) -> DataFrame:
    field = next(f for f in X.SPELL_FIELDS if f.name == name)
    return X.extract_field(join_lines(spark, folder), field).select("path", "page_id", name)


def extract_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The raw class and level list of each numbered file."""
    return _one_field(spark, folder, "levels")


def extract_name(spark: SparkSession, folder: str) -> DataFrame:
    """The first heading's text of each numbered file."""
    return _one_field(spark, folder, "name")


def extract_components(spark: SparkSession, folder: str) -> DataFrame:
    """The raw components field of each numbered file."""
    return _one_field(spark, folder, "components")


def extract_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the spell resistance text holds 'yes'; false when absent."""
    return _one_field(spark, folder, "resistant")


def fill_blank(spark: SparkSession, folder: str, sentinel: str = X.SENTINEL) -> DataFrame:
    """All fields per numbered file, blank pages filled with ``sentinel``."""
    pages = join_lines(spark, folder)
    html = F.col("html")
    raw = pages.select("path", "page_id", X.blank_flag(html).alias("is_blank"),
                       *[f.expr(html).alias(f.name) for f in X.SPELL_FIELDS])
    return X.fill_blank(raw, X.SPELL_FIELDS, sentinel).drop("is_blank")


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per numbered file, all extraction steps together."""
    recs = X.file_records(page_files(spark, folder))
    return recs.select("path", "page_id", "levels", "name", "components", "resistant")


def records(spark: SparkSession, folder: str, keep_flag: bool = False) -> DataFrame:
    """The records table computed from the page files, without storing it."""
    return X.build_records(page_files(spark, folder), keep_flag=keep_flag)


def build_records_table(files: DataFrame, path: str) -> DataFrame:
    """Writes the records of ``files`` to ``path`` and returns the stored table."""
    recs = X.build_records(files).select(*RECORDS_TABLE_SCHEMA.fieldNames())
    write_results(recs, path, mode="errorifexists")
    return read_table(files.sparkSession, path, RECORDS_TABLE_SCHEMA)


def spell_records_build(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: all page files to the stored records table, one row per page id."""
    return build_records_table(page_files(spark, folder), new_work_dir(spark, "spell_records"))


def records_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the records in Parquet with the declared record schema and reads them back."""
    target = new_work_dir(spark, "records_table")
    recs = records(spark, folder).select(*RECORD_SCHEMA.fieldNames()).to(RECORD_SCHEMA)
    write_results(recs, target, mode="errorifexists")
    return read_table(spark, target, RECORD_SCHEMA)


def arrival_date(path_col: str = "path"):
    """The arrival date encoded in the ``YYYY/MM/DD`` folders of a page file path; null without a valid one."""
    found = F.regexp_extract(F.col(path_col), r"/(\d{4})/(\d{2})/(\d{2})/[^/]*/[^/]*$", 0)
    return F.try_to_date(F.substring(found, 2, 10), "yyyy/MM/dd")


def spell_records_merge(spark: SparkSession, folder: str,
                        cutoff: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Incremental load: the records table as of ``cutoff``, then the newer arrivals merged in.

    Files whose arrival folder is before ``cutoff`` build the stored table; all
    others, those without a valid arrival date included, are merged into it.
    A merge stores only the records that are newer than the table's, and
    reading the table keeps the record of each page's newest file.
    """
    files = page_files(spark, folder)
    early = F.coalesce(arrival_date("path") < F.lit(cutoff), F.lit(False))
    path = new_work_dir(spark, "records_merge")
    append(X.latest_records(X.file_records(files.where(early))), path)
    merge_records(path, files.where(~early))
    return read_records(spark, path)


def merge_records(path: str, files: DataFrame) -> None:
    """Merge files into the stored records table at ``path``: appends the records that change it, so a second merge adds none."""
    newest = X.latest_records(X.file_records(files))
    known = read_records(files.sparkSession, path).select("page_id", F.struct("modified_at", "source_path").alias("known"))
    newer = F.col("known").isNull() | (F.struct("modified_at", "source_path") > F.col("known"))
    append(newest.join(known, "page_id", "left").where(newer).drop("known"), path)


# The reasons a page file cannot give a proper record, in the order checked.
QUARANTINE_REASONS = ("bad_name", "empty", "bad_utf8", "blank", "missing_field")


def _checked_files(files: DataFrame) -> DataFrame:
    """Page file rows plus ``page_id``, the joined text ``html`` and ``reason``."""
    named = S.with_page_id(files)
    staged = named.select("*", remove_line_breaks(decode_utf8("content")).alias("html"))
    text = F.col("html")
    missing = ~(has_between(text, "<B>Level</b>", "</p") & has_between(text, "heading'><P>", "<")
                & has_between(text, "<b>Components</b>", "<"))
    reason = (F.when(F.col("page_id").isNull(), "bad_name")
              .when(F.col("length") == 0, "empty")
              .when(~F.is_valid_utf8(F.col("content").cast("string")), "bad_utf8")
              .when(X.blank_flag(text), "blank")
              .when(missing, "missing_field"))
    return staged.withColumn("reason", reason)


def quarantine_reason(files: DataFrame) -> DataFrame:
    """Adds ``page_id`` and ``reason`` (null for a good file) to page file rows."""
    return _checked_files(files).drop("html")


def quarantine_job(files: DataFrame, quarantine_path: str, records_path: str) -> tuple[DataFrame, DataFrame]:
    """Sets problem files aside and builds the records table from the good ones.

    Each file is decoded once: its reason and its record fields come out of one
    projection, the page bytes are dropped there, and only that small result
    is kept for the two writes.
    """
    checked = _checked_files(files)
    text = F.col("html")
    raw = checked.select("path", "page_id", "modified_at", "length", "reason",
                         X.blank_flag(text).alias("is_blank"),
                         *[f.expr(text).alias(f.name) for f in X.SPELL_FIELDS])
    flagged = X.fill_blank(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = flagged.where(F.col("reason").isNotNull()).select("path", "page_id", "reason", "length")
        write_results(bad, quarantine_path)
        good = X.latest_records(flagged.where(F.col("reason").isNull()))
        write_results(good.select(*RECORDS_TABLE_SCHEMA.fieldNames()), records_path)
    finally:
        flagged.unpersist()
    spark = files.sparkSession
    return (spark.read.parquet(quarantine_path),
            read_table(spark, records_path, RECORDS_TABLE_SCHEMA))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validation job: page files that cannot yield a proper record, one reason each."""
    base = new_work_dir(spark, "quarantine")
    bad, _ = quarantine_job(page_files(spark, folder), f"{base}/quarantine", f"{base}/records")
    return bad


def extraction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health report of extraction over the records table.

    Records and skipped files are counted in one aggregation over a union, so
    the two counts need no join.
    """
    files = page_files(spark, folder)
    recs = X.build_records(files, keep_flag=True)
    per_record = recs.select(
        F.lit(1).alias("pages"), F.col("is_blank").cast("int").alias("blank"),
        F.col("resistant").cast("int").alias("resistant"),
        F.col("levels").isNull().cast("int").alias("null_levels"),
        F.col("name").isNull().cast("int").alias("null_names"),
        F.col("components").isNull().cast("int").alias("null_components"),
        F.lit(0).alias("skipped_files"))
    skipped = (S.with_page_id(files.select("path")).where(F.col("page_id").isNull())
               .select(*[F.lit(0).alias(c) for c in per_record.columns[:-1]],
                       F.lit(1).alias("skipped_files")))
    both = per_record.unionByName(skipped)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns])


def daily_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of ``modified_at``: files, unusable ones, blank ones and bytes.

    The blank test looks for the marker in the raw bytes: repairing UTF-8 never
    changes an ASCII byte and never yields one, so the marker occurs in the
    decoded text exactly when it occurs in the bytes, and no page is decoded.
    """
    files = S.with_page_id(page_files(spark, folder))
    numeric = F.col("page_id").isNotNull()
    nonempty = F.col("length") > 0
    lacks = ~F.col("content").cast("string").contains(X.BLANK_MARKER)
    return (files.groupBy(utc_date("modified_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(~numeric, 1)).alias("bad_name"),
                 F.count(F.when(F.col("length") == 0, 1)).alias("empty"),
                 F.count(F.when(numeric & nonempty & lacks, 1)).alias("blank"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")))


def content_hash(col: str = "content"):
    """A 256-bit digest of raw bytes; equal digests stand for equal bytes."""
    return F.sha2(F.col(col), 256)


def page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history per page id: file count, first and last save, distinct contents, bytes.

    Contents are compared by digest, so the shuffle carries 64 hex characters
    per file instead of the page.
    """
    files = S.numeric_files(page_files(spark, folder))
    return (files.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_modified"),
                 F.max("modified_at").alias("last_modified"),
                 F.count_distinct(content_hash()).alias("distinct_contents"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes")))


def duplicate_page_content(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids whose newest files hold identical, non-empty bytes.

    The newest file per page id is picked by a partial aggregation; pages are
    then grouped by content digest. The groups are checkpointed before they are
    joined back, so both sides of the join are plain shuffles and adaptive
    execution can split a digest that a huge share of pages has.
    """
    shared_dir(spark)
    files = S.numeric_files(page_files(spark, folder))
    latest = (files.groupBy("page_id")
              .agg(F.max(F.struct("modified_at", "path", "length", content_hash().alias("h"))).alias("b"))
              .select("page_id", F.col("b.length").alias("length"), F.col("b.h").alias("h"))
              .where(F.col("length") > 0))
    groups = (latest.groupBy("h").agg(F.min("page_id").alias("group_id"),
                                      F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2)).checkpoint()
    return latest.join(groups, "h").select("page_id", "group_id", "group_size")


def page_size_quantiles(spark: SparkSession, folder: str,
                        probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of numbered file sizes, with the exact file count."""
    files = S.numeric_files(page_files(spark, folder).select("path", "length"))
    agg = files.agg(F.percentile_approx("length", list(probabilities), accuracy).alias("q"),
                    F.count(F.lit(1)).alias("files"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (agg.select(F.posexplode(F.arrays_zip(probs.alias("p"), F.col("q").alias("bytes"))).alias("i", "z"),
                       "files")
            .select(F.col("z.p").alias("p"), F.col("z.bytes").cast("bigint").alias("bytes"),
                    F.col("files").cast("bigint").alias("files")))


def spell_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: every version of each page's record with its time span, stored.

    The rows without ``valid_to`` are the current records; a time between
    ``valid_from`` and ``valid_to`` asks for a past state.
    """
    shared_dir(spark)
    per_file = X.file_records(page_files(spark, folder)).checkpoint()
    out = write_results(X.record_history(per_file), new_work_dir(spark, "record_history"))
    return spark.read.parquet(out)


def page_fields_build(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: every labelled field of each spell page, stored one row per field."""
    out = write_results(X.page_fields(page_files(spark, folder)), new_work_dir(spark, "page_fields"))
    return spark.read.parquet(out)


def page_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: an errata list for readers, one stored row per field that a page's new version changed."""
    shared_dir(spark)
    versions = X.file_fields(page_files(spark, folder)).checkpoint()
    return spark.read.parquet(write_results(X.field_changes(versions), new_work_dir(spark, "field_changes")))


def description_word_index(spark: SparkSession, folder: str, marker: str = W.DESCRIPTION_START) -> DataFrame:
    """Batch job: the word index of all spell descriptions, stored in order of words.

    Each file holds a range of words in order, so a search for one word skips
    all others by the files' own statistics.
    """
    shared_dir(spark)
    index = W.word_index(W.page_words(page_files(spark, folder), marker).checkpoint()).checkpoint()
    ordered = index.repartitionByRange("word", "page_id").sortWithinPartitions("word", "page_id")
    return spark.read.parquet(write_results(ordered, new_work_dir(spark, "word_index")))
