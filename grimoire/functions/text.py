"""Column expressions for reading templated pages.

All of them are built from Spark's own string functions, so they run inside
whole-stage code generation and never call Python per row. Markers are literal
and case-sensitive, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A whole name of ASCII digits; \z, unlike $, refuses a trailing line break.
DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def between(text: Column | str, start: str, end: str) -> Column:
    """The text after the first ``start`` and before the next ``end`` after it.

    Null when ``text`` is null or either marker is missing; the empty string
    when the markers touch.
    """
    text = _col(text)
    at = F.instr(text, start)
    begin = at + F.lit(len(start))
    stop = F.position(F.lit(end), text, begin)
    return F.when((at > 0) & (stop > 0), text.substr(begin, stop - begin))


def has_between(text: Column | str, start: str, end: str) -> Column:
    """True when ``start`` occurs and ``end`` occurs somewhere after it."""
    text = _col(text)
    at = F.instr(text, start)
    stop = F.position(F.lit(end), text, at + F.lit(len(start)))
    return F.coalesce((at > 0) & (stop > 0), F.lit(False))


def remove_line_breaks(text: Column | str) -> Column:
    """Drops every CR and LF, with nothing in their place."""
    return F.regexp_replace(_col(text), "[\r\n]", "")


def decode_utf8(content: Column | str) -> Column:
    """Bytes to text; each maximal invalid byte sequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def file_name(path: Column | str) -> Column:
    """The last segment of a file path (the text after the last '/')."""
    return F.substring_index(_col(path), "/", -1)


def is_numeric_name(name: Column | str) -> Column:
    """True when the name is one or more ASCII digits that fit a BIGINT."""
    return page_id_of(name).isNotNull()


def page_id_of(name: Column | str) -> Column:
    """The page id a numeric file name stands for; null for any other name."""
    name = _col(name)
    return F.when(name.rlike(DIGITS_ONLY), name.try_cast("bigint"))


def class_level(levels: Column | str, cls: str | Column) -> Column:
    """The one character right after the first ``cls + ' '`` in ``levels``.

    Null when the key is absent, nothing follows it, or ``levels`` is null.
    ``cls`` may be a column, as when each saved search names its own class.
    """
    levels = _col(levels)
    key = F.concat(cls, F.lit(" ")) if isinstance(cls, Column) else F.lit(cls + " ")
    at = F.position(key, levels)
    level = levels.substr(at + F.length(key), F.lit(1))
    return F.when(at > 0, F.nullif(level, F.lit("")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
