"""DuckDB SQL stating what the page-file jobs return, used to test them.

Each constant is one query over views named after the tables (``page_files``,
``page_links``, ``saved_searches``). DuckDB has no lossy UTF-8 decoder, so the
repair is stated on the hex text of the bytes: one regular expression walks the
bytes two hex digits at a time and tags each well-formed sequence, each
truncated start of a well-formed sequence, and each other byte; everything but
the well-formed sequences becomes U+FFFD (EF BF BD), which is the
maximal-subpart rule.
"""

from __future__ import annotations

# Well-formed UTF-8 byte sequences (Unicode Standard, table 3-7), as upper-case hex.
_CONT = "[89AB][0-9A-F]"
_WELL_FORMED = "|".join([
    "[0-7][0-9A-F]",                                  # 00..7F
    "(?:C[2-9A-F]|D[0-9A-F])" + _CONT,                # C2..DF, 80..BF
    "E0[AB][0-9A-F]" + _CONT,                         # E0, A0..BF, 80..BF
    "(?:E[1-9A-C]|E[EF])" + _CONT * 2,                # E1..EC or EE..EF, 80..BF x2
    "ED[89][0-9A-F]" + _CONT,                         # ED, 80..9F, 80..BF
    "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT * 2,       # F0, 90..BF, 80..BF x2
    "F[1-3]" + _CONT * 3,                             # F1..F3, 80..BF x3
    "F48[0-9A-F]" + _CONT * 2,                        # F4, 80..8F, 80..BF x2
])
# A truncated start of a well-formed sequence, or any single other byte.
_ILL_FORMED = "|".join([
    "E0(?:[AB][0-9A-F])?",
    "(?:E[1-9A-C]|E[EF])(?:" + _CONT + ")?",
    "ED(?:[89][0-9A-F])?",
    "F0(?:(?:9[0-9A-F]|[AB][0-9A-F])(?:" + _CONT + ")?)?",
    "F[1-3](?:" + _CONT + "(?:" + _CONT + ")?)?",
    "F4(?:8[0-9A-F](?:" + _CONT + ")?)?",
    "..",
])


def utf8_repair(blob: str) -> str:
    """SQL text decoding the BLOB expression ``blob``, each maximal bad subpart as U+FFFD."""
    tagged = f"regexp_replace(hex({blob}), '({_WELL_FORMED})|({_ILL_FORMED})', '\\1<\\2>', 'g')"
    return f"decode(unhex(regexp_replace(replace({tagged}, '<>', ''), '<[0-9A-F]+>', 'EFBFBD', 'g')))"


def utf8_valid(blob: str) -> str:
    """SQL text testing that the BLOB expression ``blob`` is well-formed UTF-8."""
    return f"regexp_full_match(hex({blob}), '(?:{_WELL_FORMED})*')"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def between(text: str, start: str, end: str) -> str:
    """SQL text: the text after the first ``start`` and before the next ``end``; null if either is missing."""
    rest = f"substr({text}, strpos({text}, {lit(start)}) + {len(start)})"
    return (f"CASE WHEN strpos({text}, {lit(start)}) > 0 AND strpos({rest}, {lit(end)}) > 0 "
            f"THEN left({rest}, strpos({rest}, {lit(end)}) - 1) END")


def has_between(text: str, start: str, end: str) -> str:
    """SQL text: ``start`` occurs and ``end`` occurs after it (false, never null)."""
    rest = f"substr({text}, strpos({text}, {lit(start)}) + {len(start)})"
    return f"coalesce(strpos({text}, {lit(start)}) > 0 AND strpos({rest}, {lit(end)}) > 0, false)"


def class_level(levels: str, cls: str) -> str:
    """SQL text: the one character after the first ``cls`` plus a space; null if absent or nothing follows."""
    key = f"({cls} || ' ')"
    return (f"CASE WHEN strpos({levels}, {key}) > 0 "
            f"THEN nullif(substr({levels}, strpos({levels}, {key}) + length({key}), 1), '') END")


# Every file with its page id (null unless the name after the last '/' is only
# ASCII digits), then the numbered files decoded, then with CR and LF removed.
PAGE_TEXT_CTE = f"""
files AS (
  SELECT path, modified_at, length, content,
         CASE WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '[0-9]+')
              THEN TRY_CAST(regexp_extract(path, '[^/]*$') AS BIGINT) END AS page_id
  FROM page_files),
decoded AS (
  SELECT path, page_id, modified_at, length, content, {utf8_repair('content')} AS html
  FROM files WHERE page_id IS NOT NULL),
joined AS (
  SELECT path, page_id, modified_at, length,
         replace(replace(html, chr(13), ''), chr(10), '') AS html
  FROM decoded)"""

_LEVELS = between("html", "<B>Level</b>", "</p")
_NAME = between("html", "heading'><P>", "<")
_COMPONENTS = between("html", "<b>Components</b>", "<")
_RESISTANT = f"coalesce(contains({between('html', 'Spell Resistance', '</p>')}, 'yes'), false)"
_BLANK = "strpos(html, 'Level') = 0"

# One record per numbered file, blank pages filled with 'Error', then the
# records table: per page id the record of its newest file.
RECORDS_CTE = PAGE_TEXT_CTE + f""",
file_records AS (
  SELECT path, page_id, modified_at, {_BLANK} AS is_blank,
         CASE WHEN {_BLANK} THEN 'Error' ELSE {_LEVELS} END AS levels,
         CASE WHEN {_BLANK} THEN 'Error' ELSE {_NAME} END AS name,
         CASE WHEN {_BLANK} THEN 'Error' ELSE {_COMPONENTS} END AS components,
         CASE WHEN {_BLANK} THEN false ELSE {_RESISTANT} END AS resistant
  FROM joined),
records AS (
  SELECT page_id, levels, name, components, resistant, path AS source_path, modified_at, is_blank
  FROM file_records
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY modified_at DESC, path DESC) = 1)"""

SCANNED_PAGES_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, content FROM files WHERE page_id IS NOT NULL"

DECODED_PAGES_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, html FROM decoded"

JOINED_LINES_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, html FROM joined"

BLANK_FLAGS_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, {_BLANK} AS is_blank FROM joined"

PAGE_LEVELS_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, {_LEVELS} AS levels FROM joined"

PAGE_NAMES_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, {_NAME} AS name FROM joined"

PAGE_COMPONENTS_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, {_COMPONENTS} AS components FROM joined"

PAGE_RESISTANCE_SQL = f"WITH {PAGE_TEXT_CTE} SELECT path, page_id, {_RESISTANT} AS resistant FROM joined"

FILE_RECORDS_SQL = (f"WITH {RECORDS_CTE} "
                    "SELECT path, page_id, levels, name, components, resistant FROM file_records")

SPELL_RECORDS_SQL = (f"WITH {RECORDS_CTE} "
                     "SELECT page_id, levels, name, components, resistant, source_path, modified_at FROM records")

STORED_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT page_id, levels, name, components, resistant FROM records"

_ALL_FIELDS_PRESENT = " AND ".join([
    has_between("j.html", "<B>Level</b>", "</p"),
    has_between("j.html", "heading'><P>", "<"),
    has_between("j.html", "<b>Components</b>", "<"),
])

QUARANTINED_FILES_SQL = f"""
WITH {PAGE_TEXT_CTE},
reasons AS (
  SELECT f.path, f.page_id, f.length,
         CASE WHEN f.page_id IS NULL THEN 'bad_name'
              WHEN f.length = 0 THEN 'empty'
              WHEN NOT {utf8_valid('f.content')} THEN 'bad_utf8'
              WHEN strpos(j.html, 'Level') = 0 THEN 'blank'
              WHEN NOT ({_ALL_FIELDS_PRESENT}) THEN 'missing_field' END AS reason
  FROM files f LEFT JOIN joined j ON f.path = j.path)
SELECT path, page_id, reason, length FROM reasons WHERE reason IS NOT NULL"""

EXTRACTION_SUMMARY_SQL = f"""
WITH {RECORDS_CTE}
SELECT count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE is_blank)::BIGINT AS blank,
       count(*) FILTER (WHERE resistant)::BIGINT AS resistant,
       count(*) FILTER (WHERE levels IS NULL)::BIGINT AS null_levels,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS null_names,
       count(*) FILTER (WHERE components IS NULL)::BIGINT AS null_components,
       (SELECT count(*) FROM files WHERE page_id IS NULL)::BIGINT AS skipped_files
FROM records"""

DAILY_FILE_COUNTS_SQL = f"""
WITH {PAGE_TEXT_CTE}
SELECT CAST(timezone('UTC', f.modified_at) AS DATE) AS day,
       count(*)::BIGINT AS files,
       count(*) FILTER (WHERE f.page_id IS NULL)::BIGINT AS bad_name,
       count(*) FILTER (WHERE f.length = 0)::BIGINT AS empty,
       count(*) FILTER (WHERE f.page_id IS NOT NULL AND f.length > 0
                        AND strpos(d.html, 'Level') = 0)::BIGINT AS blank,
       coalesce(sum(f.length), 0)::BIGINT AS bytes
FROM files f LEFT JOIN decoded d ON f.path = d.path
GROUP BY 1"""

PAGE_VERSIONS_SQL = f"""
WITH {PAGE_TEXT_CTE}
SELECT page_id, count(*)::BIGINT AS files, min(modified_at) AS first_modified,
       max(modified_at) AS last_modified, count(DISTINCT content)::BIGINT AS distinct_contents,
       coalesce(sum(length), 0)::BIGINT AS total_bytes
FROM files WHERE page_id IS NOT NULL
GROUP BY page_id"""

DUPLICATE_PAGE_CONTENT_SQL = f"""
WITH {PAGE_TEXT_CTE},
latest AS (
  SELECT page_id, content FROM files WHERE page_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY modified_at DESC, path DESC) = 1),
grouped AS (
  SELECT page_id, min(page_id) OVER (PARTITION BY content) AS group_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM latest WHERE octet_length(content) > 0)
SELECT page_id, group_id, group_size::BIGINT AS group_size FROM grouped WHERE group_size >= 2"""

SPELL_RECORD_HISTORY_SQL = f"""
WITH {RECORDS_CTE},
flagged AS (
  SELECT *, lag(page_id) OVER w IS NULL OR (levels, name, components, resistant) IS DISTINCT FROM
         lag((levels, name, components, resistant)) OVER w AS is_new
  FROM file_records WINDOW w AS (PARTITION BY page_id ORDER BY modified_at, path)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_new) OVER (PARTITION BY page_id ORDER BY modified_at, path
                                                ROWS UNBOUNDED PRECEDING) AS version FROM flagged),
starts AS (SELECT *, lead(modified_at) OVER (PARTITION BY page_id ORDER BY version) AS valid_to FROM numbered WHERE is_new)
SELECT page_id, version::INTEGER AS version, levels, name, components, resistant, modified_at AS valid_from, valid_to,
       (SELECT count(*) FROM numbered n WHERE n.page_id = s.page_id AND n.version = s.version)::BIGINT AS files
FROM starts s"""

PAGE_FIELDS_SQL = f"""
WITH {PAGE_TEXT_CTE},
newest AS (SELECT page_id, arg_max(html, (modified_at, path)) AS html FROM joined GROUP BY page_id),
found AS (SELECT page_id, unnest(regexp_extract_all(html, '<[bB]>[^<]*</b>[^<]*')) AS field,
                 generate_subscripts(regexp_extract_all(html, '<[bB]>[^<]*</b>[^<]*'), 1) AS position
          FROM newest WHERE NOT ({_BLANK}))
SELECT page_id, position::INTEGER AS position, regexp_extract(field, '^<[bB]>([^<]*)</b>', 1) AS label,
       regexp_extract(field, '</b>([^<]*)$', 1) AS value
FROM found"""

DESCRIPTION_WORD_INDEX_SQL = f"""
WITH {PAGE_TEXT_CTE},
newest AS (SELECT page_id, translate(arg_max(html, (modified_at, path)), chr(13) || chr(10), '  ') AS html
           FROM decoded GROUP BY page_id),
descriptions AS (SELECT page_id, unnest(regexp_extract_all(html, '(?s)<div class=''desc''>(.*?)</div>', 1)) AS text FROM newest),
words AS (SELECT page_id, lower(unnest(regexp_extract_all(regexp_replace(text, '<[^>]*>', ' ', 'g'),
                                                          '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM descriptions)
SELECT word, page_id, count(*)::BIGINT AS occurrences, (count(*) OVER (PARTITION BY word))::BIGINT AS pages
FROM words GROUP BY word, page_id"""

PAGE_FIELD_CHANGES_SQL = f"""
WITH {PAGE_TEXT_CTE},
kept AS (SELECT path, page_id, modified_at, regexp_extract_all(html, '<[bB]>[^<]*</b>[^<]*') AS found,
                lag(path) OVER (PARTITION BY page_id ORDER BY modified_at, path) AS previous
         FROM joined WHERE NOT ({_BLANK})),
listed AS (SELECT path, unnest(found) AS field, generate_subscripts(found, 1) AS place FROM kept),
labelled AS (SELECT path, place, regexp_extract(field, '^<[bB]>([^<]*)</b>', 1) AS label,
                    regexp_extract(field, '</b>([^<]*)$', 1) AS value FROM listed),
fields AS (SELECT path, label, row_number() OVER (PARTITION BY path, label ORDER BY place) AS occurrence, value FROM labelled),
earlier AS (SELECT k.path, f.label, f.occurrence, f.value FROM kept k JOIN fields f ON f.path = k.previous),
compared AS (SELECT path, label, occurrence, e.value AS old_value, f.value AS new_value
             FROM fields f FULL JOIN earlier e USING (path, label, occurrence))
SELECT k.path, k.page_id, k.modified_at, label, occurrence::INTEGER AS occurrence, old_value, new_value
FROM compared c JOIN kept k ON k.path = c.path
WHERE k.previous IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

_WORDS_OF = r"""list_transform(regexp_extract_all(regexp_replace({}, '<[^>]*>', ' ', 'g'), '[\p{{L}}\p{{M}}\p{{Nd}}]+'), lambda w: lower(w))"""
_NAME_WORDS, _TEXT_WORDS = _WORDS_OF.format("name"), _WORDS_OF.format("text")

SPELL_MENTIONS_SQL = f"""
WITH {RECORDS_CTE},
names AS (SELECT page_id, {_NAME_WORDS} AS name FROM records WHERE NOT is_blank AND len({_NAME_WORDS}) > 0),
newest AS (SELECT page_id, translate(arg_max(html, (modified_at, path)), chr(13) || chr(10), '  ') AS html
           FROM decoded GROUP BY page_id),
texts AS (SELECT page_id, unnest(regexp_extract_all(html, '(?s)<div class=''desc''>(.*?)</div>', 1)) AS text FROM newest),
descriptions AS (SELECT page_id, {_TEXT_WORDS} AS words FROM texts),
mentions AS (
  SELECT d.page_id, n.name,
         sum(len(list_filter(range(1, len(words) - len(name) + 2), lambda i: words[i:i + len(name) - 1] = name))) AS mentions
  FROM descriptions d CROSS JOIN (SELECT DISTINCT name FROM names) n GROUP BY d.page_id, n.name)
SELECT m.page_id, array_to_string(m.name, ' ') AS name, m.mentions::BIGINT AS mentions,
       EXISTS (SELECT 1 FROM page_links l JOIN names t ON t.page_id = l.dst_id WHERE l.src_id = m.page_id AND t.name = m.name) AS linked
FROM mentions m
WHERE m.mentions > 0 AND NOT EXISTS (SELECT 1 FROM names o WHERE o.page_id = m.page_id AND o.name = m.name)"""
