"""DuckDB SQL stating what the record searches and counts return, used to test them.

The records are those of ``extraction_sql.RECORDS_CTE`` (one per page id, from
its newest numbered file); the flagship question keeps verbal-only spells
whose first sorcerer/wizard level is 1 to 4.
"""

from __future__ import annotations

from grimoire.plans.extraction_sql import DESCRIPTION_WORD_INDEX_SQL, RECORDS_CTE, SPELL_RECORDS_SQL, class_level
from grimoire.plans.ranking_sql import PAGERANK_SQL

_ARCANE_LEVEL = class_level("levels", "'sorcerer/wizard'")
_RECORD_COLUMNS = "page_id, levels, name, components, resistant"
_ANY_ARCANE_LOW = ("(levels LIKE '%sorcerer/wizard 1%' OR levels LIKE '%sorcerer/wizard 2%' "
                   "OR levels LIKE '%sorcerer/wizard 3%' OR levels LIKE '%sorcerer/wizard 4%')")
_FIRST_ARCANE_LOW = f"coalesce({_ARCANE_LEVEL} IN ('1', '2', '3', '4'), false)"

ARCANE_LEVELS_SQL = f"WITH {RECORDS_CTE} SELECT page_id, levels, {_ARCANE_LEVEL} AS level FROM records"

ARCANE_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT {_ARCANE_LEVEL} AS level, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE components = ' V')::BIGINT AS verbal_only
FROM records WHERE {_ARCANE_LEVEL} IS NOT NULL
GROUP BY 1"""

COMPONENTS_COUNTS_SQL = f"WITH {RECORDS_CTE} SELECT components, count(*)::BIGINT AS pages FROM records GROUP BY 1"

VERBAL_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT {_RECORD_COLUMNS} FROM records WHERE components = ' V'"

SORCERER_RECORDS_SQL = (f"WITH {RECORDS_CTE} SELECT {_RECORD_COLUMNS} FROM records "
                        "WHERE contains(levels, 'sorcerer')")

LOW_ARCANE_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT {_RECORD_COLUMNS} FROM records WHERE {_FIRST_ARCANE_LOW}"

ANY_LOW_ARCANE_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT {_RECORD_COLUMNS} FROM records WHERE {_ANY_ARCANE_LOW}"

RECORD_NAMES_SQL = f"WITH {RECORDS_CTE} SELECT page_id, name FROM records"

# The flagship question read on the first sorcerer/wizard entry.
VERBAL_ARCANE_SPELLS_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, name FROM records
WHERE components = ' V' AND contains(levels, 'sorcerer') AND {_FIRST_ARCANE_LOW}"""

# The flagship question in its pattern form: any sorcerer/wizard entry may match.
VERBAL_ARCANE_SPELLS_ANY_ENTRY_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, name FROM records WHERE components = ' V' AND {_ANY_ARCANE_LOW}"""

SEARCH_DISAGREEMENT_SQL = f"""
WITH {RECORDS_CTE},
a AS (SELECT page_id, name FROM records
      WHERE components = ' V' AND contains(levels, 'sorcerer') AND {_FIRST_ARCANE_LOW}),
b AS (SELECT page_id, name FROM records WHERE components = ' V' AND {_ANY_ARCANE_LOW})
SELECT page_id, name, 'dataframe_only' AS side FROM a WHERE page_id NOT IN (SELECT page_id FROM b)
UNION ALL
SELECT page_id, name, 'sql_only' AS side FROM b WHERE page_id NOT IN (SELECT page_id FROM a)"""

_SAVED_LEVEL = class_level("r.levels", "s.class_name")
# A record meets a saved search: null search fields mean any, an empty level
# list matches nothing, blank records never match.
SAVED_SEARCH_CONDITION = f"""NOT r.is_blank
  AND (s.components IS NULL OR coalesce(r.components = s.components, false))
  AND (s.levels IS NULL OR len(s.levels) > 0)
  AND (s.class_name IS NULL OR (coalesce(strpos(r.levels, s.class_name || ' ') > 0, false)
       AND (s.levels IS NULL OR coalesce(list_contains(s.levels, {_SAVED_LEVEL}), false))))"""

SAVED_SEARCH_MATCHES_SQL = f"""
WITH {RECORDS_CTE}
SELECT s.search_id, r.page_id, r.name FROM records r JOIN saved_searches s ON {SAVED_SEARCH_CONDITION}"""

SAVED_SEARCH_MATCH_COUNTS_SQL = f"""
WITH {RECORDS_CTE},
hits AS (SELECT s.search_id, count(*) AS n FROM records r JOIN saved_searches s ON {SAVED_SEARCH_CONDITION}
         GROUP BY s.search_id)
SELECT s.search_id, coalesce(h.n, 0)::BIGINT AS matches
FROM saved_searches s LEFT JOIN hits h ON s.search_id = h.search_id"""

DUPLICATE_SPELL_NAMES_SQL = f"""
WITH {RECORDS_CTE}
SELECT name, count(*)::BIGINT AS pages, list_sort(list(page_id)) AS page_ids
FROM records WHERE NOT is_blank AND name IS NOT NULL
GROUP BY name HAVING count(*) >= 2"""

# Every comma-separated entry of a level list read as a class and a whole level.
CLASS_INDEX_SQL = rf"""
WITH {RECORDS_CTE},
entries AS (
  SELECT page_id, generate_subscripts(parts, 1) AS position, trim(unnest(parts)) AS entry
  FROM (SELECT page_id, string_split(levels, ',') AS parts FROM records))
SELECT page_id, position::INTEGER AS position,
       regexp_extract(entry, '(?s)^(.*[^ ]) +([0-9]+)\z', 1) AS class,
       TRY_CAST(regexp_extract(entry, '(?s)^(.*[^ ]) +([0-9]+)\z', 2) AS INTEGER) AS level
FROM entries
WHERE regexp_extract(entry, '(?s)^(.*[^ ]) +([0-9]+)\z', 1) <> ''"""

CLASS_LEVEL_SEARCH_SQL = f"""
SELECT r.page_id, r.name, min(i.level)::INTEGER AS level
FROM ({CLASS_INDEX_SQL}) i JOIN (WITH {RECORDS_CTE} SELECT page_id, name FROM records) r ON r.page_id = i.page_id
WHERE i.class = 'sorcerer/wizard' AND i.level BETWEEN 1 AND 4
GROUP BY r.page_id, r.name"""

SAVED_SEARCH_TOP_PAGES_SQL = f"""
WITH matches AS ({SAVED_SEARCH_MATCHES_SQL}), ranks AS ({PAGERANK_SQL}),
placed AS (
  SELECT m.search_id, m.page_id, m.name, r.rank,
         row_number() OVER (PARTITION BY m.search_id ORDER BY r.rank DESC NULLS LAST, m.page_id) AS position
  FROM matches m LEFT JOIN ranks r ON r.id = m.page_id)
SELECT search_id, position::INTEGER AS position, page_id, name, rank FROM placed WHERE position <= 10"""

DESCRIPTION_SEARCH_SQL = f"""
WITH word_index AS ({DESCRIPTION_WORD_INDEX_SQL}),
lengths AS (SELECT page_id, sum(occurrences)::DOUBLE AS length FROM word_index GROUP BY page_id),
asked(text, word) AS (VALUES ('han', 'han'), ('brillshaeth lov', 'brillshaeth'), ('brillshaeth lov', 'lov'),
                      ('Maer, nystis theil', 'maer'), ('Maer, nystis theil', 'nystis'), ('Maer, nystis theil', 'theil')),
totals AS (SELECT count(*) AS n, avg(length) AS mean FROM lengths),
scores AS (
  SELECT a.text, i.page_id, sum(ln(1 + (t.n - i.pages + 0.5) / (i.pages + 0.5)) * 2.2 * i.occurrences
                                / (i.occurrences + 1.2 * (0.25 + 0.75 * l.length / t.mean))) AS score
  FROM asked a JOIN word_index i USING (word) JOIN lengths l USING (page_id), totals t GROUP BY a.text, i.page_id),
placed AS (SELECT *, (row_number() OVER (PARTITION BY text ORDER BY score DESC, page_id))::INTEGER AS position FROM scores)
SELECT p.text, p.position, p.page_id, r.name, p.score
FROM placed p JOIN ({SPELL_RECORDS_SQL}) r USING (page_id) WHERE p.position <= 10"""
