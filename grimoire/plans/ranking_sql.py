"""DuckDB SQL stating what the link-graph jobs return, used to test them.

Edges are the ``page_links`` rows with a target (repeats and self-links kept);
vertices are every source and every target. PageRank is a recursive query:
round ``k + 1`` sums, per target, ``0.85 * rank_k(src) / out(src)`` over the
edges plus ``0.15`` carried by one self-row per vertex, for 20 rounds.
"""

from __future__ import annotations

from grimoire.plans.extraction_sql import RECORDS_CTE

GRAPH_CTE = """
edges AS (SELECT src_id AS src, dst_id AS dst FROM page_links WHERE dst_id IS NOT NULL),
vertices AS (SELECT src_id AS id FROM page_links UNION SELECT dst_id FROM page_links WHERE dst_id IS NOT NULL),
degrees AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src)"""

# Every rank of every round, round 0 being the starting rank of 1.
RANK_ROUNDS_CTE = GRAPH_CTE + """,
steps AS (
  SELECT e.src, e.dst, 1.0::DOUBLE / d.out_degree AS share, 0.0::DOUBLE AS teleport
  FROM edges e JOIN degrees d ON e.src = d.src
  UNION ALL
  SELECT id, id, 0.0::DOUBLE, 1.0::DOUBLE FROM vertices),
rounds(iteration, id, rank) AS (
  SELECT 0, id, 1.0::DOUBLE FROM vertices
  UNION ALL
  SELECT r.iteration + 1, s.dst,
         sum(0.85::DOUBLE * r.rank * s.share + (1.0::DOUBLE - 0.85::DOUBLE) * s.teleport)
  FROM rounds r JOIN steps s ON s.src = r.id
  WHERE r.iteration < 20
  GROUP BY r.iteration + 1, s.dst)"""

LINK_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT src, dst FROM edges"

LINK_ADJACENCY_SQL = f"""
WITH {GRAPH_CTE},
lists AS (SELECT src, list_sort(list(dst)) AS adj FROM edges GROUP BY src)
SELECT v.id, coalesce(l.adj, []::BIGINT[]) AS adj FROM vertices v LEFT JOIN lists l ON v.id = l.src"""

INITIAL_RANKS_SQL = f"WITH {GRAPH_CTE} SELECT id, 1.0::DOUBLE AS rank FROM vertices"

OUT_DEGREES_SQL = f"WITH {GRAPH_CTE} SELECT src, out_degree::BIGINT AS out_degree FROM degrees"

IN_DEGREES_SQL = f"""
WITH {GRAPH_CTE}
SELECT dst, count(*)::BIGINT AS in_degree, count(DISTINCT src)::BIGINT AS sources FROM edges GROUP BY dst"""

FIRST_ROUND_CONTRIBUTIONS_SQL = f"""
WITH {GRAPH_CTE}
SELECT e.dst AS id, 0.85::DOUBLE * 1.0::DOUBLE / d.out_degree AS amount
FROM edges e JOIN degrees d ON e.src = d.src"""

TELEPORT_SHARES_SQL = f"WITH {GRAPH_CTE} SELECT id, 1.0::DOUBLE - 0.85::DOUBLE AS amount FROM vertices"

FIRST_ROUND_MESSAGES_SQL = f"""
WITH {GRAPH_CTE}
SELECT e.dst AS id, 0.85::DOUBLE * 1.0::DOUBLE / d.out_degree AS amount
FROM edges e JOIN degrees d ON e.src = d.src
UNION ALL
SELECT id, 1.0::DOUBLE - 0.85::DOUBLE AS amount FROM vertices"""

FIRST_ROUND_RANKS_SQL = f"WITH RECURSIVE {RANK_ROUNDS_CTE} SELECT id, rank FROM rounds WHERE iteration = 1"

PAGERANK_SQL = f"WITH RECURSIVE {RANK_ROUNDS_CTE} SELECT id, rank FROM rounds WHERE iteration = 20"

PAGERANK_TEXT_IDS_SQL = (f"WITH RECURSIVE {RANK_ROUNDS_CTE} "
                         "SELECT CAST(id AS VARCHAR) AS id, rank FROM rounds WHERE iteration = 20")

PAGERANK_TRACE_SQL = (f"WITH RECURSIVE {RANK_ROUNDS_CTE} "
                      "SELECT iteration::INTEGER AS iteration, id, rank FROM rounds WHERE iteration >= 1")

RANK_ROUND_CHANGES_SQL = f"""
WITH RECURSIVE {RANK_ROUNDS_CTE}
SELECT cur.iteration::INTEGER AS iteration, sum(cur.rank) AS total,
       max(abs(cur.rank - prev.rank)) AS max_change,
       count(*) FILTER (WHERE abs(cur.rank - prev.rank) > 1e-9)::BIGINT AS changed
FROM rounds cur JOIN rounds prev ON prev.id = cur.id AND prev.iteration = cur.iteration - 1
WHERE cur.iteration >= 1
GROUP BY cur.iteration"""

UNKNOWN_LINK_TARGETS_SQL = f"""
WITH {RECORDS_CTE}, {GRAPH_CTE}
SELECT dst AS dst_id, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS sources
FROM edges WHERE dst NOT IN (SELECT page_id FROM files WHERE page_id IS NOT NULL)
GROUP BY dst"""

RANKED_SPELLS_SQL = f"""
WITH RECURSIVE {RECORDS_CTE}, {RANK_ROUNDS_CTE}
SELECT r.id, r.rank, s.name, s.components, s.resistant
FROM rounds r LEFT JOIN records s ON s.page_id = r.id
WHERE r.iteration = 20"""

TOP_RANKED_SPELLS_SQL = f"""
WITH RECURSIVE {RECORDS_CTE}, {RANK_ROUNDS_CTE},
top AS (
  SELECT row_number() OVER (ORDER BY rank DESC, id ASC)::INTEGER AS position, id, rank
  FROM rounds WHERE iteration = 20
  QUALIFY position <= 100)
SELECT t.position, t.id, t.rank, s.name FROM top t LEFT JOIN records s ON s.page_id = t.id"""

# Exact link counts: the top 20 targets, ties by id.
TOP_LINK_TARGETS_SQL = f"""
WITH {GRAPH_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, dst ASC)::INTEGER AS position, dst, count(*)::BIGINT AS links
FROM edges GROUP BY dst
QUALIFY position <= 20"""

# Exact distinct linking pages per target.
DISTINCT_SOURCES_SQL = f"""
WITH {GRAPH_CTE}
SELECT dst, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS sources FROM edges GROUP BY dst"""

ANCHOR_TEXT_INDEX_SQL = f"""
WITH {RECORDS_CTE},
texts AS (
  SELECT dst_id AS dst, trim(anchor) AS anchor, count(*)::BIGINT AS links, count(DISTINCT src_id)::BIGINT AS sources
  FROM page_links WHERE dst_id IS NOT NULL AND trim(anchor) <> ''
  GROUP BY 1, 2)
SELECT t.dst, t.anchor, t.links, t.sources, CASE WHEN NOT r.is_blank THEN r.name END AS target_name,
       t.anchor = CASE WHEN NOT r.is_blank THEN r.name END AS name_match
FROM texts t LEFT JOIN records r ON r.page_id = t.dst"""
