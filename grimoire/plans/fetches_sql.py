"""DuckDB SQL stating what the fetch-log reports return, used to test them."""

from __future__ import annotations

from grimoire.plans.extraction_sql import PAGE_TEXT_CTE

CRAWL_STATUS_BY_AGENT_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, agent, status, elapsed_ms, bytes, fetched_at FROM crawl_log)
SELECT agent, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE status = 304)::BIGINT AS not_modified,
       count(*) FILTER (WHERE status = 404)::BIGINT AS not_found,
       count(*) FILTER (WHERE status IS NULL OR status = 429 OR status >= 500)::BIGINT AS failures,
       avg(elapsed_ms)::DOUBLE AS mean_elapsed_ms,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM fetches
GROUP BY 1, 2"""


SITE_OUTAGES_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, page_id, fetched_at, coalesce(status < 500, false) AS answered FROM crawl_log),
counted AS (
  SELECT *, count(*) FILTER (WHERE answered) OVER (ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS answers
  FROM fetches)
SELECT arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at,
       (SELECT min(a.fetched_at) FROM counted a WHERE a.answered AND a.answers = c.answers + 1) AS ended_at,
       count(*)::BIGINT AS fetches, count(DISTINCT page_id)::BIGINT AS pages
FROM counted c WHERE NOT answered
GROUP BY answers HAVING count(*) >= 2"""

FETCH_RETRY_OUTCOMES_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, page_id, fetched_at, status, agent FROM crawl_log),
failed AS (SELECT * FROM fetches WHERE status IS NULL OR status = 429 OR status >= 500),
rescued AS (
  SELECT f.fetch_id, any_value(f.agent) AS agent, arg_min(s.agent, (s.fetched_at, s.fetch_id)) AS rescuer
  FROM failed f JOIN fetches s ON s.page_id = f.page_id AND s.status = 200
   AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 24 HOURS
  GROUP BY f.fetch_id),
agents AS (
  SELECT a.agent, (SELECT count(*) FROM failed f WHERE f.agent = a.agent) AS failures,
         (SELECT count(*) FROM rescued r WHERE r.agent = a.agent) AS recovered,
         (SELECT count(*) FROM rescued r WHERE r.rescuer = a.agent) AS rescues
  FROM (SELECT DISTINCT agent FROM crawl_log) a)
SELECT agent, failures::BIGINT AS failures, recovered::BIGINT AS recovered,
       CASE WHEN failures > 0 THEN recovered::DOUBLE / failures END AS recovered_share, rescues::BIGINT AS rescues
FROM agents"""

FETCHED_VERSIONS_SQL = f"""
WITH {PAGE_TEXT_CTE},
fetches AS (SELECT DISTINCT fetch_id, page_id, fetched_at FROM crawl_log)
SELECT c.fetch_id, any_value(c.page_id) AS page_id, any_value(c.fetched_at) AS fetched_at,
       arg_max(f.path, (f.modified_at, f.path)) AS path, max(f.modified_at) AS modified_at
FROM fetches c LEFT JOIN (SELECT page_id, modified_at, path FROM files) f ON f.page_id = c.page_id AND f.modified_at <= c.fetched_at
GROUP BY c.fetch_id"""

FILES_IN_OUTAGES_SQL = f"""
SELECT f.path, f.modified_at, o.first_fetch_id, o.started_at
FROM page_files f JOIN ({SITE_OUTAGES_SQL}) o
  ON f.modified_at >= o.started_at AND (o.ended_at IS NULL OR f.modified_at < o.ended_at)"""

CRAWL_STATUS_CUBE_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, agent, status, timezone('UTC', fetched_at)::DATE AS day, page_id FROM crawl_log)
SELECT agent, status, day, grouping(agent) = 1 AS all_agents, grouping(status) = 1 AS all_statuses, grouping(day) = 1 AS all_days,
       count(*)::BIGINT AS fetches, count(DISTINCT page_id)::BIGINT AS pages
FROM fetches GROUP BY CUBE (agent, status, day)"""
