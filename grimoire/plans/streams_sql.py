"""DuckDB SQL stating what the streaming jobs hold once all input has arrived.

A stream's final table equals a batch query over the whole table, so each
constant states that batch result; it is used to test the streams.
"""

from __future__ import annotations

from grimoire.plans.extraction_sql import RECORDS_CTE
from grimoire.plans.searching_sql import SAVED_SEARCH_CONDITION

# Fetch-log lines that repeat a fetch id repeat the whole line.
DISTINCT_FETCHES_SQL = """
SELECT DISTINCT fetch_id, page_id, url, status, bytes, elapsed_ms, fetched_at, logged_at, agent
FROM crawl_log"""

LATE_FETCHES_SQL = """
SELECT DISTINCT fetch_id, page_id, fetched_at, logged_at,
       ((epoch_us(logged_at) - epoch_us(fetched_at)) // 1000000)::BIGINT AS delay_seconds
FROM crawl_log
WHERE epoch_us(logged_at) - epoch_us(fetched_at) > 3600000000::BIGINT"""

LATEST_FETCH_STATUS_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, page_id, status, fetched_at FROM crawl_log),
per_page AS (
  SELECT page_id, fetch_id, status, fetched_at,
         count(*) OVER (PARTITION BY page_id)::BIGINT AS attempts,
         count(*) FILTER (WHERE status IS NULL OR status IN (404, 429) OR status >= 500)
           OVER (PARTITION BY page_id)::BIGINT AS failures
  FROM fetches
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT page_id, fetch_id, status, fetched_at, attempts, failures FROM per_page"""

# Hours of fetch time in UTC; a fetch counts when logged before its hour's end plus two hours.
HOURLY_FETCH_COUNTS_SQL = """
WITH fetches AS (
  SELECT DISTINCT fetch_id, status, bytes, fetched_at, logged_at,
         timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start
  FROM crawl_log)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE status = 404)::BIGINT AS not_found,
       count(*) FILTER (WHERE status IS NULL OR status = 429 OR status >= 500)::BIGINT AS failed,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM fetches
WHERE logged_at < window_start + INTERVAL 3 HOUR
GROUP BY window_start"""

LINK_IN_DEGREES_SQL = "SELECT dst_id AS dst, count(*)::BIGINT AS in_degree FROM page_links WHERE dst_id IS NOT NULL GROUP BY 1"

# Every arrived page version (not only the newest) checked against every saved search.
SAVED_SEARCH_ALERTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT s.search_id, r.path, r.page_id, r.name, r.modified_at
FROM file_records r JOIN saved_searches s ON {SAVED_SEARCH_CONDITION}"""

CRAWL_SESSIONS_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, agent, status, fetched_at FROM crawl_log WHERE logged_at - fetched_at <= INTERVAL 2 HOURS),
marked AS (
  SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY agent ORDER BY fetched_at) > INTERVAL 30 MINUTES AS apart FROM fetches),
numbered AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY agent ORDER BY fetched_at) AS session FROM marked)
SELECT agent, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE status IS NULL OR status = 429 OR status >= 500)::BIGINT AS failed
FROM numbered GROUP BY agent, session"""
