"""Every job against the DuckDB SQL that states its result, over the same tables.

The SQL reads the Parquet tables as views named after them; the job runs on
Spark. Rows are compared as bags, doubles to 1e-6 relative, timestamps in UTC.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from grimoire.plans import extraction as E
from grimoire.plans import extraction_sql as XS
from grimoire.plans import fetches as FE
from grimoire.plans import fetches_sql as FES
from grimoire.plans import ranking as R
from grimoire.plans import ranking_sql as RS
from grimoire.plans import searching as S
from grimoire.plans import searching_sql as SS
from grimoire.plans import streams as ST
from grimoire.plans import streams_sql as STS

TABLES = ("page_files", "page_links", "crawl_log", "saved_searches")

CASES = [
    (E.scan_pages, XS.SCANNED_PAGES_SQL),
    (E.decode_pages, XS.DECODED_PAGES_SQL),
    (E.join_lines, XS.JOINED_LINES_SQL),
    (E.flag_blank, XS.BLANK_FLAGS_SQL),
    (E.extract_levels, XS.PAGE_LEVELS_SQL),
    (E.extract_name, XS.PAGE_NAMES_SQL),
    (E.extract_components, XS.PAGE_COMPONENTS_SQL),
    (E.extract_resistance, XS.PAGE_RESISTANCE_SQL),
    (E.fill_blank, XS.FILE_RECORDS_SQL),
    (E.extract_records, XS.FILE_RECORDS_SQL),
    (E.spell_records_build, XS.SPELL_RECORDS_SQL),
    (E.records_table_write, XS.STORED_RECORDS_SQL),
    (E.spell_records_merge, XS.SPELL_RECORDS_SQL),
    (E.page_quarantine, XS.QUARANTINED_FILES_SQL),
    (E.extraction_summary, XS.EXTRACTION_SUMMARY_SQL),
    (E.daily_file_counts, XS.DAILY_FILE_COUNTS_SQL),
    (E.page_versions, XS.PAGE_VERSIONS_SQL),
    (E.duplicate_page_content, XS.DUPLICATE_PAGE_CONTENT_SQL),
    (S.class_level, SS.ARCANE_LEVELS_SQL),
    (S.class_level_counts, SS.ARCANE_LEVEL_COUNTS_SQL),
    (S.components_counts, SS.COMPONENTS_COUNTS_SQL),
    (S.filter_components_equals, SS.VERBAL_RECORDS_SQL),
    (S.filter_levels_contains, SS.SORCERER_RECORDS_SQL),
    (S.filter_level_in, SS.LOW_ARCANE_RECORDS_SQL),
    (S.filter_levels_like_any, SS.ANY_LOW_ARCANE_RECORDS_SQL),
    (S.project_names, SS.RECORD_NAMES_SQL),
    (S.search_records, SS.VERBAL_ARCANE_SPELLS_SQL),
    (S.search_records_sql, SS.VERBAL_ARCANE_SPELLS_ANY_ENTRY_SQL),
    (S.search_disagreement, SS.SEARCH_DISAGREEMENT_SQL),
    (S.verbal_arcane_search_job, SS.VERBAL_ARCANE_SPELLS_SQL),
    (S.verbal_arcane_search_sql_job, SS.VERBAL_ARCANE_SPELLS_ANY_ENTRY_SQL),
    (S.saved_search_run, SS.SAVED_SEARCH_MATCHES_SQL),
    (S.search_match_counts, SS.SAVED_SEARCH_MATCH_COUNTS_SQL),
    (S.duplicate_spell_names, SS.DUPLICATE_SPELL_NAMES_SQL),
    (S.class_index, SS.CLASS_INDEX_SQL),
    (S.class_level_search, SS.CLASS_LEVEL_SEARCH_SQL),
    (S.saved_search_top_pages, SS.SAVED_SEARCH_TOP_PAGES_SQL),
    (E.spell_record_history, XS.SPELL_RECORD_HISTORY_SQL),
    (E.page_fields_build, XS.PAGE_FIELDS_SQL),
    (E.description_word_index, XS.DESCRIPTION_WORD_INDEX_SQL),
    (E.page_field_changes, XS.PAGE_FIELD_CHANGES_SQL),
    (R.spell_mentions, XS.SPELL_MENTIONS_SQL),
    (FE.site_outages, FES.SITE_OUTAGES_SQL),
    (FE.fetch_retry_outcomes, FES.FETCH_RETRY_OUTCOMES_SQL),
    (FE.fetched_page_version, FES.FETCHED_VERSIONS_SQL),
    (FE.files_saved_in_outages, FES.FILES_IN_OUTAGES_SQL),
    (FE.crawl_status_cube, FES.CRAWL_STATUS_CUBE_SQL),
    (S.description_search, SS.DESCRIPTION_SEARCH_SQL),
    (FE.crawl_status_by_agent, FES.CRAWL_STATUS_BY_AGENT_SQL),
    (R.link_edges, RS.LINK_EDGES_SQL),
    (R.link_adjacency, RS.LINK_ADJACENCY_SQL),
    (R.init_ranks, RS.INITIAL_RANKS_SQL),
    (R.out_degree, RS.OUT_DEGREES_SQL),
    (R.in_degree, RS.IN_DEGREES_SQL),
    (R.contributions, RS.FIRST_ROUND_CONTRIBUTIONS_SQL),
    (R.teleport, RS.TELEPORT_SHARES_SQL),
    (R.messages, RS.FIRST_ROUND_MESSAGES_SQL),
    (R.sum_messages, RS.FIRST_ROUND_RANKS_SQL),
    (R.update_ranks, RS.FIRST_ROUND_RANKS_SQL),
    (R.pagerank, RS.PAGERANK_SQL),
    (R.pagerank_trace, RS.PAGERANK_TRACE_SQL),
    (R.pagerank_adjacency, RS.PAGERANK_TEXT_IDS_SQL),
    (R.rank_round_changes, RS.RANK_ROUND_CHANGES_SQL),
    (R.link_rank_job, RS.PAGERANK_SQL),
    (R.unknown_link_targets, RS.UNKNOWN_LINK_TARGETS_SQL),
    (R.ranked_spells, RS.RANKED_SPELLS_SQL),
    (R.top_ranked_spells, RS.TOP_RANKED_SPELLS_SQL),
    (R.approx_top_link_targets, RS.TOP_LINK_TARGETS_SQL),
    (R.approx_distinct_sources, RS.DISTINCT_SOURCES_SQL),
    (R.anchor_text_index, RS.ANCHOR_TEXT_INDEX_SQL),
    (ST.spell_records_stream, XS.SPELL_RECORDS_SQL),
    (ST.saved_search_alerts_stream, STS.SAVED_SEARCH_ALERTS_SQL),
    (ST.crawl_log_dedup_stream, STS.DISTINCT_FETCHES_SQL),
    (ST.crawl_late_arrivals, STS.LATE_FETCHES_SQL),
    (ST.crawl_latest_status, STS.LATEST_FETCH_STATUS_SQL),
    (ST.crawl_hourly_windows, STS.HOURLY_FETCH_COUNTS_SQL),
    (ST.crawl_sessions_stream, STS.CRAWL_SESSIONS_SQL),
    (ST.link_in_degree_stream, STS.LINK_IN_DEGREES_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield con
    con.close()


def _value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x)
                 for x in row if x is None or not isinstance(x, tuple)) + tuple(
        str(x) for x in row if isinstance(x, tuple))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, duck, job, sql):
    got_df = job(spark, folder)
    got = sorted((tuple(_value(r[c]) for c in got_df.columns) for r in got_df.collect()), key=_sort_key)
    res = duck.execute(sql)
    assert got_df.columns == [d[0] for d in res.description]
    want = sorted((tuple(_value(v) for v in r) for r in res.fetchall()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
