"""Every job that has a plain-SQL statement of its result agrees with it.

The SQL constants live beside the jobs; DuckDB runs them over the same
Parquet tables. The jobs run at the smallest scale to keep the suite quick.
"""

from __future__ import annotations

import pytest

from encore.plans import calendar, pipeline, questions, reports, users
from encore.plans import star as star_jobs

from oracle import assert_same, duckdb_rows

CASES = {
    "dim_users": (star_jobs.dim_users, star_jobs.USERS_SQL),
    "dim_songs": (star_jobs.dim_songs, star_jobs.SONGS_SQL),
    "dim_artists": (star_jobs.dim_artists, star_jobs.ARTISTS_SQL),
    "dim_time": (star_jobs.dim_time, star_jobs.TIME_SQL),
    "dim_time_float32": (star_jobs.dim_time_float32, star_jobs.TIME_FLOAT32_SQL),
    "fact_songplays": (star_jobs.fact_songplays, star_jobs.SONGPLAYS_SQL),
    "surrogate_key": (star_jobs.surrogate_key, star_jobs.SONGPLAYS_SQL),
    "match_plays_to_songs": (star_jobs.match_plays_to_songs, star_jobs.MATCH_COUNTS_SQL),
    "check_not_null": (star_jobs.check_not_null, star_jobs.NULL_COUNTS_SQL),
    "check_widths": (star_jobs.check_widths, star_jobs.WIDTHS_SQL),
    "audit_keys": (star_jobs.audit_keys, star_jobs.REPEATED_KEYS_SQL),
    "orphan_fact_keys": (star_jobs.orphan_fact_keys, star_jobs.ORPHAN_KEYS_SQL),
    "plays_with_dimensions": (star_jobs.plays_with_dimensions, star_jobs.PLAYS_WITH_DIMENSIONS_SQL),
    "append_songplays_continue_keys": (star_jobs.append_songplays_continue_keys,
                                       star_jobs.APPEND_SONGPLAYS_SQL),
    "append_by_position": (star_jobs.append_by_position, star_jobs.USERS_SQL),
    "song_at_session_item": (questions.song_at_session_item,
                             questions.SONG_AT_SESSION_ITEM_SQL.format(session_id=338, item=4)),
    "session_playlist": (questions.session_playlist,
                         questions.SESSION_PLAYLIST_SQL.format(user_id=10, session_id=182)),
    "song_listeners": (questions.song_listeners, questions.SONG_LISTENERS_SQL),
    "page_counts_by_day": (reports.page_counts_by_day, reports.PAGE_COUNTS_SQL),
    "error_rate_by_hour": (reports.error_rate_by_hour, reports.ERROR_RATE_SQL),
    "user_agent_platforms": (reports.user_agent_platforms, reports.PLATFORMS_SQL),
    "plays_by_state": (reports.plays_by_state, reports.PLAYS_BY_STATE_SQL),
    "level_mix_by_day": (reports.level_mix_by_day, reports.LEVEL_MIX_SQL),
    "daily_active_users": (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "plays_by_hour_weekday": (reports.plays_by_hour_weekday, reports.PLAYS_BY_HOUR_WEEKDAY_SQL),
    "shared_session_ids": (reports.shared_session_ids, reports.SHARED_SESSIONS_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "user_listening_time_monthly": (reports.user_listening_time_monthly, reports.USER_MONTHLY_SQL),
    "retention_cohorts_weekly": (reports.retention_cohorts_weekly, reports.RETENTION_SQL),
    "catalog_by_release_year": (reports.catalog_by_release_year, reports.CATALOG_BY_YEAR_SQL),
    "artist_geo_grid": (reports.artist_geo_grid, reports.GEO_GRID_SQL),
    "catalog_duplicate_records": (reports.catalog_duplicate_records, reports.CATALOG_DUPLICATES_SQL),
    "artist_name_variants": (reports.artist_name_variants, reports.NAME_VARIANTS_SQL),
    "match_rate_by_day": (reports.match_rate_by_day, reports.MATCH_RATE_SQL),
    "unmatched_play_titles": (reports.unmatched_play_titles, reports.UNMATCHED_TITLES_SQL),
    "top_songs": (reports.top_songs, reports.TOP_SONGS_SQL),
    "top_songs_per_week": (reports.top_songs_per_week, reports.TOP_SONGS_PER_WEEK_SQL),
    "top_artists": (reports.top_artists, reports.TOP_ARTISTS_SQL),
    "plays_monthly_with_history": (reports.plays_monthly_with_history,
                                   reports.MONTHLY_WITH_HISTORY_SQL),
    "history_rerun_duplicates": (reports.history_rerun_duplicates, reports.RERUN_DUPLICATES_SQL),
    "song_transitions": (reports.song_transitions, reports.SONG_TRANSITIONS_SQL),
    "co_played_songs": (reports.co_played_songs, reports.CO_PLAYED_SQL),
    "users_level_history": (users.users_level_history, users.LEVEL_HISTORY_SQL),
    "free_to_paid_upgrades": (users.free_to_paid_upgrades, users.UPGRADES_SQL),
    "churned_users": (users.churned_users, users.CHURNED_SQL),
    "listening_streaks": (users.listening_streaks, users.STREAKS_SQL),
    "sessionize_by_gap": (users.sessionize_by_gap, users.SESSIONIZE_SQL),
    "upsert_users_latest": (users.upsert_users_latest, users.LATEST_USERS_SQL),
    "write_star_layout": (pipeline.write_star_layout, pipeline.STAR_LAYOUT_SQL),
    "song_skip_rates": (reports.song_skip_rates, reports.SKIP_RATES_SQL),
    "session_exit_pages": (reports.session_exit_pages, reports.EXIT_PAGES_SQL),
    "user_top_artists_monthly": (reports.user_top_artists_monthly, reports.USER_TOP_ARTISTS_SQL),
    "unplayed_catalog_songs": (reports.unplayed_catalog_songs, reports.UNPLAYED_SONGS_SQL),
    "artist_listening_monthly": (reports.artist_listening_monthly, reports.ARTIST_MONTHLY_SQL),
    "filter_plays": (calendar.filter_plays, calendar.PLAYS_SQL),
    "filter_titled_plays": (calendar.filter_titled_plays, calendar.TITLED_PLAYS_SQL),
    "epoch_to_timestamp": (calendar.epoch_to_timestamp, calendar.EPOCH_TO_TIMESTAMP_SQL),
    "calendar_parts": (calendar.calendar_parts, calendar.CALENDAR_PARTS_SQL),
    "calendar_names": (calendar.calendar_names, calendar.CALENDAR_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tiny, name):
    job, sql = CASES[name]
    assert_same(job(spark, tiny).collect(), duckdb_rows(tiny, sql))


# Jobs that write through the NOT NULL check refuse the odd tables (see below).
WRITING = {"dim_users", "dim_songs", "dim_artists", "dim_time", "fact_songplays",
           "append_songplays_continue_keys"}


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITING))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd).collect(), duckdb_rows(odd, sql))


def test_fact_write_refuses_null_required_columns(spark, data_root):
    """The odd tables hold plays without location or agent: the fact write must fail whole."""
    from encore.operators.quality import ConstraintViolation

    with pytest.raises(ConstraintViolation, match="songplays"):
        star_jobs.fact_songplays(spark, f"{data_root}/odd")
