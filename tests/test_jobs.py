"""Each job against its reference SQL, run by DuckDB over the same raw tables.

The small 'odd' copy of the tables carries NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from starforge.plans import immigration_jobs as ij
from starforge.plans import music_jobs as mj

from .reference import assert_matches

CASES = {
    "fact_immigration": (ij.run_fact_immigration, ij.FACT_IMMIGRATION_SQL),
    "dim_traveller": (ij.run_dim_traveller, ij.DIM_TRAVELLER_SQL),
    "dim_airline": (ij.run_dim_airline, ij.DIM_AIRLINE_SQL),
    "dim_temperature": (ij.run_dim_temperature, ij.DIM_TEMPERATURE_SQL),
    "dim_demographics": (ij.run_dim_demographics, ij.DIM_DEMOGRAPHICS_SQL),
    "code_tables": (ij.run_code_tables, ij.CODE_TABLES_SQL),
    "immigration_star": (ij.run_immigration_star, ij.IMMIGRATION_STAR_SQL),
    "arrivals_vs_foreign_born": (ij.run_arrivals_vs_foreign_born, ij.ARRIVALS_VS_FOREIGN_BORN_SQL),
    "arrivals_vs_foreign_born_per_city": (ij.run_arrivals_vs_foreign_born_per_city,
                                          ij.ARRIVALS_VS_FOREIGN_BORN_PER_CITY_SQL),
    "arrivals_by_mode_and_visa": (ij.run_arrivals_by_mode_and_visa, ij.ARRIVALS_BY_MODE_AND_VISA_SQL),
    "stay_length_by_visa_and_mode": (ij.run_stay_length_by_visa_and_mode, ij.STAY_LENGTH_BY_VISA_AND_MODE_SQL),
    "arrivals_by_residence_and_airline": (ij.run_arrivals_by_residence_and_airline,
                                          ij.ARRIVALS_BY_RESIDENCE_AND_AIRLINE_SQL),
    "arrivals_vs_temperature_by_month": (ij.run_arrivals_vs_temperature_by_month,
                                         ij.ARRIVALS_VS_TEMPERATURE_BY_MONTH_SQL),
    "arrivals_by_city_demographics": (ij.run_arrivals_by_city_demographics, ij.ARRIVALS_BY_CITY_DEMOGRAPHICS_SQL),
    "temperature_by_year": (ij.run_temperature_by_year, ij.TEMPERATURE_BY_YEAR_SQL),
    "temperature_coverage": (ij.run_temperature_coverage, ij.TEMPERATURE_COVERAGE_SQL),
    "top_ports_by_arrivals": (ij.run_top_ports_by_arrivals, ij.TOP_PORTS_BY_ARRIVALS_SQL),
    "arrival_value_frequencies": (ij.run_arrival_value_frequencies, ij.ARRIVAL_VALUE_FREQUENCIES_SQL),
    "profile_nulls": (ij.run_profile_nulls, ij.PROFILE_NULLS_SQL),
    "profile_code_lengths": (ij.run_profile_code_lengths, ij.PROFILE_CODE_LENGTHS_SQL),
    "profile_code_domain": (ij.run_profile_code_domain, ij.PROFILE_CODE_DOMAIN_SQL),
    "check_partitions": (ij.run_check_partitions, ij.CHECK_PARTITIONS_SQL),
    "visitors_present_by_day": (ij.run_visitors_present_by_day, ij.VISITORS_PRESENT_BY_DAY_SQL),
    "overstays_by_citizenship": (ij.run_overstays_by_citizenship, ij.OVERSTAYS_BY_CITIZENSHIP_SQL),
    "warehouse_reset_and_reload": (mj.run_warehouse_reset_and_reload, mj.WAREHOUSE_RESET_AND_RELOAD_SQL),
    "songs_heard_together": (mj.run_songs_heard_together, mj.SONGS_HEARD_TOGETHER_SQL),
    "listener_retention_by_week": (mj.run_listener_retention_by_week, mj.LISTENER_RETENTION_BY_WEEK_SQL),
    "song_match_gaps": (mj.run_song_match_gaps, mj.SONG_MATCH_GAPS_SQL),
    "visitor_profiles": (ij.run_visitor_profiles, ij.VISITOR_PROFILES_SQL),
    "temperature_anomalies": (ij.run_temperature_anomalies, ij.TEMPERATURE_ANOMALIES_SQL),
    "song_feedback": (mj.run_song_feedback, mj.SONG_FEEDBACK_SQL),
    "plays_by_recording": (mj.run_plays_by_recording, mj.PLAYS_BY_RECORDING_SQL),
    "play_load_audit": (mj.run_play_load_audit, mj.PLAY_LOAD_AUDIT_SQL),
    "erase_closed_accounts": (mj.run_erase_closed_accounts, mj.ERASE_CLOSED_ACCOUNTS_SQL),
    "music_star_upsert": (mj.run_music_star_upsert, mj.MUSIC_STAR_UPSERT_SQL),
    "music_star_warehouse": (mj.run_music_star_warehouse, mj.MUSIC_STAR_WAREHOUSE_SQL),
    "music_star_incremental": (mj.run_music_star_incremental, mj.MUSIC_STAR_INCREMENTAL_SQL),
    "sorted_fact_layout": (mj.run_sorted_fact_layout, mj.SORTED_FACT_LAYOUT_SQL),
    "dim_songs_distinct": (mj.run_dim_songs_distinct, mj.DIM_SONGS_DISTINCT_SQL),
    "dim_artists_first": (mj.run_dim_artists_first, mj.DIM_ARTISTS_FIRST_SQL),
    "dim_users_distinct": (mj.run_dim_users_distinct, mj.DIM_USERS_DISTINCT_SQL),
    "dim_users_current": (mj.run_dim_users_current, mj.DIM_USERS_CURRENT_SQL),
    "dim_time_from_plays": (mj.run_dim_time_from_plays, mj.DIM_TIME_FROM_PLAYS_SQL),
    "dim_time_lake": (mj.run_dim_time_lake, mj.DIM_TIME_LAKE_SQL),
    "dim_time_from_fact": (mj.run_dim_time_from_fact, mj.DIM_TIME_FROM_FACT_SQL),
    "song_files_first_record": (mj.run_song_files_first_record, mj.SONG_FILES_FIRST_RECORD_SQL),
    "upsert_users_prior": (mj.run_upsert_users_prior, mj.UPSERT_USERS_PRIOR_SQL),
    "songplay_id_continuation": (mj.run_songplay_id_continuation, mj.SONGPLAY_ID_CONTINUATION_SQL),
    "songs_insert_ignore_batches": (mj.run_songs_insert_ignore_batches, mj.SONGS_INSERT_IGNORE_BATCHES_SQL),
    "stage_events_typed": (mj.run_stage_events_typed, mj.STAGE_EVENTS_TYPED_SQL),
    "stage_songs_typed": (mj.run_stage_songs_typed, mj.STAGE_SONGS_TYPED_SQL),
    "stage_log_month": (mj.run_stage_log_month, mj.STAGE_LOG_MONTH_SQL),
    "load_dimension_modes": (mj.run_load_dimension_modes, mj.LOAD_DIMENSION_MODES_SQL),
    "input_file_inventory": (mj.run_input_file_inventory, mj.INPUT_FILE_INVENTORY_SQL),
    "event_extract_csv": (mj.run_event_extract_csv, mj.EVENT_EXTRACT_CSV_SQL),
    "song_by_session_item": (mj.run_song_by_session_item, mj.SONG_BY_SESSION_ITEM_SQL),
    "playlist_by_user_session": (mj.run_playlist_by_user_session, mj.PLAYLIST_BY_USER_SESSION_SQL),
    "listeners_by_song": (mj.run_listeners_by_song, mj.LISTENERS_BY_SONG_SQL),
    "event_tables_build": (mj.run_event_tables_build, mj.EVENT_TABLES_BUILD_SQL),
    "top_songs_by_plays": (mj.run_top_songs_by_plays, mj.TOP_SONGS_BY_PLAYS_SQL),
    "plays_by_hour_and_level": (mj.run_plays_by_hour_and_level, mj.PLAYS_BY_HOUR_AND_LEVEL_SQL),
    "plays_by_weekday_and_level": (mj.run_plays_by_weekday_and_level, mj.PLAYS_BY_WEEKDAY_AND_LEVEL_SQL),
    "songs_per_artist_year": (mj.run_songs_per_artist_year, mj.SONGS_PER_ARTIST_YEAR_SQL),
    "sessions_per_user_day": (mj.run_sessions_per_user_day, mj.SESSIONS_PER_USER_DAY_SQL),
    "level_changes_per_user": (mj.run_level_changes_per_user, mj.LEVEL_CHANGES_PER_USER_SQL),
    "check_not_empty": (mj.run_check_not_empty, mj.CHECK_NOT_EMPTY_SQL),
    "check_sql_expected": (mj.run_check_sql_expected, mj.CHECK_SQL_EXPECTED_SQL),
    "check_unique_key": (mj.run_check_unique_key, mj.CHECK_UNIQUE_KEY_SQL),
    "find_duplicates": (mj.run_find_duplicates, mj.FIND_DUPLICATES_SQL),
    "check_not_null": (mj.run_check_not_null, mj.CHECK_NOT_NULL_SQL),
    "check_foreign_keys": (mj.run_check_foreign_keys, mj.CHECK_FOREIGN_KEYS_SQL),
    "backfill_log_months": (mj.run_backfill_log_months, mj.BACKFILL_LOG_MONTHS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_on_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, "odd")
    assert_matches(job(spark, folder), sql, folder)
