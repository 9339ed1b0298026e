"""Every job with expected-result SQL agrees with it, on the sf0.01 tables and on the odd copy."""

from __future__ import annotations

import os

import pytest

from matchlake.plans import analytics, bronze, gold, ingest, silver
from tests.conftest import assert_same_rows

CASES = [
    (analytics.run_team_match_record, analytics.TEAM_MATCH_RECORD_SQL),
    (analytics.run_team_head_to_head, analytics.TEAM_HEAD_TO_HEAD_SQL),
    (analytics.run_player_career_totals, analytics.PLAYER_CAREER_TOTALS_SQL),
    (analytics.run_hero_usage_stats, analytics.HERO_USAGE_STATS_SQL),
    (analytics.run_league_daily_activity, analytics.LEAGUE_DAILY_ACTIVITY_SQL),
    (analytics.run_multi_team_accounts, analytics.MULTI_TEAM_ACCOUNTS_SQL),
    (analytics.run_registry_object_summary, analytics.REGISTRY_OBJECT_SUMMARY_SQL),
    (analytics.run_multi_match_series, analytics.MULTI_MATCH_SERIES_SQL),
    (bronze.run_parse_snapshot_names, bronze.PARSE_SNAPSHOT_NAMES_SQL),
    (bronze.run_keep_active_snapshots, bronze.KEEP_ACTIVE_SNAPSHOTS_SQL),
    (bronze.run_latest_per_entity, bronze.LATEST_PER_ENTITY_SQL),
    (bronze.run_latest_whole_list_snapshot, bronze.LATEST_WHOLE_LIST_SNAPSHOT_SQL),
    (bronze.run_snapshot_load_stats, bronze.SNAPSHOT_LOAD_STATS_SQL),
    (bronze.run_snapshot_landing_lag, bronze.SNAPSHOT_LANDING_LAG_SQL),
    (bronze.run_duplicate_landings, bronze.DUPLICATE_LANDINGS_SQL),
    (bronze.run_quarantine_bad_snapshots, bronze.QUARANTINE_BAD_SNAPSHOTS_SQL),
    (bronze.run_pending_fetch_ids, bronze.PENDING_FETCH_IDS_SQL),
    (bronze.run_observed_keys, bronze.OBSERVED_KEYS_SQL),
    (bronze.run_match_children_counts, bronze.MATCH_CHILDREN_COUNTS_SQL),
    (bronze.run_hero_pick_ban_counts, bronze.HERO_PICK_BAN_COUNTS_SQL),
    (bronze.run_chat_word_totals, bronze.CHAT_WORD_TOTALS_SQL),
    (bronze.run_explode_hero_roles_all, bronze.EXPLODE_HERO_ROLES_ALL_SQL),
    (bronze.run_json_to_records, bronze.JSON_TO_RECORDS_SQL),
    (bronze.run_roster_membership_flags, bronze.ROSTER_MEMBERSHIP_FLAGS_SQL),
    (bronze.run_match_result_changes, bronze.MATCH_RESULT_CHANGES_SQL),
    (ingest.run_active_endpoint, ingest.ACTIVE_ENDPOINT_SQL),
    (ingest.run_active_ids, ingest.ACTIVE_IDS_SQL),
    (ingest.run_flagged_leagues, ingest.FLAGGED_LEAGUES_SQL),
    (ingest.run_build_fetch_requests, ingest.BUILD_FETCH_REQUESTS_SQL),
    (ingest.run_extract_leagues, ingest.EXTRACT_LEAGUES_SQL),
    (ingest.run_extract_heroes, ingest.EXTRACT_HEROES_SQL),
    (ingest.run_extract_league_teams, ingest.EXTRACT_LEAGUE_TEAMS_SQL),
    (ingest.run_extract_team_rosters, ingest.EXTRACT_TEAM_ROSTERS_SQL),
    (ingest.run_extract_player_profiles, ingest.EXTRACT_PLAYER_PROFILES_SQL),
    (ingest.run_extract_league_match_lists, ingest.EXTRACT_LEAGUE_MATCH_LISTS_SQL),
    (ingest.run_extract_match_documents, ingest.EXTRACT_MATCH_DOCUMENTS_SQL),
    (silver.run_check_constraints, silver.CHECK_CONSTRAINTS_SQL),
    (silver.run_read_silver_table, silver.READ_SILVER_TABLE_SQL),
    (silver.run_register_ids, silver.REGISTER_IDS_SQL),
    (silver.run_load_heroes, silver.LOAD_HEROES_SQL),
    (silver.run_load_leagues, silver.LOAD_LEAGUES_SQL),
    (silver.run_load_teams, silver.LOAD_TEAMS_SQL),
    (silver.run_load_rosters, silver.LOAD_ROSTERS_SQL),
    (silver.run_load_match_chat, silver.LOAD_MATCH_CHAT_SQL),
    (silver.run_load_match_objectives, silver.LOAD_MATCH_OBJECTIVES_SQL),
    (silver.run_load_match_picks_bans, silver.LOAD_MATCH_PICKS_BANS_SQL),
    (silver.run_load_match_draft_timings, silver.LOAD_MATCH_DRAFT_TIMINGS_SQL),
    (silver.run_load_match_players, silver.LOAD_MATCH_PLAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_expected_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), root, sql)
