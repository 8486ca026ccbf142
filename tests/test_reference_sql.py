"""Every query with reference SQL gives the same rows as DuckDB running that
SQL over the same tables (the smallest scale and the table copy with nulls,
repeated rows and repeated keys)."""

import os

import pytest

from riverbed.plans import corpus, creatures, customers, games, ingest, quality, targets, weather
from riverbed.streaming import jobs as streams
from tests.sql_check import assert_same_rows

JSON_COLUMNS = ("price_overview", "developers", "publishers", "categories", "genres", "release_date", "payload")

CASES = [
    (games.game_monthly_players, games.MONTHLY_PLAYERS_SQL),
    (games.game_app_details, games.CURRENT_APP_DETAILS_SQL),
    (games.game_focus_games, games.FOCUS_GAMES_SQL),
    (games.game_focus_monthly, games.FOCUS_MONTHLY_SQL),
    (games.game_catalog_monthly, games.CATALOG_MONTHLY_SQL),
    (games.game_last_good_details, games.LAST_GOOD_DETAILS_SQL),
    (games.game_peak_month, games.PEAK_MONTH_SQL),
    (games.app_details_load, games.APP_DETAILS_LOAD_SQL),
    (games.player_counts_load, games.PLAYER_COUNTS_LOAD_SQL),
    (games.game_price_changes, games.PRICE_CHANGES_SQL),
    (games.game_snapshot_freshness, games.SNAPSHOT_FRESHNESS_SQL),
    (games.game_price_period_players, games.PRICE_PERIOD_PLAYERS_SQL),
    (weather.weather_forecast_accuracy, weather.FORECAST_ACCURACY_SQL),
    (creatures.fetch_retry_waits, creatures.RETRY_WAITS_SQL),
    (creatures.creature_fetch_outcomes, creatures.FETCH_OUTCOMES_SQL),
    (creatures.creature_fetch_backlog, creatures.FETCH_BACKLOG_SQL),
    (weather.weather_hourly_load, weather.HOURLY_LOAD_SQL),
    (weather.weather_daily_load, weather.DAILY_LOAD_SQL),
    (weather.weather_hourly_model, weather.HOURLY_MODEL_SQL),
    (weather.weather_daily_model, weather.DAILY_MODEL_SQL),
    (weather.weather_daily_from_hourly, weather.DAILY_FROM_HOURLY_SQL),
    (weather.weather_daily_quality, weather.DAILY_QUALITY_SQL),
    (weather.weather_forecast_revisions, weather.FORECAST_REVISIONS_SQL),
    (creatures.creature_base, creatures.BASE_SQL),
    (creatures.creature_type_slots, creatures.TYPE_SLOTS_SQL),
    (creatures.creature_stat_pivot, creatures.STAT_PIVOT_SQL),
    (creatures.creature_ability_rows, creatures.ABILITY_ROWS_SQL),
    (creatures.creature_summary, creatures.SUMMARY_SQL),
    (creatures.creature_type_combination_counts, creatures.TYPE_COMBINATION_COUNTS_SQL),
    (creatures.power_tier_unexpected_values, creatures.POWER_TIER_UNEXPECTED_SQL),
    (creatures.duplicate_creature_ids, creatures.DUPLICATE_IDS_SQL),
    (customers.customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    (customers.customer_null_ids, customers.CUSTOMER_NULL_IDS_SQL),
    (quality.data_test_report, quality.DATA_TEST_REPORT_SQL),
    (quality.load_contract_violations, quality.LOAD_CONTRACT_VIOLATIONS_SQL),
    (ingest.weather_forecast_ingest_hourly, ingest.FORECAST_HOURLY_SQL),
    (ingest.weather_forecast_ingest_daily, ingest.FORECAST_DAILY_SQL),
    (ingest.weather_forecast_rejects, ingest.FORECAST_REJECTS_SQL),
    (ingest.creature_ingest_base, ingest.CREATURE_BASE_SQL),
    (ingest.creature_ingest_types, ingest.CREATURE_TYPES_SQL),
    (ingest.creature_ingest_stats, ingest.CREATURE_STATS_SQL),
    (ingest.creature_ingest_abilities, ingest.CREATURE_ABILITIES_SQL),
    (ingest.creature_listing_expand, ingest.LISTING_EXPAND_SQL),
    (ingest.game_details_ingest, ingest.DETAILS_INGEST_SQL),
    (ingest.player_series_ingest, ingest.SERIES_INGEST_SQL),
    (ingest.store_probe_classify, ingest.PROBE_CLASSIFY_SQL),
    (ingest.game_fetch_log, ingest.FETCH_LOG_SQL),
    (targets.game_target_load, targets.TARGET_LOAD_SQL),
    (corpus.corpus_neighbour_profile, corpus.NEIGHBOUR_PROFILE_SQL),
    (corpus.corpus_column_overlay, corpus.COLUMN_OVERLAY_SQL),
    (corpus.corpus_doc_id_collisions, corpus.DOC_ID_COLLISIONS_SQL),
    (corpus.corpus_lineage_closure, corpus.LINEAGE_CLOSURE_SQL),
    (corpus.model_build_stages, corpus.BUILD_STAGES_SQL),
    (corpus.corpus_refresh, corpus.CORPUS_REFRESH_SQL),
    (streams.weather_hourly_stream_load, weather.HOURLY_LOAD_SQL),
    (streams.player_counts_stream_upsert, games.PLAYER_COUNTS_LOAD_SQL),
    (streams.app_details_stream_latest, games.CURRENT_APP_DETAILS_SQL),
    (streams.fetch_outcomes_stream, streams.FETCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, query, sql):
    path = os.path.join(data_dir, folder)
    assert_same_rows(query(spark, path), path, sql, json_columns=JSON_COLUMNS)
