"""Plan shape: decoders and models stay in the JVM, filters reach the scan,
and top-1-per-key is limited on both sides of the shuffle."""

import os

from pyspark.sql import functions as F

from riverbed.plans import creatures, games, ingest, weather
from riverbed.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_outside_fetching(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    responses = read_table(spark, src, "api_responses")
    frames = [games.focus_monthly(read_table(spark, src, "app_snapshots"), read_table(spark, src, "player_counts")),
              weather.daily_quality(read_table(spark, src, "weather_daily"), read_table(spark, src, "weather_hourly")),
              creatures.summary(*[read_table(spark, src, n) for n in ("creatures", "creature_types",
                                                                       "creature_stats", "creature_abilities")]),
              ingest.audit_rows(responses), ingest.forecast_rows(responses)[0]]
    for df in frames:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text


def test_focus_filter_is_pushed_to_the_scan(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    df = games.focus_games(games.current_app_details(read_table(spark, src, "app_snapshots")))
    text = plan(df)
    assert "PushedFilters: [In(appid" in text or "PushedFilters: [IsNotNull(appid), In(appid" in text


def test_latest_snapshot_is_limited_before_the_shuffle(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    df = games.current_app_details(read_table(spark, src, "app_snapshots"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_pivots_use_one_aggregation(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    df = creatures.stat_pivot(read_table(spark, src, "creature_stats"))
    assert plan(df).count("HashAggregate") == 2
    assert "pivot" not in plan(df).lower()
    assert df.filter(F.col("pokemon_id").isNotNull()).count() >= 0


def test_no_single_partition_exchange_in_models(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    t = {n: read_table(spark, src, n) for n in ("app_snapshots", "player_counts", "weather_hourly", "weather_daily")}
    frames = [games.catalog_monthly(t["app_snapshots"], t["player_counts"]), games.peak_month(t["player_counts"]),
              weather.forecast_revisions(t["weather_hourly"]),
              weather.daily_quality(t["weather_daily"], t["weather_hourly"])]
    for df in frames:
        assert "SinglePartition" not in plan(df)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    points = read_table(spark, src, "player_counts")
    base = sorted(map(tuple, games.monthly_players(points).collect()))
    for n in (1, 3, 17):
        shuffled = points.repartition(n)
        assert sorted(map(tuple, games.monthly_players(shuffled).collect())) == base


def test_price_changes_never_sort_a_whole_app_in_one_window(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    text = plan(games.price_changes(read_table(spark, src, "app_snapshots")))
    import re
    assert re.search(r"hashpartitioning\(appid#\d+L?, period#\d+", text)
    assert "SinglePartition" not in text


def test_refreshed_creature_models_join_without_shuffle(spark, data_dir):
    from riverbed.plans import refresh
    src = os.path.join(data_dir, "sf0.001")
    refresh.refresh_models(spark, src, domains=["creatures"])
    db = refresh._database(spark, src)
    parts = [spark.table(f"{db}.{n}") for n in ("creature_base", "creature_type_slots", "creature_stat_pivot",
                                                 "creature_ability_rows")]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(creatures.summary_from_models(*parts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange" not in text and text.count("SortMergeJoin") == 3
