"""Histories that follow the landings load by load equal a full rebuild, and only touched groups are recomputed."""

import os

import pytest
from pyspark.sql import functions as F

from riverbed.operators import touched
from riverbed.operators.batches import published
from riverbed.plans import games, history, weather
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table
from tests.sql_check import assert_same_rows

CASES = [(history.weather_quality_history, history.QUALITY_HISTORY_SQL), (history.game_monthly_history, history.MONTHLY_HISTORY_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_history_matches_reference_sql(spark, data_dir, folder, query, sql):
    path = os.path.join(data_dir, folder)
    assert_same_rows(query(spark, path), path, sql)


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def land(spark, source, folder, names, stamp, part, mode="append"):
    for name in names:
        df = read_table(spark, source, name)
        df.where(F.pmod(F.xxhash64(stamp), F.lit(3)) == part).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_days_follow_loads_in_any_order(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for part in range(3):  # a third of the loads each time, whenever they were made
        land(spark, source, scratch, ["weather_hourly", "weather_daily"], "inserted_at", part)
        found = history.weather_quality_history(spark, scratch)
    assert rows(found) == rows(history.weather_quality_history(spark, source).select(found.columns))
    quality = weather.daily_quality(read_table(spark, source, "weather_daily"), read_table(spark, source, "weather_hourly"))
    last = found.groupBy(*weather.PLACE_DAY).agg(F.max_by(F.struct(*[c for c in found.columns if c in quality.columns and c not in weather.PLACE_DAY]), "inserted_at").alias("x"))
    last = last.select(*weather.PLACE_DAY, "x.*").join(quality.select(*weather.PLACE_DAY), weather.PLACE_DAY, "left_semi")
    assert rows(last) == rows(quality.select(last.columns))


def test_months_follow_revised_counts_and_others_are_left_alone(spark, scratch):
    # Made-up counts: a later load lowers January's peak, removes a count, and adds a point.
    def points(*rows):
        text = "source string, appid long, observed_at string, concurrent_players int, ingested_at string, load_seq long"
        df = spark.createDataFrame(rows, text).withColumns({c: F.col(c).cast("timestamp") for c in ("observed_at", "ingested_at")})
        df.write.mode("append").parquet(f"{scratch}/player_counts.parquet")

    points(("steamcharts", 1, "2024-01-01", 90, "2024-01-05", 1), ("steamcharts", 1, "2024-01-02", 10, "2024-01-05", 1),
           ("steamcharts", 1, "2024-02-01", 5, "2024-02-05", 2), ("other", 1, "2024-01-01", 999, "2024-01-05", 1))
    assert history.game_monthly_history(spark, scratch).count() == 2
    points(("steamcharts", 1, "2024-01-01", 20, "2024-03-01", 3), ("steamcharts", 1, "2024-01-02", None, "2024-03-01", 3),
           ("steamcharts", 1, "2024-01-03", 31, "2024-03-01", 3))
    found = history.game_monthly_history(spark, scratch)
    got = [(r["month"].month, r["ingested_at"].month, r["points_added"], float(r["avg_concurrent_players"]), r["peak_concurrent_players"],
            r["min_concurrent_players"], r["samples_in_month"]) for r in found.orderBy("month", "ingested_at").collect()]
    assert got == [(1, 1, 2, 50.0, 90, 10, 2), (1, 3, 1, 25.5, 31, 20, 3), (2, 2, 1, 5.0, 5, 5, 1)]
    store = f"{warehouse_dir(spark, scratch)}/history/game_monthly"
    folders = [name for _, name in published(spark, store)]
    assert [spark.read.parquet(f"{store}/data/{n}/groups").count() for n in folders] == [2, 1]
    history.game_monthly_history(spark, scratch)
    assert len(published(spark, store)) == 2  # nothing new, nothing computed
    monthly = games.monthly_players(read_table(spark, scratch, "player_counts"))
    last = found.groupBy("app_id", "month").agg(F.max_by("peak_concurrent_players", "ingested_at").alias("peak"))
    assert rows(last) == rows(monthly.select("app_id", "month", "peak_concurrent_players"))


def test_more_landed_rows_are_dealt_over_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(touched, "TASK_ROWS", 50)
    landed = spark.range(4000).select(F.expr("IF(id = 1000, -0.0D, id % 1000 * 0.5D)").alias("place"), F.expr("timestamp_seconds(id)").alias("time"), F.lit(1).alias("load"))

    def compute(frames):
        return frames["points"].groupBy(touched.DEALT, "place").agg(F.count("*").alias("n")).select("place", "n", F.spark_partition_id().alias("task"))

    found = touched.refresh_touched(spark, f"{scratch}/store", {"points": touched.Landing(landed, "time")}, ["load"], ["place"], "day", compute)
    assert found.count() == 1000 and found.agg(F.sum("n")).first()[0] == 4000
    assert found.groupBy("task").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] < 200
