"""Models that follow their landings load by load, with a record of what each load did.

- ``weather_quality_history``: the daily rollup and its reconciliation after every load.
- ``game_monthly_history``: the monthly player figures after every load.

Both recompute only the days or months that new loads touch (``operators.touched``). The
last state of a day or month is the row that a full rebuild of the model gives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.aggregate import exact_mean_2dp
from riverbed.operators.settle import first_written, keep_latest
from riverbed.operators.touched import DEALT, Landing, refresh_touched
from riverbed.plans.games import SERIES_SOURCE
from riverbed.plans.weather import PLACE_DAY
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

PLACE = ["latitude", "longitude"]


def day_history(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per load, place and day for which it stored new hours or the reported row, with
    the day's figures right after it. Hours are first reduced to one row per load and day.
    Both frames have the day as ``observed_date``, and rows are settled within it."""
    day_load = [DEALT, *PLACE_DAY, "inserted_at"]
    hours = first_written(hourly, [DEALT, *PLACE_DAY, "time"]).groupBy(*day_load).agg(
        F.count("*").alias("hours_added"), F.max("temperature_2m").alias("high"), F.min("temperature_2m").alias("low"),
        F.sum(F.coalesce("precipitation", F.lit(0.0))).alias("rain"))
    reported = first_written(daily, [DEALT, *PLACE_DAY]).select(*day_load, F.lit(True).alias("reported_added"), "temperature_2m_max", "temperature_2m_min", "precipitation_sum")
    steps = hours.join(reported, day_load, "full")
    so_far = Window.partitionBy(*PLACE_DAY).orderBy("inserted_at").rowsBetween(Window.unboundedPreceding, 0)
    upto = lambda f, name: f(name).over(so_far)
    return steps.select(
        "inserted_at", *PLACE_DAY, F.coalesce("hours_added", F.lit(0)).cast("long").alias("hours_added"),
        F.coalesce("reported_added", F.lit(False)).alias("reported_added"), upto(F.sum, "hours_added").alias("hourly_samples"),
        upto(F.max, "temperature_2m_max").alias("temperature_2m_max"), upto(F.max, "high").alias("temperature_2m_max_from_hourly"),
        upto(F.max, "temperature_2m_min").alias("temperature_2m_min"), upto(F.min, "low").alias("temperature_2m_min_from_hourly"),
        upto(F.max, "precipitation_sum").alias("precipitation_sum"), upto(F.sum, "rain").alias("precipitation_sum_from_hourly"))


def month_history(points: DataFrame) -> DataFrame:
    """One row per load, app and month in which it brings a point, with the month's figures
    right after it. A stored count holds from its load to the next one that brings its point."""
    app_month = [DEALT, "app_id", "month"]
    stored = keep_latest(points, [*app_month, "observed_at", "ingested_at"], ["load_seq"]).select(*app_month, "observed_at", "ingested_at", "concurrent_players")
    of_point = Window.partitionBy(*app_month, "observed_at").orderBy("ingested_at")
    versions = stored.withColumns({"until": F.lead("ingested_at").over(of_point), "new": F.lag("ingested_at").over(of_point).isNull()})
    loads = stored.groupBy(*app_month).agg(F.collect_set("ingested_at").alias("loads"))
    held = versions.join(loads, app_month).withColumn("load", F.explode(F.filter(
        "loads", lambda at: (at >= F.col("ingested_at")) & F.coalesce(at < F.col("until"), F.lit(True)))))
    return held.groupBy(*app_month, F.col("load").alias("ingested_at")).agg(
        F.count_if(F.col("new") & (F.col("load") == F.col("ingested_at"))).alias("points_added"),
        exact_mean_2dp(F.col("concurrent_players")).alias("avg_concurrent_players"), F.max("concurrent_players").alias("peak_concurrent_players"),
        F.min("concurrent_players").alias("min_concurrent_players"), F.count("*").alias("samples_in_month")).drop(DEALT)


def weather_quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each load did to each day, with the day's reconciliation after it; only touched days are recomputed."""
    hourly = read_table(spark, source_dir, "weather_hourly").withColumn("observed_date", F.to_date("time"))
    daily = read_table(spark, source_dir, "weather_daily").withColumn("observed_date", F.col("date"))
    compute = lambda rows: day_history(rows["hourly"], rows["daily"])
    return refresh_touched(spark, f"{warehouse_dir(spark, source_dir)}/history/weather_quality", {"hourly": Landing(hourly, "time"), "daily": Landing(daily, "date")},
                           ["inserted_at", *PLACE], PLACE_DAY, "day", compute)


def game_monthly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's player figures after every load; only touched months are recomputed."""
    points = read_table(spark, source_dir, "player_counts").where(F.col("source") == SERIES_SOURCE)
    points = points.withColumns({"month": F.trunc(F.to_date("observed_at"), "month"), "app_id": F.col("appid")})
    compute: Mapping = lambda rows: month_history(rows["points"])
    return refresh_touched(spark, f"{warehouse_dir(spark, source_dir)}/history/game_monthly", {"points": Landing(points, "observed_at")},
                           ["appid", "ingested_at"], ["app_id", "month"], "month", compute)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Figures after a load are computed afresh from all rows stored up to it.
QUALITY_HISTORY_SQL = """
WITH hours AS (
  SELECT *, CAST(timezone('UTC', time) AS DATE) AS observed_date FROM weather_hourly
  QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY inserted_at, load_seq) = 1),
days AS (
  SELECT *, date AS observed_date FROM weather_daily
  QUALIFY row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY inserted_at, load_seq) = 1),
steps AS (SELECT DISTINCT inserted_at, observed_date, latitude, longitude FROM hours
          UNION SELECT inserted_at, observed_date, latitude, longitude FROM days),
rolled AS (
  SELECT s.inserted_at, s.observed_date, s.latitude, s.longitude, count(*) FILTER (WHERE h.inserted_at = s.inserted_at) AS hours_added,
         count(*) AS n, max(temperature_2m) AS high, min(temperature_2m) AS low, sum(coalesce(precipitation, 0)) AS rain
  FROM steps s JOIN hours h ON h.observed_date = s.observed_date AND h.latitude = s.latitude AND h.longitude = s.longitude
       AND h.inserted_at <= s.inserted_at GROUP BY ALL)
SELECT s.inserted_at, s.observed_date, s.latitude, s.longitude, coalesce(hours_added, 0) AS hours_added,
       coalesce(d.inserted_at = s.inserted_at, false) AS reported_added, n AS hourly_samples,
       temperature_2m_max, high AS temperature_2m_max_from_hourly, temperature_2m_min, low AS temperature_2m_min_from_hourly,
       precipitation_sum, rain AS precipitation_sum_from_hourly
FROM steps s LEFT JOIN rolled r USING (inserted_at, observed_date, latitude, longitude)
LEFT JOIN days d ON d.observed_date = s.observed_date AND d.latitude = s.latitude AND d.longitude = s.longitude AND d.inserted_at <= s.inserted_at"""

MONTHLY_HISTORY_SQL = """
WITH points AS (
  SELECT appid, ingested_at, observed_at, concurrent_players, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month
  FROM player_counts WHERE source = 'steamcharts'
  QUALIFY row_number() OVER (PARTITION BY appid, observed_at, ingested_at ORDER BY load_seq DESC) = 1),
loads AS (SELECT DISTINCT appid, month, ingested_at FROM points),
state AS (
  SELECT l.appid, l.month, l.ingested_at, p.observed_at, min(p.ingested_at) AS first_stored,
         last(p.concurrent_players ORDER BY p.ingested_at) AS stored
  FROM loads l JOIN points p ON p.appid = l.appid AND p.month = l.month AND p.ingested_at <= l.ingested_at GROUP BY 1, 2, 3, 4)
SELECT appid AS app_id, month, ingested_at, count(*) FILTER (WHERE first_stored = ingested_at) AS points_added,
       CAST(CAST((200 * sum(stored) + count(stored)) // (2 * count(stored)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_concurrent_players,
       max(stored) AS peak_concurrent_players, min(stored) AS min_concurrent_players, count(*) AS samples_in_month
FROM state GROUP BY 1, 2, 3"""
