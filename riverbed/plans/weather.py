"""Weather: hourly and daily forecast rows, first write wins.

A forecast for the same hour and place arrives again with every later load,
often revised; the first stored value is kept and later loads only add new
keys. Times are local wall-clock values stored as if UTC, so the calendar date
of ``time`` is the local date and no time-zone shift is ever applied.

Models: ``settle_hourly`` / ``settle_daily`` (the keyed raw tables),
``hourly_model``, ``daily_model``, ``daily_from_hourly`` and ``daily_quality``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.aggregate import rollup_daily
from riverbed.operators.load import materialize, publish_model
from riverbed.operators.settle import first_written
from riverbed.operators.transform import project_typed, reconcile
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

HOURLY_KEYS = ["time", "latitude", "longitude"]
DAILY_KEYS = ["date", "latitude", "longitude"]
PLACE_DAY = ["observed_date", "latitude", "longitude"]

HOURLY_MEASURES = ["temperature_2m", "apparent_temperature", "relative_humidity_2m", "precipitation",
                   "wind_speed_10m", "weather_code"]
DAILY_MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
PLACE_COLUMNS = ["latitude", "longitude", "elevation", "timezone", "timezone_abbreviation"]


def settle_hourly(hourly: DataFrame) -> DataFrame:
    """Keyed hourly raw table: per (time, latitude, longitude) the first-written row."""
    return first_written(hourly, HOURLY_KEYS)


def settle_daily(daily: DataFrame) -> DataFrame:
    """Keyed daily raw table: per (date, latitude, longitude) the first-written row."""
    return first_written(daily, DAILY_KEYS)


def hourly_model(hourly: DataFrame) -> DataFrame:
    """One typed row per hour and place; ``observed_date`` is the unshifted date."""
    return hourly_from_settled(settle_hourly(hourly))


def hourly_from_settled(settled: DataFrame) -> DataFrame:
    """The hourly model from the keyed hourly table."""
    return project_typed(settled, {"observed_at": "time", "observed_date": F.to_date("time"),
                                   **{c: c for c in HOURLY_MEASURES + PLACE_COLUMNS}})


def daily_model(daily: DataFrame) -> DataFrame:
    """One typed row per reported day and place."""
    return daily_from_settled(settle_daily(daily))


def daily_from_settled(settled: DataFrame) -> DataFrame:
    """The daily model from the keyed daily table."""
    return project_typed(settled, {"observed_date": "date", **{c: c for c in DAILY_MEASURES + PLACE_COLUMNS}})


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll first-written hourly rows up to one row per local date and place."""
    return rollup_from_settled(settle_hourly(hourly))


def rollup_from_settled(settled: DataFrame) -> DataFrame:
    """The daily rollup from the keyed hourly table."""
    return rollup_daily(settled.withColumn("observed_date", F.to_date("time")), PLACE_DAY)


def daily_quality(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Reported daily values against the hourly rollup, with signed deltas
    (reported minus derived). Days only the hourly side has are dropped; a
    reported day without hours has NULL deltas and samples."""
    return quality_from_models(daily_model(daily), daily_from_hourly(hourly))


def quality_from_models(daily: DataFrame, rollup: DataFrame) -> DataFrame:
    """The reconciliation from the daily model and the hourly rollup model."""
    reported = daily.select(*PLACE_DAY, *DAILY_MEASURES)
    derived = rollup.select(
        *PLACE_DAY, "temperature_2m_max_from_hourly", "temperature_2m_min_from_hourly",
        "precipitation_sum_from_hourly", "hourly_samples")
    joined = reconcile(reported, derived, PLACE_DAY, [
        ("temperature_2m_max", "temperature_2m_max_from_hourly", "delta_max_temp"),
        ("temperature_2m_min", "temperature_2m_min_from_hourly", "delta_min_temp"),
        ("precipitation_sum", "precipitation_sum_from_hourly", "delta_precipitation_sum")])
    return joined.select(
        *PLACE_DAY,
        "temperature_2m_max", "temperature_2m_max_from_hourly",
        "temperature_2m_min", "temperature_2m_min_from_hourly",
        "precipitation_sum", "precipitation_sum_from_hourly",
        "delta_max_temp", "delta_min_temp", "delta_precipitation_sum", "hourly_samples",
    )


def forecast_revisions(hourly: DataFrame) -> DataFrame:
    """How later loads revise first-written hourly forecasts, per place and day.

    For every hour and place, the first-written row is the stored value; rows
    of later loads (other load sequences) are re-deliveries. Per place and
    local date: hours delivered again, hours whose temperature changed (NULL
    against a value counts as a change), and the largest absolute change."""
    w = Window.partitionBy(*HOURLY_KEYS).orderBy(F.col("inserted_at").asc(), F.col("load_seq").asc())
    first = F.first("temperature_2m").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_seq = F.first("load_seq").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = hourly.select(*HOURLY_KEYS, "temperature_2m", "load_seq", first.alias("first_temp"),
                           first_seq.alias("first_seq"))
    later = F.col("load_seq") != F.col("first_seq")
    per_key = marked.groupBy(*HOURLY_KEYS).agg(
        F.max(later).alias("redelivered"),
        F.max(later & ~F.col("temperature_2m").eqNullSafe(F.col("first_temp"))).alias("revised"),
        F.max(F.when(later, F.abs(F.col("temperature_2m") - F.col("first_temp")))).alias("largest"))
    return per_key.groupBy("latitude", "longitude", F.to_date("time").alias("observed_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if("redelivered").alias("hours_redelivered"),
        F.count_if("revised").alias("hours_revised"),
        F.max("largest").alias("max_abs_temperature_revision"))


def forecast_accuracy(hourly: DataFrame) -> DataFrame:
    """How far temperature forecasts were off, per place and number of days ahead.

    A row loaded after its day tells the outcome of its hour, the last such row being right
    even if its temperature is NULL; a row loaded on an earlier day is a forecast."""
    lead = F.date_diff(F.to_date("time"), F.to_date("inserted_at"))
    rows = hourly.select(*HOURLY_KEYS, "inserted_at", "load_seq", "temperature_2m", lead.alias("lead_days"))
    outcomes = rows.filter("lead_days < 0").groupBy(*HOURLY_KEYS).agg(
        F.max_by(F.struct("temperature_2m"), F.struct("inserted_at", "load_seq")).alias("outcome"))
    forecasts = rows.filter("lead_days > 0 AND temperature_2m IS NOT NULL").dropDuplicates([*HOURLY_KEYS, "load_seq"])
    error = F.col("temperature_2m") - F.col("outcome.temperature_2m")
    judged = forecasts.join(outcomes, HOURLY_KEYS).withColumn("error", error).filter("error IS NOT NULL")
    return judged.groupBy("latitude", "longitude", "lead_days").agg(
        F.count("*").alias("forecasts"), F.avg(F.abs("error")).alias("mean_absolute_error"), F.max(F.abs("error")).alias("max_absolute_error"),
        F.count_if(F.col("error") > 0).alias("too_warm"))


# ---------------------------------------------------------------- jobs


def _path(spark: SparkSession, source_dir: str, kind: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/{kind}/{name}"


def weather_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the keyed hourly raw table from the hourly landing."""
    hourly = read_table(spark, source_dir, "weather_hourly")
    return materialize(settle_hourly(hourly), _path(spark, source_dir, "raw", "weather_hourly"))


def weather_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the keyed daily raw table from the daily landing."""
    daily = read_table(spark, source_dir, "weather_daily")
    return materialize(settle_daily(daily), _path(spark, source_dir, "raw", "weather_daily"))


def weather_hourly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the hourly model; check observed_at, observed_date, latitude, longitude not null."""
    hourly = read_table(spark, source_dir, "weather_hourly")
    return publish_model(hourly_model(hourly), _path(spark, source_dir, "models", "weather_hourly_model"),
                         "weather_hourly_model",
                         [(c, "not_null") for c in ("observed_at", "observed_date", "latitude", "longitude")])


def weather_daily_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the daily model; check observed_date, latitude, longitude not null."""
    daily = read_table(spark, source_dir, "weather_daily")
    return publish_model(daily_model(daily), _path(spark, source_dir, "models", "weather_daily_model"),
                         "weather_daily_model", [(c, "not_null") for c in PLACE_DAY])


def weather_daily_from_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the daily rollup model; check observed_date and hourly_samples not null."""
    hourly = read_table(spark, source_dir, "weather_hourly")
    return publish_model(daily_from_hourly(hourly),
                         _path(spark, source_dir, "models", "weather_daily_from_hourly"),
                         "weather_daily_from_hourly", [("observed_date", "not_null"), ("hourly_samples", "not_null")])


def weather_daily_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the reconciliation model; check observed_date not null."""
    daily = read_table(spark, source_dir, "weather_daily")
    hourly = read_table(spark, source_dir, "weather_hourly")
    return publish_model(daily_quality(daily, hourly), _path(spark, source_dir, "models", "weather_daily_quality"),
                         "weather_daily_quality", [("observed_date", "not_null")])


def weather_forecast_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions of first-written hourly forecasts by later loads, per place and day."""
    return forecast_revisions(read_table(spark, source_dir, "weather_hourly"))


def weather_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of temperature forecasts, per place and number of days ahead."""
    return forecast_accuracy(read_table(spark, source_dir, "weather_hourly"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_HOURLY = """
hourly AS (
  SELECT * EXCLUDE (rn, load_seq) FROM (
    SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY inserted_at, load_seq) AS rn
    FROM weather_hourly) WHERE rn = 1
)"""

_FIRST_DAILY = """
daily AS (
  SELECT * EXCLUDE (rn, load_seq) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY inserted_at, load_seq) AS rn
    FROM weather_daily) WHERE rn = 1
)"""

_ROLLUP = """
rollup AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS observed_date, latitude, longitude,
         min(temperature_2m) AS temperature_2m_min_from_hourly,
         max(temperature_2m) AS temperature_2m_max_from_hourly,
         sum(coalesce(precipitation, 0.0)) AS precipitation_sum_from_hourly,
         avg(temperature_2m) AS temperature_2m_avg_from_hourly,
         avg(apparent_temperature) AS apparent_temperature_avg_from_hourly,
         avg(relative_humidity_2m) AS relative_humidity_avg_from_hourly,
         avg(wind_speed_10m) AS wind_speed_10m_avg_from_hourly,
         count(*) AS hourly_samples
  FROM hourly GROUP BY 1, 2, 3
)"""

HOURLY_LOAD_SQL = f"WITH {_FIRST_HOURLY} SELECT * FROM hourly"
DAILY_LOAD_SQL = f"WITH {_FIRST_DAILY} SELECT * FROM daily"

HOURLY_MODEL_SQL = f"""WITH {_FIRST_HOURLY}
SELECT time AS observed_at, CAST(timezone('UTC', time) AS DATE) AS observed_date,
       temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, weather_code,
       latitude, longitude, elevation, timezone, timezone_abbreviation
FROM hourly"""

DAILY_MODEL_SQL = f"""WITH {_FIRST_DAILY}
SELECT date AS observed_date, temperature_2m_max, temperature_2m_min, precipitation_sum,
       latitude, longitude, elevation, timezone, timezone_abbreviation
FROM daily"""

DAILY_FROM_HOURLY_SQL = f"WITH {_FIRST_HOURLY}, {_ROLLUP} SELECT * FROM rollup"

DAILY_QUALITY_SQL = f"""WITH {_FIRST_HOURLY}, {_FIRST_DAILY}, {_ROLLUP}
SELECT d.date AS observed_date, d.latitude, d.longitude,
       d.temperature_2m_max, r.temperature_2m_max_from_hourly,
       d.temperature_2m_min, r.temperature_2m_min_from_hourly,
       d.precipitation_sum, r.precipitation_sum_from_hourly,
       d.temperature_2m_max - r.temperature_2m_max_from_hourly AS delta_max_temp,
       d.temperature_2m_min - r.temperature_2m_min_from_hourly AS delta_min_temp,
       d.precipitation_sum - r.precipitation_sum_from_hourly AS delta_precipitation_sum,
       r.hourly_samples
FROM daily d LEFT JOIN rollup r
  ON d.date = r.observed_date AND d.latitude = r.latitude AND d.longitude = r.longitude"""

FORECAST_REVISIONS_SQL = """
WITH marked AS (
  SELECT time, latitude, longitude, temperature_2m, load_seq,
         first(temperature_2m ORDER BY inserted_at, load_seq) OVER k AS first_temp,
         first(load_seq ORDER BY inserted_at, load_seq) OVER k AS first_seq
  FROM weather_hourly WINDOW k AS (PARTITION BY time, latitude, longitude)),
per_key AS (
  SELECT time, latitude, longitude, bool_or(load_seq <> first_seq) AS redelivered,
         bool_or(load_seq <> first_seq AND temperature_2m IS DISTINCT FROM first_temp) AS revised,
         max(CASE WHEN load_seq <> first_seq THEN abs(temperature_2m - first_temp) END) AS largest
  FROM marked GROUP BY 1, 2, 3)
SELECT latitude, longitude, CAST(timezone('UTC', time) AS DATE) AS observed_date, count(*) AS hours,
       count(*) FILTER (WHERE redelivered) AS hours_redelivered, count(*) FILTER (WHERE revised) AS hours_revised,
       max(largest) AS max_abs_temperature_revision
FROM per_key GROUP BY 1, 2, 3"""


FORECAST_ACCURACY_SQL = """
WITH rows AS (
  SELECT DISTINCT time, latitude, longitude, temperature_2m, inserted_at, load_seq,
         date_diff('day', CAST(timezone('UTC', inserted_at) AS DATE), CAST(timezone('UTC', time) AS DATE)) AS lead_days FROM weather_hourly),
outcomes AS (
  SELECT * FROM rows WHERE lead_days < 0 QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY inserted_at DESC, load_seq DESC) = 1)
SELECT f.latitude, f.longitude, CAST(f.lead_days AS INTEGER) AS lead_days, count(*) AS forecasts, avg(abs(f.temperature_2m - o.temperature_2m)) AS mean_absolute_error,
       max(abs(f.temperature_2m - o.temperature_2m)) AS max_absolute_error, count(*) FILTER (WHERE f.temperature_2m > o.temperature_2m) AS too_warm
FROM rows f JOIN outcomes o USING (time, latitude, longitude)
WHERE f.lead_days >= 1 AND f.temperature_2m IS NOT NULL AND o.temperature_2m IS NOT NULL GROUP BY ALL"""
