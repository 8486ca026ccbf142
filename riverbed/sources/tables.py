"""Declared schemas of the landed tables and readers for them.

Landing tables are append-only: each load adds rows stamped with a load time
(``inserted_at`` / ``ingested_at`` / ``fetched_at``) and a ``load_seq``. The
keyed meaning of the rows (first write wins, last write wins) is settled by the
jobs, not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverbed.session import apply_settings

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("is_active", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("requested_latitude", T.DoubleType()),
    T.StructField("requested_longitude", T.DoubleType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WEATHER_HOURLY_COLUMNS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("apparent_temperature", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

WEATHER_DAILY_COLUMNS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("temperature_2m_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

APP_DETAILS_COLUMNS = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("required_age", T.IntegerType()),
    T.StructField("price_overview", T.StringType()),
    T.StructField("developers", T.StringType()),
    T.StructField("publishers", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PLAYER_SERIES_COLUMNS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("appid", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("concurrent_players", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CREATURE_COLUMNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("base_experience", T.IntegerType()),
    T.StructField("sprite_front_default", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

CREATURE_TYPE_COLUMNS = T.StructType([
    T.StructField("pokemon_id", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

CREATURE_STAT_COLUMNS = T.StructType([
    T.StructField("pokemon_id", T.LongType()),
    T.StructField("stat_name", T.StringType()),
    T.StructField("base_stat", T.IntegerType()),
    T.StructField("effort", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampType()),
])

CREATURE_ABILITY_COLUMNS = T.StructType([
    T.StructField("pokemon_id", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("ability_name", T.StringType()),
    T.StructField("is_hidden", T.BooleanType()),
    T.StructField("inserted_at", T.TimestampType()),
])

FETCH_LOG_COLUMNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("appid", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def with_load_seq(schema: T.StructType) -> T.StructType:
    """The landing form of a keyed table: its columns plus ``load_seq``."""
    return T.StructType(list(schema.fields) + [T.StructField("load_seq", T.LongType())])


LANDING_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "api_responses": API_RESPONSES,
    "weather_hourly": with_load_seq(WEATHER_HOURLY_COLUMNS),
    "weather_daily": with_load_seq(WEATHER_DAILY_COLUMNS),
    "app_snapshots": with_load_seq(APP_DETAILS_COLUMNS),
    "player_counts": with_load_seq(PLAYER_SERIES_COLUMNS),
    "creatures": with_load_seq(CREATURE_COLUMNS),
    "creature_types": with_load_seq(CREATURE_TYPE_COLUMNS),
    "creature_stats": with_load_seq(CREATURE_STAT_COLUMNS),
    "creature_abilities": with_load_seq(CREATURE_ABILITY_COLUMNS),
}


def table_path(folder: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables (a file or a directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema, or any other table as stored.

    A declared schema keeps types stable whatever the files say, and lets the
    Parquet reader prune columns and push filters down. Reading pins the
    session to UTC and ANSI mode, which every job relies on (dates are taken
    from timestamps unshifted, and bad casts fail).
    """
    apply_settings(spark)
    schema = LANDING_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file, with a declared schema when given, else inferring types.

    Quotes inside quoted text are doubled, quoted text may hold line breaks, and outer
    white space is kept. Empty text reads as NULL."""
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', emptyValue="", nullValue="",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
