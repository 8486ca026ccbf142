"""Streaming jobs over the landing tables.

Each job streams a landing to the end of what is available (``availableNow``)
and keeps its progress in a checkpoint folder under the warehouse, so running
it again, or restarting it after a stop, neither loses nor repeats rows. The
final table does not depend on arrival order or on how rows are split into
files and batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.settle import keep_first, keep_latest
from riverbed.plans.games import typed_details
from riverbed.session import warehouse_dir
from riverbed.sources.tables import LANDING_SCHEMAS
from riverbed.streaming.keyed import keep_table, landing_stream

# Files read per micro-batch when the caller sets no limit: bounds the work of
# one batch (and of a restart) however much has landed.
DEFAULT_FILES_PER_TRIGGER = 1000


def _folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/streams/{name}"


def stream_weather_hourly(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Insert-if-absent of hourly rows as they land: per (time, latitude,
    longitude) the row with the smallest inserted_at, then load_seq, even when
    it arrives after another row of its key."""
    stream = landing_stream(spark, source_dir, "weather_hourly", LANDING_SCHEMAS["weather_hourly"], max_files_per_trigger)
    keys = ["time", "latitude", "longitude"]
    return keep_table(stream, _folder(spark, source_dir, "weather_hourly"), lambda df: keep_first(df, keys, ["inserted_at", "load_seq"]))


def stream_player_counts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Upsert of player points as they land, last write wins per point."""
    stream = landing_stream(spark, source_dir, "player_counts", LANDING_SCHEMAS["player_counts"], max_files_per_trigger)
    keys = ["source", "appid", "observed_at"]
    return keep_table(stream, _folder(spark, source_dir, "player_counts"), lambda df: keep_latest(df, keys, ["ingested_at", "load_seq"]))


def stream_app_snapshots(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Latest snapshot per app as snapshots land, failures included (the view
    drops apps whose latest fetch failed)."""
    stream = landing_stream(spark, source_dir, "app_snapshots", LANDING_SCHEMAS["app_snapshots"], max_files_per_trigger)
    return keep_table(stream, _folder(spark, source_dir, "app_snapshots"), lambda df: keep_latest(df, ["appid"], ["ingested_at", "load_seq"]))


def stream_fetch_outcomes(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Running counts of fetch attempts per source and UTC fetch day.

    A streaming aggregation keeps the totals (one small row per source and
    day, no watermark, so late rows still count toward their day); each batch
    publishes the updated totals. Totals only grow, so the largest are the current ones."""
    stream = landing_stream(spark, source_dir, "api_responses", LANDING_SCHEMAS["api_responses"], max_files_per_trigger)
    status = F.col("status_code")
    counts = stream.groupBy("source", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if((status >= 200) & (status <= 399)).alias("succeeded"),
        F.count_if(status.isNull() | (status >= 400)).alias("failed"))
    return keep_table(counts, _folder(spark, source_dir, "fetch_outcomes"),
                      lambda df: keep_latest(df, ["source", "fetch_date"], ["attempts"]), output_mode="update")


# ---------------------------------------------------------------- query jobs


def weather_hourly_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed hourly table maintained by the stream."""
    return stream_weather_hourly(spark, source_dir).drop("load_seq")


def player_counts_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed player series table maintained by the stream."""
    return stream_player_counts(spark, source_dir).drop("load_seq")


def app_details_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current app details from the streamed latest snapshots: apps whose
    latest snapshot failed are dropped."""
    latest = stream_app_snapshots(spark, source_dir)
    return typed_details(latest.filter(F.col("success") == F.lit(True)))


def fetch_outcomes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts, successes and failures per source and fetch day."""
    return stream_fetch_outcomes(spark, source_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FETCH_OUTCOMES_SQL = """
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS attempts,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 399) AS succeeded,
       count(*) FILTER (WHERE status_code IS NULL OR status_code >= 400) AS failed
FROM api_responses GROUP BY 1, 2"""
