"""Request tables: target ids and one request row per key and endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import strip

# Endpoint templates of the public services, filled with format_string.
FORECAST_TEMPLATE = ("https://api.open-meteo.com/v1/forecast?latitude=%s&longitude=%s&past_days=10&timezone=auto"
                     "&hourly=temperature_2m,apparent_temperature,relative_humidity_2m,precipitation,wind_speed_10m,"
                     "weather_code&daily=temperature_2m_max,temperature_2m_min,precipitation_sum")
APP_DETAILS_TEMPLATE = "https://store.steampowered.com/api/appdetails?appids=%s"
CHART_DATA_TEMPLATE = "https://steamcharts.com/app/%s/chart-data.json"
PROBE_TEMPLATE = "https://steamdb.info/app/%s/charts/"
LISTING_TEMPLATE = "https://pokeapi.co/api/v2/pokemon?limit=%s&offset=0"

GAME_ENDPOINTS = {
    "steam_store_appdetails": APP_DETAILS_TEMPLATE,
    "steamcharts_chart_data": CHART_DATA_TEMPLATE,
    "steamdb_charts_probe": PROBE_TEMPLATE,
}


def target_keys(lists: DataFrame, column: str, names: DataFrame | None = None,
                small_names: bool = False) -> DataFrame:
    """Ids out of comma-separated lists: split, stripped, blanks dropped, cast
    to integers (a bad token fails the job), each with its known name or NULL.

    ``names`` has columns ``appid, name``; broadcast it only when the caller
    knows it is small (``small_names``)."""
    tokens = lists.select(F.explode(F.split(F.col(column), ",")).alias("token"))
    ids = tokens.select(strip(F.col("token")).alias("token")).filter(F.col("token") != "").select(
        F.col("token").cast("bigint").alias("appid"))
    if names is None:
        return ids.withColumn("name", F.lit(None).cast("string"))
    side = F.broadcast(names) if small_names else names
    return ids.join(side.select("appid", "name"), "appid", "left")


def build_requests(keys: DataFrame, source: str, template: str, params: Sequence[str | Column],
                   key: Column | None = None) -> DataFrame:
    """One request per key row: ``source``, ``request_key`` (the parameters
    joined by commas unless given) and ``endpoint`` from the template."""
    cols = [F.col(p) if isinstance(p, str) else p for p in params]
    request_key = key if key is not None else F.concat_ws(",", *[c.cast("string") for c in cols])
    staged = keys.withColumn("__key", request_key).withColumn("__endpoint", F.format_string(template, *cols))
    kept = [c for c in keys.columns if c not in ("source", "request_key", "endpoint")]
    return staged.select(*kept, F.lit(source).alias("source"), F.col("__key").alias("request_key"),
                         F.col("__endpoint").alias("endpoint"))
