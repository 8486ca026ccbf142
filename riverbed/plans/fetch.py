"""Fetch jobs: build the request table of a domain, fetch it and store every
response, ready for the decoders in ``riverbed.plans.ingest``.

By default requests go to the live services. Given a folder of stored
responses instead (``replay_from``), each request is answered by the latest
stored response of each attempt for its source and key, which re-drives a
whole ingestion from the archive with the same retry rules. A replay records
failures instead of aborting, since the archive is what the service returned.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.normalize import expand_listing
from riverbed.plans.targets import latest_targets
from riverbed.operators.batches import publish, read_published
from riverbed.plans.creatures import FETCH_BACKLOG_SQL, fetch_backlog
from riverbed.sources import requests as R
from riverbed.sources.fetch import (RESPONSE_SCHEMA, Transport, attach_recorded, fetch, http_transport, no_wait,
                                   recorded_transport, store_responses)
from riverbed.sources.pace import ReplayTimer, Timer, at_pace, plan_sends, send_in_slices
from riverbed.sources.tables import read_table
from riverbed.session import warehouse_dir

DETAIL_ATTEMPTS = 3
# Creature details: tasks, and requests in flight per task.
DETAIL_TASKS = 4
DETAIL_THREADS = 10
# A paced run: requests a second over all sources, tasks that send them, and requests in a slice (ten minutes).
RUN_RATE = 10
RUN_LANES = 8
SLICE_REQUESTS = 6_000


def _transport(requests: DataFrame, stored: DataFrame | None):
    if stored is None:
        return requests, http_transport()
    return attach_recorded(requests, stored), recorded_transport


def _store(spark: SparkSession, source_dir: str, responses: DataFrame) -> DataFrame:
    return store_responses(spark, f"{warehouse_dir(spark, source_dir)}/raw/fetched_responses", responses)


def fetch_weather(spark: SparkSession, locations: DataFrame, stored: DataFrame | None = None,
                  policy: str = "raise") -> DataFrame:
    """One forecast request per location (``latitude``, ``longitude``), tried once."""
    reqs = R.build_requests(locations, "weather_forecast", R.FORECAST_TEMPLATE, ["latitude", "longitude"])
    reqs = reqs.withColumn("requested_latitude", F.col("latitude")).withColumn(
        "requested_longitude", F.col("longitude"))
    reqs, transport = _transport(reqs, stored)
    return fetch(reqs, transport, attempts=1, policy=policy)


def fetch_games(spark: SparkSession, targets: DataFrame, stored: DataFrame | None = None,
                policy: str = "record") -> DataFrame:
    """App details, chart data and chart-page probe requests per target app, each tried once."""
    reqs = None
    for source, template in R.GAME_ENDPOINTS.items():
        part = R.build_requests(targets.select("appid"), source, template, ["appid"])
        reqs = part if reqs is None else reqs.unionByName(part)
    reqs, transport = _transport(reqs, stored)
    return fetch(reqs, transport, attempts=1, policy=policy)


def fetch_listings(calls: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Responses of creature listing requests (source, request_key, endpoint)."""
    sleep = no_wait if stored is not None else time.sleep
    requests, transport = _transport(calls, stored)
    return fetch(requests, transport, attempts=DETAIL_ATTEMPTS, policy="record", sleep=sleep)


def fetch_creatures(spark: SparkSession, listing: DataFrame, stored: DataFrame | None = None,
                    limit: int | None = None, policy: str = "record") -> DataFrame:
    """Detail requests for the creatures of all listings (the first ``limit`` of each
    if given), one per endpoint, with three attempts and backoff each."""
    items = expand_listing(listing, limit)
    reqs = items.select(F.lit("creature_detail").alias("source"), F.col("name").alias("request_key"),
                        F.col("url").alias("endpoint")).groupBy("source", "endpoint").agg(F.min("request_key").alias("request_key"))
    reqs, transport = _transport(reqs, stored)
    sleep = no_wait if stored is not None else time.sleep
    return fetch(reqs, transport, attempts=DETAIL_ATTEMPTS, policy=policy, sleep=sleep,
                 concurrency=DETAIL_TASKS, threads_per_task=DETAIL_THREADS)


def weather_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the forecast fetch for every requested location in the stored responses."""
    stored = read_table(spark, source_dir, "api_responses")
    weather = stored.filter(F.col("source") == "weather_forecast")
    locations = weather.select(F.col("requested_latitude").alias("latitude"),
                               F.col("requested_longitude").alias("longitude"), "request_key").distinct()
    reqs = R.build_requests(locations, "weather_forecast", R.FORECAST_TEMPLATE, ["latitude", "longitude"],
                            key=F.col("request_key")).withColumn("requested_latitude", F.col("latitude")).withColumn(
        "requested_longitude", F.col("longitude"))
    reqs, transport = _transport(reqs.drop("latitude", "longitude"), weather)
    return _store(spark, source_dir, fetch(reqs, transport, attempts=1, policy="record"))


def game_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the three game fetches for every app of the latest target list."""
    stored = read_table(spark, source_dir, "api_responses")
    targets = latest_targets(read_table(spark, source_dir, "target_lists"))
    return _store(spark, source_dir, fetch_games(spark, targets, stored))


def creature_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the creature fetch: call the listings, store them, then request every
    listed creature's details, three attempts each, every attempt stored."""
    stored = read_table(spark, source_dir, "api_responses")
    calls = stored.filter(F.col("source") == "creature_listing").groupBy("source", "request_key").agg(F.min("endpoint").alias("endpoint"))
    listings = _store(spark, source_dir, fetch_listings(calls, stored))
    return listings.unionByName(_store(spark, source_dir, fetch_creatures(spark, listings, stored)))


# ---------------------------------------------------------------- one paced run of all sources

RUN_REQUESTS = ("source string, target string, request_key string, endpoint string, requested_latitude double, "
                "requested_longitude double, attempts int, n long, lane int, send_second long")


def run_requests(responses: DataFrame, lists: DataFrame) -> DataFrame:
    """Every request of the next run, once: three for each app on the latest target list, a
    forecast for each place asked for before, and each listed creature without a usable document."""
    apps = latest_targets(lists)
    games = [R.build_requests(apps, source, template, ["appid"]).withColumn("target", F.col("request_key")) for source, template in R.GAME_ENDPOINTS.items()]
    places = (responses.where(F.col("source") == "weather_forecast").groupBy(F.col("request_key").alias("key"))
              .agg(F.max_by(F.struct("requested_latitude", "requested_longitude"), F.struct("fetched_at", "response_id")).alias("p")).select("key", "p.*"))
    weather = R.build_requests(places, "weather_forecast", R.FORECAST_TEMPLATE, ["requested_latitude", "requested_longitude"],
                               key=F.col("key")).withColumn("target", F.col("key"))
    creatures = fetch_backlog(responses).select(F.lit("creature_detail").alias("source"), F.col("endpoint").alias("target"),
                                                F.col("name").alias("request_key"), "endpoint")
    out = weather.drop("key").unionByName(creatures, allowMissingColumns=True)
    for part in games:
        out = out.unionByName(part.drop("appid"), allowMissingColumns=True)
    return out.withColumn("attempts", F.when(F.col("source") == "creature_detail", DETAIL_ATTEMPTS).otherwise(1))


def send_run(spark: SparkSession, store: str, requests: DataFrame, transport: Transport | None = None, timer: Timer | None = None,
             prepare=lambda part: part, rate: int = RUN_RATE, lanes: int = RUN_LANES, slice_requests: int = SLICE_REQUESTS) -> DataFrame:
    """Send the requests of a run at one pace and store the responses under ``store``; returns the plan.

    The plan is stored first and kept: called again after a stop, the run goes on with the
    slice that it had not finished. ``prepare`` may add to a slice's requests what the
    transport needs."""
    if not read_published(spark, f"{store}/plan", "requests", RUN_REQUESTS).take(1):
        publish(spark, f"{store}/plan", {"requests": plan_sends(requests, rate, lanes, ["source", "target"])})
    planned = read_published(spark, f"{store}/plan", "requests", RUN_REQUESTS)
    timer = timer or Timer()
    paced = at_pace(transport or http_transport(), rate, lanes, timer)

    def send(part: DataFrame) -> DataFrame:
        dealt = prepare(part).repartitionById(lanes, F.col("lane")).sortWithinPartitions("n")
        return fetch(dealt, paced, policy="record", sleep=lambda s: timer.sleep(int(s * 1e6)))

    send_in_slices(spark, f"{store}/answers", planned, send, slice_requests)
    return planned


def run_responses(spark: SparkSession, store: str) -> DataFrame:
    """All responses that a run has published so far."""
    return read_published(spark, f"{store}/answers", "responses", RESPONSE_SCHEMA)


def paced_fetch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the next run of all sources from the stored responses, at the planned pace and
    slice by slice. Stored responses and lists name the run, so new ones start a new run."""
    stored, lists = read_table(spark, source_dir, "api_responses"), read_table(spark, source_dir, "target_lists")
    newest = stored.agg(F.max("response_id")).first()[0], lists.agg(F.max("list_id")).first()[0]
    planned = send_run(spark, f"{warehouse_dir(spark, source_dir)}/runs/{newest[0]}-{newest[1]}", run_requests(stored, lists), recorded_transport,
                       ReplayTimer(), prepare=lambda part: attach_recorded(part, stored))
    return planned.select("source", "target", "send_second")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Which request gets which second is open; the requests and the number of rows of each second are not.
RUN_REQUESTS_SQL = """
WITH latest AS (SELECT app_ids FROM target_lists ORDER BY loaded_at DESC, list_id DESC LIMIT 1),
apps AS (SELECT DISTINCT CAST(CAST(trim(t, E' \\t\\n\\r\\f\\v') AS BIGINT) AS VARCHAR) AS target
         FROM (SELECT unnest(string_split(app_ids, ',')) AS t FROM latest) WHERE trim(t, E' \\t\\n\\r\\f\\v') <> '')
SELECT source, target FROM apps, (VALUES ('steam_store_appdetails'), ('steamcharts_chart_data'), ('steamdb_charts_probe')) AS s(source)
UNION ALL SELECT DISTINCT source, request_key FROM api_responses WHERE source = 'weather_forecast'
UNION ALL SELECT 'creature_detail', endpoint FROM (""" + FETCH_BACKLOG_SQL + ")"
