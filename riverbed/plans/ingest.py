"""Ingestion: stored API responses to keyed raw tables.

Responses are stored once (one row per fetch attempt) and decoded by Spark
jobs, so decoding can be replayed at any time without calling a service again.

- Weather forecasts: validated, unnested, insert-if-absent into the hourly and
  daily tables; responses whose series lengths disagree are set apart.
- Creature documents: flattened and shredded into four tables, each
  insert-if-absent, rows breaking a table's contract set apart.
- App details and player series: upserted, last fetch wins; every response
  also appends a row to the fetch log.
- Chart-page probes: classified as reachable or blocked.

Every run decodes only the responses that no earlier run has loaded, and publishes all
their rows as one batch per source: a response's tables, rejected rows and log row appear
together. Readers settle the rows by key, so replaying after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators import normalize as N
from riverbed.operators.batches import ARRIVALS, compact, load_arrivals, read_published
from riverbed.operators.load import append_log, conform, table_exists
from riverbed.operators.settle import keep_first, keep_latest
from riverbed.session import warehouse_dir
from riverbed.sources.tables import (APP_DETAILS_COLUMNS, CREATURE_ABILITY_COLUMNS, CREATURE_COLUMNS,
                                     CREATURE_STAT_COLUMNS, CREATURE_TYPE_COLUMNS, FETCH_LOG_COLUMNS,
                                     PLAYER_SERIES_COLUMNS, WEATHER_DAILY_COLUMNS, WEATHER_HOURLY_COLUMNS,
                                     read_table)

# Where a row came from: the response and its position there.
ORIGIN = [T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType())]


class RawTable(NamedTuple):
    """A keyed raw table and the rules its rows must meet."""
    schema: T.StructType
    keys: list[str]
    settle: Callable[..., DataFrame]  # keep_first: stored rows never change; keep_latest: the last fetch wins
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = {}

    @property
    def fetched(self) -> str:
        return "inserted_at" if "inserted_at" in self.schema.fieldNames() else "ingested_at"

    @property
    def stored(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *ORIGIN])


PLACE = ["latitude", "longitude"]
RAW_TABLES = {
    "weather_hourly": RawTable(WEATHER_HOURLY_COLUMNS, ["time", *PLACE], keep_first),
    "weather_daily": RawTable(WEATHER_DAILY_COLUMNS, ["date", *PLACE], keep_first),
    "creatures": RawTable(CREATURE_COLUMNS, ["id"], keep_first, ("name",), {"name": 100}),
    "creature_types": RawTable(CREATURE_TYPE_COLUMNS, ["pokemon_id", "slot"], keep_first, ("type_name",), {"type_name": 50}),
    "creature_stats": RawTable(CREATURE_STAT_COLUMNS, ["pokemon_id", "stat_name"], keep_first, ("base_stat", "effort"), {"stat_name": 50}),
    "creature_abilities": RawTable(CREATURE_ABILITY_COLUMNS, ["pokemon_id", "slot"], keep_first, ("ability_name", "is_hidden"), {"ability_name": 100}),
    "app_details": RawTable(APP_DETAILS_COLUMNS, ["appid"], keep_latest),
    "player_counts": RawTable(PLAYER_SERIES_COLUMNS, ["source", "appid", "observed_at"], keep_latest),
}
LOG = "fetch_log"
LOG_ROWS = T.StructType([T.StructField("response_id", T.LongType()), *[f for f in FETCH_LOG_COLUMNS.fields if f.name != "id"]])
REJECTED_SERIES = "rejected_series"
REJECTED_SERIES_ROWS = "response_id long, block string, series string, series_length int, axis_length int"


def _run_side_by_side(steps) -> list:
    """Run independent loads at once; the first failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]


# ---------------------------------------------------------------- weather


def forecast_rejects(responses: DataFrame) -> DataFrame:
    """Series whose length disagrees with their block's time axis, per response."""
    return N.series_mismatches(N.parse_forecasts(responses))


def forecast_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hourly rows, daily rows and the mismatch report of the forecast responses."""
    parsed = N.parse_forecasts(responses)
    accepted = N.accepted_forecasts(parsed)
    hourly = N.unnest_parallel(accepted, "hourly", "timestamp", "time")
    daily = N.unnest_parallel(accepted, "daily", "date", "date")
    return hourly, daily, N.series_mismatches(parsed)


def _forecast_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    accepted, rejects = N.check_aligned(parsed)
    return {"weather_hourly": N.unnest_parallel(accepted, "hourly", "timestamp", "time"),
            "weather_daily": N.unnest_parallel(accepted, "daily", "date", "date"), REJECTED_SERIES: rejects}


def weather_forecast_ingest_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly raw table after loading the stored forecasts."""
    return raw_table(spark, ingest_source(spark, source_dir, "weather_forecast"), "weather_hourly")


def weather_forecast_ingest_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily raw table after loading the stored forecasts."""
    return raw_table(spark, ingest_source(spark, source_dir, "weather_forecast"), "weather_daily")


def weather_forecast_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine report of forecast series whose length disagrees with the axis."""
    return forecast_rejects(read_table(spark, source_dir, "api_responses"))


# ---------------------------------------------------------------- creatures

def creature_rows(responses: DataFrame) -> dict[str, DataFrame]:
    """Parent and child rows of the stored creature documents."""
    return creature_rows_of(N.parse_creatures(responses))


def creature_rows_of(docs: DataFrame) -> dict[str, DataFrame]:
    """Parent and child rows of parsed creature documents."""
    return {
        "creatures": N.flatten_entity(docs),
        "creature_types": N.creature_types(docs),
        "creature_stats": N.creature_stats(docs),
        "creature_abilities": N.creature_abilities(docs),
    }


def _creature_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return raw_table(spark, ingest_source(spark, source_dir, "creature_detail"), name)


def creature_ingest_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw creature table after loading the stored creature documents (all four tables load together)."""
    return _creature_table(spark, source_dir, "creatures")


def creature_ingest_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw creature types table after loading the stored creature documents."""
    return _creature_table(spark, source_dir, "creature_types")


def creature_ingest_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw creature stats table after loading the stored creature documents."""
    return _creature_table(spark, source_dir, "creature_stats")


def creature_ingest_abilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw creature abilities table after loading the stored creature documents."""
    return _creature_table(spark, source_dir, "creature_abilities")


def creature_listing_expand(spark: SparkSession, source_dir: str, limit: int = 500) -> DataFrame:
    """One detail request per listed creature, up to ``limit`` per listing."""
    return N.expand_listing(read_table(spark, source_dir, "api_responses"), limit)


# ---------------------------------------------------------------- games

GAME_SOURCES = ("steam_store_appdetails", "steamcharts_chart_data", "steamdb_charts_probe")


def _json_keep_nulls(*cols):
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def detail_audit(details: DataFrame) -> DataFrame:
    """Audit rows of unwrapped app-detail responses: outcome and ``{"name": ...}``."""
    return details.select(
        "response_id", F.lit("steam_store_appdetails").alias("source"), "endpoint", "appid", "status_code",
        F.col("success").alias("ok"), "error_message", _json_keep_nulls(F.col("name")).alias("payload"),
        "fetched_at")


def chart_audit(decoded: DataFrame) -> DataFrame:
    """Audit rows of decoded chart responses: ok only for a clean JSON array,
    with ``{"points": n}``; otherwise no payload and an error text."""
    chart_ok = (F.coalesce(F.col("status_code") < 400, F.lit(False)) & F.col("is_array")
                & (F.col("stopped_at") == 0))
    reason = (F.when(F.col("status_code").isNull(), F.lit("no response"))
              .when(F.col("status_code") >= 400, F.concat(F.lit("HTTP status "), F.col("status_code").cast("string")))
              .when(~F.col("is_array"), F.lit("body is not a JSON array"))
              .otherwise(F.concat(F.lit("unconvertible point at position "), F.col("stopped_at").cast("string"))))
    return decoded.select(
        "response_id", F.lit("steamcharts_chart_data").alias("source"), "endpoint",
        F.col("request_key").cast("bigint").alias("appid"), "status_code", chart_ok.alias("ok"),
        F.when(chart_ok, F.col("error_message")).otherwise(F.coalesce(F.col("error_message"), reason))
        .alias("error_message"),
        F.when(chart_ok, _json_keep_nulls(F.size("points").alias("points"))).alias("payload"),
        "fetched_at")


def probe_audit(classified: DataFrame) -> DataFrame:
    """Audit rows of classified probe responses, with ``{"excerpt": ...}``."""
    return classified.select(
        "response_id", F.lit("steamdb_charts_probe").alias("source"), "endpoint", "appid", "status_code", "ok",
        "error_message", _json_keep_nulls(F.col("excerpt")).alias("payload"), "fetched_at")


def audit_rows(responses: DataFrame) -> DataFrame:
    """One audit row per game-source response: outcome, error and a JSON summary
    (``name`` for app details, ``points`` for chart data, ``excerpt`` for probes)."""
    return (detail_audit(N.unwrap_envelope(responses))
            .unionByName(chart_audit(N.decode_points(responses)))
            .unionByName(probe_audit(N.classify_probe(responses))))


def game_fetch_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit log of every stored game-source fetch. Responses not logged yet are
    appended, with ids that go on from the last one by fetch time then response id;
    the stored log also has the response ids, which tell what is new."""
    stores = _run_side_by_side([lambda s=s: ingest_source(spark, source_dir, s) for s in GAME_SOURCES])
    rows = reduce(DataFrame.unionByName, [read_published(spark, s, LOG, LOG_ROWS) for s in stores])
    path = f"{warehouse_dir(spark, source_dir)}/logs/game_fetch_log"
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("response_id"), "response_id", "left_anti")
    append_log(spark, path, rows, ["fetched_at", "response_id"], columns=[*FETCH_LOG_COLUMNS.fieldNames(), "response_id"])
    return spark.read.schema(FETCH_LOG_COLUMNS).parquet(path)


def app_detail_rows(responses: DataFrame) -> DataFrame:
    """Raw app detail rows, one per stored app-detail response."""
    return N.unwrap_envelope(responses)


def game_details_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the stored app details, last fetch wins, each response with its fetch-log row."""
    return raw_table(spark, ingest_source(spark, source_dir, "steam_store_appdetails"), "app_details")


def player_series_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the stored chart points, last fetch (then later element) wins, and
    log each response as ok or failed with its point count."""
    return raw_table(spark, ingest_source(spark, source_dir, "steamcharts_chart_data"), "player_counts")


def store_probe_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probe responses classified as reachable or blocked."""
    return N.classify_probe(read_table(spark, source_dir, "api_responses")).select(
        "response_id", "appid", "status_code", "ok", "error_message", "excerpt")


# ---------------------------------------------------------------- the whole archive

class Feed(NamedTuple):
    """How the responses of a source become rows."""
    parse: Callable[[DataFrame], DataFrame]
    tables: Callable[[DataFrame], Mapping[str, DataFrame]]
    fed: tuple[str, ...] = ()    # keyed raw tables
    beside: Mapping[str, T.StructType | str] = {}  # other tables of the same batches


FEEDS = {
    "weather_forecast": Feed(lambda r: N.parse_forecasts(r).drop("body"), _forecast_tables, ("weather_hourly", "weather_daily"),
                             {REJECTED_SERIES: REJECTED_SERIES_ROWS}),
    "creature_detail": Feed(N.parse_creatures, creature_rows_of, ("creatures", "creature_types", "creature_stats", "creature_abilities")),
    "steam_store_appdetails": Feed(N.unwrap_envelope, lambda d: {"app_details": d.withColumn("pos", F.lit(0)), LOG: detail_audit(d)},
                                   ("app_details",), {LOG: LOG_ROWS}),
    "steamcharts_chart_data": Feed(N.decode_points, lambda d: {"player_counts": N.explode_points(d), LOG: chart_audit(d)},
                                   ("player_counts",), {LOG: LOG_ROWS}),
    "steamdb_charts_probe": Feed(N.classify_probe, lambda d: {LOG: probe_audit(d)}, (), {LOG: LOG_ROWS}),
}


def _stored_rows(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of the keyed tables in their declared types, and beside them those that break a table's rules."""
    out = {}
    for name, frame in rows.items():
        if name in RAW_TABLES:
            table = RAW_TABLES[name]
            out[name], out[f"{name}_rejected"] = conform(frame, table.stored, [*table.keys, *table.required], table.lengths)
        else:
            out[name] = frame
    return out


def ingest_source(spark: SparkSession, source_dir: str, source: str) -> str:
    """Decode the stored responses of a source that no earlier run has loaded, and publish
    their rows in all tables that the source feeds. Returns the store."""
    feed, store = FEEDS[source], f"{warehouse_dir(spark, source_dir)}/raw/ingested/{source}"
    responses = read_table(spark, source_dir, "api_responses").where(F.col("source") == source)
    if load_arrivals(spark, store, responses, "response_id", feed.parse, lambda parsed: _stored_rows(feed.tables(parsed))):
        reasons = T.StructField("reasons", T.ArrayType(T.StringType()))
        schemas = {ARRIVALS: "response_id long", **feed.beside}
        for name in feed.fed:
            stored = RAW_TABLES[name].stored
            schemas |= {name: stored, f"{name}_rejected": T.StructType([*stored.fields, reasons])}
        compact(spark, store, {name: read_published(spark, store, name, schema) for name, schema in schemas.items()})
    return store


def raw_table(spark: SparkSession, store: str, name: str, added: Sequence[T.StructField] = ()) -> DataFrame:
    """A keyed raw table: of all loaded rows of a key, the one that its rule keeps. Rows
    loaded before one of the ``added`` columns was written read NULL there."""
    table = RAW_TABLES[name]
    rows = read_published(spark, store, name, T.StructType([*table.stored.fields, *added]))
    return table.settle(rows, table.keys, [table.fetched, "response_id", "pos"]).select(*table.schema.fieldNames(), *[f.name for f in added])


def supplied_keys(rows: DataFrame, table: RawTable) -> DataFrame:
    """(response_id, rows_decoded, rows_new): the distinct keys that each response
    supplies, and those that no response fetched earlier does."""
    first = F.min(F.struct(table.fetched, "response_id"))
    per_key = rows.groupBy("response_id", *table.keys).agg(F.min(table.fetched).alias(table.fetched))
    decoded = per_key.groupBy("response_id").agg(F.count("*").alias("rows_decoded"))
    new = (per_key.groupBy(*table.keys).agg(first.alias("first")).groupBy(F.col("first.response_id").alias("response_id"))
           .agg(F.count("*").alias("rows_new")))
    return decoded.join(new, "response_id", "left")


def response_archive_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the new responses of every source into the raw tables and the fetch log, and
    tell for each response and table how many keys it supplied and how many of them were new."""
    fed = {s: f for s, f in FEEDS.items() if f.fed}
    plain = [s for s in fed if s not in GAME_SOURCES]
    _run_side_by_side([lambda: game_fetch_log(spark, source_dir), *[lambda s=s: ingest_source(spark, source_dir, s) for s in plain]])
    parts = []
    for source, feed in fed.items():
        store = f"{warehouse_dir(spark, source_dir)}/raw/ingested/{source}"
        for name in feed.fed:
            table = RAW_TABLES[name]
            counts = supplied_keys(read_published(spark, store, name, table.stored), table)
            parts.append(read_published(spark, store, ARRIVALS, "response_id long").join(counts, "response_id", "left").select(
                "response_id", F.lit(source).alias("source"), F.lit(name).alias("table_name"),
                F.coalesce("rows_decoded", F.lit(0)).cast("long").alias("rows_decoded"), F.coalesce("rows_new", F.lit(0)).cast("long").alias("rows_new")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _series_pairs_sql() -> str:
    return ", ".join(f"('{b}', '{s}')" for b, series in N.FORECAST_BLOCKS.items() for s in series)


_FORECASTS = """
fc AS (SELECT * FROM api_responses
       WHERE source = 'weather_forecast' AND status_code = 200 AND body IS NOT NULL AND json_valid(body)),
mismatch AS (
  SELECT response_id, block, series,
         CAST(json_array_length(body, '$.' || block || '.' || series) AS INTEGER) AS series_length,
         CAST(coalesce(json_array_length(body, '$.' || block || '.time'), 0) AS INTEGER) AS axis_length
  FROM fc, (VALUES {pairs}) AS s(block, series)
  WHERE json_type(body, '$.' || block || '.' || series) = 'ARRAY'
    AND json_array_length(body, '$.' || block || '.' || series)
        <> coalesce(json_array_length(body, '$.' || block || '.time'), 0)
),
accepted AS (SELECT * FROM fc WHERE response_id NOT IN (SELECT response_id FROM mismatch))"""


def _forecast_rows_sql(block: str, axis: str, axis_type: str) -> str:
    series = N.FORECAST_BLOCKS[block]
    cols = ",\n".join(
        f"  CAST(json_extract_string(body, '$.{block}.{s}[' || i || ']') AS "
        f"{'INTEGER' if s == 'weather_code' else 'DOUBLE'}) AS {s}" for s in series)
    return f"""
rows AS (
  SELECT CAST(json_extract_string(body, '$.{block}.time[' || i || ']') AS {axis_type}) AS {axis},
{cols},
  coalesce(CAST(json_extract_string(body, '$.latitude') AS DOUBLE), requested_latitude) AS latitude,
  coalesce(CAST(json_extract_string(body, '$.longitude') AS DOUBLE), requested_longitude) AS longitude,
  CAST(json_extract_string(body, '$.elevation') AS DOUBLE) AS elevation,
  json_extract_string(body, '$.timezone') AS timezone,
  json_extract_string(body, '$.timezone_abbreviation') AS timezone_abbreviation,
  fetched_at AS inserted_at, response_id, i
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.{block}.time'), 0) AS BIGINT))) AS i FROM accepted)
)
SELECT * EXCLUDE (response_id, i, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {axis}, latitude, longitude
                               ORDER BY inserted_at, response_id, i) AS rn FROM rows) WHERE rn = 1"""


FORECAST_REJECTS_SQL = f"WITH {_FORECASTS.format(pairs=_series_pairs_sql())} SELECT * FROM mismatch"
FORECAST_HOURLY_SQL = (f"WITH {_FORECASTS.format(pairs=_series_pairs_sql())},"
                       + _forecast_rows_sql("hourly", "time", "TIMESTAMP"))
FORECAST_DAILY_SQL = (f"WITH {_FORECASTS.format(pairs=_series_pairs_sql())},"
                      + _forecast_rows_sql("daily", "date", "DATE"))

_CREATURE_DOCS = """
docs AS (SELECT response_id, fetched_at, body FROM api_responses
         WHERE source = 'creature_detail' AND status_code = 200 AND json_valid(body)
           AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0)"""


def _children_sql(array: str, fields: dict[str, str], keys: str, checks: str) -> str:
    cols = ",\n".join(f"  {expr} AS {name}" for name, expr in fields.items())
    names = ", ".join(fields)
    return f"""WITH {_CREATURE_DOCS},
rows AS (
  SELECT CAST(json_extract_string(body, '$.id') AS BIGINT) AS pokemon_id,
{cols},
  fetched_at AS inserted_at, response_id, i
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.{array}'), 0) AS BIGINT))) AS i FROM docs)
)
SELECT pokemon_id, {names}, inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY inserted_at, response_id, i) AS rn
  FROM rows WHERE {checks}) WHERE rn = 1"""


def _elem(array: str, path: str) -> str:
    return f"json_extract_string(body, '$.{array}[' || i || '].{path}')"


CREATURE_BASE_SQL = f"""WITH {_CREATURE_DOCS},
rows AS (
  SELECT CAST(json_extract_string(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.name') AS name,
         CAST(json_extract_string(body, '$.height') AS INTEGER) AS height,
         CAST(json_extract_string(body, '$.weight') AS INTEGER) AS weight,
         CAST(json_extract_string(body, '$.base_experience') AS INTEGER) AS base_experience,
         json_extract_string(body, '$.sprites.front_default') AS sprite_front_default,
         fetched_at AS inserted_at, response_id
  FROM docs)
SELECT * EXCLUDE (response_id, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at, response_id) AS rn FROM rows
  WHERE id IS NOT NULL AND name IS NOT NULL AND length(name) <= 100) WHERE rn = 1"""

CREATURE_TYPES_SQL = _children_sql(
    "types", {"slot": f"CAST({_elem('types', 'slot')} AS INTEGER)", "type_name": _elem("types", "type.name")},
    "pokemon_id, slot",
    "pokemon_id IS NOT NULL AND slot IS NOT NULL AND type_name IS NOT NULL AND length(type_name) <= 50")

CREATURE_STATS_SQL = _children_sql(
    "stats", {"stat_name": _elem("stats", "stat.name"),
              "base_stat": f"CAST({_elem('stats', 'base_stat')} AS INTEGER)",
              "effort": f"CAST({_elem('stats', 'effort')} AS INTEGER)"},
    "pokemon_id, stat_name",
    "pokemon_id IS NOT NULL AND stat_name IS NOT NULL AND base_stat IS NOT NULL AND effort IS NOT NULL "
    "AND length(stat_name) <= 50")

CREATURE_ABILITIES_SQL = _children_sql(
    "abilities", {"slot": f"CAST({_elem('abilities', 'slot')} AS INTEGER)",
                  "ability_name": _elem("abilities", "ability.name"),
                  "is_hidden": f"coalesce(CAST({_elem('abilities', 'is_hidden')} AS BOOLEAN), false)"},
    "pokemon_id, slot",
    "pokemon_id IS NOT NULL AND slot IS NOT NULL AND ability_name IS NOT NULL AND length(ability_name) <= 100")

LISTING_EXPAND_SQL = """
SELECT response_id, CAST(i AS INTEGER) AS position,
       json_extract_string(body, '$.results[' || i || '].name') AS name,
       json_extract_string(body, '$.results[' || i || '].url') AS url
FROM (SELECT response_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS i
      FROM api_responses WHERE source = 'creature_listing' AND status_code = 200 AND json_valid(body))
WHERE i < 500"""

_DETAILS = """
env AS (
  SELECT *, CASE WHEN status_code IS NOT NULL AND status_code < 400 AND body IS NOT NULL AND json_valid(body)
                 AND json_type(body) = 'OBJECT' THEN json_extract(body, '$."' || request_key || '"') END AS entry
  FROM api_responses WHERE source = 'steam_store_appdetails'),
succ AS (SELECT *, coalesce(CASE WHEN json_type(entry) = 'OBJECT' THEN
                    CAST(json_extract(entry, '$.success') AS BOOLEAN) END, false) AS success FROM env),
det AS (
  SELECT CAST(request_key AS BIGINT) AS appid, success, status_code,
         json_extract_string(d, '$.type') AS type, json_extract_string(d, '$.name') AS name,
         CAST(json_extract_string(d, '$.is_free') AS BOOLEAN) AS is_free,
         CAST(json_extract_string(d, '$.required_age') AS INTEGER) AS required_age,
         coalesce(CAST(json_extract(d, '$.price_overview') AS VARCHAR), 'null') AS price_overview,
         coalesce(CAST(json_extract(d, '$.developers') AS VARCHAR), 'null') AS developers,
         coalesce(CAST(json_extract(d, '$.publishers') AS VARCHAR), 'null') AS publishers,
         coalesce(CAST(json_extract(d, '$.categories') AS VARCHAR), 'null') AS categories,
         coalesce(CAST(json_extract(d, '$.genres') AS VARCHAR), 'null') AS genres,
         coalesce(CAST(json_extract(d, '$.release_date') AS VARCHAR), 'null') AS release_date,
         coalesce(CAST(d AS VARCHAR), 'null') AS payload,
         fetched_at AS ingested_at, response_id, endpoint, error_message, fetched_at
  FROM (SELECT *, CASE WHEN success THEN json_extract(entry, '$.data') END AS d FROM succ))"""

DETAILS_INGEST_SQL = f"""WITH {_DETAILS}
SELECT * EXCLUDE (response_id, endpoint, error_message, fetched_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY ingested_at DESC, response_id DESC) AS rn FROM det)
WHERE rn = 1"""

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_POINTS = f"""
charts AS (SELECT * FROM api_responses WHERE source = 'steamcharts_chart_data'),
arrays AS (SELECT * FROM charts WHERE status_code < 400 AND body IS NOT NULL AND json_valid(body)
           AND json_type(body) = 'ARRAY'),
el AS (SELECT response_id, fetched_at, request_key, i, json_extract(body, '$[' || i || ']') AS e
       FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM arrays)),
marked AS (
  SELECT *, coalesce(json_type(e) = 'ARRAY' AND json_array_length(e) = 2, false) AS is_pair,
         coalesce(json_type(e) = 'ARRAY' AND json_array_length(e) = 2, false)
           AND NOT (coalesce(json_type(e, '$[0]') IN {_NUM}, false) AND coalesce(json_type(e, '$[1]') IN {_NUM}, false))
           AS bad
  FROM el),
stops AS (SELECT response_id, min(i) FILTER (WHERE bad) AS stop_i FROM marked GROUP BY response_id),
kept AS (SELECT m.* FROM marked m JOIN stops s USING (response_id)
         WHERE m.is_pair AND (s.stop_i IS NULL OR m.i < s.stop_i)),
points AS (
  SELECT 'steamcharts' AS source, CAST(request_key AS BIGINT) AS appid,
         make_timestamp(CAST(CAST(json_extract_string(e, '$[0]') AS DECIMAL(38,3)) * 1000 AS BIGINT)) AS observed_at,
         CAST(trunc(CAST(json_extract_string(e, '$[1]') AS DOUBLE)) AS INTEGER) AS concurrent_players,
         fetched_at AS ingested_at, response_id, i
  FROM kept)"""

SERIES_INGEST_SQL = f"""WITH {_POINTS}
SELECT * EXCLUDE (response_id, i, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, appid, observed_at
                               ORDER BY ingested_at DESC, response_id DESC, i DESC) AS rn FROM points)
WHERE rn = 1"""

_PROBES = """
probe AS (
  SELECT *, coalesce(contains(head, 'just a moment') OR contains(head, 'enable javascript and cookies')
                     OR contains(head, 'cf_chl'), false) AS blocked
  FROM (SELECT *, lower(substring(body, 1, 3000)) AS head FROM api_responses
        WHERE source = 'steamdb_charts_probe')),
classified AS (
  SELECT response_id, CAST(request_key AS BIGINT) AS appid, status_code,
         coalesce(status_code < 400, false) AND NOT blocked AS ok,
         CASE WHEN blocked THEN 'Blocked by Cloudflare challenge' ELSE error_message END AS error_message,
         CASE WHEN body IS NULL OR body = '' THEN NULL ELSE substring(head, 1, 400) END AS excerpt,
         endpoint, fetched_at
  FROM probe)"""

PROBE_CLASSIFY_SQL = f"WITH {_PROBES} SELECT response_id, appid, status_code, ok, error_message, excerpt FROM classified"

FETCH_LOG_SQL = f"""WITH {_DETAILS}, {_POINTS}, {_PROBES},
chart_stats AS (
  SELECT c.response_id, (SELECT count(*) FROM kept k WHERE k.response_id = c.response_id) AS n,
         c.response_id IN (SELECT response_id FROM arrays) AS is_array,
         (SELECT min(i) FILTER (WHERE bad) FROM marked m WHERE m.response_id = c.response_id) AS stop_i
  FROM charts c),
chart_log AS (
  SELECT c.response_id, 'steamcharts_chart_data' AS source, c.endpoint, CAST(c.request_key AS BIGINT) AS appid,
         c.status_code, ok, CASE WHEN ok THEN c.error_message ELSE coalesce(c.error_message,
            CASE WHEN c.status_code IS NULL THEN 'no response'
                 WHEN c.status_code >= 400 THEN 'HTTP status ' || CAST(c.status_code AS VARCHAR)
                 WHEN NOT s.is_array THEN 'body is not a JSON array'
                 ELSE 'unconvertible point at position ' || CAST(
                   (SELECT count(*) FROM marked m WHERE m.response_id = c.response_id AND m.is_pair
                      AND m.i <= s.stop_i) AS VARCHAR) END) END AS error_message,
         CASE WHEN ok THEN '{{"points":' || CAST(s.n AS VARCHAR) || '}}' END AS payload, c.fetched_at
  FROM (SELECT *, coalesce(status_code < 400, false) AS ok0 FROM charts) c JOIN
       (SELECT *, is_array AND stop_i IS NULL AS clean FROM chart_stats) s USING (response_id),
       LATERAL (SELECT c.ok0 AND s.clean AS ok)),
all_rows AS (
  SELECT response_id, 'steam_store_appdetails' AS source, endpoint, appid, status_code, success AS ok,
         error_message, json_object('name', name)::VARCHAR AS payload, fetched_at FROM det
  UNION ALL SELECT * FROM chart_log
  UNION ALL SELECT response_id, 'steamdb_charts_probe', endpoint, appid, status_code, ok, error_message,
         json_object('excerpt', excerpt)::VARCHAR, fetched_at FROM classified)
SELECT row_number() OVER (ORDER BY fetched_at, response_id) AS id, source, endpoint, appid, status_code, ok,
       error_message, payload, fetched_at
FROM all_rows"""
