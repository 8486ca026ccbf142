"""Decoders from stored API responses (one row per fetch) to flat rows.

Every decoder is a column-expression job: JSON is parsed with ``from_json`` or
into a variant, arrays are unnested with ``posexplode``, and per-element rules
run as higher-order functions, so decoding stays in the JVM and in whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.json import json_fragment

def unnest(exploded: DataFrame) -> DataFrame:
    """Rows of an outer ``posexplode`` that carry an element.

    The outer form plus this filter replaces the inner form on purpose: for an
    inner explode Spark infers a non-empty-array filter and pushes it below the
    projection that builds the array, which evaluates the whole decode twice."""
    return exploded.filter(F.col("pos").isNotNull())


def spread(responses: DataFrame) -> DataFrame:
    """Spread decoding over the cluster when the responses come in fewer
    partitions than it has cores (a few large files or row groups); input that
    is already split that finely is left as it is, without a shuffle."""
    sc = responses.sparkSession.sparkContext
    if responses.rdd.getNumPartitions() < sc.defaultParallelism:
        return responses.repartition(sc.defaultParallelism)
    return responses


# ---------------------------------------------------------------- forecasts (parallel arrays)

HOURLY_SERIES = ("temperature_2m", "apparent_temperature", "relative_humidity_2m", "precipitation",
                 "wind_speed_10m", "weather_code")
DAILY_SERIES = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")
FORECAST_BLOCKS = {"hourly": HOURLY_SERIES, "daily": DAILY_SERIES}

_INT_SERIES = {"weather_code"}


def forecast_schema() -> T.StructType:
    """The parts of a forecast body that are kept; other keys are ignored."""
    def block(series):
        return T.StructType([T.StructField("time", T.ArrayType(T.StringType()))] + [
            T.StructField(s, T.ArrayType(T.IntegerType() if s in _INT_SERIES else T.DoubleType()))
            for s in series])
    return T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("hourly", block(HOURLY_SERIES)),
        T.StructField("daily", block(DAILY_SERIES)),
    ])


def parse_forecasts(responses: DataFrame) -> DataFrame:
    """Forecast responses with status 200 and a body, with the body parsed as ``doc``."""
    ok = responses.filter((F.col("source") == "weather_forecast") & (F.col("status_code") == 200)
                          & F.col("body").isNotNull())
    return spread(ok).withColumn("doc", F.from_json("body", forecast_schema()))


def axis_length(block: str) -> Column:
    """Length of a block's time axis; 0 when the block or its time is missing."""
    return F.coalesce(F.size(F.col(f"doc.{block}.time")), F.lit(0))


def series_mismatches(parsed: DataFrame) -> DataFrame:
    """One row per response, block and listed series that is present (not
    missing, not JSON null) and whose length differs from the block's axis."""
    entries = []
    for block, series in FORECAST_BLOCKS.items():
        for s in series:
            arr = F.col(f"doc.{block}.{s}")
            entries.append(F.when(arr.isNotNull() & (F.size(arr) != axis_length(block)), F.struct(
                F.lit(block).alias("block"), F.lit(s).alias("series"),
                F.size(arr).alias("series_length"), axis_length(block).alias("axis_length"))))
    found = parsed.select("response_id", F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("m"))
    return (unnest(found.select("response_id", F.posexplode_outer("m").alias("pos", "m")))
            .select("response_id", "m.*"))


def check_aligned(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed forecasts into accepted responses and the mismatch report."""
    return accepted_forecasts(parsed), series_mismatches(parsed)


def accepted_forecasts(parsed: DataFrame) -> DataFrame:
    """Responses whose every present series matches its axis in both blocks.

    A missing or JSON-null series is allowed (it reads as NULLs); any other
    length, the empty array included, rejects the whole response."""
    good = F.lit(True)
    for block, series in FORECAST_BLOCKS.items():
        for s in series:
            arr = F.col(f"doc.{block}.{s}")
            good = good & (arr.isNull() | (F.size(arr) == axis_length(block)))
    return parsed.filter(good)


def unnest_parallel(accepted: DataFrame, block: str, axis_type: str, axis_name: str) -> DataFrame:
    """Zip a block's time axis with its series into one row per time.

    Element i of every series belongs to time i; an absent series gives NULLs.
    Coordinates come from the body, else from the requested ones; the other
    place fields repeat on every row."""
    exploded = unnest(accepted.select(
        "response_id", "fetched_at", "doc", "requested_latitude", "requested_longitude",
        F.posexplode_outer(F.col(f"doc.{block}.time")).alias("pos", "axis")))
    return exploded.select(
        F.col("axis").cast(axis_type).alias(axis_name),
        *[F.get(F.col(f"doc.{block}.{s}"), F.col("pos")).alias(s) for s in FORECAST_BLOCKS[block]],
        F.coalesce(F.col("doc.latitude"), F.col("requested_latitude")).alias("latitude"),
        F.coalesce(F.col("doc.longitude"), F.col("requested_longitude")).alias("longitude"),
        F.col("doc.elevation").alias("elevation"),
        F.col("doc.timezone").alias("timezone"),
        F.col("doc.timezone_abbreviation").alias("timezone_abbreviation"),
        F.col("fetched_at").alias("inserted_at"),
        "response_id", "pos",
    )


# ---------------------------------------------------------------- creature documents (nested)


def creature_schema() -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("base_experience", T.IntegerType()),
        T.StructField("sprites", T.StructType([T.StructField("front_default", T.StringType())])),
        T.StructField("types", T.ArrayType(T.StructType([
            T.StructField("slot", T.IntegerType()),
            T.StructField("type", T.StructType([T.StructField("name", T.StringType())]))]))),
        T.StructField("stats", T.ArrayType(T.StructType([
            T.StructField("base_stat", T.IntegerType()),
            T.StructField("effort", T.IntegerType()),
            T.StructField("stat", T.StructType([T.StructField("name", T.StringType())]))]))),
        T.StructField("abilities", T.ArrayType(T.StructType([
            T.StructField("slot", T.IntegerType()),
            T.StructField("is_hidden", T.BooleanType()),
            T.StructField("ability", T.StructType([T.StructField("name", T.StringType())]))]))),
    ])


def parse_creatures(responses: DataFrame) -> DataFrame:
    """Creature documents: status 200 and a non-empty JSON object body, parsed as ``doc``.

    An explicit JSON null reads the same as a missing key."""
    docs = spread(responses.filter(F.col("source") == "creature_detail")).filter(
        (F.col("status_code") == 200) & (F.size(F.json_object_keys("body")) > 0))
    return docs.select("response_id", "fetched_at", F.from_json("body", creature_schema()).alias("doc"))


def flatten_entity(docs: DataFrame) -> DataFrame:
    """One parent row per document."""
    return docs.select(
        F.col("doc.id").alias("id"), F.col("doc.name").alias("name"), F.col("doc.height").alias("height"),
        F.col("doc.weight").alias("weight"), F.col("doc.base_experience").alias("base_experience"),
        F.col("doc.sprites.front_default").alias("sprite_front_default"),
        F.col("fetched_at").alias("inserted_at"), "response_id", F.lit(0).alias("pos"))


def explode_children(docs: DataFrame, array: str, fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per element of ``doc.<array>``, carrying the parent id; a missing
    array gives no rows. ``fields`` are (name, expression over ``e``)."""
    exploded = unnest(docs.select("response_id", "fetched_at", F.col("doc.id").alias("pokemon_id"),
                                  F.posexplode_outer(F.col(f"doc.{array}")).alias("pos", "e")))
    return exploded.select("pokemon_id", *[expr.alias(name) for name, expr in fields],
                           F.col("fetched_at").alias("inserted_at"), "response_id", "pos")


def creature_types(docs: DataFrame) -> DataFrame:
    return explode_children(docs, "types", [("slot", F.col("e.slot")), ("type_name", F.col("e.type.name"))])


def creature_stats(docs: DataFrame) -> DataFrame:
    return explode_children(docs, "stats", [("stat_name", F.col("e.stat.name")),
                                            ("base_stat", F.col("e.base_stat")), ("effort", F.col("e.effort"))])


def creature_abilities(docs: DataFrame) -> DataFrame:
    return explode_children(docs, "abilities", [
        ("slot", F.col("e.slot")), ("ability_name", F.col("e.ability.name")),
        ("is_hidden", F.coalesce(F.col("e.is_hidden"), F.lit(False)))])


def expand_listing(responses: DataFrame, limit: int | None = 500, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One detail request per listed creature: the first ``limit`` elements (all if
    None) of each listing body's ``results``, with their 0-based position and the
    response's columns named in ``keep``."""
    listing = responses.filter((F.col("source") == "creature_listing") & (F.col("status_code") == 200))
    schema = "struct<results:array<struct<name:string,url:string>>>"
    items = listing.select(*keep, F.posexplode_outer(F.from_json("body", schema).getField("results"))
                           .alias("position", "item")).filter(F.col("position").isNotNull())
    if limit is not None:
        items = items.filter(F.col("position") < limit)
    return items.select(
        *keep, F.col("position").cast("int").alias("position"),
        F.col("item.name").alias("name"), F.col("item.url").alias("url"))


# ---------------------------------------------------------------- app detail envelopes


def _response_ok() -> Column:
    return F.col("status_code").isNotNull() & (F.col("status_code") < 400) & F.col("body").isNotNull()


def unwrap_envelope(responses: DataFrame) -> DataFrame:
    """App detail rows out of ``{"<appid>": {"success": ..., "data": {...}}}`` bodies.

    The entry is looked up by the request key; ``data`` is kept only on
    success. Four scalars are read from it, the six fragments and the whole
    ``data`` are kept as JSON text (the text ``null`` when missing or
    unsuccessful). A failed fetch still gives a row, with success false.
    ``data`` is parsed once into a variant and every field is read from it."""
    rows = spread(responses.filter(F.col("source") == "steam_store_appdetails"))
    entry_text = F.when(_response_ok(), F.try_element_at(F.from_json("body", "map<string,string>"),
                                                         F.col("request_key")))
    entry = F.from_json(entry_text, "struct<success:boolean,data:string>")
    with_entry = rows.withColumn("entry", entry)
    success = F.coalesce(F.col("entry.success"), F.lit(False))
    data = F.when(success, F.col("entry.data"))
    staged = with_entry.withColumn("success", success).withColumn("data", data).withColumn(
        "dv", F.try_parse_json(F.col("data")))
    return staged.select(
        F.col("request_key").cast("bigint").alias("appid"),
        "success", "status_code",
        F.try_variant_get("dv", "$.type", "string").alias("type"),
        F.try_variant_get("dv", "$.name", "string").alias("name"),
        F.try_variant_get("dv", "$.is_free", "boolean").alias("is_free"),
        F.variant_get("dv", "$.required_age", "string").cast("int").alias("required_age"),
        *[json_fragment(F.col("dv"), f"$.{f}").alias(f) for f in
          ("price_overview", "developers", "publishers", "categories", "genres", "release_date")],
        F.coalesce(F.col("data"), F.lit("null")).alias("payload"),
        F.col("fetched_at").alias("ingested_at"),
        "response_id", "endpoint", "error_message", "fetched_at",
    )


# ---------------------------------------------------------------- player series points

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _is_number(v: Column) -> Column:
    return F.coalesce(F.regexp_like(F.schema_of_variant(v), F.lit(_NUMBER_TYPES)), F.lit(False))


def decode_points(responses: DataFrame, source: str = "steamcharts") -> DataFrame:
    """Chart bodies ``[[epoch_ms, value], ...]`` to per-response point lists.

    Adds ``is_array`` (status below 400 and a JSON-array body), ``points``
    (the kept ``[ms, value]`` pairs: elements that are not two-element arrays
    are skipped, and the first pair with a NULL or non-numeric part stops the
    body, keeping the pairs before it) and ``stopped_at`` (1-based position of
    that pair among the pairs, 0 when none)."""
    rows = spread(responses.filter(F.col("source") == "steamcharts_chart_data"))
    elems = F.when(F.col("status_code").isNotNull() & (F.col("status_code") < 400),
                   F.try_parse_json(F.col("body")).try_cast("array<variant>"))
    staged = rows.withColumn("elems", elems)
    pairs = F.filter(F.col("elems"), lambda e: F.coalesce(
        F.size(e.try_cast("array<variant>")) == 2, F.lit(False)))
    staged = staged.withColumn("pairs", F.transform(pairs, lambda e: e.try_cast("array<variant>")))
    bad = F.transform(F.col("pairs"), lambda p: ~(_is_number(p[0]) & _is_number(p[1])))
    staged = staged.withColumn("stopped_at", F.coalesce(F.array_position(bad, True), F.lit(0)).cast("int"))
    kept = F.when(F.col("stopped_at") == 0, F.col("pairs")).otherwise(
        F.slice(F.col("pairs"), 1, F.col("stopped_at") - 1))
    return staged.select(
        "response_id", "source", "request_key", "endpoint", "status_code", "error_message", "fetched_at",
        kept.alias("points"), F.col("elems").isNotNull().alias("is_array"), "stopped_at",
        F.lit(source).alias("series_source"))


def explode_points(decoded: DataFrame) -> DataFrame:
    """One row per kept point: UTC time from epoch milliseconds, value truncated toward zero."""
    exploded = unnest(decoded.select("response_id", "fetched_at", "request_key", "series_source",
                                     F.posexplode_outer("points").alias("pos", "p")))
    ms = F.col("p")[0].cast("decimal(38,3)")
    return exploded.select(
        F.col("series_source").alias("source"),
        F.col("request_key").cast("bigint").alias("appid"),
        F.timestamp_micros((ms * 1000).cast("bigint")).alias("observed_at"),
        F.col("p")[1].cast("double").cast("int").alias("concurrent_players"),
        F.col("fetched_at").alias("ingested_at"),
        "response_id", "pos")


# ---------------------------------------------------------------- chart-page probes

# Challenge-page markers, matched case-insensitively in the first 3,000 characters.
CHALLENGE_MARKERS = ("just a moment", "enable javascript and cookies", "cf_chl")
MARKER_WINDOW = 3000
EXCERPT_LENGTH = 400
BLOCKED_MESSAGE = "Blocked by Cloudflare challenge"


def classify_probe(responses: DataFrame, markers: Sequence[str] = CHALLENGE_MARKERS) -> DataFrame:
    """Probe responses classified as reachable or blocked by a challenge page."""
    rows = responses.filter(F.col("source") == "steamdb_charts_probe")
    head = F.lower(F.substring("body", 1, MARKER_WINDOW))
    blocked = F.lit(False)
    for m in markers:
        blocked = blocked | F.coalesce(F.contains(head, F.lit(m)), F.lit(False))
    staged = rows.withColumn("blocked", blocked).withColumn("head", head)
    ok = F.coalesce(F.col("status_code") < 400, F.lit(False)) & ~F.col("blocked")
    excerpt = F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit(None).cast("string")).otherwise(
        F.substring("head", 1, EXCERPT_LENGTH))
    return staged.select(
        "response_id", F.col("request_key").cast("bigint").alias("appid"), "status_code",
        ok.alias("ok"),
        F.when(F.col("blocked"), F.lit(BLOCKED_MESSAGE)).otherwise(F.col("error_message")).alias("error_message"),
        excerpt.alias("excerpt"), "endpoint", "fetched_at")
