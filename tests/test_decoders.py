"""Response decoders on hand-built responses.

Every response body below is made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riverbed.operators import normalize as N
from riverbed.sources.tables import API_RESPONSES

T0 = dt.datetime(2024, 3, 1, 12, 0)


def responses(spark, rows):
    """Rows of (response_id, source, request_key, status_code, body)."""
    full = [(rid, src, key, "http://service.invalid/x", 1.0, 2.0, 1, status, body, None, T0 + dt.timedelta(seconds=rid))
            for rid, src, key, status, body in rows]
    return spark.createDataFrame(full, API_RESPONSES)


def forecast(hourly=None, daily=None, **place):
    doc = {"timezone": "Europe/Berlin", **place}
    if hourly is not None:
        doc["hourly"] = hourly
    if daily is not None:
        doc["daily"] = daily
    return json.dumps(doc)


def test_forecast_times_are_unshifted_and_absent_series_are_null(spark):
    body = forecast(hourly={"time": ["2024-03-01T00:00", "2024-03-01T23:00"], "temperature_2m": [1.5, None]},
                    latitude=52.5)
    parsed = N.parse_forecasts(responses(spark, [(1, "weather_forecast", "k", 200, body)]))
    out = N.unnest_parallel(N.accepted_forecasts(parsed), "hourly", "timestamp", "time").orderBy("time").collect()
    assert [r["time"] for r in out] == [dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 3, 1, 23, 0)]
    assert [r["temperature_2m"] for r in out] == [1.5, None]
    assert [r["precipitation"] for r in out] == [None, None]
    assert out[0]["latitude"] == 52.5 and out[0]["longitude"] == 2.0


@pytest.mark.parametrize("hourly", [
    {"time": ["2024-03-01T00:00", "2024-03-01T01:00"], "temperature_2m": [1.0]},
    {"time": ["2024-03-01T00:00", "2024-03-01T01:00"], "temperature_2m": []},
    {"temperature_2m": [1.0]},
])
def test_forecast_length_mismatch_rejects_the_response(spark, hourly):
    parsed = N.parse_forecasts(responses(spark, [(1, "weather_forecast", "k", 200, forecast(hourly=hourly))]))
    assert N.accepted_forecasts(parsed).count() == 0
    assert [r["series"] for r in N.series_mismatches(parsed).collect()] == ["temperature_2m"]


def test_daily_mismatch_rejects_hourly_rows_too(spark):
    body = forecast(hourly={"time": ["2024-03-01T00:00"], "temperature_2m": [1.0]},
                    daily={"time": ["2024-03-01"], "precipitation_sum": [1.0, 2.0]})
    parsed = N.parse_forecasts(responses(spark, [(1, "weather_forecast", "k", 200, body)]))
    assert N.accepted_forecasts(parsed).count() == 0


def test_envelope_unwrap(spark):
    ok = json.dumps({"7": {"success": True, "data": {"name": "Game", "type": "game", "required_age": "18",
                                                     "is_free": False, "price_overview": {"final": 12}}}})
    other_key = json.dumps({"8": {"success": True, "data": {"name": "Other"}}})
    failed = json.dumps({"7": {"success": False}})
    rows = N.unwrap_envelope(responses(spark, [
        (1, "steam_store_appdetails", "7", 200, ok), (2, "steam_store_appdetails", "7", 200, "{}"),
        (3, "steam_store_appdetails", "7", 200, other_key), (4, "steam_store_appdetails", "7", 200, failed),
        (5, "steam_store_appdetails", "7", 429, None)])).orderBy("response_id").collect()
    first = rows[0]
    assert (first["success"], first["name"], first["required_age"], first["is_free"]) == (True, "Game", 18, False)
    assert json.loads(first["price_overview"]) == {"final": 12}
    assert first["developers"] == "null"
    for r in rows[1:]:
        assert r["success"] is False and r["name"] is None and r["payload"] == "null"
        assert r["price_overview"] == "null"


def test_points_keep_the_prefix_before_a_bad_point(spark):
    bodies = [(1, "[[1000,5],[2000],\"x\",[3000,7.9]]"), (2, "[[1000,5],[2000,null],[3000,7]]"),
              (3, "{\"a\":1}"), (4, "[]")]
    rs = responses(spark, [(i, "steamcharts_chart_data", "9", 200, b) for i, b in bodies])
    decoded = N.decode_points(rs)
    points = N.explode_points(decoded).orderBy("response_id", "pos").collect()
    assert [(r["response_id"], r["concurrent_players"]) for r in points] == [(1, 5), (1, 7), (2, 5)]
    assert points[0]["observed_at"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    state = {r["response_id"]: (r["is_array"], r["stopped_at"]) for r in decoded.collect()}
    assert state == {1: (True, 0), 2: (True, 2), 3: (False, 0), 4: (True, 0)}


def test_probe_classification(spark):
    pad = "y" * 3000
    rs = responses(spark, [(1, "steamdb_charts_probe", "5", 200, "<p>Just a moment...</p>"),
                           (2, "steamdb_charts_probe", "5", 200, pad + "cf_chl"),
                           (3, "steamdb_charts_probe", "5", 403, "<p>Forbidden</p>"),
                           (4, "steamdb_charts_probe", "5", 200, "")])
    got = {r["response_id"]: (r["ok"], r["error_message"], r["excerpt"])
           for r in N.classify_probe(rs).collect()}
    assert got[1][:2] == (False, N.BLOCKED_MESSAGE)
    assert got[2][0] is True and len(got[2][2]) == 400
    assert got[3] == (False, None, "<p>forbidden</p>")
    assert got[4] == (True, None, None)


def test_creature_documents(spark):
    doc = {"id": 1, "name": "Mon", "abilities": [{"slot": 1, "ability": {"name": "a"}}],
           "stats": [{"base_stat": 5, "effort": 0, "stat": {"name": "hp"}}]}
    rs = responses(spark, [(1, "creature_detail", "mon", 200, json.dumps(doc)),
                           (2, "creature_detail", "mon", 200, "{}"),
                           (3, "creature_detail", "mon", 500, None)])
    docs = N.parse_creatures(rs)
    assert docs.count() == 1
    assert N.creature_types(docs).count() == 0
    ab = N.creature_abilities(docs).collect()
    assert [(r["slot"], r["ability_name"], r["is_hidden"]) for r in ab] == [(1, "a", False)]
    base = N.flatten_entity(docs).collect()[0]
    assert (base["id"], base["name"], base["sprite_front_default"]) == (1, "Mon", None)


def test_listing_limit(spark):
    body = json.dumps({"results": [{"name": f"c{i}", "url": f"u{i}"} for i in range(5)]})
    rs = responses(spark, [(1, "creature_listing", "offset=0", 200, body),
                           (2, "creature_listing", "offset=0", 200, json.dumps({"count": 0}))])
    got = N.expand_listing(rs, limit=3).orderBy("position").collect()
    assert [(r["position"], r["name"]) for r in got] == [(0, "c0"), (1, "c1"), (2, "c2")]


def test_fractional_price_fails(spark):
    from riverbed.functions.json import json_int
    df = spark.createDataFrame([('{"final": "12"}',), ("null",)], "po string")
    assert [r[0] for r in df.select(json_int(F.col("po"), "final")).collect()] == [12, None]
    bad = spark.createDataFrame([('{"final": 12.7}',)], "po string")
    with pytest.raises(Exception):
        bad.select(json_int(F.col("po"), "final")).collect()
