"""Fields of stored responses against a plain walk, and raw tables widened by new fields."""

import json
import os

import pytest

from riverbed.operators.batches import published
from riverbed.plans import drift
from riverbed.sources.tables import API_RESPONSES, read_table


def walk(value, path, keyed=False):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from walk(inner, f"{path}.{'*' if keyed else name}")
    elif isinstance(value, list):
        for inner in value:
            yield from walk(inner, f"{path}[]")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_field_of_every_response(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    expected = {}
    for r in read_table(spark, source, "api_responses").collect():
        try:
            body = json.loads(r["body"]) if r["status_code"] == 200 and r["body"] else None
        except ValueError:
            continue
        if isinstance(body, (dict, list)):
            seen = {}
            for path, kind in walk(body, "$", r["source"] == "steam_store_appdetails"):
                seen.setdefault(path, set()).add(kind)
            for path, kinds in seen.items():
                known = expected.setdefault((r["source"], path), [set(), 0, r["fetched_at"], r["fetched_at"]])
                known[0] |= kinds
                known[1:] = known[1] + 1, min(known[2], r["fetched_at"]), max(known[3], r["fetched_at"])
    found = drift.response_schema_drift(spark, source).collect()
    assert {(r["source"], r["path"]): (r["json_types"], *tuple(r)[3:]) for r in found} == {k: (sorted(v[0]), *v[1:]) for k, v in expected.items()}
    assert len(found) == len(expected)


def response(spark, folder, number, source, key, body):
    # Made-up responses.
    import datetime as dt
    row = (number, source, key, "http://service.invalid", 1.0, 2.0, 1, 200, json.dumps(body), None, dt.datetime(2024, 1, number))
    spark.createDataFrame([row], API_RESPONSES).write.mode("append").parquet(f"{folder}/api_responses.parquet")


def test_a_new_field_becomes_a_nullable_column(spark, scratch):
    hours = {"time": ["2024-01-01T00:00"], "temperature_2m": [3.5]}
    response(spark, scratch, 1, "weather_forecast", "1,2", {"hourly": hours})
    drift.response_schema_drift(spark, scratch)
    before = drift.widened_raw_table(spark, scratch, "weather_hourly")
    response(spark, scratch, 2, "weather_forecast", "1,2", {"hourly": hours | {"UV index": [None, 4], "time": ["2024-01-01T01:00", "2024-01-01T02:00"], "temperature_2m": [1, 2]}})
    response(spark, scratch, 3, "steam_store_appdetails", "7", {"7": {"success": True, "data": {"name": "x", "metacritic": {"score": 80}}}})
    drift.response_schema_drift(spark, scratch)
    after = drift.widened_raw_table(spark, scratch, "weather_hourly")
    assert [c for c in after.columns if c not in before.columns] == ["uv_index"] and after.schema["uv_index"].dataType.simpleString() == "double"
    assert after.count() == 3 and after.where("uv_index IS NOT NULL").count() == 0
    assert drift.widened_raw_table(spark, scratch, "app_details").schema["metacritic"].dataType.simpleString() == "string"
    store = drift._store(spark, scratch)
    fresh = [{r["path"] for r in spark.read.parquet(f"{store}/data/{name}/new_fields").collect()} for _, name in published(spark, store)]
    assert "$.hourly.UV index[]" in fresh[1] and "$.hourly" in fresh[0] and "$.hourly" not in fresh[1]
