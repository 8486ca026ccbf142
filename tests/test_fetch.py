"""Fetching with retries and failure policies, through a fake transport (no
network). All responses here are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from riverbed.plans.fetch import fetch_creatures
from riverbed.sources.fetch import RESPONSE_SCHEMA, fetch, store_responses
from riverbed.sources.requests import build_requests, target_keys


def requests(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    return build_requests(df, "creature_detail", "http://service.invalid/%s", ["key"])


def flaky(request, attempt):
    """Fails twice for 'slow', always for 'down', never otherwise."""
    if request["request_key"] == "down" or (request["request_key"] == "slow" and attempt < 3):
        return 503, None, "503 Service Unavailable", None
    return 200, '{"ok": true}', None, None


def test_retries_with_backoff_then_success(spark):
    waits = []
    out = fetch(requests(spark, ["slow", "fine"]), flaky, attempts=3, policy="record",
                backoff=lambda k: 2 ** (k - 1), sleep=waits.append).collect()
    slow = sorted((r["attempt"], r["status_code"]) for r in out if r["request_key"] == "slow")
    assert slow == [(1, 503), (2, 503), (3, 200)]
    assert [(r["attempt"], r["status_code"]) for r in out if r["request_key"] == "fine"] == [(1, 200)]


def test_failure_policies(spark):
    reqs = requests(spark, ["down", "fine"])
    skipped = fetch(reqs, flaky, attempts=3, policy="skip", sleep=lambda s: None).collect()
    assert [r["request_key"] for r in skipped] == ["fine"]
    recorded = fetch(reqs, flaky, attempts=3, policy="record", sleep=lambda s: None)
    assert recorded.filter(F.col("request_key") == "down").count() == 3
    with pytest.raises(Exception):
        fetch(reqs, flaky, attempts=1, policy="raise").collect()


def test_target_keys(spark):
    lists = spark.createDataFrame([(" 10, ,7,",)], "ids string")
    names = spark.createDataFrame([(10, "Counter-Strike")], "appid long, name string")
    got = sorted((r["appid"], r["name"]) for r in target_keys(lists, "ids", names, small_names=True).collect())
    assert got == [(7, None), (10, "Counter-Strike")]
    with pytest.raises(Exception):
        target_keys(spark.createDataFrame([("10,x",)], "ids string"), "ids").collect()


def test_threads_per_task_give_the_same_responses(spark):
    reqs = requests(spark, [f"k{i}" for i in range(30)] + ["slow", "down"])
    one = fetch(reqs, flaky, attempts=3, policy="record", sleep=lambda s: None)
    many = fetch(reqs, flaky, attempts=3, policy="record", sleep=lambda s: None, threads_per_task=8)
    cols = ["request_key", "attempt", "status_code"]
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, many.select(cols).collect()))


def test_stored_responses_continue_ids(spark, scratch):
    out = fetch(requests(spark, ["a", "b", "c"]), flaky, attempts=1, policy="record")
    first = store_responses(spark, f"{scratch}/responses", out)
    second = store_responses(spark, f"{scratch}/responses", out)
    assert sorted(r["response_id"] for r in first.collect()) == [1, 2, 3]
    assert sorted(r["response_id"] for r in second.collect()) == [4, 5, 6]


def test_storing_sends_each_request_once(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def counted(request, attempt):
        calls.add(1)
        return 200, "{}", None, None

    out = fetch(requests(spark, [f"k{i}" for i in range(40)]), counted, attempts=3)
    assert store_responses(spark, f"{scratch}/responses", out).count() == 40
    assert calls.value == 40


def test_a_long_listing_is_requested_whole_and_each_endpoint_once(spark):
    # A made-up listing of 600 creatures, stored twice.
    body = json.dumps({"results": [{"name": f"c{i}", "url": f"http://service.invalid/{i}"} for i in range(600)]})
    listing = spark.createDataFrame([(1, "creature_listing", 200, body), (2, "creature_listing", 200, body)],
                                    "response_id long, source string, status_code int, body string")
    stored = spark.createDataFrame([], "response_id long, " + RESPONSE_SCHEMA)
    out = fetch_creatures(spark, listing, stored).groupBy("endpoint").count().collect()
    assert len(out) == 600 and {r["count"] for r in out} == {3}
