"""Paced sending in slices, with an injected clock and made-up answers."""

import collections

import pytest
from pyspark.sql import functions as F

from riverbed.plans import fetch as plans
from riverbed.sources import pace
from tests.sql_check import duckdb_rows


class LateTimer(pace.ReplayTimer):
    """A clock of its own for each task, some of which start late, and on which every answer takes a while."""

    def now(self):
        self.time += 7_000
        return self.time


def requests(spark, n):
    rows = [("service", f"k{i:04d}", f"http://service.invalid/{i}", 1 + i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "source string, request_key string, endpoint string, attempts int").withColumn("target", F.col("request_key"))


def failing(request, attempt):
    return 503 if attempt < request["attempts"] else 200, "{}", None, None


def sends_by_second(responses):
    return collections.Counter(r["fetched_at"].replace(microsecond=0) for r in responses.collect())


@pytest.mark.parametrize("lanes", [1, 3, 16])
@pytest.mark.parametrize("timer", [pace.ReplayTimer(5_000_000), LateTimer(123_456)])
def test_no_second_exceeds_the_rate(spark, scratch, lanes, timer):
    plans.send_run(spark, scratch, requests(spark, 200), failing, timer, rate=10, lanes=lanes, slice_requests=1000)
    answers = plans.run_responses(spark, scratch)
    sent = sends_by_second(answers)
    assert sum(sent.values()) == 399 and max(sent.values()) <= 10  # retries count too
    assert answers.where("status_code = 200").select("request_key").distinct().count() == 200


def test_a_lane_that_starts_late_keeps_to_its_ticks():
    sent = []
    for lane, start in ((0, 0), (1, 2_350_000), (2, 999_999)):
        timer = pace.ReplayTimer(start)
        send = pace.at_pace(lambda r, k: sent.append(timer.now()) or (200, "", None, None), 10, 3, timer)
        for _ in range(40):
            send({"lane": lane}, 1)
    assert len(set(sent)) == 120 and max(collections.Counter(t // pace.SECOND for t in sent).values()) <= 10


def test_plan_fills_every_second(spark):
    planned = pace.plan_sends(requests(spark, 47), 10, 4, ["source", "target"])
    assert sorted(planned.groupBy("send_second").count().collect()) == [(0, 10), (1, 10), (2, 10), (3, 10), (4, 7)]


def test_a_stopped_run_sends_at_most_one_slice_again(spark, scratch):
    calls = spark.sparkContext.accumulator(0)
    stop = {"at": "k0035"}

    def answer(request, attempt):
        if request["request_key"] == stop["at"]:
            raise RuntimeError("stopped")
        calls.add(1)
        return 200, "{}", None, None

    run = lambda transport: plans.send_run(spark, scratch, requests(spark, 60).withColumn("attempts", F.lit(1)), transport, pace.ReplayTimer(), lanes=2, slice_requests=10)
    with pytest.raises(Exception):
        run(answer)
    assert plans.run_responses(spark, scratch).count() == 30  # three slices are published whole

    def counted(request, attempt):
        calls.add(1)
        return 200, "{}", None, None

    before = calls.value
    run(counted)
    assert calls.value - before == 30
    keys = [r[0] for r in plans.run_responses(spark, scratch).select("request_key").collect()]
    assert len(keys) == len(set(keys)) == 60
    run(counted)
    assert calls.value - before == 30  # nothing is left to send


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_the_run_has_every_request_once(spark, data_dir, folder):
    found = plans.paced_fetch_run(spark, f"{data_dir}/{folder}").collect()
    _, expected = duckdb_rows(f"{data_dir}/{folder}", plans.RUN_REQUESTS_SQL)
    assert sorted((r["source"], r["target"]) for r in found) == sorted(expected)
    seconds = collections.Counter(r["send_second"] for r in found)
    assert sorted(seconds) == list(range(len(seconds))) and all(seconds[s] == 10 for s in range(len(seconds) - 1))
