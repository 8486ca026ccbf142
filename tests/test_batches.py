"""Published batches: all or nothing, each arrival decoded once, settled when read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverbed.operators import batches as B
from riverbed.operators.settle import keep_latest
from riverbed.plans import ingest
from riverbed.sources.tables import API_RESPONSES
from riverbed.streaming import jobs, keyed

KV = "k string, v int, seq int"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def latest(spark, store):
    return keep_latest(B.read_published(spark, store, "t", KV), ["k"], ["seq"])


def test_last_write_wins_and_earlier_files_stay(spark, scratch):
    B.publish(spark, scratch, {"t": spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], KV)})
    files = sorted(os.listdir(f"{scratch}/data"))
    B.publish(spark, scratch, {"t": spark.createDataFrame([("b", None, 2), ("c", 3, 2)], KV)})
    assert rows(latest(spark, scratch), "k", "v") == [("a", 1), ("b", None), ("c", 3)]
    assert set(files) < set(os.listdir(f"{scratch}/data"))


def test_batch_that_stops_before_its_marker_is_not_read(spark, scratch):
    good = spark.createDataFrame([("a", 1, 1)], KV)
    bad = good.withColumn("v", F.raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        B.publish(spark, scratch, {"t": good, "u": bad})
    assert latest(spark, scratch).count() == 0
    B.publish(spark, scratch, {"t": good, "u": good})
    assert rows(latest(spark, scratch), "k", "v") == [("a", 1)]


def test_merged_batches_read_alike_and_later_ones_follow(spark, scratch):
    for i in range(3):
        B.publish(spark, scratch, {"t": spark.createDataFrame([("a", i, i), (f"k{i}", i, i)], KV)})
    before = rows(latest(spark, scratch), "k", "v")
    B.compact(spark, scratch, {"t": latest(spark, scratch)}, after=2)
    assert len(B.published(spark, scratch)) == 1 and rows(latest(spark, scratch), "k", "v") == before
    B.publish(spark, scratch, {"t": spark.createDataFrame([("a", 9, 9)], KV)})
    assert dict(rows(latest(spark, scratch), "k", "v"))["a"] == 9


def creature(number, name, key, day, stat=5):
    """A made-up stored response for one creature."""
    body = (f'{{"id": {key}, "name": "{name}", "stats": [{{"base_stat": {stat}, "effort": 0, "stat": {{"name": "speed"}}}}],'
            f' "types": [{{"slot": 1, "type": {{"name": "fire"}}}}], "abilities": []}}')
    values = {"response_id": number, "source": "creature_detail", "request_key": str(key), "endpoint": "e", "attempt": 1,
              "status_code": 200, "body": body, "fetched_at": dt.datetime(2024, 1, day)}
    return tuple(values.get(f.name) for f in API_RESPONSES.fields)


def land(spark, folder, responses):
    spark.createDataFrame(responses, API_RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/api_responses.parquet")


def test_second_run_decodes_only_new_responses_and_keeps_rejected_rows(spark, scratch, monkeypatch):
    land(spark, scratch, [creature(1, "ember", 7, 1), creature(2, "x" * 101, 8, 1)])
    assert rows(ingest.creature_ingest_base(spark, scratch), "id", "name") == [(7, "ember")]
    land(spark, scratch, [creature(3, "later", 7, 2), creature(4, "moss", 9, 2)])
    decoded = []
    feed = ingest.FEEDS["creature_detail"]
    monkeypatch.setitem(ingest.FEEDS, "creature_detail",
                        feed._replace(parse=lambda new: decoded.extend(r[0] for r in new.select("response_id").collect()) or feed.parse(new)))
    store = ingest.ingest_source(spark, scratch, "creature_detail")
    assert sorted(decoded) == [3, 4]
    assert rows(ingest.raw_table(spark, store, "creatures"), "id", "name") == [(7, "ember"), (9, "moss")]
    rejected = B.read_published(spark, store, "creatures_rejected", "id long, reasons array<string>")
    assert [(r["id"], r["reasons"]) for r in rejected.collect()] == [(8, ["name_too_long"])]


def test_archive_ledger_counts_each_key_as_new_once(spark, scratch):
    land(spark, scratch, [creature(1, "ember", 7, 2), creature(2, "ember", 7, 1), creature(3, "moss", 9, 3)])
    found = ingest.response_archive_ingest(spark, scratch)
    assert rows(found.where("table_name = 'creatures'"), "response_id", "rows_decoded", "rows_new") == [(1, 1, 0), (2, 1, 1), (3, 1, 1)]
    assert rows(found.where("table_name = 'creature_abilities'"), "response_id", "rows_decoded", "rows_new") == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    again = ingest.response_archive_ingest(spark, scratch)
    assert rows(again, *again.columns) == rows(found, *found.columns)


def test_stream_that_stops_before_publishing_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    def landed(key, seq):
        # Made-up player points.
        return spark.sql(f"SELECT 's' AS source, {key}L AS appid, timestamp'2024-01-01' AS observed_at, {seq} AS concurrent_players, "
                         f"timestamp'2024-01-02' AS ingested_at, {seq}L AS load_seq").coalesce(1)

    landed(1, 1).write.parquet(f"{scratch}/player_counts.parquet")
    jobs.stream_player_counts(spark, scratch)
    landed(2, 2).write.mode("append").parquet(f"{scratch}/player_counts.parquet")
    landed(1, 3).write.mode("append").parquet(f"{scratch}/player_counts.parquet")

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(keyed, "publish", stop)
        with pytest.raises(Exception, match="stopped before publishing"):
            jobs.stream_player_counts(spark, scratch)
    assert rows(jobs.stream_player_counts(spark, scratch), "appid", "concurrent_players") == [(1, 3), (2, 2)]
