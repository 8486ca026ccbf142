"""Whole jobs: customer file load, full refresh, schema widening and fetch replay."""

import os

from pyspark.sql import functions as F

from riverbed.plans import customers, fetch, refresh
from riverbed.sources.tables import read_table


def test_customer_file_reads_as_text(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w") as f:
        # A made-up customer file.
        f.write("customer_id,first_name,last_name,is_active\n 7 ,ana,Lee, yes \n,Bo,Kim,f\n007,Cy,Ng,\n")
    raw = customers.read_customer_file(spark, path)
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string"] * 4
    got = [(r["customer_id"], r["is_active"]) for r in customers.summary(raw).collect()]
    assert got == [(7, True), (None, False), (7, None)]
    assert customers.null_ids(raw).count() == 1


def test_full_refresh_reports_every_model_check(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    report = refresh.models_full_refresh(spark, src)
    tables = {r["table_name"] for r in report.collect()}
    assert len(tables) == 14 and report.count() == 35
    assert set(report.select("status").distinct().toPandas()["status"]) <= {"pass", "fail"}


def test_widening_keeps_old_rows_and_repeats_safely(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    first = refresh.landing_schema_widen(spark, src)
    n = first.count()
    assert first.filter(F.col("timezone").isNotNull()).count() == 0
    again = refresh.landing_schema_widen(spark, src)
    assert again.count() == n and "weather_code" in again.columns


def test_creature_fetch_replay_tries_each_request_at_most_three_times(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = fetch.creature_fetch(spark, src)
    listed = read_table(spark, src, "api_responses").filter(F.col("source") == "creature_listing")
    per_request = out.groupBy("request_key").agg(F.max("attempt").alias("n"),
                                                 F.max(F.col("status_code") == 200).alias("ok"))
    assert per_request.filter(F.col("n") > 3).count() == 0
    assert per_request.filter(~F.col("ok") & (F.col("n") < 3)).count() == 0
    assert out.select("request_key").distinct().count() >= 1 and listed.count() >= 1
