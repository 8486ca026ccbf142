"""Replacing tables whole: readers keep the old ones until a build is complete."""

import os

import pytest
from pyspark.sql import functions as F

from riverbed.operators.load import publish_model
from riverbed.operators.releases import read_released, release, released, replace_table
from riverbed.plans import quality, refresh, weather


def failing(df):
    return df.select(F.assert_true(F.col("id") < 1_000).isNull().alias("ok"), "id")


def test_a_build_that_fails_leaves_the_old_table(spark, scratch):
    replace_table(spark.range(5), scratch)
    with pytest.raises(Exception):
        replace_table(failing(spark.range(2_000)), scratch)
    assert read_released(spark, scratch, "table").count() == 5
    replace_table(spark.range(7), scratch)
    assert read_released(spark, scratch, "table").count() == 7


def test_a_strict_check_keeps_readers_on_the_old_table(spark, scratch):
    publish_model(spark.range(5), scratch, "numbers", [("id", "unique")], strict=True)
    with pytest.raises(AssertionError):
        publish_model(spark.range(3).union(spark.range(3)), scratch, "numbers", [("id", "unique")], strict=True)
    assert read_released(spark, scratch, "table").count() == 5


def test_tables_change_together_and_others_stay(spark, scratch):
    release(spark, scratch, {"a": "/old/a", "b": "/old/b", "c": "/old/c"})
    release(spark, scratch, {"a": "/new/a", "b": "/new/b"})
    assert released(spark, scratch) == {"a": "/new/a", "b": "/new/b", "c": "/old/c"}


def test_only_models_with_passing_sources_are_published():
    failed = dict.fromkeys(refresh.MODEL_READS, 0) | {"weather_hourly_model": 1, "creature_stat_pivot": 2}
    assert set(refresh.MODEL_READS) - refresh.passing(failed) == {
        "weather_hourly_model", "weather_daily_from_hourly", "weather_daily_quality", "creature_stat_pivot", "creature_summary"}


def test_a_release_publishes_passing_models_and_a_failed_one_nothing(spark, data_dir, monkeypatch):
    source = os.path.join(data_dir, "odd")
    rows = {r["model_name"]: r for r in refresh.models_release(spark, source).collect()}
    models = quality.build_models(spark, source)
    report = quality.data_test_report(spark, source).where("status = 'fail'").groupBy("table_name").count().collect()
    failed = {r["table_name"]: r["count"] for r in report}
    assert set(rows) == set(refresh.MODEL_READS)
    assert {n: r["failed_checks"] for n, r in rows.items()} == {n: failed.get(n, 0) for n in rows}
    assert {n: r["row_count"] for n, r in rows.items()} == {n: models[n].count() for n in rows}
    base = refresh.models_base(spark, source)
    before = released(spark, base)
    assert set(before) >= {n for n, r in rows.items() if r["published"]}
    monkeypatch.setattr(weather, "quality_from_models", lambda *_: failing(spark.range(2_000)))
    with pytest.raises(Exception):
        refresh.models_release(spark, source)
    assert released(spark, base) == before
    assert read_released(spark, base, "weather_daily_from_hourly").count() == rows["weather_daily_from_hourly"]["row_count"]
