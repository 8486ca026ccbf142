"""Keyed load semantics: insert-if-absent, upsert, append-only log, table
creation and widening, and the load contract."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.load import (append_log, conform, ensure_table, insert_missing, load_insert_missing,
                                     number_rows, upsert)
from riverbed.plans import quality
from riverbed.session import warehouse_dir
from riverbed.sources.tables import LANDING_SCHEMAS

KV = "k string, v int, seq int"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_write_wins(spark):
    target = spark.createDataFrame([("k", 1, 0)], KV)
    batch = spark.createDataFrame([("k", 2, 1), ("j", 3, 2), ("j", 4, 3)], KV)
    new = insert_missing(target, batch, ["k"], ["seq"])
    assert rows(target.unionByName(new), "k", "v") == [("j", 3), ("k", 1)]


def test_upsert_replaces_with_nulls_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([("k", 1, 0), ("m", 5, 0)], KV)
    batch = spark.createDataFrame([("k", None, 1), ("j", 3, 1)], KV)
    assert rows(upsert(target, batch, ["k"]), "k", "v") == [("j", 3), ("k", None), ("m", 5)]


def test_upsert_duplicate_key_policy(spark):
    batch = spark.createDataFrame([("j", 3, 1), ("j", 4, 2)], KV)
    with pytest.raises(ValueError):
        upsert(None, batch, ["k"])
    assert rows(upsert(None, batch, ["k"], ["seq"], on_duplicate="last"), "k", "v") == [("j", 4)]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("x"), (F.col("id") % 7).alias("g")).repartition(5)
    got = number_rows(df, ["g", "x"]).select("id", "g", "x").orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, 1001))
    assert [(r["g"], r["x"]) for r in got] == sorted((r["g"], r["x"]) for r in got)


def test_append_log_continues_ids_and_never_dedupes(spark, scratch):
    path = f"{scratch}/log"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "name string, t int")
    append_log(spark, path, batch, ["t"])
    log = append_log(spark, path, batch, ["t"])
    assert rows(log, "id", "name") == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]


def test_ensure_table_creates_then_widens_and_repeats(spark, scratch):
    path = f"{scratch}/t"
    first = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    wide = T.StructType(first.fields + [T.StructField("w", T.DoubleType())])
    assert ensure_table(spark, path, first) == ["k", "v"]
    spark.createDataFrame([("a", 1)], first).write.mode("append").parquet(path)
    assert ensure_table(spark, path, wide) == ["w"]
    assert ensure_table(spark, path, wide) == []
    got = spark.read.option("mergeSchema", "true").parquet(path).collect()
    assert [(r["k"], r["v"], r["w"]) for r in got] == [("a", 1, None)]
    with pytest.raises(TypeError):
        ensure_table(spark, path, T.StructType([T.StructField("k", T.IntegerType())]))


def test_conform_rejects_null_keys_and_long_names(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    batch = spark.createDataFrame([(1, "ok"), (None, "x"), (2, "n" * 120), (3, None)], "id long, name string")
    good, bad = conform(batch, schema, ["id", "name"], {"name": 100})
    assert rows(good, "id", "name") == [(1, "ok")]
    reasons = sorted(tuple(r["reasons"]) for r in bad.collect())
    assert reasons == [("id_null",), ("name_null",), ("name_too_long",)]


def test_insert_replay_changes_nothing(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    at = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("a", 1, at, 1), ("a", 2, at, 2), ("b", 3, at, 3)],
                                  "k string, v int, t timestamp, seq int")
    first = rows(load_insert_missing(spark, f"{scratch}/ins", schema, batch, ["k"], ["t", "seq"]), "k", "v")
    again = rows(load_insert_missing(spark, f"{scratch}/ins", schema, batch, ["k"], ["t", "seq"]), "k", "v")
    assert first == again == [("a", 1), ("b", 3)]


def test_quarantined_rows_of_earlier_batches_stay(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    for name in ("first", "second", "second"):
        batch = spark.createDataFrame([(None, name, 1)], "id long, name string, seq int")
        load_insert_missing(spark, f"{scratch}/table", schema, batch, ["id"], ["seq"], quarantine=f"{scratch}/bad")
    assert sorted(r["name"] for r in spark.read.parquet(f"{scratch}/bad").collect()) == ["first", "second"]


def test_audited_rows_are_set_apart_without_sorting_them(spark, scratch, monkeypatch):
    # Made-up creature names: one is missing, one is too long.
    rows = {"creatures": [(1, "a"), (2, None), (3, "b" * 101)]}
    for table in quality.load_rules():
        schema = LANDING_SCHEMAS[table]
        spark.createDataFrame([(*r, *[None] * (len(schema) - 2)) for r in rows.get(table, [])], schema).write.parquet(f"{scratch}/{table}.parquet")
    setting, during, audit = "spark.sql.maxConcurrentOutputFileWriters", [], quality._audit
    monkeypatch.setattr(quality, "_audit", lambda *args: during.append(int(spark.conf.get(setting))) or audit(*args))
    before = spark.conf.get(setting)
    found = {(r["table_name"], r["rule"]): r["violations"] for r in quality.load_contract_violations(spark, scratch).collect()}
    assert {k: n for k, n in found.items() if n} == {("creatures", "name_null"): 1, ("creatures", "name_too_long"): 1}
    written = spark.read.parquet(f"{warehouse_dir(spark, scratch)}/audit/creatures")
    assert {(r["id"], r["load_outcome"]) for r in written.collect()} == {(1, "conforming"), (2, "quarantined"), (3, "quarantined")}
    # A file stays open for each outcome; with fewer allowed, Spark sorts every task's rows by outcome.
    assert len(during) == 6 and min(during) >= 2 and spark.conf.get(setting) == before
