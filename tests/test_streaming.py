"""Streams give the batch result whatever the arrival order and split, and a
restart from saved progress neither loses nor repeats rows."""

import os
import random

import pyarrow.parquet as pq

from riverbed.plans import games, weather
from riverbed.sources.tables import read_table
from riverbed.streaming import jobs as S


def split_landing(source, target, name, parts, seed):
    """Copy a landing into ``parts`` files of shuffled rows."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(os.path.join(target, f"{name}.parquet"))
    step = -(-len(order) // parts)
    for i in range(parts):
        chunk = table.take(order[i * step:(i + 1) * step])
        pq.write_table(chunk, os.path.join(target, f"{name}.parquet", f"part-{i:03d}.parquet"))


def settled(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_hourly_stream_matches_batch_in_any_order(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    split_landing(src, scratch, "weather_hourly", 4, seed=7)
    got = S.stream_weather_hourly(spark, scratch, max_files_per_trigger=1).drop("load_seq")
    want = weather.settle_hourly(read_table(spark, src, "weather_hourly"))
    cols = want.columns
    assert settled(got, cols) == settled(want, cols)


def test_player_stream_restart_adds_only_new_files(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    split_landing(src, scratch, "player_counts", 3, seed=3)
    moved = os.path.join(scratch, "held")
    os.makedirs(moved)
    last = os.path.join(scratch, "player_counts.parquet", "part-002.parquet")
    os.rename(last, os.path.join(moved, "part-002.parquet"))
    S.stream_player_counts(spark, scratch, max_files_per_trigger=1)
    os.rename(os.path.join(moved, "part-002.parquet"), last)
    got = S.stream_player_counts(spark, scratch, max_files_per_trigger=1).drop("load_seq")
    want = games.settle_player_counts(read_table(spark, src, "player_counts"))
    assert settled(got, want.columns) == settled(want, want.columns)


def test_fetch_outcomes_counts_each_row_once(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    split_landing(src, scratch, "api_responses", 3, seed=1)
    S.stream_fetch_outcomes(spark, scratch, max_files_per_trigger=1)
    again = S.fetch_outcomes_stream(spark, scratch)
    total = sum(r["attempts"] for r in again.collect())
    assert total == read_table(spark, src, "api_responses").count()
