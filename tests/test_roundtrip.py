"""Shredding round trip: creature documents assembled from the settled landing
tables decode back into exactly those rows."""

import os

from pyspark.sql import functions as F

from riverbed.operators import normalize as N
from riverbed.operators.settle import first_written
from riverbed.plans.creatures import SETTLE_KEYS
from riverbed.sources.tables import API_RESPONSES, read_table


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_documents_round_trip(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    settled = {n: first_written(read_table(spark, src, n), keys) for n, keys in SETTLE_KEYS.items()}
    base = settled["creatures"].filter(F.char_length("name") <= 100)
    types = settled["creature_types"].groupBy("pokemon_id").agg(F.collect_list(F.struct(
        "slot", F.struct(F.col("type_name").alias("name")).alias("type"))).alias("types"))
    stats = settled["creature_stats"].groupBy("pokemon_id").agg(F.collect_list(F.struct(
        "base_stat", "effort", F.struct(F.col("stat_name").alias("name")).alias("stat"))).alias("stats"))
    abilities = settled["creature_abilities"].groupBy("pokemon_id").agg(F.collect_list(F.struct(
        "slot", "is_hidden", F.struct(F.col("ability_name").alias("name")).alias("ability"))).alias("abilities"))
    docs = (base.withColumnRenamed("id", "pokemon_id")
            .join(types, "pokemon_id", "left").join(stats, "pokemon_id", "left").join(abilities, "pokemon_id", "left"))
    body = F.to_json(F.struct(
        F.col("pokemon_id").alias("id"), "name", "height", "weight", "base_experience",
        F.struct(F.col("sprite_front_default").alias("front_default")).alias("sprites"),
        "types", "stats", "abilities"))
    responses = docs.select(
        F.col("pokemon_id").alias("response_id"), F.lit("creature_detail").alias("source"),
        F.col("name").alias("request_key"), F.lit("http://service.invalid/c").alias("endpoint"),
        F.lit(None).cast("double").alias("requested_latitude"), F.lit(None).cast("double").alias("requested_longitude"),
        F.lit(1).alias("attempt"), F.lit(200).alias("status_code"), body.alias("body"),
        F.lit(None).cast("string").alias("error_message"), F.col("inserted_at").alias("fetched_at"))
    responses = responses.select([F.col(f.name).cast(f.dataType) for f in API_RESPONSES.fields])
    parsed = N.parse_creatures(responses)

    base_cols = ["id", "name", "height", "weight", "base_experience", "sprite_front_default", "inserted_at"]
    assert rows(N.flatten_entity(parsed), base_cols) == rows(base, base_cols)
    # Child rows may come from a later load than their parent (keys first
    # written later), so their load time is not part of the document.
    kept = base.select(F.col("id").alias("pokemon_id"))
    for name, decode, cols in [
        ("creature_types", N.creature_types, ["pokemon_id", "slot", "type_name"]),
        ("creature_stats", N.creature_stats, ["pokemon_id", "stat_name", "base_stat", "effort"]),
        ("creature_abilities", N.creature_abilities, ["pokemon_id", "slot", "ability_name"]),
    ]:
        want = settled[name].join(kept, "pokemon_id", "left_semi")
        assert rows(decode(parsed), cols) == rows(want, cols), name
