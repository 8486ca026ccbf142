"""The apps to follow: configured lists of ids, loaded into a keyed app list.

Each run of the configuration is one row: comma-separated ids and the names known for
them. The last run that lists an id decides its name; ids that later lists drop stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import strip
from riverbed.operators.batches import ARRIVALS, compact, load_arrivals, read_published
from riverbed.operators.settle import keep_latest
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

TARGETS = "appid long, name string, ingested_at timestamp, list_id long"


def listed_apps(lists: DataFrame) -> DataFrame:
    """(appid, name, ingested_at, list_id): the ids of each list, once each, with the last
    name the same list gives for them. Text that is no integer fails the job."""
    tokens = lists.select("list_id", "loaded_at", F.explode(F.split("app_ids", ",")).alias("token")).withColumn("token", strip(F.col("token")))
    ids = tokens.where("token <> ''").select("list_id", F.col("loaded_at").alias("ingested_at"), F.col("token").cast("bigint").alias("appid")).distinct()
    names = (lists.select("list_id", F.posexplode("known_names").alias("pos", "entry")).where("entry.appid IS NOT NULL")
             .groupBy("list_id", F.col("entry.appid").alias("appid")).agg(F.max_by("entry.name", "pos").alias("name")))
    return ids.join(names, ["list_id", "appid"], "left").select("appid", "name", "ingested_at", "list_id")


def load_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the lists that no earlier run has loaded; returns the last row of every id, with its list."""
    store = f"{warehouse_dir(spark, source_dir)}/raw/app_list"
    load_arrivals(spark, store, read_table(spark, source_dir, "target_lists"), "list_id", lambda new: new, lambda new: {"apps": listed_apps(new)})
    apps = keep_latest(read_published(spark, store, "apps", TARGETS), ["appid"], ["ingested_at", "list_id"])
    compact(spark, store, {"apps": apps, ARRIVALS: read_published(spark, store, ARRIVALS, "list_id long")})
    return apps


def latest_targets(lists: DataFrame) -> DataFrame:
    """The ids of the latest list, which are the apps to fetch now."""
    latest = lists.orderBy(F.desc("loaded_at"), F.desc("list_id")).limit(1)
    return listed_apps(latest).select("appid")


def game_target_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed app list after loading the configured target lists."""
    return load_targets(spark, source_dir).drop("list_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TARGET_LOAD_SQL = """
WITH ids AS (
  SELECT DISTINCT list_id, loaded_at, known_names, CAST(trim(token, E' \\t\\n\\r\\f\\v') AS BIGINT) AS appid
  FROM (SELECT *, unnest(string_split(app_ids, ',')) AS token FROM target_lists)
  WHERE trim(token, E' \\t\\n\\r\\f\\v') <> '')
SELECT appid, list_filter(known_names, lambda n: n.appid = ids.appid)[-1].name AS name, loaded_at AS ingested_at
FROM ids QUALIFY row_number() OVER (PARTITION BY appid ORDER BY loaded_at DESC, list_id DESC) = 1"""
