"""Full refresh of a domain's models, releases of checked models, and widening of a raw table.

Models are rebuilt in dependency order into a folder of their own: each model is written,
and models downstream of it read the written table, as the model graph prescribes. Models
that are joined downstream are written as catalog tables bucketed by the join keys, so
those joins read co-located buckets instead of shuffling. Then the declared checks run over
the written tables, and readers are switched to the new models at once, as the last step:

- ``models_full_refresh`` replaces every model and reports its checks;
- ``models_release`` replaces only models that pass, with all models they read.

``landing_schema_widen`` creates a keyed raw table with its first columns if
it is missing, loads the landing into it, then adds the columns introduced
later as nullable columns, so rows loaded before read NULL in them. Every step
is safe to repeat.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.aggregate import rollup_daily
from riverbed.operators.checks import run_checks
from riverbed.operators.load import ensure_table, load_insert_missing, table_exists
from riverbed.operators.releases import build_folder, release
from riverbed.plans import creatures, customers, games, weather
from riverbed.plans.quality import DECLARED_SUITE
from riverbed.session import warehouse_dir
from riverbed.sources.tables import WEATHER_HOURLY_COLUMNS, read_table

DOMAINS = ("customers", "weather", "games", "creatures")

# Every model in the order they are built, with the models that it reads.
MODEL_READS = {
    "customer_summary": (),
    "weather_hourly_model": (),
    "weather_daily_model": (),
    "weather_daily_from_hourly": ("weather_hourly_model",),
    "weather_daily_quality": ("weather_daily_model", "weather_daily_from_hourly"),
    "game_monthly_players": (),
    "game_app_details": (),
    "game_focus_games": ("game_app_details",),
    "game_focus_monthly": ("game_focus_games", "game_monthly_players"),
    "creature_base": (),
    "creature_type_slots": (),
    "creature_stat_pivot": (),
    "creature_ability_rows": (),
    "creature_summary": ("creature_base", "creature_type_slots", "creature_stat_pivot", "creature_ability_rows"),
}


def _database(spark: SparkSession, source_dir: str) -> str:
    """Catalog database of the released models of one input folder."""
    name = "riverbed_models_" + re.sub(r"[^a-z0-9]+", "_", warehouse_dir(spark, source_dir).rsplit("/", 1)[-1].lower())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def models_base(spark: SparkSession, source_dir: str) -> str:
    """Where the released models of one input folder are kept; see ``operators.releases.read_released``."""
    return f"{warehouse_dir(spark, source_dir)}/released"


def _build_domain(spark: SparkSession, source_dir: str, domain: str, folder: str) -> dict[str, DataFrame]:
    """Write the models of a domain under ``folder``."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    database, build = _database(spark, source_dir), folder.rsplit("/", 1)[-1]

    def put(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def put_bucketed(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write a model as a catalog table bucketed by ``keys``: models joined on those keys
        downstream then read matching buckets with no shuffle. Rows are dealt by the keys
        first, so each bucket is one file."""
        table = f"{database}.{name}_{build}"
        (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", f"{folder}/{name}").saveAsTable(table))
        return spark.table(table)

    def land(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    if domain == "customers":
        return {"customer_summary": put("customer_summary", customers.summary(land("raw_customers")))}
    if domain == "weather":
        place_day = weather.PLACE_DAY
        hourly = put("weather_hourly_model", weather.hourly_model(land("weather_hourly")))
        daily = put_bucketed("weather_daily_model", weather.daily_model(land("weather_daily")), place_day)
        rollup = put_bucketed("weather_daily_from_hourly", rollup_daily(hourly, place_day), place_day)
        quality = put("weather_daily_quality", weather.quality_from_models(daily, rollup))
        return {"weather_hourly_model": hourly, "weather_daily_model": daily,
                "weather_daily_from_hourly": rollup, "weather_daily_quality": quality}
    if domain == "games":
        monthly = put("game_monthly_players", games.monthly_players(land("player_counts")))
        details = put("game_app_details", games.current_app_details(land("app_snapshots")))
        focus = put("game_focus_games", games.focus_games(details))
        focus_monthly = put("game_focus_monthly", games.focus_monthly_from_models(focus, monthly))
        return {"game_monthly_players": monthly, "game_app_details": details, "game_focus_games": focus,
                "game_focus_monthly": focus_monthly}
    if domain == "creatures":
        key = ["pokemon_id"]
        base_m = put_bucketed("creature_base", creatures.base_model(land("creatures")), key)
        slots = put_bucketed("creature_type_slots", creatures.type_slots(land("creature_types")), key)
        pivot = put_bucketed("creature_stat_pivot", creatures.stat_pivot(land("creature_stats")), key)
        abilities = put_bucketed("creature_ability_rows", creatures.ability_rows(land("creature_abilities")), key)
        summary = put("creature_summary", creatures.summary_from_models(base_m, slots, pivot, abilities))
        return {"creature_base": base_m, "creature_type_slots": slots, "creature_stat_pivot": pivot,
                "creature_ability_rows": abilities, "creature_summary": summary}
    raise ValueError(f"unknown domain: {domain}")


def build_models(spark: SparkSession, source_dir: str, domains: Sequence[str] = DOMAINS,
                 threads: int = 4) -> tuple[str, dict[str, DataFrame]]:
    """Build the models of ``domains`` into a new folder, which no reader sees yet.

    Domains do not depend on each other, so up to ``threads`` of them are built at
    once (their Spark jobs share the cluster); within a domain the models are
    built in dependency order."""
    folder = build_folder(models_base(spark, source_dir))
    _database(spark, source_dir)
    built: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(domains)))) as pool:
        for models in pool.map(lambda d: _build_domain(spark, source_dir, d, folder), domains):
            built.update(models)
    return folder, built


def switch_models(spark: SparkSession, source_dir: str, folder: str, built: dict[str, DataFrame], names: Sequence[str]) -> None:
    """Let readers move to the named models of a build, all at once, then point the catalog's views at them."""
    release(spark, models_base(spark, source_dir), {n: f"{folder}/{n}" for n in names})
    database, build = _database(spark, source_dir), folder.rsplit("/", 1)[-1]
    for name in names:
        bucketed = spark.catalog.tableExists(f"{database}.{name}_{build}")
        source = f"{database}.{name}_{build}" if bucketed else f"parquet.`{folder}/{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {source}")


def refresh_models(spark: SparkSession, source_dir: str, domains: Sequence[str] = DOMAINS,
                   threads: int = 4) -> DataFrame:
    """Rebuild the models of ``domains``, replace their tables together, and report their checks."""
    folder, built = build_models(spark, source_dir, domains, threads)
    run_checks(built, [c for c in DECLARED_SUITE if c.table in built]).write.parquet(f"{folder}/_check_report")
    switch_models(spark, source_dir, folder, built, list(built))
    return spark.read.parquet(f"{folder}/_check_report")


def models_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of every domain's models, with the check report."""
    return refresh_models(spark, source_dir)


def passing(failed: dict[str, int]) -> set[str]:
    """The models without a failed check all of whose upstream models pass too."""
    good: set[str] = set()
    for name, reads in MODEL_READS.items():
        if name in failed and not failed[name] and good.issuperset(reads):
            good.add(name)
    return good


def models_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all models, check them, and let readers move on to those that pass; the others keep their last released table."""
    folder, built = build_models(spark, source_dir)
    failed = dict.fromkeys(built, 0)
    for row in run_checks(built, [c for c in DECLARED_SUITE if c.table in built]).where("status = 'fail'").collect():
        failed[row["table_name"]] += 1
    published = passing(failed)
    counts = reduce(DataFrame.unionByName, [df.agg(F.lit(n).alias("model_name"), F.count("*").alias("row_count")) for n, df in built.items()])
    outcome = counts.withColumns({"failed_checks": F.element_at(F.create_map(*[F.lit(x) for n, k in failed.items() for x in (n, k)]), F.col("model_name")).cast("long"),
                                  "published": F.col("model_name").isin(*published)})
    outcome.write.parquet(f"{folder}/_release_report")
    switch_models(spark, source_dir, folder, built, [n for n in MODEL_READS if n in published])
    return spark.read.parquet(f"{folder}/_release_report")


# First columns of the hourly raw table; the rest were added later.
HOURLY_FIRST_COLUMNS = ("time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "latitude",
                        "longitude", "inserted_at")


def landing_schema_widen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the hourly raw table with its first columns, load the first
    written hourly rows into it, then widen it to the current schema. Once the
    table is wide, later loads fill all columns; rows loaded before read NULL in
    the new ones. Returns the table read with the current schema."""
    path = f"{warehouse_dir(spark, source_dir)}/raw/weather_hourly_widened"
    first = WEATHER_HOURLY_COLUMNS
    if not table_exists(spark, path):
        first = T.StructType([f for f in WEATHER_HOURLY_COLUMNS.fields if f.name in HOURLY_FIRST_COLUMNS])
    ensure_table(spark, path, first)
    landed = read_table(spark, source_dir, "weather_hourly")
    load_insert_missing(spark, path, first, landed, ["time", "latitude", "longitude"], ["inserted_at", "load_seq"],
                        required=["inserted_at"])
    ensure_table(spark, path, WEATHER_HOURLY_COLUMNS)
    return spark.read.schema(WEATHER_HOURLY_COLUMNS).parquet(path)
