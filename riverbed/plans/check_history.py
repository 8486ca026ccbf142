"""Which declared checks failed at the end of every day of loading.

A run reads only rows that landed since the last one. It keeps what the checks need of them
(``EVIDENCE``): of weather the rows that lack a key column, of player counts the first load
of each app and month, of app snapshots the last of each app and day, and of creatures the
settled rows. Evidence can be merged in any order and twice, so a run that is repeated or
that reads a day again changes nothing.

From the evidence follows from which day until which day every model row that a check
looks at was there (``model_spans``); ``operators.checks`` turns that into the report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.logic import POWER_DEFAULT, POWER_TIERS, row_total, tier
from riverbed.operators.batches import compact, publish, read_published
from riverbed.operators.checks import failures_over_time
from riverbed.operators.settle import keep_first, keep_latest
from riverbed.operators.transform import keep_keys
from riverbed.plans.creatures import SETTLE_KEYS, STAT_COLUMNS
from riverbed.plans.games import FOCUS_APP_IDS, SERIES_SOURCE
from riverbed.plans.quality import DECLARED_SUITE
from riverbed.plans.weather import DAILY_KEYS, HOURLY_KEYS
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

# The checks on tables that have a load time; customers come in files without one.
DATED_SUITE = tuple(c for c in DECLARED_SUITE if c.table != "customer_summary")
LATE_DAYS = 1  # a load may still be writing this long after the time it is stamped with


class Evidence(NamedTuple):
    """What is kept of a landing: its load time, the columns taken, and how taken rows are merged."""
    stamp: str
    take: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _keyless(keys: list[str]) -> Evidence:
    lacking = " OR ".join(f"{k} IS NULL" for k in keys)
    return Evidence("inserted_at", lambda df: df.where(lacking).select(*keys, F.to_date("inserted_at").alias("since")),
                    lambda df: df.groupBy(*keys).agg(F.min("since").alias("since")))


def _settled(table: str, *columns: str) -> Evidence:
    keys = SETTLE_KEYS[table]
    return Evidence("inserted_at", lambda df: df.select(*keys, *columns, "inserted_at", "load_seq"),
                    lambda df: keep_first(df, keys, ["inserted_at", "load_seq"]))


EVIDENCE: dict[str, Evidence] = {
    "weather_hourly": _keyless(HOURLY_KEYS),
    "weather_daily": _keyless(DAILY_KEYS),
    "player_counts": Evidence(
        "ingested_at", lambda df: df.where(F.col("source") == SERIES_SOURCE).select(
            F.col("appid").alias("app_id"), F.trunc(F.to_date("observed_at"), "month").alias("month"), F.to_date("ingested_at").alias("since")),
        lambda df: df.groupBy("app_id", "month").agg(F.min("since").alias("since"))),
    "app_snapshots": Evidence(
        "ingested_at", lambda df: df.select(F.col("appid").alias("app_id"), F.col("name").alias("app_name"), "success",
                                            F.to_date("ingested_at").alias("since"), "ingested_at", "load_seq"),
        lambda df: keep_latest(df, ["app_id", "since"], ["ingested_at", "load_seq"])),
    "creatures": _settled("creatures", "name"),
    "creature_types": _settled("creature_types", "type_name"),
    "creature_stats": _settled("creature_stats", "base_stat"),
    "creature_abilities": _settled("creature_abilities", "ability_name"),
}
DAYS = T.StructType([T.StructField("landing", T.StringType()), T.StructField("load_date", T.DateType())])


def gather_evidence(spark: SparkSession, store: str, landings: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Add what landed since the last run to the evidence in ``store``; returns all evidence and the days of loading.

    Of each landing only rows from the last day read before, less ``LATE_DAYS``, are read."""
    last = dict(read_published(spark, store, "days", DAYS).groupBy("landing").agg(F.date_sub(F.max("load_date"), LATE_DAYS)).collect())
    fresh = {n: landings[n].where(F.col(e.stamp) >= F.lit(last[n]).cast("timestamp")) if n in last else landings[n] for n, e in EVIDENCE.items()}
    days = reduce(DataFrame.unionByName, [
        fresh[n].select(F.lit(n).alias("landing"), F.to_date(e.stamp).alias("load_date")).where("load_date IS NOT NULL").distinct() for n, e in EVIDENCE.items()])
    taken = {n: e.merge(e.take(fresh[n])) for n, e in EVIDENCE.items()}
    publish(spark, store, {"days": days, **taken})
    whole = {n: e.merge(read_published(spark, store, n, taken[n].schema)) for n, e in EVIDENCE.items()}
    known = read_published(spark, store, "days", DAYS).distinct()
    compact(spark, store, {"days": known, **whole})
    return whole, known.select("load_date").distinct()


def _as_of(rows: DataFrame, key: str, figures: Mapping[str, Column]) -> DataFrame:
    """One row per key and day on which it got rows, with aggregates of its rows up to then, and the day of the next."""
    so_far = Window.partitionBy(key).orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.select(key, "since", *[f.over(so_far).alias(name) for name, f in figures.items()]).dropDuplicates([key, "since"])
    return states.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def model_spans(evidence: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per checked table: the columns that checks look at, and the days ``since`` and ``until`` of each row."""
    settled = {n: evidence[n].withColumn("since", F.to_date("inserted_at")) for n in SETTLE_KEYS}
    hourly = evidence["weather_hourly"].withColumns({"observed_at": F.col("time"), "observed_date": F.to_date("time")})
    daily = evidence["weather_daily"].withColumn("observed_date", F.col("date"))
    place_day = ["observed_date", "latitude", "longitude"]

    of_app = Window.partitionBy("app_id").orderBy("since")
    details = evidence["app_snapshots"].withColumn("until", F.lead("since").over(of_app)).where("success").select("app_id", "app_name", "since", "until")
    focus = keep_keys(details, "app_id", FOCUS_APP_IDS)
    months = evidence["player_counts"]
    focus_months = (focus.join(keep_keys(months, "app_id", FOCUS_APP_IDS).withColumnRenamed("since", "counted"), "app_id")
                    .withColumn("since", F.greatest("since", "counted")).where("until IS NULL OR since < until"))

    stat = {c: F.max(F.when(F.col("stat_name") == s, F.col("base_stat"))) for s, c in STAT_COLUMNS.items()}
    total = row_total([F.col(c) for c in STAT_COLUMNS.values()])
    base = settled["creatures"].select(F.col("id").alias("pokemon_id"), F.col("name").alias("pokemon_name"), "since")
    stats = settled["creature_stats"]
    # A creature is in the summary from the day its own row lands, with the stats it has by then.
    parts = base.withColumn("listed", F.lit(True)).unionByName(stats.where("pokemon_id IS NOT NULL"), allowMissingColumns=True)
    summary = _as_of(parts, "pokemon_id", {"pokemon_name": F.max("pokemon_name"), "listed": F.max("listed"), **stat}).where("listed")
    summary = summary.withColumn("total_stats", total).withColumn("power_tier", tier(F.col("total_stats"), POWER_TIERS, POWER_DEFAULT))
    spans = {
        "weather_hourly_model": hourly,
        "weather_daily_model": daily,
        "weather_daily_from_hourly": hourly.groupBy(*place_day).agg(F.min("since").alias("since"), F.count("*").alias("hourly_samples")),
        "weather_daily_quality": daily,
        "game_monthly_players": months,
        "game_app_details": details,
        "game_focus_games": focus,
        "game_focus_monthly": focus_months,
        "creature_base": base,
        "creature_type_slots": _as_of(settled["creature_types"], "pokemon_id", {"primary_type": F.max(F.when(F.col("slot") == 1, F.col("type_name")))}),
        "creature_stat_pivot": _as_of(stats, "pokemon_id", stat).withColumn("total_stats", total),
        "creature_ability_rows": settled["creature_abilities"],
        "creature_summary": summary,
        **settled,
    }
    return {n: df if "until" in df.columns else df.withColumn("until", F.lit(None).cast("date")) for n, df in spans.items()}


def check_history(spark: SparkSession, store: str, landings: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the evidence in ``store`` up to date and report all checks for every day of loading."""
    evidence, days = gather_evidence(spark, store, landings)
    return failures_over_time(model_spans(evidence), DATED_SUITE, days)


def data_test_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of every declared check at the end of each day of loading; reads only newly landed rows."""
    landings = {n: read_table(spark, source_dir, n) for n in EVIDENCE}
    return check_history(spark, f"{warehouse_dir(spark, source_dir)}/history/checks", landings)
