"""Data quality: the declared check suite over the models, and the load
contract of the landed raw tables.

``data_test_report`` builds every model the suite names inside one Spark plan
(identical sub-plans, such as a settled landing used by several models, share
their shuffle) and evaluates all checks, reporting every one even when some fail.

``load_contract_violations`` audits the landings before keyed loading: rows
breaking a rule are written to a quarantine folder, conforming rows to the
conformed folder, in a single pass per table, and the violations are counted
per table and rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.checks import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check, run_checks
from riverbed.operators.settle import first_written
from riverbed.plans import creatures, customers, games, weather
from riverbed.session import runtime_setting, warehouse_dir
from riverbed.sources.tables import read_table


def _suite() -> list[Check]:
    nn = {
        "customer_summary": ["customer_id"],
        "weather_hourly_model": ["observed_at", "observed_date", "latitude", "longitude"],
        "weather_daily_model": ["observed_date", "latitude", "longitude"],
        "weather_daily_from_hourly": ["observed_date", "hourly_samples"],
        "weather_daily_quality": ["observed_date"],
        "game_monthly_players": ["app_id", "month"],
        "game_app_details": ["app_id", "app_name"],
        "game_focus_games": ["app_id"],
        "game_focus_monthly": ["app_id"],
        "creature_base": ["pokemon_id", "pokemon_name"],
        "creature_type_slots": ["pokemon_id", "primary_type"],
        "creature_stat_pivot": ["pokemon_id", "total_stats"],
        "creature_ability_rows": ["pokemon_id"],
        "creature_summary": ["pokemon_id", "pokemon_name", "total_stats", "power_tier"],
        "creatures": ["id", "name"],
        "creature_types": ["pokemon_id", "slot", "type_name"],
        "creature_stats": ["pokemon_id", "stat_name", "base_stat"],
        "creature_abilities": ["pokemon_id", "ability_name"],
    }
    unique = {
        "game_app_details": "app_id", "game_focus_games": "app_id", "creature_base": "pokemon_id",
        "creature_type_slots": "pokemon_id", "creature_stat_pivot": "pokemon_id",
        "creature_summary": "pokemon_id", "creatures": "id",
    }
    suite = [Check(t, c, NOT_NULL) for t, cols in nn.items() for c in cols]
    suite += [Check(t, c, UNIQUE) for t, c in unique.items()]
    suite.append(Check("creature_summary", "power_tier", ACCEPTED_VALUES, creatures.POWER_TIER_VALUES))
    return suite


# The declared suite: 38 not-null, 7 unique and 1 accepted-values check.
DECLARED_SUITE: tuple[Check, ...] = tuple(_suite())


def build_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every model and settled creature table the declared suite names, as lazy frames.

    Models derive from one settled frame per landing. The frames are not
    cached: each check reads only the columns it needs, and caching a whole
    settled landing (wide JSON payloads included) costs more than it saves."""
    t = {n: read_table(spark, source_dir, n) for n in (
        "raw_customers", "weather_hourly", "weather_daily", "app_snapshots", "player_counts",
        "creatures", "creature_types", "creature_stats", "creature_abilities")}
    hourly = weather.settle_hourly(t["weather_hourly"])
    daily = weather.settle_daily(t["weather_daily"])
    series = games.settle_player_counts(t["player_counts"])
    keyed = games.settle_app_snapshots(t["app_snapshots"])
    settled = {n: first_written(t[n], keys) for n, keys in creatures.SETTLE_KEYS.items()}
    details = games.details_from_keyed(keyed)
    monthly = games.monthly_from_settled(series)
    daily_m = weather.daily_from_settled(daily)
    rollup = weather.rollup_from_settled(hourly)
    base = creatures.base_from_settled(settled["creatures"])
    slots = creatures.slots_from_settled(settled["creature_types"])
    pivot = creatures.pivot_from_settled(settled["creature_stats"])
    abilities = creatures.abilities_from_settled(settled["creature_abilities"])
    focus = games.focus_games(details)
    models = {
        "customer_summary": customers.summary(t["raw_customers"]),
        "weather_hourly_model": weather.hourly_from_settled(hourly),
        "weather_daily_model": daily_m,
        "weather_daily_from_hourly": rollup,
        "weather_daily_quality": weather.quality_from_models(daily_m, rollup),
        "game_monthly_players": monthly,
        "game_app_details": details,
        "game_focus_games": focus,
        "game_focus_monthly": games.focus_monthly_from_models(focus, monthly),
        "creature_base": base,
        "creature_type_slots": slots,
        "creature_stat_pivot": pivot,
        "creature_ability_rows": abilities,
        "creature_summary": creatures.summary_from_models(base, slots, pivot, abilities),
        **settled,
    }
    return models


def data_test_report(spark: SparkSession, source_dir: str, suite: Sequence[Check] = DECLARED_SUITE) -> DataFrame:
    """One row per check with its failure count and pass/fail status."""
    return run_checks(build_models(spark, source_dir), suite)


# ---------------------------------------------------------------- load contract

OUTCOMES = ("conforming", "quarantined")


def load_rules() -> dict[str, dict[str, Column]]:
    """Per landing: rule name -> condition a violating row meets. Rows breaking a
    rule are set apart, except for the rules in ``repairs()``, fixed on load."""
    return {
        "weather_hourly": {
            "key_null": F.col("time").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()},
        "weather_daily": {
            "key_null": F.col("date").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()},
        "creatures": {
            "name_null": F.col("name").isNull(),
            "name_too_long": F.char_length("name") > 100},
        "creature_types": {"type_name_too_long": F.char_length("type_name") > 50},
        "creature_stats": {"stat_name_too_long": F.char_length("stat_name") > 50},
        "creature_abilities": {
            "ability_name_too_long": F.char_length("ability_name") > 100,
            "is_hidden_null": F.col("is_hidden").isNull()},
    }


def repairs() -> dict[str, dict[str, tuple[str, Column]]]:
    """Rules whose rows are repaired instead of set apart: column and fill value."""
    return {"creature_abilities": {"is_hidden_null": ("is_hidden", F.lit(False))}}


def _audit(df: DataFrame, rules: Mapping[str, Column], repaired: Mapping[str, tuple[str, Column]]) -> DataFrame:
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda r: r.isNotNull())
    marked = df.withColumn("violations", broken)
    quarantining = [n for n in rules if n not in repaired]
    bad = F.arrays_overlap(F.col("violations"), F.array(*[F.lit(n) for n in quarantining])) if quarantining \
        else F.lit(False)
    conforming, quarantined = OUTCOMES
    marked = marked.withColumn("load_outcome", F.when(F.coalesce(bad, F.lit(False)), quarantined).otherwise(conforming))
    for name, (column, value) in repaired.items():
        marked = marked.withColumn(column, F.when(F.array_contains("violations", name), value)
                                   .otherwise(F.col(column)))
    return marked


def load_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per landing and rule (zeros included). Writes each landing,
    split into ``conforming`` and ``quarantined`` rows, under ``<warehouse>/audit``.

    The counts are observed while each landing is written, so every landing
    is read once. A task keeps a file open for each outcome instead of sorting
    its rows by it, so its memory does not grow with the landing."""
    base = f"{warehouse_dir(spark, source_dir)}/audit"
    fixes = repairs()

    def audit(item: tuple[str, dict[str, Column]]) -> list[tuple[str, str, int]]:
        table, rules = item
        audited = _audit(read_table(spark, source_dir, table), rules, fixes.get(table, {}))
        seen = Observation(f"audit_{table}")
        observed = audited.observe(seen, *[F.count_if(F.array_contains("violations", r)).alias(r) for r in rules])
        observed.write.mode("overwrite").partitionBy("load_outcome").parquet(f"{base}/{table}")
        found = seen.get
        return [(table, r, int(found[r])) for r in rules]

    # The landings are independent: audit them side by side.
    with runtime_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(OUTCOMES))), ThreadPoolExecutor(max_workers=4) as pool:
        counts = [row for rows in pool.map(audit, load_rules().items()) for row in rows]
    return spark.createDataFrame(counts, "table_name string, rule string, violations bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MODEL_SQL = {
    "customer_summary": customers.CUSTOMER_SUMMARY_SQL,
    "weather_hourly_model": weather.HOURLY_MODEL_SQL,
    "weather_daily_model": weather.DAILY_MODEL_SQL,
    "weather_daily_from_hourly": weather.DAILY_FROM_HOURLY_SQL,
    "weather_daily_quality": weather.DAILY_QUALITY_SQL,
    "game_monthly_players": games.MONTHLY_PLAYERS_SQL,
    "game_app_details": games.CURRENT_APP_DETAILS_SQL,
    "game_focus_games": games.FOCUS_GAMES_SQL,
    "game_focus_monthly": games.FOCUS_MONTHLY_SQL,
    "creature_base": creatures.BASE_SQL,
    "creature_type_slots": creatures.TYPE_SLOTS_SQL,
    "creature_stat_pivot": creatures.STAT_PIVOT_SQL,
    "creature_ability_rows": creatures.ABILITY_ROWS_SQL,
    "creature_summary": creatures.SUMMARY_SQL,
    "creatures": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at, load_seq) "
                 "AS rn FROM creatures) WHERE rn = 1",
    "creature_types": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, slot ORDER BY "
                      "inserted_at, load_seq) AS rn FROM creature_types) WHERE rn = 1",
    "creature_stats": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, stat_name ORDER BY "
                      "inserted_at, load_seq) AS rn FROM creature_stats) WHERE rn = 1",
    "creature_abilities": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, slot ORDER BY "
                          "inserted_at, load_seq) AS rn FROM creature_abilities) WHERE rn = 1",
}


def _check_sql(c: Check) -> str:
    src = f"({_MODEL_SQL[c.table]}) AS m"
    if c.kind == NOT_NULL:
        failures = f"(SELECT count(*) FROM {src} WHERE {c.column} IS NULL)"
    elif c.kind == UNIQUE:
        failures = (f"(SELECT count(*) FROM (SELECT {c.column} FROM {src} WHERE {c.column} IS NOT NULL "
                    f"GROUP BY {c.column} HAVING count(*) > 1))")
    else:
        values = ", ".join("'" + v + "'" for v in c.values)
        failures = f"(SELECT count(DISTINCT {c.column}) FROM {src} WHERE {c.column} NOT IN ({values}))"
    return (f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
            f"CAST({failures} AS BIGINT) AS failures")


DATA_TEST_REPORT_SQL = ("SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
                        + "\nUNION ALL\n".join(_check_sql(c) for c in DECLARED_SUITE) + ")")

LOAD_CONTRACT_VIOLATIONS_SQL = """
SELECT 'weather_hourly' AS table_name, 'key_null' AS rule,
       count(*) FILTER (WHERE time IS NULL OR latitude IS NULL OR longitude IS NULL) AS violations FROM weather_hourly
UNION ALL SELECT 'weather_daily', 'key_null',
       count(*) FILTER (WHERE date IS NULL OR latitude IS NULL OR longitude IS NULL) FROM weather_daily
UNION ALL SELECT 'creatures', 'name_null', count(*) FILTER (WHERE name IS NULL) FROM creatures
UNION ALL SELECT 'creatures', 'name_too_long', count(*) FILTER (WHERE length(name) > 100) FROM creatures
UNION ALL SELECT 'creature_types', 'type_name_too_long', count(*) FILTER (WHERE length(type_name) > 50)
       FROM creature_types
UNION ALL SELECT 'creature_stats', 'stat_name_too_long', count(*) FILTER (WHERE length(stat_name) > 50)
       FROM creature_stats
UNION ALL SELECT 'creature_abilities', 'ability_name_too_long', count(*) FILTER (WHERE length(ability_name) > 100)
       FROM creature_abilities
UNION ALL SELECT 'creature_abilities', 'is_hidden_null', count(*) FILTER (WHERE is_hidden IS NULL)
       FROM creature_abilities"""
