"""Creatures: a parent table and three child tables, first write wins.

Each landing is settled per key (smallest ``inserted_at``, then ``load_seq``)
before it is shaped. The child tables are pivoted or aggregated per creature
*before* they are joined to the parents, so no join fans out, and all four
joins share the key ``pokemon_id`` so Spark shuffles each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.logic import (POWER_DEFAULT, POWER_TIERS, SPEED_DEFAULT, SPEED_TIERS, combine_labels,
                                      dominance, row_total, tier)
from riverbed.operators.aggregate import pivot_max, summarize_children
from riverbed.operators.load import publish_model
from riverbed.operators.normalize import expand_listing
from riverbed.operators.settle import first_written
from riverbed.operators.transform import enrich, project_typed
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

# Stat names of the landing and the model columns they become.
STAT_COLUMNS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special-attack": "special_attack",
    "special-defense": "special_defense",
    "speed": "speed",
}
TYPE_SLOTS = {1: "primary_type", 2: "secondary_type"}
NAME_LIMIT = 100
POWER_TIER_VALUES = ("Legendary", "Strong", "Average", "Weak")


SETTLE_KEYS = {
    "creatures": ["id"],
    "creature_types": ["pokemon_id", "slot"],
    "creature_stats": ["pokemon_id", "stat_name"],
    "creature_abilities": ["pokemon_id", "slot"],
}


def base_model(creatures: DataFrame) -> DataFrame:
    """One typed row per creature; the name is cut to 100 code points."""
    return base_from_settled(first_written(creatures, SETTLE_KEYS["creatures"]))


def base_from_settled(settled: DataFrame) -> DataFrame:
    return project_typed(settled, {
        "pokemon_id": "id",
        "pokemon_name": F.substring("name", 1, NAME_LIMIT),
        "height_decimeters": "height",
        "weight_hectograms": "weight",
        "base_experience": "base_experience",
        "sprite_url": "sprite_front_default",
    })


def type_slots(types: DataFrame) -> DataFrame:
    """Primary and secondary type per creature (slots 1 and 2); other slots
    still give the creature its row."""
    return slots_from_settled(first_written(types, SETTLE_KEYS["creature_types"]))


def slots_from_settled(settled: DataFrame) -> DataFrame:
    return pivot_max(settled, "pokemon_id", "slot", "type_name", TYPE_SLOTS)


def stat_pivot(stats: DataFrame) -> DataFrame:
    """The six named base stats as columns, and their total (NULL if any is missing)."""
    return pivot_from_settled(first_written(stats, SETTLE_KEYS["creature_stats"]))


def pivot_from_settled(settled: DataFrame) -> DataFrame:
    pivoted = pivot_max(settled, "pokemon_id", "stat_name", "base_stat", STAT_COLUMNS)
    return pivoted.withColumn("total_stats", row_total([F.col(c) for c in STAT_COLUMNS.values()]))


def ability_rows(abilities: DataFrame) -> DataFrame:
    """One row per creature and ability slot; a NULL hidden flag is false."""
    return abilities_from_settled(first_written(abilities, SETTLE_KEYS["creature_abilities"]))


def abilities_from_settled(settled: DataFrame) -> DataFrame:
    return settled.select("pokemon_id", "slot", "ability_name",
                          F.coalesce(F.col("is_hidden"), F.lit(False)).alias("is_hidden"))


def classify(df: DataFrame) -> DataFrame:
    """Add the type combination and the rule-based tiers and roles."""
    a, sa = F.col("attack"), F.col("special_attack")
    d, sd = F.col("defense"), F.col("special_defense")
    return (df
            .withColumn("type_combination", combine_labels(F.col("primary_type"), F.col("secondary_type")))
            .withColumn("power_tier", tier(F.col("total_stats"), POWER_TIERS, POWER_DEFAULT))
            .withColumn("attack_style", dominance(a, sa, ("Physical", "Special", "Balanced")))
            .withColumn("battle_role", dominance(a + sa, d + sd, ("Offensive", "Defensive", "Balanced")))
            .withColumn("speed_tier", tier(F.col("speed"), SPEED_TIERS, SPEED_DEFAULT)))


SUMMARY_COLUMNS = [
    "pokemon_id", "pokemon_name", "height_decimeters", "weight_hectograms", "base_experience", "sprite_url",
    "primary_type", "secondary_type", "type_combination", "hp", "attack", "defense", "special_attack",
    "special_defense", "speed", "total_stats", "power_tier", "attack_style", "battle_role", "speed_tier",
    "abilities", "hidden_ability", "ability_count",
]


def summary_from_models(base: DataFrame, slots: DataFrame, pivot: DataFrame, abilities: DataFrame) -> DataFrame:
    """The summary from the four shaped models: abilities are aggregated per
    creature before the joins, so every base row survives exactly once."""
    ab = summarize_children(abilities, "pokemon_id", "ability_name", "slot", "is_hidden")
    ab = ab.select("pokemon_id", F.col("joined").alias("abilities"), F.col("flagged_max").alias("hidden_ability"),
                   F.col("rows").alias("ability_count"))
    joined = enrich(base, [slots, pivot, ab], "pokemon_id")
    return classify(joined).select(*SUMMARY_COLUMNS)


def summary(creatures: DataFrame, types: DataFrame, stats: DataFrame, abilities: DataFrame) -> DataFrame:
    """One enriched row per base creature: types, stats, tiers and roles, and
    its abilities joined in slot order, greatest hidden ability and count."""
    return summary_from_models(base_model(creatures), type_slots(types), stat_pivot(stats), ability_rows(abilities))


def type_combination_counts(creatures: DataFrame, types: DataFrame, stats: DataFrame) -> DataFrame:
    """Number of creatures per type combination and power tier."""
    base = base_model(creatures).select("pokemon_id")
    joined = (base.join(type_slots(types), "pokemon_id", "left")
              .join(stat_pivot(stats).select("pokemon_id", "total_stats"), "pokemon_id", "left"))
    labelled = joined.select(
        combine_labels(F.col("primary_type"), F.col("secondary_type")).alias("type_combination"),
        tier(F.col("total_stats"), POWER_TIERS, POWER_DEFAULT).alias("power_tier"))
    return labelled.groupBy("type_combination", "power_tier").agg(F.count(F.lit(1)).alias("creatures"))


def power_tier_unexpected(summary_df: DataFrame, accepted=POWER_TIER_VALUES) -> DataFrame:
    """Distinct power tiers outside the accepted list, with creature counts; NULL passes."""
    tiers = F.col("power_tier")
    return (summary_df.filter(tiers.isNotNull() & ~tiers.isin(*accepted))
            .groupBy("power_tier").agg(F.count(F.lit(1)).alias("creatures")))


def duplicate_ids(creatures: DataFrame) -> DataFrame:
    """Landed creature ids (not settled) occurring on more than one row; NULL never fails."""
    return (creatures.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, source_dir: str):
    return tuple(read_table(spark, source_dir, n)
                 for n in ("creatures", "creature_types", "creature_stats", "creature_abilities"))


def _model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/models/{name}"


def creature_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the base model; check pokemon_id, pokemon_name not null and pokemon_id unique."""
    creatures, *_ = _inputs(spark, source_dir)
    return publish_model(base_model(creatures), _model_path(spark, source_dir, "creature_base"), "creature_base",
                         [("pokemon_id", "not_null"), ("pokemon_name", "not_null"), ("pokemon_id", "unique")])


def creature_type_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the type slot model; check pokemon_id not null and unique, primary_type not null."""
    _, types, _, _ = _inputs(spark, source_dir)
    return publish_model(type_slots(types), _model_path(spark, source_dir, "creature_type_slots"),
                         "creature_type_slots",
                         [("pokemon_id", "not_null"), ("primary_type", "not_null"), ("pokemon_id", "unique")])


def creature_stat_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stat pivot model; check pokemon_id, total_stats not null and pokemon_id unique."""
    _, _, stats, _ = _inputs(spark, source_dir)
    return publish_model(stat_pivot(stats), _model_path(spark, source_dir, "creature_stat_pivot"),
                         "creature_stat_pivot",
                         [("pokemon_id", "not_null"), ("total_stats", "not_null"), ("pokemon_id", "unique")])


def creature_ability_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the abilities model; check pokemon_id not null."""
    *_, abilities = _inputs(spark, source_dir)
    return publish_model(ability_rows(abilities), _model_path(spark, source_dir, "creature_ability_rows"),
                         "creature_ability_rows", [("pokemon_id", "not_null")])


def creature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the summary model; check pokemon_id, pokemon_name, total_stats, power_tier
    not null, pokemon_id unique and power_tier among the accepted tiers."""
    return publish_model(summary(*_inputs(spark, source_dir)), _model_path(spark, source_dir, "creature_summary"),
                         "creature_summary",
                         [("pokemon_id", "not_null"), ("pokemon_name", "not_null"), ("total_stats", "not_null"),
                          ("power_tier", "not_null"), ("pokemon_id", "unique")],
                         accepted={"power_tier": POWER_TIER_VALUES})


def creature_type_combination_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creatures per type combination and power tier."""
    creatures, types, stats, _ = _inputs(spark, source_dir)
    return type_combination_counts(creatures, types, stats)


def power_tier_unexpected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-values check on the summary's power tier: failing values and counts."""
    return power_tier_unexpected(summary(*_inputs(spark, source_dir)))


def duplicate_creature_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness check on landed creature ids."""
    creatures, *_ = _inputs(spark, source_dir)
    return duplicate_ids(creatures)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SETTLED = """
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at, load_seq) AS rn
                     FROM creatures) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, slot ORDER BY inserted_at, load_seq) AS rn
                     FROM creature_types) WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, stat_name ORDER BY inserted_at, load_seq) AS rn
                     FROM creature_stats) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_id, slot ORDER BY inserted_at, load_seq) AS rn
                     FROM creature_abilities) WHERE rn = 1),
base AS (SELECT id AS pokemon_id, substring(name, 1, 100) AS pokemon_name, height AS height_decimeters,
                weight AS weight_hectograms, base_experience, sprite_front_default AS sprite_url FROM c),
types AS (SELECT pokemon_id, max(CASE WHEN slot = 1 THEN type_name END) AS primary_type,
                 max(CASE WHEN slot = 2 THEN type_name END) AS secondary_type FROM t GROUP BY pokemon_id),
stats AS (SELECT *, hp + attack + defense + special_attack + special_defense + speed AS total_stats FROM (
            SELECT pokemon_id,
                   max(CASE WHEN stat_name = 'hp' THEN base_stat END) AS hp,
                   max(CASE WHEN stat_name = 'attack' THEN base_stat END) AS attack,
                   max(CASE WHEN stat_name = 'defense' THEN base_stat END) AS defense,
                   max(CASE WHEN stat_name = 'special-attack' THEN base_stat END) AS special_attack,
                   max(CASE WHEN stat_name = 'special-defense' THEN base_stat END) AS special_defense,
                   max(CASE WHEN stat_name = 'speed' THEN base_stat END) AS speed
            FROM s GROUP BY pokemon_id)),
abil AS (SELECT pokemon_id, slot, ability_name, coalesce(is_hidden, false) AS is_hidden FROM a)"""

BASE_SQL = f"WITH {_SETTLED} SELECT * FROM base"
TYPE_SLOTS_SQL = f"WITH {_SETTLED} SELECT * FROM types"
STAT_PIVOT_SQL = f"WITH {_SETTLED} SELECT * FROM stats"
ABILITY_ROWS_SQL = f"WITH {_SETTLED} SELECT * FROM abil"

SUMMARY_SQL = f"""WITH {_SETTLED},
ab AS (SELECT pokemon_id, string_agg(ability_name, ', ' ORDER BY slot) AS abilities,
              max(CASE WHEN is_hidden THEN ability_name END) AS hidden_ability, count(*) AS ability_count
       FROM abil GROUP BY pokemon_id)
SELECT b.*, t.primary_type, t.secondary_type,
       CASE WHEN t.secondary_type IS NOT NULL THEN
            CASE WHEN t.primary_type IS NULL THEN NULL ELSE t.primary_type || '/' || t.secondary_type END
            ELSE t.primary_type END AS type_combination,
       s.hp, s.attack, s.defense, s.special_attack, s.special_defense, s.speed, s.total_stats,
       CASE WHEN s.total_stats >= 600 THEN 'Legendary' WHEN s.total_stats >= 500 THEN 'Strong'
            WHEN s.total_stats >= 400 THEN 'Average' ELSE 'Weak' END AS power_tier,
       CASE WHEN s.attack > s.special_attack * 1.2 THEN 'Physical'
            WHEN s.special_attack > s.attack * 1.2 THEN 'Special' ELSE 'Balanced' END AS attack_style,
       CASE WHEN (s.attack + s.special_attack) > (s.defense + s.special_defense) * 1.2 THEN 'Offensive'
            WHEN (s.defense + s.special_defense) > (s.attack + s.special_attack) * 1.2 THEN 'Defensive'
            ELSE 'Balanced' END AS battle_role,
       CASE WHEN s.speed >= 100 THEN 'Very Fast' WHEN s.speed >= 70 THEN 'Fast'
            WHEN s.speed >= 50 THEN 'Average' ELSE 'Slow' END AS speed_tier,
       ab.abilities, ab.hidden_ability, ab.ability_count
FROM base b LEFT JOIN types t ON b.pokemon_id = t.pokemon_id
            LEFT JOIN stats s ON b.pokemon_id = s.pokemon_id
            LEFT JOIN ab ON b.pokemon_id = ab.pokemon_id"""

TYPE_COMBINATION_COUNTS_SQL = f"""WITH {_SETTLED}
SELECT CASE WHEN t.secondary_type IS NOT NULL THEN
            CASE WHEN t.primary_type IS NULL THEN NULL ELSE t.primary_type || '/' || t.secondary_type END
            ELSE t.primary_type END AS type_combination,
       CASE WHEN s.total_stats >= 600 THEN 'Legendary' WHEN s.total_stats >= 500 THEN 'Strong'
            WHEN s.total_stats >= 400 THEN 'Average' ELSE 'Weak' END AS power_tier,
       count(*) AS creatures
FROM base b LEFT JOIN types t ON b.pokemon_id = t.pokemon_id LEFT JOIN stats s ON b.pokemon_id = s.pokemon_id
GROUP BY 1, 2"""

POWER_TIER_UNEXPECTED_SQL = f"""WITH {_SETTLED}
SELECT power_tier, count(*) AS creatures FROM (
  SELECT CASE WHEN s.total_stats >= 600 THEN 'Legendary' WHEN s.total_stats >= 500 THEN 'Strong'
              WHEN s.total_stats >= 400 THEN 'Average' ELSE 'Weak' END AS power_tier
  FROM base b LEFT JOIN stats s ON b.pokemon_id = s.pokemon_id)
WHERE power_tier NOT IN ('Legendary', 'Strong', 'Average', 'Weak') GROUP BY power_tier"""

DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS occurrences FROM creatures WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


FETCH_OUTCOMES_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN attempt > lag(attempt) OVER w THEN 0 ELSE 1 END AS starts
  FROM api_responses WHERE source = 'creature_detail'
  WINDOW w AS (PARTITION BY endpoint ORDER BY fetched_at, response_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY endpoint ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS request,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN len(json_keys(body)) END AS fields
  FROM marked
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, endpoint,
       first(request_key ORDER BY fetched_at, response_id) AS request_key, min(fetched_at) AS requested_at, count(*) AS attempts,
       last(status_code ORDER BY fetched_at, response_id) AS last_status_code,
       CASE WHEN coalesce(bool_or(status_code = 200 AND fields > 0), false) THEN 'succeeded'
            WHEN coalesce(bool_or(attempt >= 3 OR status_code = 200 AND fields = 0), false) THEN 'failed' ELSE 'open' END AS outcome
FROM numbered GROUP BY endpoint, request
"""


def creature_fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creature detail request: the attempts made and the outcome. A request's attempts
    are numbered upwards; an attempt that isn't greater than the one before starts the next request."""
    attempts = read_table(spark, source_dir, "api_responses").filter(F.col("source") == "creature_detail")
    order = Window.partitionBy("endpoint").orderBy("fetched_at", "response_id")
    goes_on = F.coalesce(F.col("attempt") > F.lag("attempt").over(order), F.lit(False))
    fields = F.size(F.json_object_keys("body"))
    answered = F.col("status_code") == 200
    at = F.struct("fetched_at", "response_id")
    requests = attempts.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("request", F.sum("starts").over(order))
    return requests.groupBy("endpoint", "request").agg(
        F.min_by("response_id", at).alias("first_response_id"), F.min_by("request_key", at).alias("request_key"),
        F.min("fetched_at").alias("requested_at"), F.count("*").alias("attempts"), F.max_by("status_code", at).alias("last_status_code"),
        F.coalesce(F.bool_or(answered & (fields > 0)), F.lit(False)).alias("succeeded"),
        F.coalesce(F.bool_or((F.col("attempt") >= 3) | answered & (fields == 0)), F.lit(False)).alias("failed"),
    ).select("first_response_id", "endpoint", "request_key", "requested_at", "attempts", "last_status_code",
             F.when(F.col("succeeded"), "succeeded").when(F.col("failed"), "failed").otherwise("open").alias("outcome"))


FETCH_BACKLOG_SQL = """
WITH listings AS (
  SELECT fetched_at, response_id, body,
         unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS i
  FROM api_responses WHERE source = 'creature_listing' AND status_code = 200 AND json_valid(body)
), listed AS (
  SELECT json_extract_string(body, '$.results[' || i || '].url') AS endpoint,
         last(json_extract_string(body, '$.results[' || i || '].name') ORDER BY fetched_at, response_id, i) AS name
  FROM listings GROUP BY ALL HAVING endpoint IS NOT NULL
), tried AS (
  SELECT endpoint, count(*) AS attempts, max(fetched_at) AS last_attempt_at,
         coalesce(bool_or(status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0), false) AS settled
  FROM api_responses WHERE source = 'creature_detail' GROUP BY endpoint
)
SELECT endpoint, name, coalesce(attempts, 0) AS failed_attempts, last_attempt_at
FROM listed LEFT JOIN tried USING (endpoint) WHERE NOT coalesce(settled, false)
"""


def fetch_backlog(responses: DataFrame) -> DataFrame:
    """Listed creatures without a usable document: the endpoint to request, the name in the
    latest listing, and the failed attempts so far. Both sides are reduced to one row per
    endpoint before they are joined."""
    items = expand_listing(responses, None, keep=("fetched_at", "response_id")).filter(F.col("url").isNotNull())
    listed = items.groupBy(F.col("url").alias("endpoint")).agg(
        F.max_by("name", F.struct("fetched_at", "response_id", "position")).alias("name"))
    usable = (F.col("status_code") == 200) & (F.size(F.json_object_keys("body")) > 0)
    tried = responses.filter(F.col("source") == "creature_detail").groupBy("endpoint").agg(
        F.count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt_at"),
        F.coalesce(F.bool_or(usable), F.lit(False)).alias("settled"))
    return (listed.join(tried, "endpoint", "left").filter(~F.coalesce("settled", F.lit(False)))
            .select("endpoint", "name", F.coalesce("attempts", F.lit(0)).alias("failed_attempts"), "last_attempt_at"))


def creature_fetch_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The creature detail requests that the next run still has to make."""
    return fetch_backlog(read_table(spark, source_dir, "api_responses"))


RETRY_WAITS_SQL = """
WITH tries AS (
  SELECT *, row_number() OVER w AS n, epoch_us(started_at) - epoch_us(lag(finished_at) OVER w) AS wait
  FROM fetch_attempts WHERE source = 'creature_detail' WINDOW w AS (PARTITION BY request_id ORDER BY started_at, attempt_id))
SELECT request_id, first(endpoint ORDER BY n) AS endpoint, count(*) AS attempts, list(wait ORDER BY n) FILTER (WHERE n > 1) AS waits_us,
       count(*) FILTER (WHERE n = 2 AND wait < 1000000 OR n = 3 AND wait < 2000000) AS short_waits, greatest(count(*) - 3, 0) AS extra_attempts
FROM tries GROUP BY request_id HAVING count(*) > 1"""

RETRY_WAITS_US = (1_000_000, 2_000_000)  # the waits that the policy asks for before the second and third attempt


def retry_waits(attempts: DataFrame) -> DataFrame:
    """Per retried request the microseconds between the end of an attempt and the start of the
    next, how many of the policy's waits were too short, and the attempts beyond it."""
    tried = attempts.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("started_at", "attempt_id", "finished_at", "endpoint"))).alias("tries"))
    tries, n = F.col("tries"), F.size("tries")
    waits = F.transform(F.slice(tries, F.lit(2), F.greatest(n - 1, F.lit(0))), lambda t, i: F.unix_micros(t["started_at"]) - F.unix_micros(F.get(tries, i)["finished_at"]))
    found = tried.filter(n > 1).select("request_id", F.get(tries, F.lit(0))["endpoint"].alias("endpoint"), n.cast("long").alias("attempts"), waits.alias("waits_us"))
    short = [F.coalesce((F.get("waits_us", F.lit(i)) < least).cast("long"), F.lit(0)) for i, least in enumerate(RETRY_WAITS_US)]
    return found.withColumns({"short_waits": short[0] + short[1], "extra_attempts": F.greatest(F.col("attempts") - len(RETRY_WAITS_US) - 1, F.lit(0))})


def fetch_retry_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The waits between the attempts of every retried creature detail request."""
    return retry_waits(read_table(spark, source_dir, "fetch_attempts").filter(F.col("source") == "creature_detail"))
