"""Game activity: app details snapshots and concurrent-player series.

Models (pure functions of DataFrames):

- ``settle_app_snapshots`` / ``settle_player_counts``: last write wins per key.
- ``current_app_details``: latest snapshot per app, kept only when it succeeded.
- ``last_good_app_details``: latest *successful* snapshot per app.
- ``monthly_players``: exact monthly mean, peak, minimum and sample count.
- ``focus_games`` / ``focus_monthly`` / ``catalog_monthly``: joins of the two.
- ``peak_month`` and ``approx_median_players``: per-app and per-month extras.

Jobs take ``(spark, source_dir)``, read ``app_snapshots`` and ``player_counts``
from the folder and write their tables under the session's warehouse folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.json import json_int, json_text
from riverbed.operators.aggregate import exact_mean_2dp, rollup_monthly
from riverbed.operators.load import materialize, publish_model
from riverbed.operators.settle import keep_latest, last_written
from riverbed.operators.transform import attach_metrics, keep_keys
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

# App ids of the focus report, independent of the list of apps to fetch.
FOCUS_APP_IDS = (10, 562810, 2383760)
# Series source whose points count toward the monthly figures.
SERIES_SOURCE = "steamcharts"

SNAPSHOT_KEYS = ["appid"]
SERIES_KEYS = ["source", "appid", "observed_at"]

DETAIL_COLUMNS = [
    "app_id", "app_name", "app_type", "is_free", "required_age", "price_initial_cents", "price_final_cents",
    "discount_percent", "price_currency", "status_code", "developers", "publishers", "categories", "genres",
    "release_date", "payload", "ingested_at",
]
MONTHLY_JOINED_COLUMNS = [
    "app_id", "app_name", "app_type", "is_free", "price_currency", "price_final_cents", "month",
    "avg_concurrent_players", "peak_concurrent_players", "samples_in_month",
]


def settle_app_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keyed app details: per appid the snapshot with the greatest ingested_at,
    then load_seq; every column copied, failures included."""
    return last_written(snapshots, SNAPSHOT_KEYS)


def settle_player_counts(points: DataFrame) -> DataFrame:
    """Keyed player series: per (source, appid, observed_at) the last-written point."""
    return last_written(points, SERIES_KEYS)


def typed_details(details: DataFrame) -> DataFrame:
    """Typed projection of app detail rows, with price fields out of
    ``price_overview`` (integers or integer text; fractions fail the job)."""
    po = F.col("price_overview")
    return details.select(
        F.col("appid").cast("bigint").alias("app_id"),
        F.col("name").alias("app_name"),
        F.col("type").alias("app_type"),
        F.coalesce(F.col("is_free"), F.lit(False)).alias("is_free"),
        F.col("required_age").cast("int").alias("required_age"),
        json_int(po, "initial").alias("price_initial_cents"),
        json_int(po, "final").alias("price_final_cents"),
        json_int(po, "discount_percent").alias("discount_percent"),
        json_text(po, "currency").alias("price_currency"),
        "status_code", "developers", "publishers", "categories", "genres", "release_date", "payload",
        "ingested_at",
    )


def current_app_details(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot per app, kept only if that fetch succeeded: an app whose
    latest fetch failed has no row."""
    latest = keep_latest(snapshots, SNAPSHOT_KEYS, ["ingested_at", "load_seq"])
    return details_from_keyed(latest)


def details_from_keyed(keyed: DataFrame) -> DataFrame:
    """Current app details from the keyed app details table (latest per app)."""
    return typed_details(keyed.filter(F.col("success") == F.lit(True)))


def last_good_app_details(snapshots: DataFrame) -> DataFrame:
    """Latest successful snapshot per app, surviving later failed fetches."""
    good = snapshots.filter(F.col("success") == F.lit(True))
    return typed_details(keep_latest(good, SNAPSHOT_KEYS, ["ingested_at", "load_seq"]))


def monthly_players(points: DataFrame, source: str = SERIES_SOURCE) -> DataFrame:
    """Per app and UTC month of the settled series of ``source``: exact mean of
    non-NULL counts (2 places, half away from zero), peak, minimum and the row
    count, NULL counts included."""
    settled = settle_player_counts(points.filter(F.col("source") == F.lit(source)))
    return monthly_from_settled(settled, source)


def monthly_from_settled(series: DataFrame, source: str = SERIES_SOURCE) -> DataFrame:
    """Monthly figures from the keyed player series table."""
    kept = series.filter(F.col("source") == F.lit(source))
    return rollup_monthly(kept, "appid", "observed_at", "concurrent_players")


def focus_games(details: DataFrame, app_ids: Sequence[int] = FOCUS_APP_IDS) -> DataFrame:
    """Current app details of the focus apps."""
    return keep_keys(details, "app_id", app_ids)


def _join_monthly(apps: DataFrame, monthly: DataFrame, small_apps: bool) -> DataFrame:
    """``small_apps`` holds at most one row per listed id: a bounded side,
    safe to broadcast."""
    apps = apps.select("app_id", "app_name", "app_type", "is_free", "price_currency", "price_final_cents")
    return attach_metrics(apps, monthly, "app_id", small_catalog=small_apps).select(*MONTHLY_JOINED_COLUMNS)


def focus_monthly(snapshots: DataFrame, points: DataFrame, app_ids: Sequence[int] = FOCUS_APP_IDS) -> DataFrame:
    """Monthly figures with name, type and price for the focus apps; apps
    without samples vanish."""
    apps = focus_games(current_app_details(snapshots), app_ids)
    monthly = monthly_players(points).filter(F.col("app_id").isin(*[int(a) for a in app_ids]))
    return _join_monthly(apps, monthly, small_apps=True)


def focus_monthly_from_models(focus: DataFrame, monthly: DataFrame, small_focus: bool = False) -> DataFrame:
    """The focus monthly model from the focus games and monthly players models.
    Pass ``small_focus`` only for a model of bounded size; otherwise Spark chooses the join."""
    return _join_monthly(focus, monthly, small_apps=small_focus)


def catalog_monthly(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Monthly figures joined to current details for every app whose latest
    snapshot succeeded."""
    return _join_monthly(current_app_details(snapshots), monthly_players(points), small_apps=False)


def peak_month(points: DataFrame, source: str = SERIES_SOURCE) -> DataFrame:
    """Per app: the month of its greatest count (earliest on ties), that count,
    and the number of distinct months with a count."""
    settled = settle_player_counts(points.filter(F.col("source") == F.lit(source)))
    counted = settled.filter(F.col("concurrent_players").isNotNull())
    per_month = counted.groupBy(
        F.col("appid").alias("app_id"), F.trunc(F.to_date("observed_at"), "month").alias("month")
    ).agg(F.max("concurrent_players").alias("peak"))
    return per_month.groupBy("app_id").agg(
        F.min_by("month", F.struct(F.negative(F.col("peak")), F.col("month"))).alias("month"),
        F.max("peak").alias("peak_concurrent_players"),
        F.count(F.lit(1)).alias("months_observed"),
    )


def approx_median_players(points: DataFrame, source: str = SERIES_SOURCE, accuracy: int = 10000) -> DataFrame:
    """Approximate median count per app and month (an actual count whose rank
    is within n/accuracy of the middle) and the exact number of counts."""
    settled = settle_player_counts(points.filter(F.col("source") == F.lit(source)))
    counted = settled.filter(F.col("concurrent_players").isNotNull())
    return counted.groupBy(
        F.col("appid").alias("app_id"), F.trunc(F.to_date("observed_at"), "month").alias("month")
    ).agg(
        F.percentile_approx("concurrent_players", 0.5, accuracy).alias("median_players"),
        F.count(F.lit(1)).alias("samples"),
    )


def price_changes(snapshots: DataFrame, period: str = "day") -> DataFrame:
    """Every successful snapshot whose final price or currency differs from
    the app's previous successful snapshot (by ingested_at, then load_seq).

    An app may hold a large share of all snapshots, so ordering is split by
    ``period`` (day or month of ingested_at): rows are compared with their
    predecessor inside each (app, period), and the first row of a period with
    the last row of the app's previous non-empty period, taken from a small
    per-period table. No task has to sort all snapshots of one app."""
    po = F.col("price_overview")
    rows = snapshots.filter(F.col("success") == F.lit(True)).select(
        "appid", "ingested_at", "load_seq",
        F.date_trunc(period, "ingested_at").alias("period"),
        F.struct(json_int(po, "final").alias("final"), json_text(po, "currency").alias("currency")).alias("price"))
    order = [F.col("ingested_at"), F.col("load_seq")]
    inside = Window.partitionBy("appid", "period").orderBy(*order)
    rows = rows.withColumn("previous", F.lag("price").over(inside)).withColumn(
        "first_of_period", F.row_number().over(inside) == 1)
    lasts = rows.groupBy("appid", "period").agg(
        F.max_by("price", F.struct(*order)).alias("last_price"))
    across = Window.partitionBy("appid").orderBy("period")
    boundaries = lasts.select("appid", "period", F.lag("last_price").over(across).alias("carried"))
    joined = rows.join(boundaries, ["appid", "period"], "left").withColumn(
        "previous", F.when(F.col("first_of_period"), F.col("carried")).otherwise(F.col("previous")))
    changed = joined.filter(F.col("previous").isNotNull() & ~F.col("previous").eqNullSafe(F.col("price")))
    return changed.select(
        F.col("appid").alias("app_id"), F.col("ingested_at").alias("changed_at"),
        F.col("previous.final").alias("previous_final_cents"), F.col("price.final").alias("price_final_cents"),
        F.col("previous.currency").alias("previous_currency"), F.col("price.currency").alias("price_currency"))


def price_period_players(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Per app and period of unchanged price, the players while that price was in force.

    An app's period starts are few, so each point finds its own among them after a plain
    join by app; points are then counted per period before anything else is shuffled."""
    good = keep_latest(snapshots.filter(F.col("success") == F.lit(True)), ["appid", "ingested_at"], ["load_seq"])
    first = good.groupBy(F.col("appid").alias("app_id")).agg(F.min("ingested_at").alias("valid_from"), F.min_by("price_overview", "ingested_at").alias("po"))
    starts = first.select("app_id", "valid_from", json_int(F.col("po"), "final").alias("price_final_cents"), json_text(F.col("po"), "currency").alias("price_currency"))
    starts = starts.unionByName(price_changes(good).select("app_id", F.col("changed_at").alias("valid_from"), "price_final_cents", "price_currency"))
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("app_id").orderBy("valid_from")))
    settled = settle_player_counts(points.filter(F.col("source") == F.lit(SERIES_SOURCE)))
    known = periods.groupBy(F.col("app_id").alias("appid")).agg(F.collect_list("valid_from").alias("starts"))
    placed = settled.join(known, "appid").withColumn("valid_from", F.array_max(F.filter("starts", lambda at: at <= F.col("observed_at"))))
    players = placed.filter(F.col("valid_from").isNotNull()).groupBy(F.col("appid").alias("app_id"), "valid_from").agg(
        F.count("*").alias("samples"), exact_mean_2dp(F.col("concurrent_players")).alias("avg_concurrent_players"),
        F.max("concurrent_players").alias("peak_concurrent_players"))
    return periods.join(players, ["app_id", "valid_from"], "left").select(
        "app_id", "valid_from", "valid_to", "price_final_cents", "price_currency", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        "avg_concurrent_players", "peak_concurrent_players")


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "app_snapshots"), read_table(spark, source_dir, "player_counts")


def _model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/models/{name}"


def _raw_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/raw/{name}"


def game_monthly_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the monthly players model and check app_id and month not null."""
    _, points = _inputs(spark, source_dir)
    return publish_model(monthly_players(points), _model_path(spark, source_dir, "game_monthly_players"),
                         "game_monthly_players", [("app_id", "not_null"), ("month", "not_null")])


def game_app_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current app details model; check app_id, app_name not null and app_id unique."""
    snapshots, _ = _inputs(spark, source_dir)
    return publish_model(current_app_details(snapshots), _model_path(spark, source_dir, "game_app_details"),
                         "game_app_details",
                         [("app_id", "not_null"), ("app_name", "not_null"), ("app_id", "unique")])


def game_focus_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the focus games model; check app_id not null and unique."""
    snapshots, _ = _inputs(spark, source_dir)
    return publish_model(focus_games(current_app_details(snapshots)),
                         _model_path(spark, source_dir, "game_focus_games"), "game_focus_games",
                         [("app_id", "not_null"), ("app_id", "unique")])


def game_focus_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the focus monthly model; check app_id not null."""
    snapshots, points = _inputs(spark, source_dir)
    return publish_model(focus_monthly(snapshots, points), _model_path(spark, source_dir, "game_focus_monthly"),
                         "game_focus_monthly", [("app_id", "not_null")])


def game_catalog_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly figures for every app with a successful latest snapshot."""
    snapshots, points = _inputs(spark, source_dir)
    return catalog_monthly(snapshots, points)


def game_last_good_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last successful details per app."""
    snapshots, _ = _inputs(spark, source_dir)
    return last_good_app_details(snapshots)


def game_peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak month per app."""
    _, points = _inputs(spark, source_dir)
    return peak_month(points)


def monthly_players_approx_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median players per app and month."""
    _, points = _inputs(spark, source_dir)
    return approx_median_players(points)


def game_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price changes between consecutive successful snapshots of each app."""
    snapshots, _ = _inputs(spark, source_dir)
    return price_changes(snapshots)


def app_details_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the keyed app details raw table from the snapshot landing.

    The table is a function of the whole landing, so a rerun after a stop
    writes the same table."""
    snapshots, _ = _inputs(spark, source_dir)
    return materialize(settle_app_snapshots(snapshots), _raw_path(spark, source_dir, "app_details"))


def player_counts_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the keyed player series raw table from the series landing."""
    _, points = _inputs(spark, source_dir)
    path = _raw_path(spark, source_dir, "player_series")
    return materialize(settle_player_counts(points), path)


def game_price_period_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players of each app in every period of unchanged price."""
    return price_period_players(*_inputs(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SETTLED_SERIES_SQL = """
settled AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, appid, observed_at
                                 ORDER BY ingested_at DESC, load_seq DESC) AS rn
    FROM player_counts) WHERE rn = 1
)"""

_MONTHLY_SQL = """
monthly AS (
  SELECT appid AS app_id,
         CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month,
         CASE WHEN count(concurrent_players) = 0 THEN NULL ELSE
           CAST(CAST(sign(sum(concurrent_players)) * ((200 * abs(sum(concurrent_players)) + count(concurrent_players))
                // (2 * count(concurrent_players))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END
           AS avg_concurrent_players,
         max(concurrent_players) AS peak_concurrent_players,
         min(concurrent_players) AS min_concurrent_players,
         count(*) AS samples_in_month
  FROM settled WHERE source = 'steamcharts'
  GROUP BY 1, 2
)"""

_CURRENT_DETAILS_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY ingested_at DESC, load_seq DESC) AS rn
    FROM app_snapshots) WHERE rn = 1
),
details AS (
  SELECT appid AS app_id, name AS app_name, type AS app_type, coalesce(is_free, false) AS is_free,
         required_age,
         CAST(json_extract_string(price_overview, '$.initial') AS INTEGER) AS price_initial_cents,
         CAST(json_extract_string(price_overview, '$.final') AS INTEGER) AS price_final_cents,
         CAST(json_extract_string(price_overview, '$.discount_percent') AS INTEGER) AS discount_percent,
         json_extract_string(price_overview, '$.currency') AS price_currency,
         status_code, developers, publishers, categories, genres, release_date, payload, ingested_at
  FROM latest WHERE success
)"""

MONTHLY_PLAYERS_SQL = f"WITH {_SETTLED_SERIES_SQL}, {_MONTHLY_SQL} SELECT * FROM monthly"

CURRENT_APP_DETAILS_SQL = f"WITH {_CURRENT_DETAILS_SQL} SELECT * FROM details"

FOCUS_GAMES_SQL = f"WITH {_CURRENT_DETAILS_SQL} SELECT * FROM details WHERE app_id IN (10, 562810, 2383760)"

FOCUS_MONTHLY_SQL = f"""WITH {_SETTLED_SERIES_SQL}, {_MONTHLY_SQL}, {_CURRENT_DETAILS_SQL}
SELECT d.app_id, d.app_name, d.app_type, d.is_free, d.price_currency, d.price_final_cents,
       m.month, m.avg_concurrent_players, m.peak_concurrent_players, m.samples_in_month
FROM monthly m JOIN details d ON m.app_id = d.app_id
WHERE d.app_id IN (10, 562810, 2383760)"""

CATALOG_MONTHLY_SQL = f"""WITH {_SETTLED_SERIES_SQL}, {_MONTHLY_SQL}, {_CURRENT_DETAILS_SQL}
SELECT d.app_id, d.app_name, d.app_type, d.is_free, d.price_currency, d.price_final_cents,
       m.month, m.avg_concurrent_players, m.peak_concurrent_players, m.samples_in_month
FROM monthly m JOIN details d ON m.app_id = d.app_id"""

LAST_GOOD_DETAILS_SQL = CURRENT_APP_DETAILS_SQL.replace(
    "FROM app_snapshots) WHERE rn = 1", "FROM app_snapshots WHERE success) WHERE rn = 1")

PEAK_MONTH_SQL = f"""WITH {_SETTLED_SERIES_SQL},
per_month AS (
  SELECT appid AS app_id, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month,
         max(concurrent_players) AS peak
  FROM settled WHERE source = 'steamcharts' AND concurrent_players IS NOT NULL GROUP BY 1, 2
)
SELECT app_id, arg_min(month, (-peak, month)) AS month, max(peak) AS peak_concurrent_players,
       count(*) AS months_observed
FROM per_month GROUP BY app_id"""

APP_DETAILS_LOAD_SQL = """
SELECT appid, success, status_code, type, name, is_free, required_age, price_overview, developers, publishers,
       categories, genres, release_date, payload, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY appid ORDER BY ingested_at DESC, load_seq DESC) AS rn
      FROM app_snapshots) WHERE rn = 1"""

PLAYER_COUNTS_LOAD_SQL = f"""WITH {_SETTLED_SERIES_SQL}
SELECT source, appid, observed_at, concurrent_players, ingested_at FROM settled"""

PRICE_CHANGES_SQL = """
WITH good AS (
  SELECT appid, ingested_at, load_seq,
         CAST(json_extract_string(price_overview, '$.final') AS INTEGER) AS final,
         json_extract_string(price_overview, '$.currency') AS currency
  FROM app_snapshots WHERE success),
ordered AS (
  SELECT *, lag(final) OVER w AS previous_final, lag(currency) OVER w AS previous_currency,
         row_number() OVER w AS n
  FROM good WINDOW w AS (PARTITION BY appid ORDER BY ingested_at, load_seq))
SELECT appid AS app_id, ingested_at AS changed_at, previous_final AS previous_final_cents,
       final AS price_final_cents, previous_currency, currency AS price_currency
FROM ordered
WHERE n > 1 AND (previous_final IS DISTINCT FROM final OR previous_currency IS DISTINCT FROM currency)"""


SNAPSHOT_FRESHNESS_SQL = """
SELECT appid AS app_id, max(ingested_at) AS latest_fetch_at, max(ingested_at) FILTER (success) AS latest_success_at,
       CAST(floor((epoch_us(max(ingested_at)) - epoch_us(max(ingested_at) FILTER (success))) / 1000000) AS BIGINT) AS age_seconds
FROM app_snapshots GROUP BY appid
"""


def game_snapshot_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per app: how old its latest successful snapshot is at its latest fetch."""
    snapshots = read_table(spark, source_dir, "app_snapshots")
    latest = snapshots.groupBy(F.col("appid").alias("app_id")).agg(
        F.max("ingested_at").alias("latest_fetch_at"), F.max(F.when(F.col("success"), F.col("ingested_at"))).alias("latest_success_at"))
    age = F.floor((F.unix_micros("latest_fetch_at") - F.unix_micros("latest_success_at")) / 1_000_000)
    return latest.withColumn("age_seconds", age.cast("bigint"))


PRICE_PERIOD_PLAYERS_SQL = f"""WITH {_SETTLED_SERIES_SQL},
good AS (
  SELECT appid, ingested_at, CAST(json_extract_string(price_overview, '$.final') AS INTEGER) AS final,
         json_extract_string(price_overview, '$.currency') AS currency
  FROM app_snapshots WHERE success QUALIFY row_number() OVER (PARTITION BY appid, ingested_at ORDER BY load_seq DESC) = 1),
changes AS (
  SELECT * FROM good WINDOW w AS (PARTITION BY appid ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR lag(final) OVER w IS DISTINCT FROM final OR lag(currency) OVER w IS DISTINCT FROM currency),
periods AS (SELECT *, lead(ingested_at) OVER (PARTITION BY appid ORDER BY ingested_at) AS valid_to FROM changes)
SELECT p.appid AS app_id, p.ingested_at AS valid_from, valid_to, final AS price_final_cents, currency AS price_currency,
       count(s.appid) AS samples,
       CASE WHEN count(concurrent_players) > 0 THEN CAST(CAST((200 * sum(concurrent_players) + count(concurrent_players))
         // (2 * count(concurrent_players)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS avg_concurrent_players,
       max(concurrent_players) AS peak_concurrent_players
FROM periods p LEFT JOIN settled s ON s.appid = p.appid AND s.source = 'steamcharts' AND s.observed_at >= p.ingested_at
     AND (valid_to IS NULL OR s.observed_at < valid_to)
GROUP BY ALL"""
