"""Model semantics on hand-built landed rows (made up for the test)."""

import datetime as dt

from riverbed.plans import creatures, weather
from riverbed.sources.tables import LANDING_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def test_daily_rollup_of_null_day_and_unmatched_days(spark):
    hourly = spark.createDataFrame([
        (dt.datetime(2024, 3, 1, h), None, None, None, None, None, None, 1.0, 2.0, None, None, None, T0, 1)
        for h in range(3)] + [
        (dt.datetime(2024, 3, 2, 5), 4.0, 3.0, 50.0, None, 2.0, 1, 1.0, 2.0, None, None, None, T0, 1)],
        LANDING_SCHEMAS["weather_hourly"])
    daily = spark.createDataFrame([
        (dt.date(2024, 3, 1), 9.0, 1.0, 2.0, 1.0, 2.0, None, None, None, T0, 1),
        (dt.date(2024, 3, 3), 9.0, 1.0, 2.0, 1.0, 2.0, None, None, None, T0, 1)], LANDING_SCHEMAS["weather_daily"])
    rollup = {r["observed_date"]: r for r in weather.daily_from_hourly(hourly).collect()}
    null_day = rollup[dt.date(2024, 3, 1)]
    assert null_day["precipitation_sum_from_hourly"] == 0.0
    assert null_day["temperature_2m_max_from_hourly"] is None and null_day["hourly_samples"] == 3
    quality = {r["observed_date"]: r for r in weather.daily_quality(daily, hourly).collect()}
    assert set(quality) == {dt.date(2024, 3, 1), dt.date(2024, 3, 3)}
    assert quality[dt.date(2024, 3, 1)]["delta_precipitation_sum"] == 2.0
    assert quality[dt.date(2024, 3, 1)]["delta_max_temp"] is None
    unmatched = quality[dt.date(2024, 3, 3)]
    assert unmatched["hourly_samples"] is None and unmatched["delta_min_temp"] is None


def test_first_write_wins_even_with_nulls_later(spark):
    rows = [(dt.datetime(2024, 3, 1, 0), 1.0, None, None, None, None, None, 1.0, 2.0, None, None, None, T0, 1),
            (dt.datetime(2024, 3, 1, 0), None, None, None, None, None, None, 1.0, 2.0, None, None, None,
             T0 + dt.timedelta(days=1), 2)]
    hourly = spark.createDataFrame(rows, LANDING_SCHEMAS["weather_hourly"])
    assert [r["temperature_2m"] for r in weather.settle_hourly(hourly).collect()] == [1.0]


def _creature_frames(spark):
    base = spark.createDataFrame([
        (1, "Mon" + "x" * 120, 1, 1, None, None, T0, 1), (2, "Two", 1, 1, 10, None, T0, 1),
        (2, "Later", 1, 1, 10, None, T0 + dt.timedelta(days=1), 2)], LANDING_SCHEMAS["creatures"])
    types = spark.createDataFrame([(1, 2, "fire", T0, 1), (1, 3, "odd", T0, 1), (2, 1, "water", T0, 1)],
                                  LANDING_SCHEMAS["creature_types"])
    names = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]
    stats = spark.createDataFrame([(1, n, 100, 0, T0, 1) for n in names] + [(1, "luck", 999, 0, T0, 1)] +
                                  [(2, n, 60, 0, T0, 1) for n in names if n != "speed"],
                                  LANDING_SCHEMAS["creature_stats"])
    abilities = spark.createDataFrame([(1, 2, "b", True, T0, 1), (1, 1, "z", True, T0, 1), (1, 3, "c", None, T0, 1)],
                                      LANDING_SCHEMAS["creature_abilities"])
    return base, types, stats, abilities


def test_summary_rules(spark):
    got = {r["pokemon_id"]: r for r in creatures.summary(*_creature_frames(spark)).collect()}
    one, two = got[1], got[2]
    assert len(one["pokemon_name"]) == 100
    assert one["primary_type"] is None and one["secondary_type"] == "fire" and one["type_combination"] is None
    assert one["total_stats"] == 600 and one["power_tier"] == "Legendary" and one["speed_tier"] == "Very Fast"
    assert (one["abilities"], one["hidden_ability"], one["ability_count"]) == ("z, b, c", "z", 3)
    assert two["pokemon_name"] == "Two" and two["type_combination"] == "water"
    assert two["total_stats"] is None and two["power_tier"] == "Weak" and two["speed_tier"] == "Slow"
    assert two["attack_style"] == "Balanced"
    assert (two["abilities"], two["hidden_ability"], two["ability_count"]) == (None, None, None)


def test_type_slots_keep_creatures_with_other_slots_only(spark):
    _, types, _, _ = _creature_frames(spark)
    got = {r["pokemon_id"]: (r["primary_type"], r["secondary_type"]) for r in creatures.type_slots(types).collect()}
    assert got == {1: (None, "fire"), 2: ("water", None)}
