"""Column expressions: flag parsing, text cleaning, tiers and labels."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riverbed.functions.logic import (POWER_DEFAULT, POWER_TIERS, SPEED_DEFAULT, SPEED_TIERS, combine_labels,
                                      dominance, parse_bool_text, row_total, tier)
from riverbed.functions.text import clean_text, slug, strip
from riverbed.operators.aggregate import exact_mean_2dp


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_bool_text_spellings(spark):
    words = ["true", "False", "t", "yes", "0", "on", " true ", "TRUE", "y", "n", "no", "off", "1", "tr", "fal", None]
    got = one_col(spark, words, parse_bool_text)
    assert got == [True, False, True, True, False, True, True, True, True, False, False, False, True, True, False,
                   None]


@pytest.mark.parametrize("bad", ["maybe", "o", "2", ""])
def test_bool_text_rejects_other_text(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad], parse_bool_text)


def test_strip_removes_tabs_and_newlines(spark):
    assert one_col(spark, ["\t a b \n", "  ", None], strip) == ["a b", "", None]
    assert one_col(spark, ["  ", None, " x "], lambda c: clean_text(c, "fallback")) == ["fallback", "fallback", "x"]


def test_slug(spark):
    assert one_col(spark, [" My Model!! v2 ", "***", None, "A_b-C"], slug) == ["my-model-v2", "unknown", "unknown",
                                                                               "a_b-c"]


def test_power_and_speed_tiers(spark):
    totals = [600, 599, 500, 499, 400, 399, None]
    assert one_col(spark, totals, lambda c: tier(c, POWER_TIERS, POWER_DEFAULT), "v int") == [
        "Legendary", "Strong", "Strong", "Average", "Average", "Weak", "Weak"]
    speeds = [100, 99, 70, 69, 50, 49, None]
    assert one_col(spark, speeds, lambda c: tier(c, SPEED_TIERS, SPEED_DEFAULT), "v int") == [
        "Very Fast", "Fast", "Fast", "Average", "Average", "Slow", "Slow"]


def test_dominance_ratio_is_exact(spark):
    df = spark.createDataFrame([(60, 50), (61, 50), (50, 61), (None, 50), (12, 10)], "a int, b int")
    got = [r[0] for r in df.select(dominance(F.col("a"), F.col("b"), ("Physical", "Special", "Balanced"))).collect()]
    assert got == ["Balanced", "Physical", "Special", "Balanced", "Balanced"]


def test_combined_label(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, "b")], "a string, b string")
    assert [r[0] for r in df.select(combine_labels(F.col("a"), F.col("b"))).collect()] == ["a/b", "a", None]


def test_row_total_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "a int, b int, c int")
    assert [r[0] for r in df.select(row_total([F.col("a"), F.col("b"), F.col("c")])).collect()] == [6, None]


def test_exact_mean_rounds_once(spark):
    groups = [(1, [1] + [0] * 200), (2, [2] + [1] * 199), (3, [10, None]), (4, [None]), (5, [50] + [0] * 10_000)]
    rows = [(g, v) for g, vs in groups for v in vs]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean_2dp(F.col("v")).alias("m")).collect()}
    assert got == {1: Decimal("0.00"), 2: Decimal("1.01"), 3: Decimal("10.00"), 4: None, 5: Decimal("0.00")}
