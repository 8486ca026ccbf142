"""Rollups and pivots. Every aggregate here is partial-aggregated before the
shuffle, so a hot group costs one row per map task, not all its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean_2dp(col: Column) -> Column:
    """Mean of the non-NULL values as ``decimal(18,2)``, rounded once, half away
    from zero; NULL when there are none. Sums exactly as a decimal first, since
    ``avg`` over decimals rounds twice; twenty digits hold any 64-bit sum and leave
    the quotient enough places."""
    total = F.sum(col).cast("decimal(20,0)")
    return F.try_divide(total, F.count(col)).cast("decimal(18,2)")


def rollup_daily(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hourly weather rows to one row per ``keys`` (date and location).

    NULL precipitation counts as 0, so an all-NULL day sums to 0.0; the other
    measures ignore NULLs and are NULL when none is present; every row counts as
    a sample."""
    return df.groupBy(*keys).agg(
        F.min("temperature_2m").alias("temperature_2m_min_from_hourly"),
        F.max("temperature_2m").alias("temperature_2m_max_from_hourly"),
        F.sum(F.coalesce(F.col("precipitation"), F.lit(0.0))).alias("precipitation_sum_from_hourly"),
        F.avg("temperature_2m").alias("temperature_2m_avg_from_hourly"),
        F.avg("apparent_temperature").alias("apparent_temperature_avg_from_hourly"),
        F.avg("relative_humidity_2m").alias("relative_humidity_avg_from_hourly"),
        F.avg("wind_speed_10m").alias("wind_speed_10m_avg_from_hourly"),
        F.count(F.lit(1)).alias("hourly_samples"),
    )


def rollup_monthly(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per ``key`` and UTC calendar month of ``ts``: exact mean, peak, minimum and
    row count (NULL values counted)."""
    return df.groupBy(F.col(key).alias("app_id"), F.trunc(F.to_date(F.col(ts)), "month").alias("month")).agg(
        exact_mean_2dp(F.col(value)).alias("avg_concurrent_players"),
        F.max(value).alias("peak_concurrent_players"),
        F.min(value).alias("min_concurrent_players"),
        F.count(F.lit(1)).alias("samples_in_month"),
    )


def pivot_max(df: DataFrame, key: str, pivot: str, value: str, mapping: Mapping[object, str]) -> DataFrame:
    """One row per ``key``; output column ``mapping[v]`` holds the greatest
    ``value`` where ``pivot == v``. Unmapped pivot values are ignored but still
    give the key its row. One aggregation and one shuffle, unlike ``pivot()``."""
    return df.groupBy(key).agg(*[
        F.max(F.when(F.col(pivot) == F.lit(v), F.col(value))).alias(name) for v, name in mapping.items()
    ])


def join_ordered(value: str, order: str, sep: str = ", ") -> Column:
    """Values of a group joined by ``sep`` in ``order`` (``listagg WITHIN GROUP``)."""
    return F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {order})")


def summarize_children(df: DataFrame, key: str, value: str, order: str, flag: str) -> DataFrame:
    """Per ``key``: values joined in ``order``, the greatest flagged value, and
    the number of rows."""
    return df.groupBy(key).agg(
        join_ordered(value, order).alias("joined"),
        F.max(F.when(F.col(flag), F.col(value))).alias("flagged_max"),
        F.count(F.lit(1)).alias("rows"),
    )
