"""Settling landed rows by key: one winning row per key.

Both helpers rank with ``row_number`` over the key, which Spark plans as a
partial top-1 before the shuffle and a final top-1 after it
(``WindowGroupLimit``), so a key that recurs on many rows still sends at most
one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """First write wins: per key, the row that sorts first by ``order`` ascending."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Last write wins: per key, the row that sorts last by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def first_written(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Settle a landing first-write-wins by its load time and load sequence.

    Rows equal in ``load_seq`` are copies, so the order is total."""
    stamp = "inserted_at" if "inserted_at" in df.columns else "ingested_at"
    return keep_first(df, keys, [stamp, "load_seq"]).drop("load_seq")


def last_written(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Settle a landing last-write-wins by its load time and load sequence."""
    stamp = "ingested_at" if "ingested_at" in df.columns else "inserted_at"
    return keep_latest(df, keys, [stamp, "load_seq"]).drop("load_seq")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Latest row per key by ``order`` (the newest first); see ``keep_latest``."""
    return keep_latest(df, keys, order)
