"""Projections, key subsets and the joins the models use."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_typed(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and cast: output column -> source column name or expression."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def keep_keys(df: DataFrame, key: str, ids: Sequence[int] | DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``ids``: a literal list becomes an ``IN`` filter
    that reaches the Parquet scan; a table of ids becomes a semi join."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.filter(F.col(key).isin(*[int(i) for i in ids]))


def attach_metrics(catalog: DataFrame, metrics: DataFrame, key: str, small_catalog: bool = False) -> DataFrame:
    """Inner join of metric rows to catalog rows; keys without metrics vanish.

    ``small_catalog`` broadcasts the catalog; pass it only when its size is
    bounded (for example one row per id of a fixed list)."""
    side = F.broadcast(catalog) if small_catalog else catalog
    return metrics.join(side, key, "inner")


def reconcile(reported: DataFrame, derived: DataFrame, keys: Sequence[str],
              pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Left join of reported rows to derived rows on ``keys``, with one signed
    delta (reported minus derived) per ``(reported, derived, delta)`` triple;
    NULL when either side is NULL or unmatched."""
    joined = reported.join(derived, list(keys), "left")
    return joined.select("*", *[(F.col(r) - F.col(d)).alias(name) for r, d, name in pairs])


def enrich(base: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join each of ``others`` (at most one row per key) to ``base``, so
    every base row survives exactly once."""
    out = base
    for other in others:
        out = out.join(other, key, "left")
    return out
