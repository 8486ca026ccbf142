"""Results that follow append-only landings by recomputing only what new loads touch.

A result is computed for each group (such as a place and day) from all landed rows of that
group alone. A run finds the loads that no earlier run has applied, recomputes the groups
they touch, and publishes those; readers take each group as last computed. So the stored
result equals a full rebuild, in whatever order loads arrive, while a run reads the landings
only over the time that new loads cover.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.batches import compact, publish, published, read_published

TASK_ROWS = 500_000  # landed rows that one task computes results from, on average
DEALT = "dealt"      # hash of a row's group, by which rows are dealt over tasks


class Landing(NamedTuple):
    """Landed rows with the columns of the groups, and the column that tells when a row's event was."""
    rows: DataFrame
    event: str


def _fields(df: DataFrame, names: Sequence[str]) -> list[T.StructField]:
    return [df.schema[n] for n in names]


def refresh_touched(spark: SparkSession, store: str, landings: Mapping[str, Landing], load: Sequence[str], group: Sequence[str], period: str,
                    compute: Callable[[Mapping[str, DataFrame]], DataFrame]) -> DataFrame:
    """Bring the result kept in ``store`` up to date and return all of it.

    Rows equal in the columns ``load`` form one load; a load that has gained rows counts as
    new. ``compute`` gets the landed rows of some groups whole and returns their result,
    with the columns ``group``. No group spans more than a ``period`` (day, month). The rows
    come dealt over tasks of about ``TASK_ROWS`` rows by the hash of their group, the column ``DEALT``.
    A ``compute`` that has it among its own keys needs no other shuffle of landed rows, and its memory
    does not grow with the landings. (Spark compares floating keys in another form than it deals them by.)"""
    first = next(iter(landings.values())).rows
    loads = T.StructType([T.StructField("landing", T.StringType()), *_fields(first, load), T.StructField("held", T.LongType())])
    found = reduce(DataFrame.unionByName, [x.rows.groupBy(*load).agg(F.count("*").alias("held")).select(F.lit(n).alias("landing"), *load, "held") for n, x in landings.items()])
    new = found.join(read_published(spark, store, "loads", loads), loads.fieldNames(), "left_anti").checkpoint()
    dealt = F.xxhash64(*group)
    result = compute({n: x.rows.withColumn(DEALT, dealt) for n, x in landings.items()}).schema
    versions = T.StructType([*_fields(first, group), T.StructField("version", T.LongType())])
    tables = {"loads": loads, "groups": versions, "rows": T.StructType([*result.fields, T.StructField("version", T.LongType())])}
    if new.take(1):
        event = {n: F.col(x.event).cast("timestamp") for n, x in landings.items()}
        spans = {n: x.rows.groupBy(*dict.fromkeys([*load, *group])).agg(F.min(event[n]).alias("low"), F.max(event[n]).alias("high")) for n, x in landings.items()}
        fresh = [df.join(new.where(F.col("landing") == n), list(load), "left_semi").select(*group, "low", "high") for n, df in spans.items()]
        groups = reduce(DataFrame.unionByName, fresh).groupBy(*group).agg(F.min("low").alias("low"), F.max("high").alias("high")).checkpoint()
        low, high = groups.agg(F.date_trunc(period, F.min("low")), F.date_trunc(period, F.max("high")) + F.expr(f"INTERVAL 1 {period}")).first()
        near = {n: x.rows.where((F.col(x.event) >= F.lit(low)) & (F.col(x.event) < F.lit(high))) for n, x in landings.items()}
        tasks = max(spark.sparkContext.defaultParallelism, sum(df.count() for df in near.values()) // TASK_ROWS + 1)
        # Both sides are dealt alike, so that the join keeps the tasks. Groups are distinct, so it repeats no row; a
        # semi-join would be moved before the shuffle and bring its own.
        chosen = groups.select(*group, dealt.alias(DEALT)).repartition(tasks, DEALT)
        whole = {n: df.withColumn(DEALT, dealt).repartition(tasks, DEALT).join(chosen, [DEALT, *group]) for n, df in near.items()}
        done = published(spark, store)
        version = F.lit(done[-1][0] + 1 if done else 0).cast("long").alias("version")
        publish(spark, store, {"loads": new, "groups": groups.select(*group, version), "rows": compute(whole).select("*", version)})
        compact(spark, store, {"loads": read_published(spark, store, "loads", loads), "groups": _last(spark, store, versions, group),
                               "rows": _current(spark, store, tables, group)})
    return _current(spark, store, tables, group).select(*result.fieldNames())


def _last(spark: SparkSession, store: str, versions: T.StructType, group: Sequence[str]) -> DataFrame:
    return read_published(spark, store, "groups", versions).groupBy(*group).agg(F.max("version").alias("version"))


def _current(spark: SparkSession, store: str, tables: Mapping[str, T.StructType], group: Sequence[str]) -> DataFrame:
    """The result of every group as last computed."""
    return read_published(spark, store, "rows", tables["rows"]).join(_last(spark, store, tables["groups"], group), [*group, "version"], "left_semi")
