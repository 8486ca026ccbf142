"""Declared data checks: not-null, uniqueness and accepted values.

``run_checks`` evaluates a whole suite with one aggregation pass per table for
the not-null and accepted-values checks and one grouped count per uniqueness
check, then stacks the results into one row per check.

``failures_over_time`` evaluates a suite for every day at once, over rows that
tell from which day until which day they were part of their table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]


@dataclass(frozen=True)
class Check:
    """One declared check on a column of a table."""

    table: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default=())


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring on more than one row, with counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).count()
            .filter(F.col("count") > 1).withColumnRenamed("count", "occurrences"))


def accepted_values_failures(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).count())


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_report(name: str, df: DataFrame, checks: Sequence[Check]) -> list[DataFrame]:
    parts: list[DataFrame] = []
    scalar = [c for c in checks if c.kind in (NOT_NULL, ACCEPTED_VALUES)]
    if scalar:
        aggs = []
        for i, c in enumerate(scalar):
            col = F.col(c.column)
            if c.kind == NOT_NULL:
                aggs.append(F.count_if(col.isNull()).alias(f"f{i}"))
            else:
                outside = F.when(col.isNotNull() & ~col.isin(*c.values), col)
                aggs.append(F.count_distinct(outside).alias(f"f{i}"))
        pieces = ", ".join(f"{_sql_text(c.column)}, {_sql_text(c.kind)}, f{i}" for i, c in enumerate(scalar))
        stacked = df.agg(*aggs).select(
            F.expr(f"stack({len(scalar)}, {pieces}) AS (column_name, check_name, failures)"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "check_name",
                                    F.col("failures").cast("bigint").alias("failures")))
    for c in checks:
        if c.kind == UNIQUE:
            failing = unique_failures(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failing.select(F.lit(name).alias("table_name"), F.lit(c.column).alias("column_name"),
                                        F.lit(UNIQUE).alias("check_name"), F.col("failures").cast("bigint")))
        elif c.kind not in (NOT_NULL, ACCEPTED_VALUES):
            raise ValueError(f"unknown check kind: {c.kind}")
    return parts


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table, column, kind, failure count and pass/fail."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for name, table_checks in by_table.items():
        if name not in tables:
            raise KeyError(f"no table named {name} for its checks")
        parts.extend(_table_report(name, tables[name], table_checks))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _finding(check: Check) -> Column:
    """What a row adds to a check: the value that is counted, an empty one for a NULL, or NULL for nothing."""
    value = F.col(check.column)
    if check.kind == NOT_NULL:
        found, counts = F.lit(""), value.isNull()
    elif check.kind == UNIQUE:
        found, counts = value.cast("string"), value.isNotNull()
    elif check.kind == ACCEPTED_VALUES:
        found, counts = value.cast("string"), value.isNotNull() & ~value.isin(*check.values)
    else:
        raise ValueError(f"unknown check kind: {check.kind}")
    return F.when(counts, F.struct(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                                   F.lit(check.kind).alias("check_name"), found.alias("found")))


def failures_over_time(tables: Mapping[str, DataFrame], checks: Sequence[Check], days: DataFrame) -> DataFrame:
    """The report of ``run_checks`` as it was at the end of every day in ``days`` (column ``load_date``).

    Rows of ``tables`` carry the dates ``since`` and ``until`` (exclusive; NULL: still there). Each
    row gives a step up and a step down for the checks that it matters to, and sums of steps give the
    failures, so no table is built once per day. Days on which rows come or go must be in ``days``."""
    check, item = ["table_name", "column_name", "check_name"], ["table_name", "column_name", "check_name", "found"]
    found = []
    for name in dict.fromkeys(c.table for c in checks):
        findings = F.array_compact(F.array(*[_finding(c) for c in checks if c.table == name]))
        found.append(tables[name].select("since", "until", F.explode(findings).alias("x")).select("since", "until", "x.*"))
    ends = F.array(F.struct(F.col("since").alias("load_date"), F.lit(1).alias("step")), F.struct(F.col("until").alias("load_date"), F.lit(-1).alias("step")))
    steps = reduce(DataFrame.unionByName, found).select(*item, F.inline(ends)).where("load_date IS NOT NULL")
    steps = steps.groupBy(*item, "load_date").agg(F.sum("step").alias("step")).where("step != 0")

    # A NULL fails by itself; a value fails while more rows hold it than its check allows.
    of_value = Window.partitionBy(*item).orderBy("load_date")
    allowed = F.when(F.col("check_name") == UNIQUE, 1).otherwise(0)
    values = steps.where(F.col("check_name") != NOT_NULL).withColumn("fails", (F.sum("step").over(of_value) > allowed).cast("long"))
    values = values.withColumn("step", F.col("fails") - F.lag("fails", 1, 0).over(of_value))
    changes = steps.where(F.col("check_name") == NOT_NULL).unionByName(values.drop("fails")).groupBy(*check, "load_date").agg(F.sum("step").alias("step"))

    declared = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(check, (c.table, c.column, c.kind))]) for c in checks])
    grid = days.select("load_date", F.inline(declared)).withColumn("step", F.lit(0).cast("long"))
    per_day = grid.unionByName(changes).groupBy("load_date", *check).agg(F.sum("step").alias("step"))
    failures = F.sum("step").over(Window.partitionBy(*check).orderBy("load_date"))
    return per_day.select("load_date", *check, failures.alias("failures")).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
