"""Load semantics for keyed tables on plain Parquet folders.

- ``insert_missing``: first write wins; existing rows never change.
- ``upsert``: last write wins; every non-key column is replaced, NULLs included.
- ``append_log``: rows get unique, increasing ids; nothing is deduplicated.
- ``materialize``: full refresh of a model's table.
- ``ensure_table``: create a table or add nullable columns; safe to repeat.
- ``conform``: cast to a table's types and split off rows that break its contract.

Parquet has no MERGE or primary key, so keyed writes append only new rows, or go
to published batches (``riverbed.operators.batches``) that are settled when read.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.checks import Check, run_checks
from riverbed.operators.releases import build_folder, release, replace_table
from riverbed.operators.settle import keep_first, keep_latest
from riverbed.session import fs_path

log = logging.getLogger("riverbed")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table (a folder with a commit marker or data) exists."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith((".", "_")) or s.getPath().getName() == "_SUCCESS"
               for s in fs.listStatus(p))


def insert_missing(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """Rows of ``batch`` to append under first-write-wins.

    Within the batch the first row by ``order`` wins each key; keys already in
    ``target`` are dropped, so stored rows never change and replaying a batch
    appends nothing."""
    first = keep_first(batch, keys, order)
    if target is None:
        return first
    return first.join(target.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column] | None = None, on_duplicate: str = "error") -> DataFrame:
    """The next state of a keyed table after upserting ``batch``.

    Batch rows replace every column of stored rows with their key, NULLs
    included; stored keys absent from the batch stay. A key twice in the batch
    is an error unless ``on_duplicate='last'``, when the last row by ``order``
    wins."""
    if on_duplicate == "last":
        if not order:
            raise ValueError("on_duplicate='last' needs an order")
        batch = keep_latest(batch, keys, order)
    elif on_duplicate == "error":
        dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"key appears twice in the batch: {dup[0].asDict()}")
    else:
        raise ValueError(f"unknown on_duplicate policy: {on_duplicate}")
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int = 1, id_col: str = "id") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-task window.

    Rows are range-partitioned and sorted by ``order``; each row's position in
    its partition comes from ``monotonically_increasing_id``, and partition
    offsets come from a running sum over the per-partition counts (one row per
    partition, broadcast back). The frame is checkpointed first so the ids are
    stable if a task is retried."""
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("__part", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "__part").withColumn(
        id_col, (start_col + F.col("__offset") + F.col("__pos")).cast("bigint"))
    return numbered.drop("__mid", "__part", "__pos", "__offset")


def append_log(spark: SparkSession, path: str, rows: DataFrame, order: Sequence[str],
               columns: Sequence[str] | None = None, id_col: str = "id") -> DataFrame:
    """Append ``rows`` to the log at ``path`` with ids continuing after the
    largest stored id, numbered in ``order``. Never deduplicates. ``columns``
    are the stored columns (the id first); by default the id and all of ``rows``."""
    start = 1
    if table_exists(spark, path):
        top = spark.read.parquet(path).agg(F.max(id_col)).first()[0]
        start = (top or 0) + 1
    numbered = number_rows(rows, order, start=start, id_col=id_col)
    columns = list(columns) if columns else [id_col] + [c for c in rows.columns if c != id_col]
    numbered.select(*columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Full refresh: replace the table kept under ``path`` and read it back. The old one
    stays readable until the new one is complete (see ``riverbed.operators.releases``)."""
    return replace_table(df, path)


def publish_model(df: DataFrame, path: str, name: str, checks: Sequence[tuple[str, str]] = (),
                  accepted: Mapping[str, Sequence[str]] | None = None, strict: bool = False) -> DataFrame:
    """Replace a model table, then report its declared checks.

    ``checks`` are ``(column, kind)`` pairs; ``accepted`` maps a column to its
    accepted values. Not-null counts are observed while the table is written
    (no second scan); uniqueness and accepted-values checks run on the written
    table. The report is written next to the table (``<path>__checks``) and
    failures are logged. When ``strict`` they are raised, and readers keep the old table."""
    spark = df.sparkSession
    not_null = [c for c, kind in checks if kind == "not_null"]
    seen = Observation(f"checks_{name}") if not_null else None
    out = df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(not_null)]) \
        if seen else df
    folder = build_folder(path)
    out.write.parquet(folder)
    table = spark.read.parquet(folder)
    rows = []
    if seen:
        found = seen.get
        rows += [(name, c, "not_null", int(found[f"nn_{i}"])) for i, c in enumerate(not_null)]
    suite = [Check(name, c, kind) for c, kind in checks if kind != "not_null"]
    suite += [Check(name, c, "accepted_values", tuple(v)) for c, v in (accepted or {}).items()]
    if suite:
        rows += [(r["table_name"], r["column_name"], r["check_name"], r["failures"])
                 for r in run_checks({name: table}, suite).collect()]
    if rows:
        report = spark.createDataFrame(rows, "table_name string, column_name string, check_name string, "
                                             "failures bigint").withColumn(
            "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
        replace_table(report, path + "__checks")
        failed = [r for r in rows if r[3] > 0]
        for t, c, kind, n in failed:
            log.warning("check %s on %s.%s failed on %s rows", kind, t, c, n)
        if failed and strict:
            raise AssertionError(f"checks failed on {name}: {failed}")
    release(spark, path, {"table": folder})
    return table


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Create the table at ``path`` if missing, or add the nullable columns it
    lacks, so old rows read NULL in them. Safe to repeat.

    Returns the columns added (all of them for a new table). New columns are
    recorded by writing an empty Parquet file with the wider schema; readers
    merge schemas across files (``mergeSchema``) or read with the declared
    schema."""
    empty = spark.createDataFrame([], schema)
    if not table_exists(spark, path):
        empty.write.mode("append").parquet(path)
        return [f.name for f in schema.fields]
    current = spark.read.option("mergeSchema", "true").parquet(path).schema
    have = {f.name: f.dataType for f in current.fields}
    for f in schema.fields:
        if f.name in have and have[f.name] != f.dataType:
            raise TypeError(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        empty.write.mode("append").parquet(path)
    return missing


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored rows of a keyed table, read with its declared schema, or None."""
    if not table_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def conform(batch: DataFrame, schema: T.StructType, required: Sequence[str],
            max_lengths: Mapping[str, int] | None = None,
            defaults: Mapping[str, Column] | None = None,
            carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Cast ``batch`` to ``schema`` and split it into conforming and rejected rows.

    Omitted columns take ``defaults`` (else NULL). A row is rejected when a
    ``required`` column is NULL or a string is longer (in code points) than its
    ``max_lengths`` entry; rejected rows carry the broken rules in ``reasons``.
    ``carry`` columns (such as ordering columns) pass through unchanged."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            c = F.col(f.name).cast(f.dataType)
            if f.name in defaults:
                c = F.coalesce(c, defaults[f.name].cast(f.dataType))
        else:
            c = defaults.get(f.name, F.lit(None)).cast(f.dataType)
        cols.append(c.alias(f.name))
    typed = batch.select(*cols, *[F.col(c) for c in carry if c not in schema.fieldNames()])
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in required]
    rules += [F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}_too_long")) for c, n in (max_lengths or {}).items()]
    reasons = F.filter(F.array(*rules), lambda r: r.isNotNull()) if rules else F.array().cast("array<string>")
    marked = typed.withColumn("reasons", reasons)
    good = marked.filter(F.size("reasons") == 0).drop("reasons")
    bad = marked.filter(F.size("reasons") > 0)
    return good, bad


def add_rejected(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Append rejected rows to the quarantine at ``path``; those of earlier batches
    stay, and a replayed batch adds nothing."""
    if table_exists(spark, path):
        bad = bad.exceptAll(spark.read.schema(bad.schema).parquet(path))
    bad.write.mode("append").parquet(path)


def load_insert_missing(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame,
                        keys: Sequence[str], order: Sequence[str], required: Sequence[str] = (),
                        max_lengths: Mapping[str, int] | None = None,
                        quarantine: str | None = None,
                        partition: tuple[str, Column] | None = None) -> DataFrame:
    """Insert-if-absent of ``batch`` into the keyed table at ``path``.

    Creates or widens the table first, sets rows that break its contract apart
    (written to ``quarantine``), then appends the first row of every key not yet
    stored. Replaying the same batch appends nothing. With ``partition`` (a
    column name and its expression, derived from the key), the table is
    partitioned by it and only the stored partitions the batch touches are
    compared. Returns the table."""
    ensure_table(spark, path, schema)
    good, bad = conform(batch, schema, list(keys) + list(required), max_lengths, carry=order)
    if quarantine:
        add_rejected(spark, bad, quarantine)
    stored_schema = schema
    if partition is None:
        target = spark.read.schema(schema).parquet(path)
        new_rows = insert_missing(target, good, keys, order).select(*schema.fieldNames())
        new_rows.write.mode("append").parquet(path)
        return spark.read.schema(schema).parquet(path)
    name, expr = partition
    good = good.withColumn(name, expr)
    stored_schema = T.StructType(list(schema.fields) + [T.StructField(name, good.schema[name].dataType)])
    touched = [r[0] for r in good.select(name).distinct().collect()]
    target = spark.read.schema(stored_schema).parquet(path).filter(F.col(name).isin(touched))
    new_rows = insert_missing(target, good, keys, order).select(*stored_schema.fieldNames())
    new_rows.write.mode("append").partitionBy(name).parquet(path)
    return spark.read.schema(stored_schema).parquet(path).drop(name)
