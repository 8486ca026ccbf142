"""Tables kept as published batches.

A store is a folder that holds one or more tables. Each batch writes its rows of
all of them to a folder of its own and is published by one empty marker file,
created last. Readers see published batches only, so the tables of a batch appear
together, stored rows are never replaced, and a job that stops half-way leaves
nothing behind but files that no reader opens.

Rows are kept as they came; readers settle them by key (first or last write wins by a
total order), so a batch that is written twice changes nothing. ``compact`` merges the
batches published so far into one when many have gathered. One writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverbed.session import fs_path

MOST_BATCHES = 100  # published batches that a reader opens before they are merged
ARRIVALS = "arrivals"


def published(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Number and folder name of the batches that readers open, oldest first: the
    last merged one, if any, and those after it."""
    fs, folder = fs_path(spark, f"{store}/published")
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    marks = [(int(number), kind, name) for number, kind, name in (n.split("-") for n in names)]
    merged = max((m for m in marks if m[1] == "merged"), default=None)
    later = [(number, name) for number, kind, name in marks if kind == "batch" and (merged is None or number > merged[0])]
    return ([(merged[0], merged[2])] if merged else []) + later


def _publish(spark: SparkSession, store: str, tables: Mapping[str, DataFrame], number: int, kind: str) -> None:
    name = uuid.uuid4().hex
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [pool.submit(frame.write.parquet, f"{store}/data/{name}/{table}") for table, frame in tables.items()]
    for write in writes:
        write.result()
    fs, marker = fs_path(spark, f"{store}/published/{number:012d}-{kind}-{name}")
    fs.create(marker, False).close()


def publish(spark: SparkSession, store: str, tables: Mapping[str, DataFrame]) -> None:
    """Add one batch of rows to the tables of a store, all or none of them."""
    done = published(spark, store)
    _publish(spark, store, tables, done[-1][0] + 1 if done else 0, "batch")


def read_published(spark: SparkSession, store: str, table: str, schema: T.StructType | str) -> DataFrame:
    """All published rows of a table, unsettled; none if nothing is published yet."""
    folders = [f"{store}/data/{name}/{table}" for _, name in published(spark, store)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, store: str, tables: Mapping[str, DataFrame], after: int = MOST_BATCHES) -> None:
    """Merge the published batches into one if there are more than ``after``.

    ``tables`` has what the merged batch holds of every table of the store, read from
    the published batches. The files of merged batches stay for readers that have them open."""
    done = published(spark, store)
    if len(done) > after:
        _publish(spark, store, tables, done[-1][0], "merged")


def load_arrivals(spark: SparkSession, store: str, arrivals: DataFrame, key: str, parse: Callable[[DataFrame], DataFrame],
                  tables: Callable[[DataFrame], Mapping[str, DataFrame]]) -> int:
    """Load the rows of ``arrivals`` whose ``key`` no published batch has; returns how many.

    New rows are parsed once; ``tables`` makes the rows of every table from the
    result, which are published together with the keys that they came from."""
    known = read_published(spark, store, ARRIVALS, T.StructType([arrivals.schema[key]]))
    new = arrivals.join(known, key, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    parsed = None
    try:
        if count := new.count():
            parsed = parse(new).persist(StorageLevel.MEMORY_AND_DISK)
            parsed.count()
            publish(spark, store, {ARRIVALS: new.select(key), **tables(parsed)})
        return count
    finally:
        if parsed is not None:
            parsed.unpersist()
        new.unpersist()
