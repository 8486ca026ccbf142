"""Even shards that keep linked documents together, in DataFrame operations only.

Rows that share a value in one of the ``ties`` columns are linked. Every row starts in a
pseudo-random shard. In each round a row wants to move to the shard that holds most of
the rows it is linked to (balanced label propagation). A shard has as many places as its
even share: those who want it get them in the order of their ties, so that groups stay
whole, and all others fill the places that are left, again in that order. Rounds end when
they no longer reduce the number of shards over which groups are spread.

Shards differ by one row at most. A group larger than a shard fills several. A null tie
links nothing; repeated rows get a place each; an empty table stays empty. All columns
are kept, but for columns named like the two new ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import cut, read
from riverbed.operators.load import number_rows

SHARDS = 16
MOST_ROUNDS = 10


def _look_up(values: Sequence[int], at: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)


def _held(rows: DataFrame, tie: str, shards: int) -> DataFrame:
    """(tie, held): for each value that several rows share, how many of them each shard has."""
    counts = rows.where(F.col(tie).isNotNull()).groupBy(tie).agg(F.count("*").alias("n"), *[F.count_if(F.col("shard") == s).alias(f"s{s}") for s in range(shards)])
    return counts.where("n > 1").select(tie, F.array(*[f"s{s}" for s in range(shards)]).alias("held"))


def _wanted(rows: DataFrame, ties: Sequence[str], shards: int) -> DataFrame:
    """The rows with ``wish``: the shard with most linked rows, or ``shards`` for a row without links."""
    pull = F.array(*[F.lit(0).cast("long")] * shards)
    for i, tie in enumerate(ties):
        rows = rows.join(_held(rows.select(tie, "shard"), tie, shards).withColumnRenamed("held", f"held{i}"), tie, "left")
        pull = F.zip_with(pull, F.coalesce(f"held{i}", F.array(*[F.lit(0).cast("long")] * shards)), lambda a, b: a + b)
    # Equal pulls are settled alike for all rows, or linked rows would only change places.
    best = F.array_max(F.transform(pull, lambda n, s: F.struct(n.alias("n"), s.alias("shard"))))
    return rows.withColumn("wish", F.when(best["n"] > 0, best["shard"]).otherwise(shards)).drop(*[f"held{i}" for i in range(len(ties))])


def _placed(rows: DataFrame, ties: Sequence[str], shards: int) -> DataFrame:
    """Give every row a shard and a place in it, by its wish as far as there is room."""
    listed = number_rows(rows.drop("shard", "slot", "at"), ["wish", *ties, "key", "spot"], start=0, id_col="at")
    sizes = {r[0]: r[1] for r in listed.groupBy("wish").count().collect()}  # a number for each shard
    wishes, total = [sizes.get(s, 0) for s in range(shards)], sum(sizes.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    granted = [min(w, r) for w, r in zip(wishes, room)]
    starts = [0, *accumulate(wishes)]
    refused = [0, *accumulate(w - g for w, g in zip(wishes, granted))]
    free = [0, *accumulate(r - g for r, g in zip(room, granted))]
    place = F.col("at") - _look_up(starts, F.col("wish"))
    fits = place < _look_up([*granted, 0], F.col("wish"))
    waiting = place - _look_up([*granted, 0], F.col("wish")) + _look_up(refused, F.col("wish"))
    other = F.coalesce(*[F.when(waiting < upto, F.lit(s)) for s, upto in enumerate(free[1:])])
    moved = listed.withColumn("shard", F.when(fits, F.col("wish")).otherwise(other))
    return moved.withColumn("slot", F.when(fits, place).otherwise(waiting - _look_up(free, F.col("shard")) + _look_up(granted, F.col("shard"))))


def _spread(rows: DataFrame, ties: Sequence[str], shards: int) -> int:
    """Over how many shards more than one each the groups are spread, in all."""
    parts = [_held(rows, t, shards).agg(F.sum(F.size(F.filter("held", lambda n: n > 0)) - 1)).first()[0] for t in ties]
    return sum(p or 0 for p in parts)


def balanced_shards(docs: DataFrame, ties: Sequence[str], shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps)."""
    names = [f"tie{i}" for i in range(len(ties))]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"), F.col(f"`{key}`").alias("key"),
                       *[F.col(f"`{t}`").alias(n) for t, n in zip(ties, names)], F.monotonically_increasing_id().alias("spot"))
    rows = cut(rows).withColumn("shard", F.pmod(F.xxhash64("key", "spot"), F.lit(shards)).cast("int"))
    best, placed = None, None
    for _ in range(MOST_ROUNDS):
        rows = _placed(_wanted(rows, names, shards), names, shards)
        spread = _spread(rows, names, shards)
        if best is not None and spread >= best:
            break
        best, placed = spread, rows
        if not spread:
            break
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and place of every document; equal texts are linked, and shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    light = read(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                                    F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("same"))
    return balanced_shards(light, ["same"]).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
