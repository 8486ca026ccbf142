"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are equal when they are identical after lower-casing A-Z. Rows are first
grouped by length, those of a repeated length then by a hash of the first characters,
and only rows that share both have their whole text hashed.

Groups are counted over two numbers per row, and which of them repeat comes back to the rows
as a bit set of fixed size: so texts are hashed where they are read, and only texts that may
have a copy are ever sent to another task. Two groups may share a bit; their rows then have
their whole text hashed too, which changes no result.

Null counts as empty. Of equal texts the row with the largest key stays; a null key
is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import cut, free_prefix, lower_ascii, read

PREFIX_CHARS = 128
GROUP_BITS = 2**26  # bits for repeated groups: at most a million words of 64 are broadcast
HOT_SHARE = 1_000  # a group with over a thousandth of all rows is hot, so there are fewer than a thousand


def _slot(group: list[str]) -> Column:
    return F.pmod(F.xxhash64(*group), F.lit(GROUP_BITS))


def _repeated(rows: DataFrame, group: list[str]) -> DataFrame:
    """The bits of all groups that have more than one row, as numbered 64-bit words."""
    slots = rows.groupBy(*group).count().where("count > 1").select(_slot(group).alias("slot"))
    return slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))


def _mark(rows: DataFrame, repeated: DataFrame, group: list[str], into: str) -> DataFrame:
    """Add the flag ``into``: false only for rows that are alone in their group."""
    word, bits = f"{into}_word", f"{into}_bits"
    joined = rows.withColumn(word, F.shiftright(_slot(group), 6)).join(F.broadcast(repeated.toDF(word, bits)), word, "left")
    bit = F.getbit(F.col(bits), _slot(group).bitwiseAND(F.lit(63)).cast("int"))
    return joined.withColumn(into, F.coalesce(bit == 1, F.lit(False))).drop(word, bits)


def _refined(docs: DataFrame, text: str) -> tuple[DataFrame, list[str], str]:
    """The rows with length, prefix hash and a flag (names returned) that is false only if no other row shares both."""
    size, prefix, shared = [f"{free_prefix(docs)}{name}" for name in ("size", "prefix", "shared")]
    numbers = {size: F.octet_length(F.coalesce(F.col(text), F.lit(""))), prefix: F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS)))}
    light = cut(docs.select(*[column.alias(name) for name, column in numbers.items()]))
    same_size = _mark(light, _repeated(light, [size]), [size], shared).where(shared)
    return _mark(docs.withColumns(numbers), _repeated(same_size, [size, prefix]), [size, prefix], shared), [size, prefix], shared


def content_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``content_key``, which exactly the rows of equal text share."""
    rows, light, shared = _refined(docs, text)
    key = F.when(F.col(shared), F.sha2(lower_ascii(F.col(text)), 256)).otherwise(F.concat_ws(":", *light))
    return rows.withColumn("content_key", key).select(*[F.col(f"`{c}`") for c in docs.columns if c != "content_key"], "content_key")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: key, the columns named in ``keep``, keep_id, group_size, kept.

    Hot groups come to their rows by broadcast, all others by a shuffle of the keys."""
    rows = cut(content_keys(docs, text).select(key, *keep, "content_key"))
    groups = cut(rows.groupBy("content_key").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size")))
    hot = F.col("group_size") > rows.count() / HOT_SHARE
    of_hot = rows.join(F.broadcast(groups.where(hot)), "content_key")
    others = rows.join(F.broadcast(groups.where(hot).select("content_key")), "content_key", "left_anti").join(groups.where(~hot), "content_key")
    return of_hot.unionByName(others).drop("content_key").withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, the one with the largest key; of rows repeated with that key, one.

    Rows that can't have a copy stay where they are. Of the others each task first picks its own
    best row per text, so a text with very many copies sends one row per task."""
    rows, _, shared = _refined(docs, text)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    order = F.struct(F.col(key).isNotNull(), F.col(key))
    best = rows.where(shared).groupBy(F.sha2(lower_ascii(F.col(text)), 256)).agg(F.max_by(F.struct(*columns), order).alias("row"))
    return rows.where(~F.col(shared)).select(*columns).unionByName(best.select("row.*"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every document, with the digest of its normalised text."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    digested = docs.withColumn("text_sha256", F.sha2(lower_ascii(F.col("text")), 256))
    return duplicate_groups(digested, keep=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
