"""Find benchmark passages in training documents, in DataFrame operations only.

Benchmark items are cut into windows of consecutive words, which form a broadcast
hash table when their size is checked to be small and a shuffled one otherwise.
Every window of every document is looked up in it. The lookup compares the words of
the window, not only their hash, so a hit is a true occurrence. Hits are summed
without counting a word twice.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z
lowered. An item of fewer words than a window is one shorter window; an item or
document that is null or has no word has none. Repeated rows are reported one by one;
repeated items count once each by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import free_prefix, lower_ascii, read

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 1_000_000  # about 100 MB of windows
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null."""
    return F.filter(F.split(lower_ascii(text), NOT_WORD), lambda w: w != "")


def windows(tokens: Column, size: Column | int) -> Column:
    """Array of (position, size, words joined by blanks) for every run of ``size`` words."""
    size = F.lit(size) if isinstance(size, int) else size
    last = F.size(tokens) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), size.alias("size"), F.concat_ws(" ", F.slice(tokens, i + 1, size)).alias("window")))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """(window, size, items): every distinct window with the ids of the items it occurs in."""
    tokens = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("tokens")).where(F.size("tokens") > 0)
    own = tokens.withColumn("size", F.least(F.size("tokens"), F.lit(size)))
    each = own.select("item", "size", F.explode(windows(F.col("tokens"), F.col("size"))).alias("w"))
    return each.groupBy(F.col("w.window").alias("window"), "size").agg(F.collect_set("item").alias("items"))


def _covered(hits: Column) -> Column:
    """Words inside at least one of the hits (structs of at and size)."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    step = lambda a, h: F.struct(F.greatest(a.upto, h["at"] + h["size"]).alias("upto"),
                                 (a.n + F.greatest(F.lit(0), h["at"] + h["size"] - F.greatest(a.upto, h["at"]))).alias("n"))
    return F.aggregate(F.array_sort(hits), start, step, lambda a: a.n)


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: key, text_hash, n_words, n_hit, hits (at, size) and the sorted ids of the items found."""
    known = benchmark_windows(benchmark, size=size)
    lengths, total = known.agg(F.collect_set("size"), F.count("*")).first()  # at most ``size`` lengths
    sizes, small = sorted({size, *lengths}), total <= BROADCAST_WINDOWS
    base = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("text_hash"),
                       words(F.col(text)).alias("tokens"))
    every = F.concat(*[windows(F.col("tokens"), n) for n in sizes])
    # The first element stands for the document itself, so that one without a hit keeps its row.
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.size("tokens").alias("size"), F.lit("").alias("window")))
    each = base.select("key", "row", "text_hash", F.explode(F.concat(itself, every)).alias("w")).select("key", "row", "text_hash", "w.*")
    table = F.broadcast(known) if small else known
    found = each.join(table, ["window", "size"], "left").where(F.col("items").isNotNull() | (F.col("at") < 0))
    hit = F.when(F.col("at") >= 0, F.struct("at", "size"))
    grouped = found.groupBy("key", "row", "text_hash").agg(
        F.max(F.when(F.col("at") < 0, F.col("size"))).cast("long").alias("n_words"), F.collect_set(hit).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return grouped.select(F.col("key").alias(key), "text_hash", "n_words", _covered(F.col("hits")).alias("n_hit"), "hits", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    own = free_prefix(docs)
    found = contamination(docs, benchmark, key, text, size).where("n_hit > 0").select(key, "text_hash").toDF(f"{own}key", f"{own}hash").distinct()
    return docs.join(found, F.col(key).eqNullSafe(F.col(f"{own}key")) & (F.xxhash64(text) == F.col(f"{own}hash")), "left_anti")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
