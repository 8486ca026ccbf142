"""Collocations: phrases of two to five words that occur together far more often than their parts suggest.

Each language is counted for itself. Words that reach the least count get ids, texts
become arrays of ids, and phrases are counted in counting quotient filters
(``phrase_counts``): every task fills filters of its own, and those of a shard are merged.
Phrases grow by one word a pass, and only those whose two shorter parts were frequent are
counted, since no phrase is more frequent than its parts. A bit table of fixed size
recalls the frequent parts; a false hit costs a counter and changes no count.

Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and
tabs, with A-Z lowered. Null texts have no words; a null language is ``und``; repeated
rows count each time. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import UPPER, chunks, cut, lower_ascii, read, ship_package
from riverbed.llm.phrase_counts import MOST_WORDS, Counts, by_shard, from_bytes, merge, permute, restore
from riverbed.operators.load import number_rows

LEAST_COUNT = 100
BROADCAST_WORDS = 500_000  # a dictionary of so many words takes about 60 MB in a worker; a larger one is joined
HELD_PHRASES = 3_000_000   # occurrences that a task gathers before it writes filters
SHARD_PHRASES = 2_000_000
SEEN_BITS = 27             # the table of frequent parts has so many bits: 16 MB
ENDS = ".,;:!?\n\x0b\x0c\r"
END_MARK = b"\xff"         # a byte that no text has


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all of ``docs(lang, text)``."""
    words = F.explode(F.split(lower_ascii(F.col("text")), r"[ \t.,;:!?\x0A-\x0D]+"))
    return docs.select("lang", words.alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def _split_table() -> bytes:
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = UPPER.lower().encode()
    for c in ENDS.encode():
        table[c] = END_MARK[0]
    return bytes(table)


def ids_by_dictionary(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``ids``: the word ids of each text; 0 for other words, piece ends and the end of the text."""
    known: dict[str, dict[bytes, int]] = {}
    for lang, word, number in words.select("lang", "word", "id").toLocalIterator():
        known.setdefault(lang, {})[word.encode("utf-8")] = number
    shared, table = docs.sparkSession.sparkContext.broadcast(known), _split_table()

    @F.arrow_udf("array<int>")
    def encode(langs: pa.Array, texts: pa.Array) -> pa.Array:
        parts, ends = [np.empty(0, np.int32)], [0]
        for lang, text in zip(langs, texts):
            data = (text.as_py() or "").encode("utf-8", "replace").translate(table).replace(END_MARK, b" \xff ").split()
            own = shared.value.get(lang.as_py(), {})
            parts.append(np.array([*map(own.get, data, [0] * len(data)), 0], np.int32))
            ends.append(ends[-1] + len(data) + 1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))

    return docs.select(encode("lang", "text").alias("ids"))


def ids_by_join(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The same by a join, for dictionaries that are too large to send."""
    tokens = F.split(F.regexp_replace(lower_ascii(F.col("text")), r"[.,;:!?\x0A-\x0D]", " \n "), r"[ \t]+")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "lang", F.filter(F.array_append(tokens, F.lit("\n")), lambda w: w != "").alias("tokens"))
    each = rows.select("row", "lang", F.posexplode("tokens").alias("at", "word"))
    found = each.join(words.select("lang", "word", "id"), ["lang", "word"], "left")
    ordered = F.array_sort(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).cast("int").alias("id"))))
    return found.groupBy("row").agg(F.transform(ordered, lambda x: x["id"]).alias("ids")).select("ids")


def phrases_at(ids: np.ndarray, size: int, seen: np.ndarray | None) -> np.ndarray:
    """Positions at which a phrase of known words begins, both parts of which are in the table ``seen``."""
    known = ids > 0
    for _ in range(size - 2):
        known = known[:-1] & known[1:]  # windows of size - 1 known words
    if seen is not None:
        at = np.flatnonzero(known)
        bits = permute([ids[at + i] for i in range(size - 1)])[0] >> np.uint64(64 - SEEN_BITS)
        known[at[(seen[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 0]] = False
    return np.flatnonzero(known[:-1] & known[1:])


def frequent_phrases(texts: DataFrame, size: int, least: int, shard_bits: int, seen: np.ndarray | None) -> DataFrame:
    """(ids, n, mark) of the phrases of ``size`` words that occur at least ``least`` times in ``texts(ids)``."""
    shared = texts.sparkSession.sparkContext.broadcast(seen)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy()
            for a in range(0, len(ids), HELD_PHRASES):
                part = ids[a:a + HELD_PHRASES + size - 1]
                at = phrases_at(part, size, shared.value) if len(part) >= size else np.empty(0, int)
                held.append(Counts(*permute([part[at + i] for i in range(size)]), np.ones(len(at), np.int64)))
                waiting += len(at)
                if waiting >= HELD_PHRASES:
                    yield written(merge(held))
                    held, waiting = [], 0
        if waiting:
            yield written(merge(held))

    def written(found: Counts) -> pa.RecordBatch:
        rows = [*by_shard(found, shard_bits)]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.binary())], ["shard", "filter"])

    def add_up(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        found = merge([from_bytes(x.as_py(), number) for x in shard["filter"]])
        found = found.take(found.counts >= least)
        ids = pa.ListArray.from_arrays(np.arange(len(found.marks) + 1, dtype=np.int32) * size, restore(found)[:, :size].astype(np.int32).ravel())
        return pa.table({"ids": ids, "n": found.counts, "mark": found.marks.view(np.int64)})

    return texts.mapInArrow(filters, "shard long, filter binary").groupBy("shard").applyInArrow(add_up, "ids array<int>, n long, mark long")


def seen_table(found: DataFrame) -> np.ndarray:
    """A bit for the mark of every phrase; at most 2 million numbers come back, however many phrases there are."""
    bit = F.shiftrightunsigned("mark", 64 - SEEN_BITS)
    rows = (found.select(F.shiftright(bit, 6).alias("slot"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(mark, {64 - SEEN_BITS}) & 63))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (SEEN_BITS - 6), np.uint64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                 absorbed_percent: int = 100, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """(lang, phrase, words, a, l, r, n, score) of every collocation.

    a is the count of the phrase and n that of all words of its language. The phrase is
    cut in two where floor(1000 a n / (l r)) is lowest, l and r being the counts of the two
    parts (the first such cut on ties). A phrase that lies in a longer one with at least
    ``absorbed_percent`` of its count is left out."""
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = cut(word_counts(own))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = cut(number_rows(counts.where(F.col("n") >= least), ["lang", "word"]))
    encode = ids_by_dictionary if words.count() <= broadcast_words else ids_by_join
    texts = cut(encode(own, words))
    pairs = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shard_bits = max(0, (pairs // SHARD_PHRASES).bit_length())
    levels, seen = [], None
    for size in range(2, most_words + 1):
        levels.append(cut(frequent_phrases(texts, size, least, shard_bits, seen)))
        seen = seen_table(levels[-1])
    found = reduce(DataFrame.unionByName, levels).select("ids", F.col("n").alias("a"))
    return _scored(found, words, totals, absorbed_percent)


def _scored(found: DataFrame, words: DataFrame, totals: DataFrame, absorbed_percent: int) -> DataFrame:
    """Attach words, the weakest cut and the score to counted phrases, and leave out the absorbed ones."""
    size = F.size("ids")
    parts = found.select(F.col("ids").alias("part"), F.col("a").alias("f")).unionByName(words.select(F.array(F.col("id").cast("int")).alias("part"), F.col("n").alias("f")))
    # A phrase within a much longer one also lies in one that is a single word longer, and that is no rarer.
    longer = (found.where(size > 2).select(F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", F.lit(2), size - 1))).alias("ids"), "a")
              .groupBy("ids").agg(F.max("a").alias("longer")))
    kept = found.join(longer, "ids", "left").where(F.coalesce(F.lit(100) * F.col("longer") < F.lit(absorbed_percent) * F.col("a"), F.lit(True))).drop("longer")
    spelled = (kept.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("ids", "a").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    cuts = kept.select("ids", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("ids", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("right"))
    both = (cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right").select("ids", "k", "l", "r")
            .join(spelled, "ids").join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    score = F.call_function("div", F.lit(1000) * (exact["a"] * exact["total"]).cast("decimal(34,0)"), exact["l"] * exact["r"])
    best = both.withColumn("score", score).groupBy("ids").agg(F.min_by(F.struct("lang", "spelled", "a", "l", "r", "total", "score"), F.struct("score", "k")).alias("x"))
    names = F.transform("x.spelled", lambda w: w["word"])
    return best.select("x.lang", F.array_join(names, " ").alias("phrase"), names.alias("words"), "x.a", "x.l", "x.r", F.col("x.total").alias("n"), "x.score")


def top_collocations(spark: SparkSession, sf_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of each language of the documents."""
    found = collocations(read(spark, sf_dir, "documents").select("text", "lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
