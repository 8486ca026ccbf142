"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where over half of the hashes of the text's word
shingles have it set. Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Equal fingerprints are merged first, so copies cost nothing more. The distinct
fingerprints are dealt into shards by a vantage-point tree: at each node a
fingerprint goes to the near side if its distance to the node's vantage point is
at most the node's radius. Two fingerprints within ``most_bits`` of each other have
distances that differ by at most ``most_bits`` (triangle bound), so only those of
the near side within that margin of the radius are also sent to the far side.
Every linked pair thus meets in at least one shard, where the same splitting goes
on in memory until a leaf is small enough to compare all its fingerprints.

A leaf returns one edge per fingerprint, to its group's smallest member there, not
all pairs. Groups are then joined across shards as connected components.

Null and empty texts have fingerprint zero and are linked like any other; repeated
rows share a fingerprint. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import chosen, cut, free_prefix, read, ship_package
from riverbed.llm.components import components

SHARD_ROWS = 4_000    # fingerprints that one task compares
LEAF_ROWS = 256
SAMPLE_ROWS = 20_000  # fingerprints that place the vantage points
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: A-Z lowered, words between ASCII white space, XXH64 with seed 42."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    stops = ends[shingle - 1:].tolist() or [len(joined)]
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: str, shingle: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(F.col(text))


def distance(values: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values ^ point).astype(np.int16)


def choose_split(values: np.ndarray, margin: int) -> tuple[np.uint64, int, float]:
    """Vantage point and radius that leave the larger side smallest, and that side's share of the rows."""
    best = (values[0], 0, 2.0)
    for point in values[:: max(1, len(values) // 8)][:8]:
        upto = np.cumsum(np.bincount(distance(values, point), minlength=65)) / len(values)
        for radius in range(64):
            far = 1 - (upto[radius - margin] if radius >= margin else 0)
            if (side := max(upto[radius], far)) < best[2]:
                best = (point, radius, float(side))
    return best


def build_tree(values: np.ndarray, margin: int, leaves: int) -> list | None:
    """Nested [vantage point, radius, near, far] with about ``leaves`` leaves (None)."""
    if leaves <= 1 or len(values) < 16:
        return None
    point, radius, side = choose_split(values, margin)
    if side > 0.95:
        return None
    away = distance(values, point)
    return [int(point), radius, build_tree(values[away <= radius], margin, (leaves + 1) // 2),
            build_tree(values[away > radius - margin], margin, leaves // 2)]


def deal(values: np.ndarray, tree: list | None, margin: int) -> Iterator[np.ndarray]:
    """Positions of the fingerprints of each leaf, in the order of the leaves."""
    waiting = [(np.arange(len(values)), tree)]
    while waiting:
        rows, node = waiting.pop()
        if node is None:
            yield rows
            continue
        away = distance(values[rows], np.uint64(node[0]))
        waiting += [(rows[away > node[1] - margin], node[3]), (rows[away <= node[1]], node[2])]


def link_leaf(values: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint the smallest position in its group, comparing all of them in blocks."""
    n = len(values)
    roots, block = np.arange(n), max(1, 1_000_000 // n)
    while True:
        new = roots.copy()
        for a in range(0, n, block):
            close = np.bitwise_count(values[a:a + block, None] ^ values) <= most_bits
            new[a:a + block] = np.where(close, new, n).min(1)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def link_shard(values: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges (positions, positions) that join all fingerprints of a shard that are linked."""
    waiting = [np.arange(len(values))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF_ROWS:
            point, radius, side = choose_split(values[rows], most_bits)
            if side < 0.9:
                away = distance(values[rows], point)
                waiting += [rows[away <= radius], rows[away > radius - most_bits]]
                continue
        if len(rows) > 1:
            roots = link_leaf(values[rows], most_bits)
            linked = np.flatnonzero(roots != np.arange(len(rows)))
            if len(linked):
                yield rows[linked], rows[roots[linked]]


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, most_bits: int = 2, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(key, text_hash, fingerprint as a signed long, component_id) for every row; the
    component's id is the smallest key in it (null only if all its keys are null)."""
    ship_package(docs.sparkSession)
    marks = cut(docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprints(text, shingle).alias("print")))
    distinct = cut(marks.groupBy("print").agg(F.min("doc_id").alias("least_id")))
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = distinct.where(chosen(F.col("print"), share, "tree")).select("print").orderBy("print")
    placed = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = build_tree(placed, most_bits, -(-total // SHARD_ROWS))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i, rows in enumerate(deal(values.view(np.uint64), tree, most_bits)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), i)), pa.array(values[rows])], ["shard", "print"])

    def edges(shard: pa.Table) -> pa.Table:
        values = np.sort(shard.column("print").to_numpy()).view(np.uint64)
        found = [*link_shard(values, most_bits)]
        a, b = (np.concatenate([x[i] for x in found] or [np.empty(0, int)]) for i in (0, 1))
        return pa.table({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})

    links = distinct.select("print").mapInArrow(shards, "shard long, print long").groupBy("shard").applyInArrow(edges, "a long, b long")
    groups = components(links)
    rooted = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "least_id", F.coalesce("root", "print").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("print", "component_id")
    return marks.join(named, "print").select(F.col("doc_id").alias(key), "text_hash", F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest
    key stays (with all rows repeated under that key, if the table has such)."""
    groups = near_duplicate_groups(docs, shingle, most_bits, key, text)
    own = free_prefix(docs)
    dropped = groups.where(~F.col(key).eqNullSafe(F.col("component_id"))).select(key, "text_hash").toDF(f"{own}key", f"{own}hash").distinct()
    return docs.join(dropped, F.col(key).eqNullSafe(F.col(f"{own}key")) & (F.xxhash64(text) == F.col(f"{own}hash")), "left_anti")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    found = near_duplicate_groups(read(spark, sf_dir, "documents"), shingle=3, most_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
