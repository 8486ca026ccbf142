"""Binary token files with keyed access.

Documents are tokenised in key order and packed into shards, one file each:

    header     magic, partition, sequence, documents, keyed documents, buckets, bytes per id, tokens
    keys       document keys (64-bit), then one byte per document: 1 if it has a key
    ends       token position after each document
    shifts     one number per bucket of the hash index
    slots      per keyed document: fingerprint of its key, position of the document
    ids        token ids of all documents, one after another

The index is a minimal perfect hash: a key's bucket gives the shift that sends each of
the bucket's keys to a slot of its own, so a lookup reads one slot, compares the
fingerprint, and knows where the document's ids are. Numbers are little-endian.

Spark's writer makes the files (one row each, ended by a line feed), so they can lie in
any store Spark writes to. Null keys come first and are not indexed; of rows repeated
under one key the index finds the first, and all are stored. A null text counts as
empty; every document ends with ``end_id``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.bpe import PieceCache
from riverbed.llm.common import chunks, cut, new_folder, read, ship_package

SHARD_TOKENS = 2_000_000
CACHED_PIECES = 1_200_000  # about 300 MB in a worker; the library is slow on single pieces
HEADER = np.dtype([("magic", "S8"), ("partition", "<u4"), ("sequence", "<u4"), ("documents", "<u4"), ("keyed", "<u4"),
                   ("buckets", "<u4"), ("id_bytes", "<u4"), ("tokens", "<u8")])
TAKEN_SLOT = np.uint32(1 << 31)  # marks a shift that is itself the slot of a bucket's only key


class LibraryPieces(PieceCache):
    """Pieces encoded by the model of a tokenizers file with byte-level BPE."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer
        super().__init__(CACHED_PIECES)
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.model = self.tokenizer.model
        # The library writes bytes as printable characters: those that are printable stay, the others follow from 256 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}

    def learn(self, found: set[bytes]) -> None:
        ids, ends, tokenize = [], [], self.model.tokenize
        for piece in found:
            ids += [t.id for t in tokenize(piece.decode("latin-1").translate(self.letters))]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        self.cache.update(zip(found, [data[a:b] for a, b in zip([0, *ends], ends)]))


@functools.cache
def library_pieces(definition: bytes) -> LibraryPieces:
    return LibraryPieces(definition)


def mix(keys: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """64-bit hash of integer keys; an array of seeds is broadcast against the keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def place(keys: np.ndarray, shift: int | np.ndarray, slots: int) -> np.ndarray:
    """Slot of each key under a shift."""
    return (mix(keys, np.asarray(shift, np.uint64) + np.uint64(3)) % np.uint64(slots)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shift of each bucket, slot of each key) of a minimal perfect hash over distinct keys.

    Buckets are placed from the largest on: the first shift that sends all keys of a
    bucket to free slots is kept. A bucket of one key takes any free slot."""
    n = len(keys)
    shifts, slots = np.zeros(n // 2 + 1, np.uint32), np.zeros(n, np.int64)
    buckets = (mix(keys, 1) % np.uint64(len(shifts))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if n else []
    groups.sort(key=len, reverse=True)
    free = np.ones(n, bool)
    alone = []
    for group in groups:
        if len(group) == 1:
            alone.append(group[0])
            continue
        start, fits = 0, []
        while not len(fits):
            tried = np.arange(start, start + 64)[:, None]
            at = place(keys[group], tried, n)
            ordered = np.sort(at, axis=1)
            fits = np.flatnonzero(free[at].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1))
            start += 64
        shift = int(tried[fits[0], 0])
        free[at[fits[0]]], slots[group], shifts[buckets[group[0]]] = False, at[fits[0]], shift
    rest = np.flatnonzero(free)
    slots[alone], shifts[buckets[alone]] = rest, rest.astype(np.uint32) | TAKEN_SLOT
    return shifts, slots


def pack_shard(partition: int, sequence: int, keys: list[int | None], ids: list[bytes]) -> bytes:
    """The bytes of one shard; ``ids`` has packed 32-bit ids."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    ends = np.cumsum([len(x) // 4 for x in ids], dtype="<u8")
    keyed = np.array([k is not None for k in keys], np.uint8)
    numbers = np.array([k or 0 for k in keys], "<i8")
    at = np.flatnonzero(keyed)
    unique, firsts = np.unique(numbers[at], return_index=True)
    shifts, slots = build_index(unique)
    table = np.zeros(len(unique), [("print", "<u4"), ("document", "<u4")])
    table["print"][slots], table["document"][slots] = mix(unique, 2) & np.uint64(0xFFFFFFFF), at[firsts]
    width = 2 if not len(tokens) or tokens.max() < 1 << 16 else 4
    head = np.array([(b"TOKSHARD", partition, sequence, len(keys), len(unique), len(shifts), width, len(tokens))], HEADER)
    return b"".join(x.tobytes() for x in (head, numbers, keyed, ends, shifts.astype("<u4"), table, tokens.astype(f"<u{width}")))


class Shard:
    """A shard's arrays, read in place from its bytes."""

    def __init__(self, data: bytes):
        self.head = np.frombuffer(data, HEADER, 1)[0]
        if self.head["magic"] != b"TOKSHARD":
            raise ValueError("not a token shard")
        at = HEADER.itemsize
        n = int(self.head["documents"])

        def take(kind, count):
            nonlocal at
            out = np.frombuffer(data, kind, int(count), at)
            at += out.nbytes
            return out

        self.keys, self.keyed, self.ends = take("<i8", n), take("u1", n), take("<u8", n)
        self.shifts = take("<u4", self.head["buckets"])
        self.slots = take([("print", "<u4"), ("document", "<u4")], self.head["keyed"])
        self.ids = take(f"<u{self.head['id_bytes']}", self.head["tokens"])

    def document(self, i: int) -> np.ndarray:
        return self.ids[int(self.ends[i - 1]) if i else 0:int(self.ends[i])]

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the document with this key, in constant time; None if the shard lacks it."""
        n = len(self.slots)
        if not n:
            return None
        one = np.array([key], np.int64)
        shift = self.shifts[int(mix(one, 1)[0] % np.uint64(len(self.shifts)))]
        if shift & TAKEN_SLOT:
            slot = int(shift ^ TAKEN_SLOT)
        else:
            slot = int(place(one, shift, n)[0])
        stored = self.slots[slot]
        if stored["print"] != mix(one, 2)[0] & np.uint64(0xFFFFFFFF) or self.keys[stored["document"]] != key:
            return None
        return self.document(int(stored["document"]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise ``docs`` in key order into shards of about ``SHARD_TOKENS`` ids."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, partition, sequence = library_pieces(shared.value), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([pack_shard(partition, sequence, keys, ids)], pa.binary())], ["shard"])
        for batch in batches:
            numbers, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in chunks(texts):
                encoded = [x + end for x in own.encode(texts[a:b])]
                keys, ids, held = keys + numbers[a:b], ids + encoded, held + sum(map(len, encoded)) // 4
                if held >= SHARD_TOKENS:
                    yield flush()
                    keys, ids, held, sequence = [], [], 0, sequence + 1
        if keys:
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # The text's length splits a key that very many rows share.
    ordered = rows.repartitionByRange(parts, "key", F.length("text")).sortWithinPartitions("key")
    (ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: partition, sequence, position, key, start (in its shard), n_tokens, ids (packed 32-bit)."""
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_py())
                n, ends = len(shard.keys), shard.ends.astype(np.int64)
                for a in range(0, n, 500):
                    rows = range(a, min(a + 500, n))
                    starts = np.append([0], ends)[rows.start:rows.stop]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(rows), shard.head["partition"], np.int64)), pa.array(np.full(len(rows), shard.head["sequence"], np.int64)),
                        pa.array(np.arange(rows.start, rows.stop)), pa.array(shard.keys[rows.start:rows.stop], mask=shard.keyed[rows.start:rows.stop] == 0),
                        pa.array(starts), pa.array(ends[rows.start:rows.stop] - starts),
                        pa.array([shard.document(i).astype("<u4").tobytes() for i in rows], pa.binary())],
                        ["partition", "sequence", "position", "key", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(documents, "partition long, sequence long, position long, key long, start long, n_tokens long, ids binary")


def look_up(spark: SparkSession, folder: str, keys: Sequence[int]) -> DataFrame:
    """The stored ids of one request's keys: key, ids (packed 32-bit; null for a key that no document has).

    Every shard that may hold a key answers through its index. The keys themselves go to all tasks.
    A key asked for twice gives one row; of documents that share a key, the first stored one is taken."""
    ship_package(spark)
    asked = np.unique(np.array(keys, np.int64))
    shared = spark.sparkContext.broadcast(asked)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_py())
                if not len(shard.slots):
                    continue
                # Documents lie in key order, those without a key first.
                low = np.searchsorted(shared.value, shard.keys[np.argmax(shard.keyed)], "left")
                high = np.searchsorted(shared.value, shard.keys[-1], "right")
                for k in shared.value[low:high].tolist():
                    if (ids := shard.get(k)) is not None:
                        yield pa.RecordBatch.from_pylist([{"partition": int(shard.head["partition"]), "sequence": int(shard.head["sequence"]), "key": k,
                                                           "ids": ids.astype("<u4").tobytes()}])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    found = files.mapInArrow(answers, "partition long, sequence long, key long, ids binary")
    first = found.groupBy("key").agg(F.min_by("ids", F.struct("partition", "sequence")).alias("ids"))
    return spark.createDataFrame([(k,) for k in asked.tolist()], "key long").join(first, "key", "left")


def with_global_start(stored: DataFrame) -> DataFrame:
    """``start`` counted over all shards in order instead of within one. Only one row per shard is ordered in a single task."""
    shards = stored.groupBy("partition", "sequence").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("partition", "sequence").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("partition", "sequence", F.coalesce(before, F.lit(0)).alias("base"))
    return stored.join(bases, ["partition", "sequence"]).withColumn("start", F.col("start") + F.col("base")).drop("base")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizers file of a tokenizer folder (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document to token files and list from them where each begins, its length and its checksum."""
    folder = new_folder(spark, "tokens")
    write_token_files(read(spark, sf_dir, "documents"), folder, tokenizer_file())
    light = cut(read_token_files(spark, folder).select("partition", "sequence", "key", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    return with_global_start(light).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
