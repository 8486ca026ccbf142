"""Byte-level BPE encoding and decoding.

Texts are split into pieces by ``pretokens``; each distinct piece is merged once
per worker and its ids are kept in a bounded cache, so encoding a text is mostly
a join of cached ids. Ids are little-endian unsigned 32-bit integers in one
binary value per text; ``ends`` has the byte offset after each token, so any run
of tokens maps back to its place in the text.

A null text counts as empty and gives no tokens. Repeated rows are encoded alike.
Every other column of the input is kept; a column of the new name is replaced.
"""

from __future__ import annotations

import base64
import bisect
import functools
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import chunks, read, ship_package
from riverbed.llm.pretokens import pieces

CACHED_PIECES = 250_000
ROWS_HELD = 500  # rows of a batch that are Python objects at a time
LONG_PIECE = 64
TOKENS = "struct<ids binary, ends binary>"


class Pairs:
    """Which two neighbouring tokens merge into which: every split of a token into two tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        joined = [(ranks[t[:i]] * self.none + ranks[t[i:]], r) for t, r in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(sorted(joined), np.int64).reshape(-1, 2)
        self.keys, self.merged = np.append(table[:, 0], np.iinfo(np.int64).max), np.append(table[:, 1], self.none)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; ``none`` where a pair does not merge."""
        keys = left.astype(np.int64) * self.none + right
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (right < self.none) & (left < self.none), self.merged[at], self.none)


def merge_pieces(found: list[bytes], byte_ids: np.ndarray, pairs: Pairs) -> list[bytes]:
    """Packed ids of pieces of similar length, all merged side by side: in each round
    every piece joins its leftmost pair of lowest rank, until no pair has a rank."""
    width = max(map(len, found)) + 1
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in found), np.uint8).reshape(-1, width)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    column = np.arange(width)
    ids = np.where(column < sizes[:, None], byte_ids[data], pairs.none)
    ranks = pairs.rank(ids[:, :-1], ids[:, 1:])
    live = np.arange(len(found))
    done = np.full_like(ids, pairs.none)
    while len(live):
        at = ranks.argmin(1)
        rows = np.arange(len(live))
        best = ranks[rows, at]
        going = best < pairs.none
        if not going.all():
            done[live[~going]] = ids[~going]
            ids, ranks, live, at, best = ids[going], ranks[going], live[going], at[going], best[going]
            rows = rows[:len(live)]
        if not len(live):
            break
        later = column[:-1] > at[:, None]
        ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
        ids[:, -1] = pairs.none
        ids[rows, at] = best
        ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ranks[:, -1] = pairs.none
        ranks[rows, at] = pairs.rank(best, ids[rows, at + 1])
        inner = at > 0
        ranks[rows[inner], at[inner] - 1] = pairs.rank(ids[rows[inner], at[inner] - 1], best[inner])
    counts = (done < pairs.none).sum(1)
    data, ends = done[done < pairs.none].astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """Packed ids of one long piece, with a heap of pairs over a linked list: time grows with n log n."""
    n = len(piece)
    after, before, ends = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, middle, end = heapq.heappop(heap)
        j = after[i] if ends[i] == middle else n
        if j >= n or ends[j] != end:
            continue  # one of the two has been merged since
        ends[i], after[i], ends[j] = end, after[j], -1
        if after[i] < n:
            before[after[i]] = i
            if (r := ranks.get(piece[i:ends[after[i]]])) is not None:
                heapq.heappush(heap, (r, i, end, ends[after[i]]))
        if (k := before[i]) >= 0 and (r := ranks.get(piece[k:end])) is not None:
            heapq.heappush(heap, (r, k, i, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:ends[i]]])
        i = after[i]
    return np.array(out, "<u4").tobytes()


class PieceCache:
    """Encodes texts from the cached ids of their pieces; ``learn`` adds the ids of new ones."""

    def __init__(self, most: int = CACHED_PIECES):
        self.most = most
        self.cache: dict[bytes, bytes] = {}

    def learn(self, found: set[bytes]) -> None:
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text."""
        found, ends = pieces(texts)
        ids = list(map(self.cache.get, found))
        if None in ids:
            missing = [i for i, x in enumerate(ids) if x is None]
            new = {found[i] for i in missing}
            if len(self.cache) + len(new) > self.most:
                self.cache.clear()
            self.learn(new)
            for i in missing:
                ids[i] = self.cache[found[i]]
        return [b"".join(ids[a:b]) for a, b in zip([0, *(e + 1 for e in ends)], ends)]


class Codec(PieceCache):
    """One vocabulary of ranks in one worker."""

    def __init__(self, rank_lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines()) if t}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.widths = np.zeros(max(self.tokens) + 1, np.uint32)
        for r, t in self.tokens.items():
            self.widths[r] = len(t)
        self.pairs = Pairs(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])

    def learn(self, found: set[bytes]) -> None:
        ordered = sorted(found, key=len)
        first, sizes = 0, list(map(len, ordered))
        for width in (6, 9, 12, 16, 24, 40, LONG_PIECE):
            last = bisect.bisect_right(sizes, width)
            for a in range(first, last, 20_000):
                group = ordered[a:min(a + 20_000, last)]
                self.cache.update(zip(group, merge_pieces(group, self.bytes, self.pairs)))
            first = last
        self.cache.update((p, merge_long(p, self.ranks)) for p in ordered[first:])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def token_bytes(rank_lines: bytes) -> list[bytes]:
    """The bytes of every token, by id."""
    ranks = {int(r): base64.b64decode(t) for t, r in map(bytes.split, rank_lines.splitlines()) if t}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@functools.cache
def codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


def encoder(spark: SparkSession, rank_file: str):
    """Column function text -> struct(ids, ends) for the ranks of a .tiktoken file on the driver."""
    ship_package(spark)
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf(TOKENS)
    def encode(texts: pa.Array) -> pa.Array:
        own, parts = codec(shared.value), []
        for a in range(0, len(texts), ROWS_HELD):
            values = texts.slice(a, ROWS_HELD).to_pylist()
            ids = [x for i, j in chunks(values) for x in own.encode(values[i:j])]
            ends = [np.cumsum(own.widths[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["ids", "ends"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.binary()), ("ends", pa.binary())]))

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """Column function ids -> the bytes of the text (null for null)."""
    ship_package(spark)
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = token_bytes(shared.value)
        whole = lambda x: b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
        parts = [pa.array([None if x is None else whole(x) for x in ids.slice(a, ROWS_HELD).to_pylist()], pa.binary())
                 for a in range(0, len(ids), ROWS_HELD)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """The rows with a column of token ids and end offsets."""
    return docs.withColumn(into, encoder(docs.sparkSession, rank_file)(F.col(text)))


def decode_texts(tokens: DataFrame, rank_file: str, ids: str | Column = "tokens.ids", into: str = "decoded") -> DataFrame:
    """The rows with a column of the bytes that the ids stand for."""
    column = F.col(ids) if isinstance(ids, str) else ids
    return tokens.withColumn(into, decoder(tokens.sparkSession, rank_file)(column))


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file of a tokenizer folder (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, ranks_file()), ranks_file())
    return decoded.select("doc_id", F.floor(F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
