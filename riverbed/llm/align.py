"""Align the tokens of a byte-level BPE tokenizer (A) with those of a word-piece BPE one (B).

Both split the same bytes, a blank followed by the text. Where a token of each ends at the
same byte, the texts are in step: such common ends cut both token lists into groups that
cover the same bytes. They are found by a galloping intersection: the shorter list of ends
drives, and each of its ends is searched in the longer list from the place of an earlier
one, in steps that double until they pass it and then by halving. The positions of common
ends slice the groups, and their differences tell how many tokens of each side overlap.

The last tokens of a group are linked, and links are counted over all texts. Of two tokens
that end together one's bytes end the other's, so there are at most as many different
links as both vocabularies have bytes, whatever the number of texts: their table is small.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back
byte for byte. Repeated rows count each time. Columns of the input are kept.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import chunks, cut, read, ship_package
from riverbed.llm.token_files import LibraryPieces, tokenizer_file

BLOCK = 4096            # ends that are searched side by side
CACHED_PIECES = 400_000
ALIGNMENT = "struct<a_ids binary, b_ids binary, a_ends binary, b_ends binary>"
BLANK = "▁"        # stands for a blank in the pieces of B
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
WORD = re.compile(" +[^ ]*")


def gallop(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """For each of the ascending values of ``few`` the first position in ``many`` that is not below it."""
    found, base, n = np.empty(len(few), np.int64), 0, len(many)
    for a in range(0, len(few), BLOCK):
        values = few[a:a + BLOCK]
        low, step = np.full(len(values), base), np.ones(len(values), np.int64)
        going = np.arange(len(values))
        while len(going):  # everything before ``low`` is below the value
            last = np.minimum(low[going] + step[going], n) - 1
            below = (low[going] < n) & (many[last] < values[going])
            going, last = going[below], last[below]
            low[going] = last + 1
            step[going] *= 2
        high = np.minimum(low + step - 1, n)
        while (low < high).any():
            middle = (low + high) // 2
            below = many[np.minimum(middle, n - 1)] < values
            open_ = low < high
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        found[a:a + BLOCK] = low
        base = int(low[-1])
    return found


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both ascending lists of the values that they share."""
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    at = gallop(few, many)
    hit = np.flatnonzero(many[np.minimum(at, len(many) - 1)] == few)
    return (hit, at[hit]) if len(a) <= len(b) else (at[hit], hit)


class WordPieces:
    """Token ids of texts by a sentencepiece model. Every word with the blanks before it is
    encoded once, since no piece goes on after a word with a blank."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.whole = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.pieces)
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.whole:
            return [np.array(x, "<u4").tobytes() for x in self.model.encode(texts, num_threads=1)]
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        new = list({w for ws in words for w in ws if w not in self.cache})
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = list({w for ws in words for w in ws})
        # The model puts a blank before what it encodes, but not before nothing.
        ids = self.model.encode([w[1:] for w in new], num_threads=1)
        self.cache.update((w, np.array(x if w != " " else [self.model.piece_to_id(BLANK)], "<u4").tobytes()) for w, x in zip(new, ids))
        return [b"".join(map(self.cache.__getitem__, ws)) for ws in words]


class Aligner:
    """Both tokenizers in one worker."""

    def __init__(self, definition: bytes, model: bytes):
        self.a, self.b = LibraryPieces(definition), WordPieces(model)
        self.a.most = CACHED_PIECES
        letters = {chr(v): bytes([k]) for k, v in self.a.letters.items()}
        names = {i: t for t, i in self.a.tokenizer.get_vocab().items()}
        self.a_bytes = [b"".join(letters.get(c, c.encode()) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace(BLANK, " ").encode() for p in self.b.pieces]
        self.a_widths, self.b_widths = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))

    def align(self, texts: list[str | None]) -> list[tuple[bytes, bytes, bytes, bytes]]:
        """For each text the ids of A and B, and for each group the number of tokens of A and of B up to its end."""
        whole = [" " + t if t else "" for t in texts]
        ids = [*zip(self.a.encode(whole), self.b.encode([t or "" for t in texts]))]
        for i, text in enumerate(whole):
            data = text.encode("utf-8", "replace")
            if any(b"".join(map(names.__getitem__, np.frombuffer(x, "<u4").tolist())) != data for x, names in zip(ids[i], (self.a_bytes, self.b_bytes))):
                ids[i] = b"", b""
        a, b = (np.frombuffer(b"".join(x), "<u4") for x in zip(*ids))
        in_a, in_b = common_ends(np.cumsum(self.a_widths[a]), np.cumsum(self.b_widths[b]))
        out, at, start_a, start_b = [], 0, 0, 0
        for x, y in ids:
            end_a = start_a + len(x) // 4
            to = int(np.searchsorted(in_a, end_a))
            out.append((x, y, (in_a[at:to] + 1 - start_a).astype("<u4").tobytes(), (in_b[at:to] + 1 - start_b).astype("<u4").tobytes()))
            at, start_a, start_b = to, end_a, start_b + len(y) // 4
        return out


@functools.cache
def aligner(definition: bytes, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text", into: str = "alignment") -> DataFrame:
    """The rows with the token ids of both tokenizers and, for each group, the number of tokens
    of either side up to its end (all as little-endian unsigned 32-bit integers)."""
    ship_package(docs.sparkSession)
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        own, values = aligner(*shared.value), texts.to_pylist()
        rows = [x for i, j in chunks(values) for x in own.align(values[i:j])]
        return pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in (zip(*rows) if rows else [[]] * 4)], ["a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.withColumn(into, align(F.col(text)))


def pack(ids: np.ndarray) -> bytes:
    """Ids in 16 bits each where all of them fit, else in 32."""
    return ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()


def links(n: int, a: bytes, b: bytes) -> np.ndarray:
    """Packed ids of the n pairs of tokens that end together, as one number each: A's id, then B's in 32 bits."""
    if not n:
        return np.empty(0, np.int64)
    a, b = (np.frombuffer(x, f"<u{len(x) // n}").astype(np.int64) for x in (a, b))
    return (a << 32) | b


def link_counts(linked: DataFrame) -> DataFrame:
    """(link, n): how often two tokens end together, over all texts of ``linked(n_groups, linked_a, linked_b)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = [links(n.as_py(), a.as_py(), b.as_py()) for n, a, b in zip(*batch.columns)]
            more, n = np.unique(np.concatenate([np.empty(0, np.int64), *new]), return_counts=True)
            keys, at = np.unique(np.append(keys, more), return_inverse=True)
            held = np.bincount(at, np.append(held, n), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(held)], ["link", "n"])

    return linked.select("n_groups", "linked_a", "linked_b").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


class LinkTable:
    """The counts of all links, and the highest for each id of B."""

    def __init__(self, counts: pa.Table):
        order = np.argsort(counts["link"].to_numpy())
        self.keys, self.counts = counts["link"].to_numpy()[order], counts["n"].to_numpy()[order]
        self.best = np.zeros(int((self.keys & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
        np.maximum.at(self.best, self.keys & 0xFFFFFFFF, self.counts)

    def judge(self, found: np.ndarray) -> tuple[int, int]:
        """How many of the links are the most frequent of their id of B, and the sum of the counts of all."""
        if not len(found):
            return 0, 0
        n = self.counts[np.searchsorted(self.keys, found)]
        return int((n == self.best[found & 0xFFFFFFFF]).sum()), int(n.sum())


@functools.cache
def spelled_ids(bits: int) -> np.ndarray:
    """The decimal digits of every id below a power of two, padded with zero bytes."""
    names = np.arange(1 << bits).astype(f"S{len(str(1 << bits))}")
    return names.view(np.uint8).reshape(len(names), -1)


def spell_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group."""
    if not len(a_ids):
        return b""
    a, b = np.arange(len(a_ids)), np.arange(len(b_ids))
    a += np.append(0, b_ends)[np.searchsorted(a_ends, a, side="right")]  # after the tokens of B in earlier groups
    b += a_ends[np.searchsorted(b_ends, b, side="right")]                # after those of A in this and earlier groups
    codes = np.empty(len(a) + len(b), np.int64)
    codes[a], codes[b] = a_ids, b_ids
    digits = spelled_ids(int(codes.max()).bit_length())
    out = np.full((len(codes), digits.shape[1] + 1), ord(","), np.uint8)
    out[:, :-1] = digits[codes]
    out[a[a_ends - 1], -1], out[b[b_ends - 1], -1] = ord("|"), ord(";")
    return out.tobytes().translate(None, b"\0")[:-1]


def piece_file(folder: str | None = None) -> str:
    """The sentencepiece model of a tokenizer folder (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


DIGEST = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                    ("linked_a", pa.binary()), ("linked_b", pa.binary())])


def digest(alignments: pa.Array) -> pa.Array:
    """Counts, the digest of the spelled groups, and the tokens that end together."""
    rows = []
    for row in zip(*(alignments.field(i) for i in range(4))):
        a_ids, b_ids, a_ends, b_ends = (np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in row)
        sha = hashlib.sha256(spell_groups(a_ids, b_ids, a_ends, b_ends)).hexdigest() if len(a_ids) else ""
        rows.append((len(a_ids), len(b_ids), len(a_ends), sha, pack(a_ids[a_ends - 1]), pack(b_ids[b_ends - 1])))
    return pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 6, DIGEST)], fields=[*DIGEST])


def judged_links(linked: DataFrame) -> DataFrame:
    """The rows with ``links``: how many of a text's links are the most frequent of their id of B, and the sum of the counts of all."""
    shared = linked.sparkSession.sparkContext.broadcast(LinkTable(link_counts(linked).toArrow()))

    @F.arrow_udf("struct<best long, total long>")
    def judge(n: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        table = shared.value
        both = [table.judge(links(*(x.as_py() for x in row))) for row in zip(n, a, b)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*both) if both else [[]] * 2)], ["best", "total"])

    return linked.withColumn("links", judge("n_groups", "linked_a", "linked_b"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of both tokenizers line up in every document, and how common its links are."""
    aligned = align_tokens(read(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file(), piece_file())
    kind = "struct<n_a long, n_b long, n_groups long, groups_sha256 string, linked_a binary, linked_b binary>"
    found = cut(aligned.select("doc_id", F.arrow_udf(digest, kind)("alignment").alias("d")).select("doc_id", "d.*"))
    return judged_links(found).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.col("links.best").alias("n_best"),
                                      F.col("links.total").alias("count_sum"), "groups_sha256")
