"""Counting quotient filters of phrases: compact, lossless and mergeable counts.

A phrase is up to five word ids (positive 32-bit integers, zeros after the last). An
invertible permutation spreads the packed ids evenly over all 64-bit marks: the first
bits of a mark tell the filter's shard, the next ones are its quotient, which a filter
stores only as the lengths of its runs, and everything else is kept as the remainder.
Nothing is lost, so two phrases never share a counter, and the ids come back from it.

Entries lie sorted by mark, so filters of the same shard are merged by joining their
sorted runs and adding up the counts of equal entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MOST_WORDS = 5
STEPS = [(np.uint64(s), np.uint64(f), np.uint64(pow(f, -1, 1 << 64)))
         for s, f in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9), (32, 0x94D049BB133111EB))]
HEAD = np.dtype([("entries", "<u8"), ("quotient_bits", "u1"), ("shard_bits", "u1"), ("columns", "<u4")])


def scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers; zero stays zero."""
    for shift, factor, _ in STEPS:
        x = (x ^ (x >> shift)) * factor
    return x


def unscramble(x: np.ndarray) -> np.ndarray:
    for shift, _, inverse in reversed(STEPS):
        x = y = x * inverse
        for _ in range(64 // int(shift)):
            y = x ^ (y >> shift)
        x = y
    return x


class Counts(NamedTuple):
    """Phrases by mark, what the mark leaves out (words 3 and 4, word 5), and how often each occurs."""
    marks: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    counts: np.ndarray

    def take(self, rows) -> Counts:
        return Counts(*(x[rows] for x in self))


def permute(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mark, words 3 and 4, word 5) of phrases given as one array of ids for each place."""
    words = [w.astype(np.uint64) for w in words]
    none = np.zeros(len(words[0]), np.uint64)
    first, middle = ((a << np.uint64(32)) | b for a, b in zip((words + [none] * 4)[0:4:2], (words + [none] * 4)[1:4:2]))
    last = words[4] if len(words) > 4 else none
    return scramble(first ^ scramble(middle ^ scramble(last))), middle, last


def restore(found: Counts) -> np.ndarray:
    """The word ids of phrases, one row each."""
    first = unscramble(found.marks) ^ scramble(found.middle ^ scramble(found.last))
    low = np.uint64(0xFFFFFFFF)
    return np.stack([first >> np.uint64(32), first & low, found.middle >> np.uint64(32), found.middle & low, found.last], 1).astype(np.int64)


def merge(parts: list[Counts]) -> Counts:
    """One entry for each phrase, sorted by mark, with the sum of its counts."""
    held = Counts(*(np.concatenate(x) for x in zip(*parts)))
    held = held.take(np.argsort(held.marks))
    same = held.marks[1:] == held.marks[:-1]
    equal = same & (held.middle[1:] == held.middle[:-1]) & (held.last[1:] == held.last[:-1])
    if (same != equal).any():  # different phrases with one mark: sort by the rest too
        held = held.take(np.lexsort((held.last, held.middle, held.marks)))
        equal = np.logical_and.reduce([x[1:] == x[:-1] for x in held[:3]])
    starts = np.flatnonzero(np.append(True, ~equal)) if len(held.marks) else np.empty(0, int)
    return Counts(*(x[starts] for x in held[:3]), np.add.reduceat(held.counts, starts) if len(starts) else held.counts)


def to_bytes(found: Counts, shard_bits: int) -> bytes:
    """A filter of merged counts that all lie in one shard."""
    n = len(found.marks)
    bits = n.bit_length() - 1
    inner = found.marks << np.uint64(shard_bits)
    homes = (inner >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(n, np.int64)
    runs = np.ones(n + (1 << bits), bool)  # an entry is a one; a zero ends each quotient's run
    runs[np.cumsum(np.bincount(homes, minlength=1 << bits)) + np.arange(1 << bits)] = False
    rest = found.marks & np.uint64((1 << (64 - shard_bits - bits)) - 1)
    table = np.concatenate([x.astype("<u8").view(np.uint8).reshape(n, 8) for x in (rest, found.middle, found.last, found.counts)], 1)
    used = table.any(0)
    head = np.array([(n, bits, shard_bits, int(used @ (1 << np.arange(32))))], HEAD)
    return head.tobytes() + np.packbits(runs).tobytes() + table[:, used].T.tobytes()  # columns of mostly zeros compress well


def from_bytes(data: bytes, shard: int) -> Counts:
    head = np.frombuffer(data, HEAD, 1)[0]
    n, bits, shard_bits = int(head["entries"]), int(head["quotient_bits"]), int(head["shard_bits"])
    length = n + (1 << bits)
    size = -(-length // 8)
    runs = np.unpackbits(np.frombuffer(data, np.uint8, size, HEAD.itemsize), count=length)
    used = (int(head["columns"]) >> np.arange(32)) & 1 > 0
    table = np.zeros((32, n), np.uint8)
    table[used] = np.frombuffer(data, np.uint8, offset=HEAD.itemsize + size).reshape(-1, n)
    rest, middle, last, counts = (np.ascontiguousarray(table[i:i + 8].T).view("<u8")[:, 0] for i in (0, 8, 16, 24))
    homes = np.cumsum(runs == 0)[runs == 1].astype(np.uint64)
    top = (np.uint64(shard << bits) | homes) << np.uint64(64 - shard_bits - bits) if shard_bits + bits else np.uint64(0)
    return Counts(rest | top, middle, last, counts.astype(np.int64))


def by_shard(found: Counts, shard_bits: int) -> Iterator[tuple[int, bytes]]:
    """The filter of each shard that merged counts touch."""
    if not len(found.marks):
        return
    shards = (found.marks >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(found.marks), np.int64)
    starts = np.flatnonzero(np.append(True, np.diff(shards) > 0)).tolist()
    for a, b in zip(starts, [*starts[1:], len(shards)]):
        yield int(shards[a]), to_bytes(found.take(slice(a, b)), shard_bits)
