"""Encoding, decoding and token files against the public tokenizer libraries."""

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from riverbed.llm import bpe, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    with open(bpe.ranks_file(), "rb") as f:
        own = bpe.Codec(f.read())
    return own, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def test_random_texts_encode_like_the_library():
    own, library = reference()
    random.seed(5)
    parts = ["'s", "'re", "'", "'ll", " ", "  ", "\n", "a", "B", "9", "½", "é", "漢", "😀", "!", "\t", "\xa0", "'ve", "\x1c", "\x85"]
    texts = ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(3_000)] + [None, "", "a" * 5_000, " " * 3_000, "ab" * 900]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert own.decode(ids).decode() == (text or "")


def test_encode_and_decode_columns(docs, no_docs):
    _, library = reference()
    out = bpe.decode_texts(bpe.encode_texts(docs, bpe.ranks_file()), bpe.ranks_file()).collect()
    for r in out:
        ids, ends = (np.frombuffer(r["tokens"][k], "<u4") for k in ("ids", "ends"))
        data = (r["text"] or "").encode()
        assert ids.tolist() == library.encode_ordinary(r["text"] or "") and r["decoded"] == data
        assert all(library.decode_single_token_bytes(int(t)) == data[a:b] for t, a, b in zip(ids[:50], [0, *ends], ends))
    assert bpe.encode_texts(no_docs, bpe.ranks_file()).count() == 0


def test_token_files(spark, docs, no_docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", token_files.tokenizer_file())
    library = Tokenizer.from_file(token_files.tokenizer_file())
    expected = sorted((r["doc_id"] or 0, library.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    rows = token_files.with_global_start(token_files.read_token_files(spark, f"{scratch}/tokens")).orderBy("start").collect()
    assert sorted((r["key"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == expected
    keys, at = [r["key"] for r in rows], 0
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
    token_files.write_token_files(no_docs, f"{scratch}/none", token_files.tokenizer_file())
    assert not [f for f in os.listdir(f"{scratch}/none") if f.startswith("part") and os.path.getsize(f"{scratch}/none/{f}")]


def test_keys_are_looked_up_across_shards(spark, docs, no_docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", token_files.tokenizer_file())
    stored = {}
    for r in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("partition", "sequence", "position").collect():
        stored.setdefault(r["key"], r["ids"])
    asked = [k for k in stored if k is not None] + [-5, 0, 99, 2**62, 7, 7]
    found = token_files.look_up(spark, f"{scratch}/tokens", asked).collect()
    assert len(found) == len(set(asked)) and {r["key"]: r["ids"] for r in found} == {k: stored.get(k) for k in asked}
    assert token_files.look_up(spark, f"{scratch}/tokens", []).count() == 0
    token_files.write_token_files(no_docs, f"{scratch}/none", token_files.tokenizer_file())
    assert [tuple(r) for r in token_files.look_up(spark, f"{scratch}/none", [1]).collect()] == [(1, None)]


def test_index_finds_every_key():
    for n in (0, 1, 2, 3, 40, 4_000):
        keys = random.Random(n).sample(range(-10**15, 10**15), n)
        shard = token_files.Shard(token_files.pack_shard(0, 0, [None, *keys], [b""] + [np.array([i], "<u4").tobytes() for i in range(n)]) + b"\n")
        assert [shard.get(k).tolist() for k in keys] == [[i] for i in range(n)]
        assert shard.get(10**16) is None


def test_every_code_point_is_split_like_the_libraries_do():
    own, ranks_library = reference()
    with open(token_files.tokenizer_file(), "rb") as f:
        pieces = token_files.library_pieces(f.read())
    library = Tokenizer.from_file(token_files.tokenizer_file())
    for a in range(0, 0x110000, 4096):
        text = "".join(f"{chr(c)}'s {chr(c)}1 " for c in range(a, a + 4096) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == ranks_library.encode_ordinary(text), hex(a)
        assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(a)
