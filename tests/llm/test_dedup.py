"""Exact and near duplicates against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from riverbed.llm import exact_dedup, simhash
from riverbed.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups_by_text(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["text"] or "").translate(LOWER)].append(r["doc_id"])
    return groups


def test_exact_groups(docs):
    rows = docs.collect()
    groups = groups_by_text(rows)
    got = exact_dedup.duplicate_groups(docs, keep=("text",)).collect()
    assert len(got) == len(rows)
    for r in got:
        same = groups[(r["text"] or "").translate(LOWER)]
        keep = max((k for k in same if k is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), r["doc_id"] == keep)


def test_one_row_of_each_exact_group_stays_whole(docs, no_docs):
    out = exact_dedup.drop_duplicates(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {(r["text"] or "").translate(LOWER) for r in rows} == set(groups_by_text(docs.collect())) and len(rows) == len(groups_by_text(rows))
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def test_hot_and_small_exact_groups(spark):
    # Texts of one length and one beginning, so that only whole texts tell them apart, and one with very many copies.
    start = "x" * 200
    texts = ["Copy"] * 3000 + [f"{start}{i // 2:04d}" for i in range(2000)] + [None, "", "copy", "cOPx"]
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = groups_by_text(rows)
    got = exact_dedup.duplicate_groups(docs, keep=("text",)).collect()
    assert len(got) == len(rows)
    assert all((r["keep_id"], r["group_size"]) == (max(same), len(same)) for r in got for same in [groups[(r["text"] or "").translate(LOWER)]])
    assert sorted(r["doc_id"] for r in exact_dedup.drop_duplicates(docs).collect()) == sorted(map(max, groups.values()))


def test_registered_exact_duplicates(spark, data_dir):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(spark, f"{data_dir}/odd").collect()}
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    groups = groups_by_text(rows)
    assert len(found) == len(rows)
    for r in rows:
        text = (r["text"] or "").translate(LOWER)
        want = (r["doc_id"], max(groups[text]), len(groups[text]), r["doc_id"] == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(found[r["doc_id"]]) == want


def slow_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, no_docs):
    prints = {r["text"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted(r["fingerprint"] for r in got) == sorted(np.array([prints[r["text"]] for r in docs.collect()], np.uint64).view(np.int64).tolist())
    ids = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"]}
    assert ids[4] == ids[5] == ids[6] == 4 and ids[2] == 1 and ids[7] == 7
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()]
    assert {4, 1, 7} <= set(kept) and not {2, 5, 6} & set(kept)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_trees_find_all_pairs():
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(900)]
    values = np.unique(np.array([c ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for c in centres for _ in range(4)], np.uint64))
    close = [(i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[i] ^ values) <= 2) if i < j]
    tree = simhash.build_tree(values, 2, 8)
    shards = [set(rows.tolist()) for rows in simhash.deal(values, tree, 2)]
    assert len(shards) > 4 and all(any({i, j} <= s for s in shards) for i, j in close)

    def roots(edges):
        parent = list(range(len(values)))
        find = lambda i: i if parent[i] == i else find(parent[i])
        for i, j in edges:
            a, b = sorted((find(i), find(j)))
            parent[b] = a
        return [find(i) for i in range(len(values))]

    found = [pair for a, b in simhash.link_shard(values, 2) for pair in zip(a.tolist(), b.tolist())]
    assert roots(found) == roots(close)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
