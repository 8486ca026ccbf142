import collections
import zlib

from riverbed.llm import shards


def by_shard(rows):
    held = collections.defaultdict(list)
    for r in rows:
        held[r["shard"]].append(r["slot"])
    return held


def is_even(rows, count):
    sizes = collections.Counter({s: 0 for s in range(count)}) + collections.Counter(r["shard"] for r in rows)
    sizes = [sizes[s] for s in range(count)]
    return max(sizes) - min(sizes) <= 1 and all(sorted(x) == list(range(len(x))) for x in by_shard(rows).values())


def test_groups_stay_together_and_shards_even(spark):
    # A third of all rows is one group, which must fill several shards; 100 small groups fit.
    rows = [(i, "hot") for i in range(500)] + [(500 + i, f"g{i % 100}") for i in range(400)] + [(900 + i, None) for i in range(600)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, site string, tie0 int, shard int").repartition(5)
    found = shards.balanced_shards(docs, ["site"], 8).collect()
    assert sorted((r["doc_id"], r["site"]) for r in found) == sorted((i, s) for i, s in rows) and {r["tie0"] for r in found} == {1}
    assert is_even(found, 8)
    spread = collections.defaultdict(set)
    for r in found:
        spread[r["site"]].add(r["shard"])
    assert len(spread["hot"]) <= 4
    assert sum(len(s) > 1 for g, s in spread.items() if g and g != "hot") <= 8


def test_several_ties_pull_together(spark):
    # Chains: each row shares one value with the row before and another with the next.
    rows = [(10 * c + i, f"a{c}-{i // 2}", f"b{c}-{(i + 1) // 2}") for c in range(40) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    found = shards.balanced_shards(docs, ["a", "b"], 4).collect()
    assert is_even(found, 4)
    at = {r["doc_id"]: r["shard"] for r in found}
    cut = sum(at[10 * c + i] != at[10 * c + i + 1] for c in range(40) for i in range(9))
    assert cut < 360 * 0.5  # pseudo-random shards cut three quarters


def test_repeated_rows_few_rows_and_none(spark):
    same = spark.createDataFrame([(1, "x")] * 5 + [(None, None)] * 4, "doc_id long, t string")
    assert is_even(shards.balanced_shards(same, ["t"], 4).collect(), 4)
    assert shards.balanced_shards(same.limit(0), ["t"], 4).collect() == []


def test_query_on_documents(spark, data_dir):
    texts = {r[0]: r[1] or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()}
    found = shards.document_shards(spark, f"{data_dir}/odd").collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    assert len(found) == len(texts) and is_even(found, 16) and {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
