import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import collocations as C
from riverbed.llm import phrase_counts as P


def expected(rows, least, percent=100):
    """Every collocation, by counting all phrases in plain Python."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= percent * a for b in longer):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
    return out


ROWS = [("en", "New York City is big. new york city, New York; a a a a a a"), ("en", "NEW YORK\tcity is  big\nis big is big"),
        (None, "new york city new york city"), ("de", None), ("de", ""), ("en", "É É é É É É"), ("en", "New York City is big. new york city, New York; a a a a a a"),
        ("fr", "un deux trois quatre cinq six " * 4)]


@pytest.mark.parametrize("dictionary", [1000, 0])  # words sent to the tasks, or joined
@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_match_plain_counting(spark, dictionary, percent):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, text string, ids int").repartition(3)
    found = C.collocations(docs, least=2, absorbed_percent=percent, broadcast_words=dictionary)
    got = [(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(ROWS, 2, percent)


def test_no_texts_give_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_query_ranks_each_language(spark, data_dir):
    found = C.top_collocations(spark, f"{data_dir}/odd").cache()
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("lang", "text")
    want = expected([tuple(r) for r in docs.collect()], 100)
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found.collect()} == want
    for r in found.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("x")).collect():
        assert [x["rank"] for x in r["x"]] == list(range(1, len(r["x"]) + 1))
        assert [x["score"] for x in r["x"]] == sorted((x["score"] for x in r["x"]), reverse=True)


@pytest.mark.parametrize("shard_bits", [0, 3])
def test_filters_give_back_every_phrase(shard_bits):
    rng = np.random.default_rng(1)
    words = rng.integers(1, 2**31, (5000, 5)) >> rng.integers(0, 30, (5000, 1))
    words[:, 3:] *= rng.integers(0, 2, (5000, 1))
    words = np.maximum(words[rng.integers(0, 5000, 9000)], [1, 1, 0, 0, 0])
    parts = [P.merge([P.Counts(*P.permute([*part.T]), np.ones(len(part), np.int64))]) for part in np.split(words, 3)]
    filters = collections.defaultdict(list)
    for part in parts:
        for shard, data in P.by_shard(part, shard_bits):
            filters[shard].append(P.from_bytes(data, shard))
    found = collections.Counter()
    for merged in map(P.merge, filters.values()):
        found.update(dict(zip(map(tuple, P.restore(merged).tolist()), merged.counts.tolist())))
    assert found == collections.Counter(map(tuple, words.tolist()))


def test_phrases_with_equal_marks_keep_their_own_counts():
    same, one = np.array([7, 7, 7], np.uint64), np.ones(3, np.int64)
    merged = P.merge([P.Counts(same, np.array([1, 2, 1], np.uint64), np.zeros(3, np.uint64), one)])
    assert merged.counts.tolist() == [2, 1]
