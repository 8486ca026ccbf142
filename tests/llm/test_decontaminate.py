"""Benchmark passages against a plain search. All texts are made up."""

import random
import re

from riverbed.llm.decontaminate import contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")


def test_hits_match_a_plain_search(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["alpha", "Beta", "gämma", "d3lta"]) + str(rng.randrange(3)) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 25]))) for i in range(12)] + [(98, None), (99, "!!"), (1, text(12))]
    rows = [(i, text(40)) for i in range(20)]
    rows += [(100 + i, f"{text(6)}, {t.upper()}! {text(9)} {t}") for i, t in items if t] + [(200, None), (201, "..."), (None, items[0][1]), (100, rows[0][1])]
    rows.append(rows[21])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = []
    for key, text_ in rows:
        words, hit, found = WORD.findall(lower(text_)), set(), set()
        for item, t in items:
            own = WORD.findall(lower(t))
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        expected.append((str(key), len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    kept = remove_contaminated(docs, benchmark).collect()
    assert len(kept) == sum(not e[2] for e in expected)
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), benchmark).count() == 0
