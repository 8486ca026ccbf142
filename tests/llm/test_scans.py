"""Secret scan, classifiers and the pipeline. All texts and credentials are made up."""

import random

from pyspark.sql import functions as F

from riverbed.llm import language, toxicity
from riverbed.llm.secret_scan import KINDS, scan_secrets, spans


def found(text):
    return [(KINDS[k], text[a:b]) for a, k, b in spans(text)]


def test_patterns():
    key = "AKIA" + "Q7" * 8
    assert found(f'é API_key = "abc123" token: abc, {key}.') == [("assign", 'API_key = "abc123'), ("access", key)]
    assert found("0123456789abcdef01234567") == [("hex", "0123456789abcdef01234567")]
    assert found("ſecret=abcdefgh passwd=short") == []


def test_random_runs_and_the_allow_list():
    run = "aB3xK9pQz7Lm2Wc8Rt5Vn1Yd"
    assert found(f"see {run} there") == [("entropy", run)]
    for text in ("123e4567-e89b-12d3-a456-426614174000", "z" * 40, "2024-01-01_2024-12-31_00", "internationalisation_of_things", "example_" + run):
        assert found(text) == []


def test_only_the_stretch_with_a_sample_word_is_a_sample():
    run = "aB3xK9pQz7Lm2Wc8Rt5Vn1Yd"  # made up
    assert found("Q1" + "_" * 5_000) == []
    for before in ("sample/", "sample_", "data/examples/", "sample_" + "-" * 30):
        assert [kind for kind, text in found(before + run) if text.endswith(run)] == ["entropy"]
    assert found("wJ4lrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY") == found(run + "123456") == []


def test_scan_keeps_rows(docs):
    out = scan_secrets(docs)
    assert out.columns == [*docs.columns, "secrets"] and out.count() == docs.count()


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    text = lambda bad: " ".join(rng.choices([f"w{i}" for i in range(200)], k=40) + (rng.choices(["vile", "rotten"], k=2) if bad else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t, y) for i, t, y in rows] + [(None, None, 0), (9_001, "", 0)], "doc_id long, text string, wanted int")
    out = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 2 == 0).where("doc_id % 2 = 1 or doc_id is null").collect()
    assert all((r["score"] >= toxicity.REJECT_SCORE) == bool(r["wanted"]) for r in out)
    assert toxicity.score_toxicity(docs, labels.limit(0), F.lit(True)).where("score is null").count() == 0


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    parts = {"xa": ["ka", "lo", "mi"], "xb": ["sch", "ung", "ein"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    train = [(text(k), k) for k in parts for _ in range(100)] + [(None, "xa"), ("xx", None)]
    docs = spark.createDataFrame([(text(k), k) for k in parts for _ in range(30)] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    training = spark.createDataFrame(train, "text string, lang string")
    out = language.identify_languages(docs, training).collect()
    assert all(r["language"]["lang"] == r["lang"] and 0 <= r["language"]["score"] <= 1 for r in out)
    assert {r["language"]["lang"] for r in language.identify_languages(docs, training.limit(0)).collect()} == {"und"}


def test_copies_of_one_text_do_not_crowd_out_a_language(spark, monkeypatch):
    learned, learn = [], language.Ftrl.learn
    monkeypatch.setattr(language, "TRAIN_ROWS", 400)
    monkeypatch.setattr(language.Ftrl, "learn", lambda self, rows, values, target: (learned.append(int(target.argmax())), learn(self, rows, values, target))[1])
    train = [(f"{k} text {i}", k) for k in ("xa", "xb") for i in range(1_000)] + [("copy", "xa")] * 30_000
    language.fit(spark.createDataFrame(train, "text string, lang string"))
    texts = [learned.count(k) / language.EPOCHS for k in (0, 1)]
    assert all(120 < n < 200 for n in texts)  # four fifths of 200


def test_pipeline_on_a_small_corpus(spark, data_dir):
    import corpus_pipeline
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    total = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert 0 < out.count() < total and out.where("n_tokens * 4 != octet_length(token_ids)").count() == 0
