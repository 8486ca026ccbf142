"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are words, word pairs, and pairs that skip one word, hashed into a fixed table;
a text's score depends on which of them occur, not how often. The model is fitted on a
bounded sample of labelled rows (``TRAIN_ROWS``); its few non-zero weights go to every
executor, which score whole texts.

Null and empty texts have no features and get the score of the intercept. Labels that are
null are ignored; a document with several labels is toxic if one says so. Repeated rows are
scored alike.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import chosen, crc_remainder, read, ship_package, word_bytes
from riverbed.llm.ftrl import Ftrl, probabilities

TRAIN_ROWS = 15_000
TABLE_BITS = 20
EPOCHS = 8
REJECT_SCORE = 0.7
SETTINGS = {"alpha": 4.0, "beta": 1.0, "l1": 6.0, "l2": 0.0}  # chosen on a quarter of the learning rows
WORD_BYTES = word_bytes()


def features(text: str | None) -> np.ndarray:
    """Hashed words, pairs and skipping pairs of a text, with repeats; table rows start at 1."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    own = np.fromiter(map(crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    pairs = [own[:-gap] * np.uint64(2 * gap + 1) ^ (own[gap:] >> np.uint64(7 + gap)) for gap in (1, 2)]
    with np.errstate(over="ignore"):
        hashed = np.concatenate([own, *[p * np.uint64(0xBF58476D1CE4E5B9) for p in pairs]])
    return (hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + 1


def distinct_features(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(features(t.as_py())).astype("<u4").tobytes() for t in texts], pa.binary())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """(table rows, weights) of the fitted model, row 0 being the intercept.

    A stable pseudo-random sample of about ``TRAIN_ROWS`` labelled keys is used, which
    also bounds the table that is broadcast to find their texts."""
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
    share = min(1.0, TRAIN_ROWS / max(known.count(), 1))
    sample = known.where(chosen(F.col("key"), share, "toxicity"))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    # Of several texts under one key the least by hash counts, so scores do not change between runs.
    found = texts.join(F.broadcast(sample), "key").groupBy("key", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = found.select("key", "label", F.arrow_udf(distinct_features, "binary")("text").alias("rows")).toArrow().sort_by("key")
    examples = [np.append(0, np.frombuffer(x.as_py(), "<u4").astype(np.int64)) for x in rows["rows"]]
    wanted = np.array(rows["label"].to_pylist(), float)
    model, order = Ftrl((1 << TABLE_BITS) + 1, 1, **SETTINGS), np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            model.learn(examples[i], np.ones(len(examples[i])), wanted[i:i + 1])
    weights = model.weights()[:, 0]
    used = np.flatnonzero(weights)
    return used, weights[used]


def scores(model: tuple[np.ndarray, np.ndarray], text: str) -> Column:
    """Probability that a text is toxic."""
    used, weights = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros((1 << TABLE_BITS) + 1, np.float32)
        table[used] = weights
        out = np.empty(len(texts))
        for i, t in enumerate(texts):
            rows = features(t.as_py())
            out[i] = table[0] + table[np.unique(rows[table[rows] != 0])].sum()
        return pa.array(probabilities(out[:, None])[:, 0])

    return score(F.col(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", text: str = "text", into: str = "score") -> DataFrame:
    """The rows with their toxicity, learned from the labelled rows for which ``training`` holds."""
    return docs.withColumn(into, scores(fit(docs, labels.where(training), key, text), text))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a third of the keys is held out from learning."""
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    scored = score_toxicity(read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))
