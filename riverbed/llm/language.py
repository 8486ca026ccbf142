"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams (one to three characters, lower case)
hashed into a fixed table. Document frequencies are counted over all training texts;
the model is fitted on a bounded sample with about as many distinct texts of each language
(``TRAIN_ROWS`` in all) by follow-the-regularised-leader with L1 and L2 penalties, and its
probabilities are calibrated with a temperature chosen on a part of the sample that
fitting leaves out.

A text that is null or has no letter is ``und`` with score 0, and so is every text if
there is nothing to learn from. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import crc_remainder, read, ship_package
from riverbed.llm.ftrl import Ftrl, probabilities

TRAIN_ROWS = 6_000
TABLE_BITS = 15
EPOCHS = 3
SCALE = 30.0  # brings averages over a text near one
SETTINGS = {"alpha": 0.5, "beta": 1.0, "l1": 0.02, "l2": 0.01}
UNKNOWN = "und"
PART = 200_000  # characters handled at once


def grams(text: str) -> np.ndarray:
    """Table rows of all n-grams of a text, with repeats."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    one = points * np.uint64(0x9E3779B97F4A7C15)
    two = (one[:-1] ^ (one[1:] >> np.uint64(9))) * np.uint64(0xBF58476D1CE4E5B9)
    three = (two[:-1] ^ (one[2:] >> np.uint64(13))) * np.uint64(0x94D049BB133111EB)
    return (np.concatenate([one, two, three]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every table row over the texts of ``texts(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(1 << TABLE_BITS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                seen = np.zeros(1 << TABLE_BITS, bool)
                seen[grams(t.as_py() or "")] = True
                held += seen
                total += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], total))], ["row", "texts"])

    counts = texts.mapInArrow(count, "row long, texts long").groupBy("row").agg(F.sum("texts").alias("texts")).toArrow()
    held = dict(zip(counts["row"].to_pylist(), counts["texts"].to_pylist()))
    total = held.pop(-1, 0)
    out = np.full(1 << TABLE_BITS, np.log1p(total) + 1)
    out[list(held)] = np.log((1 + total) / (1 + np.array(list(held.values())))) + 1
    return out


def gram_shares(texts: pa.Array) -> pa.Array:
    """Distinct n-grams of a text and the share of each."""
    found = [np.unique(grams(t.as_py() or ""), return_counts=True) for t in texts]
    return pa.StructArray.from_arrays([pa.array([r.astype("<u4").tobytes() for r, _ in found], pa.binary()),
                                       pa.array([(n / n.sum()).astype("<f4").tobytes() for _, n in found], pa.binary())], ["rows", "parts"])


def temperature(scores: np.ndarray, wanted: np.ndarray) -> float:
    """The divisor of the scores under which the wanted classes are likeliest."""
    def loss(t: float) -> float:
        return -np.log(np.maximum(probabilities(scores / t)[np.arange(len(wanted)), wanted], 1e-12)).mean()
    return min(np.geomspace(0.05, 20, 121), key=loss) if len(wanted) else 1.0


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, weights by table row and language) from labelled texts; the weights
    include inverse document frequencies and the temperature."""
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r[0]: r[1] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((1 << TABLE_BITS, 0), np.float32)
    idf = inverse_frequencies(known.select("text")) * SCALE
    part = TRAIN_ROWS / len(languages)
    # Hashes are spread over all signed 64-bit numbers; those up to a language's limit are its share.
    limits = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(int(min(1.0, part / max(1, sizes[k])) * 2**64) - 2**63 - 1).cast("long"))])
    sample = known.withColumn("at", F.xxhash64("text")).where(F.col("at") <= limits[F.col("lang")]).dropDuplicates(["at", "lang"])
    rows = sample.select("lang", "at", F.arrow_udf(gram_shares, "struct<rows binary, parts binary>")("text").alias("g")).toArrow()
    rows = rows.sort_by([("at", "ascending"), ("lang", "ascending")]).to_pylist()
    wanted = np.array([languages.index(r["lang"]) for r in rows], int)
    examples = [(ids := np.frombuffer(r["g"]["rows"], "<u4").astype(np.int64), np.frombuffer(r["g"]["parts"], "<f4") * idf[ids]) for r in rows]
    targets = np.eye(len(languages))
    model, order = Ftrl(1 << TABLE_BITS, len(languages), **SETTINGS), np.random.default_rng(1)
    fitted, left = np.arange(len(rows)) % 5 > 0, np.arange(0, len(rows), 5)
    for _ in range(EPOCHS):
        for i in order.permutation(np.flatnonzero(fitted)):
            model.learn(*examples[i], targets[wanted[i]])
    weights = model.weights()
    scores = np.array([examples[i][1] @ weights[examples[i][0]] for i in left]).reshape(len(left), len(languages))
    heat = temperature(scores, wanted[left]) if len(languages) > 1 else 1.0
    return languages, (weights * idf[:, None] / heat).astype(np.float32)


def predictions(spark: SparkSession, model: tuple[list[str], np.ndarray], text: str) -> Column:
    """struct(lang, score) of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, weights = shared.value
        names, scores = [], []
        for t in texts.to_pylist():
            if not languages or not has_letter(t):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            rows = grams(t)
            total = sum(weights[rows[a:a + PART]].sum(0, dtype=np.float64) for a in range(0, len(rows), PART))
            chance = probabilities(total / len(rows)) if len(languages) > 1 else np.ones(1)
            names.append(languages[int(chance.argmax())])
            scores.append(float(chance.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(F.col(text))


def identify_languages(docs: DataFrame, training: DataFrame, text: str = "text", into: str = "language") -> DataFrame:
    """The rows with struct(lang, score), learned from ``training(text, lang)``."""
    return docs.withColumn(into, predictions(docs.sparkSession, fit(training), text))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the keys is held out from learning."""
    docs = read(spark, sf_dir, "documents")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
