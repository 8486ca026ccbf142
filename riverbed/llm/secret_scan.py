"""Scan texts for credentials.

Three patterns find what is written like one: a value assigned to a telling name, an
access key id, and a long hexadecimal string. Beside them, every long run of key
characters is read through a sliding window whose Shannon entropy is kept up to date
from character counts; a stretch that is too random for its character class is
reported as ``entropy``. Runs that match an allow-list (identifiers in the usual grouped
form, dates and versions, plain words) are suppressed, and so are random stretches with
a word in them that marks samples; pattern matches always stay.

Positions are code points, ends exclusive. Null and empty texts have no spans;
repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import read, ship_package

KINDS = ("assign", "access", "hex", "entropy")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

WINDOW = 20
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Character class of a window, by the kinds of characters in it, and the bits a character from which it counts as random.
RANDOM_BITS = {"hex": 3.0, "digits and one case": 3.4, "digits and both cases": 3.6}
# Runs that look random but are no secrets.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=/+-]+|[A-Za-z_=/+-]+")
# What marks a random stretch as a sample. A folder or name part before the key ("sample/", "samples_") does not, but "example_" does.
SAMPLE = re.compile(r"(example|placeholder)(?![A-Za-z0-9]{0,20}/)|(sample|x{6}|0{6}|123456)(?![A-Za-z0-9]{0,20}[/_-])", re.IGNORECASE)
PLENTY = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def threshold(window: str) -> float:
    """Bits a character from which a window of this character class is random; infinite for plain letters or digits."""
    digits, lower, upper = (any(map(f, window)) for f in (str.isdigit, str.islower, str.isupper))
    if not digits or not (lower or upper):
        return float("inf")
    if not set(window) - set("0123456789abcdef") or not set(window) - set("0123456789ABCDEF"):
        return RANDOM_BITS["hex"]
    return RANDOM_BITS["digits and both cases" if lower and upper else "digits and one case"]


def random_stretches(run: str) -> list[tuple[int, int]]:
    """Stretches of a run covered by random windows; each step updates two counts."""
    counts: dict[str, int] = {}
    weight, found = 0.0, []
    for i, c in enumerate(run):
        n = counts[c] = counts.get(c, 0) + 1
        weight += PLENTY[n] - PLENTY[n - 1] if n <= WINDOW else 0
        if i >= WINDOW:
            old = run[i - WINDOW]
            n = counts[old] = counts[old] - 1
            weight += PLENTY[n] - PLENTY[n + 1] if n < WINDOW else 0
        start = i - WINDOW + 1
        if start >= 0:
            bits = log2(WINDOW) - weight / WINDOW
            if bits >= RANDOM_BITS["hex"] and bits >= threshold(run[start:i + 1]):
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
    return found


def is_sample(run: str, start: int, end: int) -> bool:
    """Whether a sample word lies in a stretch of a run, or reaches into it."""
    return any(m.start() < end and m.end() > start for m in SAMPLE.finditer(run, max(0, start - 10), end + 32))


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all findings, in order; kind is an index of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in RUN.finditer(text):
        if not ALLOWED.fullmatch(m[0]):
            found += [(m.start() + a, 3, m.start() + b) for a, b in random_stretches(m[0]) if not is_sample(m[0], a, b)]
    return sorted(found)


def findings(text: str | Column) -> Column:
    """Array of (kind, start, end) for a text column."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(kind), size=len(texts))

    return scan(F.col(text) if isinstance(text, str) else text)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """The rows with an array of findings."""
    ship_package(docs.sparkSession)
    return docs.withColumn(into, findings(text))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = scan_secrets(read(spark, sf_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
