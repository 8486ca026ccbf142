"""Partition-parallel fetching of request tables.

``fetch`` sends each request row through a transport, retrying failures with
exponential backoff, and returns one response row per attempt made. Requests
are spread over ``concurrency`` partitions and each Python task works through
its own share, so the number of partitions bounds the load on the service.
Fetching is a side effect: write the responses once (``store_responses``) and
decode the stored table, never a recomputed one.

A transport is ``transport(request: dict, attempt: int) -> (status_code,
body, error_message, fetched_at)``. ``http_transport`` calls the service;
``recorded_transport`` answers from responses stored earlier, attached to each
request by ``attach_recorded``, which replays a fetch from the archive.
"""

from __future__ import annotations

import datetime as dt
import sys
from concurrent.futures import ThreadPoolExecutor
import time
import uuid
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.load import table_exists

# The fetch loop and transports run in Python workers; ship this module's code
# with them so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = ("source string, request_key string, endpoint string, requested_latitude double, "
                   "requested_longitude double, attempt int, status_code int, body string, error_message string, "
                   "fetched_at timestamp")

# Requests whose responses one task holds in memory at a time.
RESPONSES_HELD = 100

Transport = Callable[[dict, int], tuple]


def http_transport(timeout: float = 30.0) -> Transport:
    """GET the request's endpoint; HTTP errors return their status and body."""
    def send(request: dict, attempt: int) -> tuple:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(request["endpoint"], timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None, now
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return e.code, body, f"{e.code} {e.reason}", now
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}", now
    return send


def no_wait(seconds: float) -> None:
    """A sleep that does not wait, for replays that answer at once."""


def recorded_transport(request: dict, attempt: int) -> tuple:
    """Answer attempt ``attempt`` from the request's ``recorded`` responses."""
    recorded = request.get("recorded")
    for rec in ([] if recorded is None else list(recorded)):
        if rec["attempt"] == attempt:
            return rec["status_code"], rec["body"], rec["error_message"], rec["fetched_at"]
    return None, None, "no recorded response", None


def attach_recorded(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach to each request the latest stored response of each attempt
    number for its source and key (at most one per attempt, so the attached
    list stays small however often a key was fetched)."""
    latest = (responses.groupBy("source", "request_key", "attempt").agg(
        F.max_by(F.struct("attempt", "status_code", "body", "error_message", "fetched_at"),
                 F.struct("fetched_at", "response_id")).alias("rec"))
              .groupBy("source", "request_key").agg(F.collect_list("rec").alias("recorded")))
    return requests.join(latest, ["source", "request_key"], "left")


def _failed(status) -> bool:
    return status is None or pd.isna(status) or int(status) >= 400


def fetch(requests: DataFrame, transport: Transport, attempts: int = 1, policy: str = "raise",
          backoff: Callable[[int], float] = lambda k: float(2 ** (k - 1)),
          sleep: Callable[[float], None] = time.sleep, concurrency: int | None = None,
          threads_per_task: int = 1) -> DataFrame:
    """One response row per attempt: each request is tried up to ``attempts``
    times while it fails (no status or status >= 400), waiting ``backoff(k)``
    seconds after failed attempt k (1 s, then 2 s by default). A column
    ``attempts`` of the requests, if there is one, sets their number for each.

    ``policy`` decides what a request that still fails becomes: ``raise``
    fails the job, ``record`` keeps all its attempts, ``skip`` drops it.
    ``concurrency`` spreads the requests over that many tasks, and each task
    sends up to ``threads_per_task`` requests at once; the service sees at
    most their product in flight."""
    if policy not in ("raise", "record", "skip"):
        raise ValueError(f"unknown failure policy: {policy}")
    cols = requests.columns
    for c in ("requested_latitude", "requested_longitude"):
        if c not in cols:
            requests = requests.withColumn(c, F.lit(None).cast("double"))
    if concurrency:
        requests = requests.repartition(concurrency)
    names = [c.split(" ")[0] for c in RESPONSE_SCHEMA.split(", ")]

    def one(request: dict) -> list[dict]:
        rows, most = [], int(request.get("attempts", attempts))
        for k in range(1, most + 1):
            status, body, error, fetched_at = transport(request, k)
            if fetched_at is None:
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows.append({"source": request["source"], "request_key": request["request_key"],
                         "endpoint": request["endpoint"],
                         "requested_latitude": request.get("requested_latitude"),
                         "requested_longitude": request.get("requested_longitude"),
                         "attempt": k, "status_code": status,
                         "body": body, "error_message": error, "fetched_at": fetched_at})
            if not _failed(status):
                break
            if k < most:
                sleep(backoff(k))
        if _failed(rows[-1]["status_code"]):
            if policy == "raise":
                raise RuntimeError(f"request failed after {most} attempt(s): {request['endpoint']}")
            if policy == "skip":
                return []
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (batch[a:a + RESPONSES_HELD] for batch in batches for a in range(0, len(batch), RESPONSES_HELD))
        for part in parts:
            records = part.to_dict("records")
            if threads_per_task > 1:
                with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
                    results = list(pool.map(one, records))
            else:
                results = [one(r) for r in records]
            frame = pd.DataFrame([row for rows in results for row in rows], columns=names)
            frame["attempt"] = frame["attempt"].astype("int32")
            frame["status_code"] = frame["status_code"].astype("Int32")
            yield frame

    return requests.mapInPandas(run, RESPONSE_SCHEMA)


def store_responses(spark: SparkSession, path: str, responses: DataFrame) -> DataFrame:
    """Append fetched responses to the response table at ``path`` with ids
    continuing after the largest stored one; returns the rows of this call.

    Every request must be sent only once, so the responses are written as they come.
    They are numbered by file and place in it, which takes no look at their bodies."""
    received = f"{path}__received/{uuid.uuid4().hex}"
    responses.write.parquet(received)
    start = 1
    if table_exists(spark, path):
        start = (spark.read.parquet(path).agg(F.max("response_id")).first()[0] or 0) + 1
    rows = spark.read.schema(responses.schema).parquet(received).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = rows.groupBy("file").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    firsts = files.select("file", "held", (F.coalesce(before, F.lit(0)) + start).alias("first"))
    total = files.agg(F.sum("held")).first()[0] or 0
    batch = rows.join(F.broadcast(firsts), "file").select((F.col("first") + F.col("place")).alias("response_id"), *responses.columns)
    batch.write.mode("append").parquet(path)
    return spark.read.schema(batch.schema).parquet(path).where(F.col("response_id").between(start, start + total - 1))
