"""Schema drift of stored responses: every field that their bodies carry, and raw tables widened by new ones.

Each value of a JSON body has a path: ``$`` for the body, ``.name`` for a member and ``[]``
for an element. A run walks only responses that no earlier run has seen and publishes one
row per source and path; the rows of all runs are merged when read.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.batches import ARRIVALS, compact, load_arrivals, read_published
from riverbed.plans.ingest import FEEDS, RAW_TABLES, ingest_source, raw_table
from riverbed.session import warehouse_dir
from riverbed.sources.tables import read_table

# The walk runs in Python workers; ship this module's code with it so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
# Sources whose bodies are keyed by ids at the top; such names count as one field.
KEYED_SOURCES = ("steam_store_appdetails",)
FIELDS = "source string, path string, json_types array<string>, responses long, first_seen_at timestamp, last_seen_at timestamp"
# Where the records of a raw table lie in the bodies of a source.
RECORDS = {
    ("weather_forecast", "$.hourly"): "weather_hourly",
    ("weather_forecast", "$.daily"): "weather_daily",
    ("creature_detail", "$"): "creatures",
    ("steam_store_appdetails", "$.*.data"): "app_details",
}
SERIES_RECORDS = ("$.hourly", "$.daily")  # each field is a list with a value for every record
COLUMN_TYPES = {"number": T.DoubleType(), "boolean": T.BooleanType()}  # anything else is kept as text


def fields_of(body: str | None, keyed: bool) -> list[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of a body; none unless it is a JSON object or array."""
    try:
        whole = json.loads(body or "")
    except (ValueError, RecursionError):
        return []
    if not isinstance(whole, (dict, list)):
        return []
    found, waiting = {("$", KINDS[type(whole)])}, [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            members = [(f"{path}.{'*' if keyed and path == '$' else name}", v) for name, v in value.items()]
        else:
            inner = f"{path}[]"
            members = [(inner, v) for v in value]
        for inner, v in members:
            found.add((inner, KINDS.get(type(v), "number")))
            if isinstance(v, (dict, list)):
                waiting.append((inner, v))
    return sorted(found)


def body_fields(bodies: pa.Array, keyed: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
    return pa.array([[{"path": p, "type": t} for p, t in fields_of(b.as_py(), k.as_py())] for b, k in zip(bodies, keyed)], kind)


def response_fields(responses: DataFrame) -> DataFrame:
    """One row per source and path of the successful responses, with types, count and times."""
    fields = F.arrow_udf(body_fields, "array<struct<path string, type string>>")
    good = responses.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    each = good.select("response_id", "source", "fetched_at", F.explode(fields("body", F.col("source").isin(*KEYED_SOURCES))).alias("f"))
    by_response = each.groupBy("source", "f.path", "response_id").agg(F.collect_set("f.type").alias("types"), F.min("fetched_at").alias("at"))
    return merged_fields(by_response.select("source", "path", F.col("types").alias("json_types"), F.lit(1).cast("long").alias("responses"),
                                            F.col("at").alias("first_seen_at"), F.col("at").alias("last_seen_at")))


def merged_fields(parts: DataFrame) -> DataFrame:
    """The fields of several sets of responses, none of which shares a response with another."""
    types = parts.select("source", "path", F.explode("json_types").alias("t")).groupBy("source", "path").agg(F.array_sort(F.collect_set("t")).alias("json_types"))
    counts = parts.groupBy("source", "path").agg(F.sum("responses").alias("responses"), F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))
    return types.join(counts, ["source", "path"])


def new_columns(fields: DataFrame) -> dict[str, list[T.StructField]]:
    """For each raw table the nullable columns for fields of its records that it lacks.

    Columns are named like fields, in lower case with ``_`` for other characters; of two
    fields with one name the first in order of paths counts. A field of several types, an
    object or an array becomes text; a series has the type of its elements."""
    out: dict[str, list[T.StructField]] = {}
    for (source, record), table in RECORDS.items():
        pattern = f"^{re.escape(record)}\\.[^.\\[]+(\\[\\])?$"
        kinds = {r["path"]: set(r["json_types"]) - {"null"} for r in fields.where((F.col("source") == source) & F.col("path").rlike(pattern)).collect()}
        known = {f.name for f in RAW_TABLES[table].schema.fields}
        for path in sorted(p for p in kinds if not p.endswith("[]")):
            column = re.sub(r"\W+", "_", path[len(record) + 1:].lower())
            of_values = kinds.get(f"{path}[]", set()) if record in SERIES_RECORDS else kinds[path]
            if column not in known:
                known.add(column)
                kind = COLUMN_TYPES.get(next(iter(of_values)), T.StringType()) if len(of_values) == 1 else T.StringType()
                out.setdefault(table, []).append(T.StructField(column, kind))
    return out


def _store(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/raw/response_fields"


def known_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields of all responses seen so far."""
    return merged_fields(read_published(spark, _store(spark, source_dir), "fields", FIELDS))


def widened_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table with a nullable column for every field that responses carry and it lacked."""
    source = next(s for s, feed in FEEDS.items() if name in feed.fed)
    return raw_table(spark, ingest_source(spark, source_dir, source), name, new_columns(known_fields(spark, source_dir)).get(name, ()))


def response_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field of the stored responses. Only new responses are read; the fields that no
    earlier run had seen are stored beside them as ``new_fields``."""
    store, responses = _store(spark, source_dir), read_table(spark, source_dir, "api_responses")
    earlier = read_published(spark, store, "fields", FIELDS).select("source", "path").distinct()
    tables = lambda found: {"fields": found, "new_fields": found.select("source", "path").join(earlier, ["source", "path"], "left_anti")}
    if load_arrivals(spark, store, responses, "response_id", response_fields, tables):
        compact(spark, store, {ARRIVALS: read_published(spark, store, ARRIVALS, "response_id long"), "fields": known_fields(spark, source_dir),
                               "new_fields": read_published(spark, store, "new_fields", "source string, path string")})
    return known_fields(spark, source_dir)
