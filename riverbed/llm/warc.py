"""WARC archives: write captures, read records back, and assemble transactions.

``write_archive`` writes each capture as a response (or revisit) record with the
request and metadata records made for it, which name it in WARC-Concurrent-To. Files
are gzip-compressed and written by Spark's text writer, so they can go to any store
Spark writes to, and lost tasks are written again.

``read_records`` splits archives at record borders with Spark's line reader and takes
each block by its Content-Length. A payload that holds such a border itself, or forms one
with the end of the HTTP header before it, is written with chunked transfer coding, which
breaks the border up.

``transactions`` joins requests and metadata to the captures they name and gives one
nested row per capture. A capture without one of them has null there; of several of one
kind the one with the smallest record id is taken; request or metadata records
that name no capture in the archive are left out.

A null payload counts as empty. Of captures with equal payloads of at least
``least_revisit`` bytes, the one with the largest key is stored as a response; the others
refer to it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import new_folder, ship_package

END = "\r\n"
BORDER = "\r\nWARC/1."  # without the empty line before it: the line reader misses borders that begin with a repeated part
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*parts: Column | str) -> Column:
    """Header lines, each ended; a null line is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(p) if isinstance(p, str) else p, F.lit(END)), F.lit("")) for p in parts])


def _field(name: str, value: Column | str) -> Column:
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))


def _record(kind: Column | str, record: Column, block: Column, *fields: Column) -> Column:
    return F.concat(_lines("WARC/1.1", _field("WARC-Type", kind), _field("WARC-Record-ID", record),
                           _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *fields,
                           _field("Content-Length", F.octet_length(block))), F.lit(END), block)


def _chunked(payload: Column) -> Column:
    """Chunked transfer coding with a chunk border inside every record border of the payload,
    and inside what would become one after the line end of a chunk's size."""
    parts = F.split(payload, r"(?<=WARC)(?=/1\.)")
    return F.concat(F.array_join(F.transform(parts, lambda p: F.concat(F.lower(F.hex(F.octet_length(p).cast("long"))), F.lit(END), p, F.lit(END))), ""),
                    F.lit(f"0{END}{END}"))


def mark_revisits(captures: DataFrame, least_revisit: int) -> DataFrame:
    """Add payload size and digest, and ``original`` (key, capture) where an equal payload is stored elsewhere."""
    own = captures.withColumns({"payload": F.coalesce("payload", F.lit(b"")), "digest": F.sha1(F.coalesce("payload", F.lit(b"")))})
    stored = (own.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
              .agg(F.max(F.struct("key", "capture")).alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = own.join(stored, "digest", "left")
    return joined.withColumn("original", F.when(F.col("original.capture") != F.col("capture"), F.col("original")))


def write_archive(captures: DataFrame, folder: str, least_revisit: int = 1000) -> None:
    """Archive ``captures`` (key, capture: a unique name, url, payload binary) in ``folder``."""
    own = mark_revisits(captures, least_revisit)
    name = lambda kind, capture: F.concat(F.lit(f"<urn:{kind}:"), capture, F.lit(">"))
    response, revisited = name("capture", F.col("capture")), F.col("original").isNotNull()
    payload = F.col("payload").cast("string")
    split = (F.contains(payload, F.lit(BORDER)) | payload.startswith("WARC/1.")) & ~revisited
    http = F.concat(_lines("HTTP/1.1 200 OK", _field("Content-Type", "text/html; charset=utf-8"),
                           F.when(split, F.lit("Transfer-Encoding: chunked")).otherwise(_field("Content-Length", F.octet_length("payload")))), F.lit(END))
    body = F.when(revisited, F.lit("")).when(split, _chunked(payload)).otherwise(payload)
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    target = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#\s]*)", 1)
    request = F.concat(_lines(F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(" HTTP/1.1")),
                              _field("Host", host)), F.lit(END))
    notes = _lines(_field("key", F.col("key")), _field("revisit-of", F.col("original.key")))
    to_capture = _field("WARC-Concurrent-To", response)
    url = _field("WARC-Target-URI", F.col("url"))
    records = [
        _record(F.when(revisited, "revisit").otherwise("response"), response, F.concat(http, body), url,
                _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.when(revisited, _field("WARC-Profile", REVISIT_PROFILE)),
                _field("WARC-Refers-To", name("capture", F.col("original.capture"))), _field("Content-Type", "application/http; msgtype=response")),
        _record("request", name("request", F.col("capture")), request, url, to_capture, _field("Content-Type", "application/http; msgtype=request")),
        _record("metadata", name("metadata", F.col("capture")), notes, url, to_capture, _field("Content-Type", "application/warc-fields")),
    ]
    lines = own.select(F.concat(F.concat_ws(END * 2, *records), F.lit(END)).alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").text(folder)


def unchunk(bodies: pa.Array) -> pa.Array:
    """Undo chunked transfer coding; what is cut off or malformed ends the payload there."""
    out = []
    for body in bodies.to_pylist():
        at, parts = 0, []
        while body and (stop := body.find(b"\r\n", at)) >= 0:
            try:
                size = int(body[at:stop].partition(b";")[0], 16)
            except ValueError:
                break
            if size <= 0:
                break
            parts.append(body[stop + 2:stop + 2 + size])
            at = stop + 4 + size
        out.append(None if body is None else b"".join(parts))
    return pa.array(out, pa.binary())


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: record_id, kind, url, concurrent_to, refers_to, digest, http (header), body and complete
    (false where the file ends before the record does)."""
    ship_package(spark)
    text = spark.read.option("lineSep", BORDER).text(folder).select("value", F.substring_index("value", END * 2, 1).alias("head"))
    field = lambda name, where="head": F.nullif(F.regexp_extract(where, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, F.col("size"))
    found = (text.withColumn("size", F.coalesce(field("Content-Length").cast("int"), F.lit(0)))
             .select(field("WARC-Record-ID").alias("record_id"), F.lower(field("WARC-Type")).alias("kind"), field("WARC-Target-URI").alias("url"),
                     F.regexp_extract_all("head", F.lit(r"(?im)^WARC-Concurrent-To:[ \t]*([^\r\n]*)"), F.lit(1)).alias("concurrent_to"),
                     field("WARC-Refers-To").alias("refers_to"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                     F.lower(F.coalesce(field("Content-Type"), F.lit(""))).startswith("application/http").alias("is_http"),
                     block.alias("block"), (F.octet_length("value") >= F.octet_length("head") + 4 + F.col("size")).alias("complete"))
             .where(F.col("kind").isNotNull()))
    split = found.withColumn("http", F.when(F.col("is_http"), F.substring_index(F.col("block").cast("string"), END * 2, 1)))
    body = F.when(F.col("is_http"), F.substring("block", F.octet_length("http") + 5, F.octet_length("block"))).otherwise(F.col("block"))
    chunked = F.coalesce(F.lower(field("Transfer-Encoding", "http")) == "chunked", F.lit(False))
    return (split.withColumns({"body": body, "chunked": chunked})
            .withColumn("body", F.when(F.col("chunked"), F.arrow_udf(unchunk, "binary")(F.when(F.col("chunked"), F.col("body")))).otherwise(F.col("body")))
            .drop("block", "is_http", "chunked"))


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture: record_id and the structs response, request and metadata.

    ``response.payload_bytes`` and ``payload_digest`` describe the full payload, which a revisit does not hold itself."""
    revisit = F.col("kind") == "revisit"
    size = F.when(revisit, F.regexp_extract("http", r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")).otherwise(F.octet_length("body").cast("long"))
    captures = records.where(F.col("kind").isin("response", "revisit")).select("record_id", F.struct(
        "kind", "url", "refers_to", "http", "body", "complete", size.alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha1("body")).alias("payload_digest")).alias("response"))
    companions = (records.where(F.col("kind").isin("request", "metadata"))
                  .select(F.explode("concurrent_to").alias("capture_id"), "kind", F.struct("record_id", "http", F.col("body").cast("string").alias("text")).alias("part")))
    of_kind = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("part"))).alias(kind)
    grouped = companions.groupBy("capture_id").agg(of_kind("request"), of_kind("metadata"))
    return captures.join(grouped, F.col("record_id") == F.col("capture_id"), "left").drop("capture_id")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and report size, digest and kind of each page's capture."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    captures = pages.select(F.col("page_id").alias("key"), F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias("capture"),
                            "url", F.col("html").cast("binary").alias("payload"))
    folder = new_folder(spark, "archives")
    write_archive(captures, folder)
    note = lambda name: F.regexp_extract("metadata.text", rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    return transactions(read_records(spark, folder)).select(
        note("key").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.kind").alias("record_type"), note("revisit-of").alias("refers_to"))
