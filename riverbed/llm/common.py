"""Small helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riverbed
from riverbed.session import shared_dir

TEXTS_IN_BATCH = 1_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Let the executors import this package, once per application, and keep the
    batches they exchange with Python small: texts can be long, and by default a
    batch has 10,000 of them."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > TEXTS_IN_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_IN_BATCH)
    context = spark.sparkContext
    if not getattr(context, "_riverbed_shipped", False):
        root = Path(riverbed.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="riverbed-code-")) / "riverbed_code.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for path in sorted(root.rglob("*.py")):
                z.write(path, path.relative_to(root.parent))
        context.addPyFile(str(archive))
        context._riverbed_shipped = True


def cut(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for written files, in the shared folder."""
    return f"{shared_dir(spark)}/riverbed-{name}/{uuid.uuid4().hex}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty. Pure ASCII text takes the faster built-in."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def crc_remainder(key: Column, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``: a stable split of rows (null keys: 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(0))


def chosen(key: Column, share: float, seed: str) -> Column:
    """True for a fixed pseudo-random ``share`` of the keys, the same on every run."""
    limit = int(min(1.0, share) * 2**64) - 2**63 - 1  # hashes are spread over all signed 64-bit numbers
    return F.xxhash64(F.lit(seed), key) <= F.lit(limit)


def free_prefix(frame: DataFrame) -> str:
    """The start of names that no column of the frame has, for columns added on the way."""
    start = "_"
    while any(c.startswith(start) for c in frame.columns):
        start += "_"
    return start


def chunks(texts: list, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with about ``most`` characters each (a longer text stands alone)."""
    start = held = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if held and held + n > most:
            yield start, i
            start, held = i, 0
        held += n + 1
    if start < len(texts):
        yield start, len(texts)


def word_bytes() -> bytes:
    """Byte translation that lower-cases A-Z, keeps digits, letters and non-ASCII bytes, and blanks the rest."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in b"abcdefghijklmnopqrstuvwxyz0123456789":
        table[c] = c
    for c in UPPER.encode():
        table[c] = c + 32
    return bytes(table)
