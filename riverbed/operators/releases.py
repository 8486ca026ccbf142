"""Tables that are replaced whole, with the old ones readable until the new ones are complete.

Every build writes to a folder of its own. A release is one small file, created last,
that names the folder of every table; readers follow the latest. So all tables of a release
change together, a build that stops half-way changes nothing, and a reader that has the old
tables open can finish. Folders of earlier builds stay; let the storage expire them.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import fs_path


def build_folder(base: str) -> str:
    """A new folder for the tables of one build."""
    return f"{base}/builds/{uuid.uuid4().hex}"


def _latest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    fs, folder = fs_path(spark, f"{base}/releases")
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return (int(names[-1].split("-")[0]), f"{base}/releases/{names[-1]}") if names else (-1, None)


def released(spark: SparkSession, base: str) -> dict[str, str]:
    """Folder of every table that readers see now."""
    _, path = _latest(spark, base)
    return json.loads(spark.read.text(path, wholetext=True).first()[0]) if path else {}


def release(spark: SparkSession, base: str, tables: Mapping[str, str]) -> None:
    """Let readers move to the given folders, all at once; other tables keep theirs."""
    number, _ = _latest(spark, base)
    content = json.dumps({**released(spark, base), **tables}).encode("utf-8")
    fs, draft = fs_path(spark, f"{base}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(content))
    out.close()
    _, target = fs_path(spark, f"{base}/releases/{number + 1:012d}-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    if not fs.rename(draft, target):
        raise OSError(f"cannot release to {target}")


def read_released(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A table as last released."""
    return spark.read.parquet(released(spark, base)[table])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the one table kept under ``path`` and read it back."""
    spark, folder = df.sparkSession, build_folder(path)
    df.write.parquet(folder)
    release(spark, path, {"table": folder})
    return spark.read.parquet(folder)
