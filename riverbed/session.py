"""Session settings and the folders jobs write to.

Every job runs with the session time zone pinned to UTC and ANSI mode on, so
casts that PostgreSQL would reject also fail here and timestamps are not shifted.
Written tables live under the folder set in ``spark.riverbed.tables``, or the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "riverbed", **settings: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


PINNED_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.ansi.enabled": "true"}


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC, ANSI) on an existing
    session; settings already in place are left untouched."""
    for key, value in PINNED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


@contextmanager
def runtime_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a runtime setting at a value for a while, then give it back its own."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without the
    setting gets a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="riverbed-")
        sc.setCheckpointDir(folder)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


# Version of the folder layout of written tables, stream progress and state.
# Raised whenever a table's layout changes, so saved progress of an older
# layout is never resumed against a new one.
LAYOUT_VERSION = 12


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the tables built from one input folder.

    Tables built from different inputs never mix: the folder name carries the
    input folder's base name and a short digest of its full path. Set
    ``spark.riverbed.tables`` to a folder that nobody purges; without it the tables
    lie in the shared checkpoint folder.
    """
    source_dir = source_dir.rstrip("/")
    digest = hashlib.sha256(source_dir.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(source_dir) or "root"
    root = spark.conf.get("spark.riverbed.tables", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/riverbed-warehouse/v{LAYOUT_VERSION}/{base}-{digest}"


def fs_path(spark: SparkSession, path: str):
    """The file system of a path and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
