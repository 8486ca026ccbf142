"""Keyed tables maintained by streams.

Each micro-batch is published as a batch of its own (``riverbed.operators.batches``), so
its cost follows the batch, not the table, and stored rows are never replaced. Readers
pick a winner per key by a total order (first or last write), which makes replaying a
batch after a failure harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverbed.operators.batches import compact, publish, read_published
from riverbed.session import apply_settings


def landing_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of the landing table ``name`` in ``folder``.

    A landing stored as a directory of files is streamed file by file; one
    stored as a single file is picked out of its folder by name."""
    apply_settings(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything available now, then stop. Progress is kept in
    ``checkpoint``, so a restart neither loses nor repeats input."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_table(stream: DataFrame, folder: str, pick: Callable[[DataFrame], DataFrame], output_mode: str = "append") -> DataFrame:
    """Publish everything available now to the keyed table in ``folder`` and return the
    table; ``pick`` chooses the row that stays for each key."""
    spark, schema = stream.sparkSession, stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, folder, {"rows": pick(batch)})

    run_to_end(stream, f"{folder}/progress", handle, output_mode)
    table = pick(read_published(spark, folder, "rows", schema))
    compact(spark, folder, {"rows": table})
    return table
