"""Running a file-landing stream to completion with idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.sources.tables import path_exists


class StreamInterrupted(RuntimeError):
    """Raised by a batch hook to abandon a run part-way through a batch (the batch is not committed)."""


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None,
                 max_bytes_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files matching ``path`` (a folder or a glob).

    A batch can be bounded in files or in bytes; both bounds count whole files, so a landing that
    writes at most N rows per file (``maxRecordsPerFile``) bounds every batch to a multiple of N.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_batch))
    return reader.parquet(path)


def landing_glob(folder: str, name: str) -> str:
    """The Parquet files of a landing named ``name`` in ``folder`` (one file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def batch_path(root: str, output: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{output}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, output: str, batch_id: int) -> None:
    """Replace this batch's folder of ``output``; a replayed batch overwrites, never appends."""
    df.write.mode("overwrite").parquet(batch_path(root, output, batch_id))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, batch by batch, keeping progress in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def read_output(spark: SparkSession, root: str, output: str, schema: StructType | str | None = None) -> DataFrame:
    """All batches of ``output`` (with the ``batch_id`` partition column); empty with ``schema`` if none was written."""
    path = f"{root.rstrip('/')}/{output}"
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
