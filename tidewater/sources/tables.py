"""Table locations and whole-state writes.

A table is a Parquet dataset at ``{folder}/{name}.parquet``.  A table that is rewritten (the
listings after a notes sync, gold after an upsert) is never overwritten in place: the new state is
written to a fresh folder and read back from there, because overwriting a path that the same plan
reads empties it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tidewater.session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` under ``folder``; its stored schema is kept.

    The session is put on the settings the jobs rely on (a UTC clock, dynamic partition
    overwrite) first, because every date in the tables is a UTC date.
    """
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    prepare(spark)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable dataset of format ``fmt``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, also an empty one; no data is read."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present in ``df``.

    A new location is written directly; an existing one uses dynamic partition overwrite, so
    partitions absent from ``df`` (an earlier batch, a failed rerun) stay as they were.
    """
    writer = df.write.format(fmt).options(**(options or {})).partitionBy(*partition_by)
    if path_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    else:
        writer.mode("errorifexists").save(path)


def write_state(df: DataFrame, path: str, inputs: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the whole new state at ``path`` (a fresh folder) and return it read back.

    Refuses to write over one of its own inputs, which would destroy the data being read.
    """
    norm = path.rstrip("/")
    if any(norm == p.rstrip("/") for p in inputs):
        raise ValueError(f"refusing to overwrite an input of the same job: {path}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the dataset at ``path`` without touching existing files."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
