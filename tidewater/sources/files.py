"""File landings and catalog registration: JSON Lines landings, JSON array files, Parquet snapshots.

Landings partitioned by batch are written with dynamic partition overwrite, so landing a batch
replaces only that batch's folder and leaves every other batch as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import lax
from tidewater.sources.pages import strict_json
from tidewater.sources.tables import exists, path_exists, write_partitions

# Microsecond timestamps in JSON landings; Spark's default keeps only milliseconds.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _check_not_input(path: str, inputs: tuple[str, ...]) -> None:
    if any(path.rstrip("/") == p.rstrip("/") for p in inputs):
        raise ValueError(f"the output path is also an input: {path}")


def land_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None, inputs: tuple[str, ...] = ()) -> None:
    """Write ``df`` as JSON Lines under ``path``.

    Without ``partition_by`` the folder is replaced wholly; with it, only the partitions present in
    ``df`` are replaced (the session uses dynamic partition overwrite).
    """
    _check_not_input(path, inputs)
    options = {"timestampFormat": JSON_TIMESTAMP, "ignoreNullFields": "false"}
    if partition_by:
        write_partitions(df, path, partition_by, "json", options)
    else:
        df.write.mode("overwrite").options(**options).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP).json(path)


def scan_json_arrays(spark: SparkSession, path: str, schema: str = "value string") -> tuple[DataFrame, DataFrame]:
    """Read files that each hold one JSON array: (rows of file columns, pos, record text, value; files that are not an array).

    Each file is read whole (a JSON array cannot be split), and positions come from the array
    itself, never from file layout.  Partition folders become columns
    of the types in ``schema``.
    """
    files = spark.read.schema(schema).text(path, wholetext=True).withColumn("file", F.input_file_name())
    texts = strict_json(F.col("value"), "array<string>")
    values = strict_json(F.col("value"), "array<variant>")
    parsed = files.withColumn("_texts", texts).withColumn("_values", values)
    bad = parsed.filter(F.col("_texts").isNull() | F.col("_values").isNull()).select("file")
    keep = [c for c in files.columns if c not in ("value",)]
    zipped = F.arrays_zip(F.col("_texts").alias("text"), F.col("_values").alias("value"))
    rows = parsed.filter(F.col("_texts").isNotNull() & F.col("_values").isNotNull()).select(*keep, F.posexplode(zipped).alias("pos", "_e"))
    record = F.when(lax.is_object(F.col("_e.value")) | lax.is_array(F.col("_e.value")), F.col("_e.text")).otherwise(F.to_json(F.col("_e.value")))
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"), record.alias("record"), F.col("_e.value").alias("value")), bad


VERSIONS = "path string"


def new_version(root: str) -> str:
    """A fresh version folder name under ``root``; names sort in creation order."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def switch_version(spark: SparkSession, root: str, path: str) -> None:
    """Make the version folder ``path``, now complete, the one that readers of ``root`` get."""
    spark.createDataFrame([(path,)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/versions")


def replace_snapshot(df: DataFrame, root: str, table: str | None = None) -> DataFrame:
    """Replace the snapshot under ``root``: write a new version folder, then switch readers to it.

    Readers never see a half-written snapshot: the version is recorded in ``root``'s list of
    versions, and the (optional) catalog table is pointed at it, only when its folder is complete.
    Earlier versions stay.
    """
    spark, path = df.sparkSession, new_version(root)
    df.write.mode("errorifexists").parquet(path)
    switch_version(spark, root, path)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE `{table}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    return spark.read.schema(df.schema).parquet(path)


def current_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The snapshot that ``replace_snapshot`` wrote last under ``root``; None when there is none yet."""
    versions = f"{root.rstrip('/')}/versions"
    path = spark.read.schema(VERSIONS).parquet(versions).agg(F.max("path")).first()[0] if path_exists(spark, versions) else None
    return spark.read.schema(schema).parquet(path) if path else None


def register_parquet_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose the Parquet files at ``path`` as table ``name``, replacing any earlier definition of it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path '{path}')")
    return spark.table(name)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists; return its rows."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
