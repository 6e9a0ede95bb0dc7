"""The call sheet as a text grid: scan, export, and read back.

The sheet is exchanged as CSV with a header row.  Every cell is text; blanks are ''.  The CSV
options keep edge blanks (Spark trims them on write by default), quote line breaks, and double
embedded quotes, so an export read back gives exactly the cells that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import shortest_decimal_text
from tidewater.schemas import ANNOTATIONS, ADDRESS, CALL_LIST_COLUMNS, PHONE
from tidewater.sources.tables import path_exists

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def sheet_scan(grid: DataFrame, columns: list[str] = CALL_LIST_COLUMNS) -> DataFrame:
    """All ``columns`` by header name as text; a NULL cell becomes '', every other cell is kept exactly."""
    return grid.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def read_sheet(spark: SparkSession, path: str, columns: list[str] = CALL_LIST_COLUMNS) -> DataFrame:
    """Read an exported sheet (CSV with header) as an all-text grid, no types inferred."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.options(**CSV_OPTIONS).option("header", "true").option("enforceSchema", "false").schema(schema).csv(path)
    return sheet_scan(raw, columns)


def as_cells(df: DataFrame) -> DataFrame:
    """Render every column as sheet text: doubles in shortest round-trip decimal form, NULL as NULL."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(shortest_decimal_text(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*out)


def export_sheet(df: DataFrame, path: str, include_header: bool = True, by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a CSV text grid (header optional) to ``path``, a fresh folder; with ``by``, one grid for each value of these columns.

    Refuses a folder that exists already, because the rows being exported may come from it.
    """
    if path_exists(df.sparkSession, path):
        raise ValueError(f"there is an export at {path} already")
    as_cells(df).write.options(**CSV_OPTIONS).option("header", "true" if include_header else "false").option("quoteAll", "false").partitionBy(*by).csv(path)


def nonblank_notes_filter(sheet: DataFrame) -> DataFrame:
    """Sheet rows where any annotation cell holds something (a lone blank counts), as six note columns."""
    any_filled = F.exists(F.array(*[F.col(a) for a in ANNOTATIONS]), lambda c: F.coalesce(c != "", F.lit(False)))
    return sheet.filter(any_filled).select(PHONE, ADDRESS, *ANNOTATIONS)


def batch_stamp(df: DataFrame, name: str, run_ts) -> DataFrame:
    """Add one timestamp column holding ``run_ts`` for every row: a literal, never the clock."""
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))
