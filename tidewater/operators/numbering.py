"""Row numbers over a whole ordered table, without gathering its rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sources.tables import write_state


#: Rows of a range.  To find its borders, Spark gathers the sort keys of up to 300 rows for each range on the driver.
RANGE_ROWS = 10_000


def numbered(df: DataFrame, order: list[Column], name: str = "row", dealt_by: int | None = None) -> DataFrame:
    """``df`` with column ``name``: 1, 2, ... in the given order; rows that tie on it are equal to the caller.

    Rows are dealt to ranges of the order, sorted and written there, each with its place in its
    range.  Only the ranges' sizes, one small row each, are then summed up in sequence.  Ranges are
    cut by the first ``dealt_by`` columns of the order only, which leaves wide columns out of the search for borders.
    """
    ranges = -(-df.count() // RANGE_ROWS) or 1
    placed = df.repartitionByRange(ranges, *order[:dealt_by]).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = write_state(placed, run_folder(df.sparkSession, "numbered_rows")).withColumn("_range", F.shiftright("_place", 33))
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", (F.coalesce(earlier, F.lit(0)) + 1 - F.shiftleft("_range", 33)).alias("_start"))
    return placed.join(starts, "_range").select(*df.columns, (F.col("_place") + F.col("_start")).alias(name))
