"""What changed between two states of a table, row by row and column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys``, ``change`` ('added', 'removed' or 'changed') and the sorted names in ``changed_columns`` for rows that differ.

    ``keys`` are unique and not NULL in either state.  Values compare with NULL equal to NULL and NaN to NaN,
    arrays element by element.  Rows alike in both states give no row; ``changed_columns`` is empty for added and removed rows.
    """
    before = old.select(*keys, F.struct(*columns).alias("_old"))
    after = new.select(*keys, F.struct(*columns).alias("_new"))
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(columns)]
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    names = F.when(both, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    joined = before.join(after, keys, "full_outer").select(*keys, change.alias("change"), names.alias("changed_columns"))
    return joined.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
