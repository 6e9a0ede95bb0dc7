"""Threshold labels and the years/months label used by the movie models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_label(value: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    """First label whose lower bound ``value`` reaches, in the order given; NULL and NaN fall to ``otherwise``.

    Spark orders NaN above every number, so NaN is excluded explicitly to keep it in the lowest band.
    """
    usable = value.isNotNull() & ~F.isnan(value)
    expr = None
    for bound, label in bands:
        cond = usable & (value >= F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def popularity_tier(value: Column, high: float = 100.0, medium: float = 20.0) -> Column:
    """'high' at or above ``high``, 'medium' at or above ``medium``, else 'low'."""
    return threshold_label(value.cast("double"), [(high, "high"), (medium, "medium")], "low")


def rating_bucket(value: Column, well: float = 7.0, average: float = 5.0) -> Column:
    """'well_rated' at or above ``well``, 'average' at or above ``average``, else 'low_rated'."""
    return threshold_label(value.cast("double"), [(well, "well_rated"), (average, "average")], "low_rated")


def years_months(months: Column) -> Column:
    """A month count as 'years/months': floor of n/12, then the remainder with the sign of n.

    27 -> '2/3', 12 -> '1/0', -1 -> '-1/-1', -13 -> '-2/-1'; NULL stays NULL.
    """
    n = months.cast("long")
    years = F.floor(n / F.lit(12))
    rest = n % F.lit(12)
    return F.when(n.isNotNull(), F.concat(years.cast("string"), F.lit("/"), rest.cast("string")))
