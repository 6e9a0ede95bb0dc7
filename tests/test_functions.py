"""Column functions on small hand-built rows, boundaries and NULLs included."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    epoch_nanos_to_date, popularity_tier, rating_bucket, safe_parse_date, shortest_decimal_text, strip_unicode,
    wall_clock_minute, year_month_label, years_months,
)


def one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def apply(spark, values, kind, fn):
    df = one_col(spark, values, kind).withColumn("_i", F.monotonically_increasing_id())
    return [r["y"] for r in df.select("_i", fn(F.col("x")).alias("y")).orderBy("_i").collect()]


def test_popularity_tier(spark):
    got = apply(spark, [100.0, 99.99, 20.0, 19.99, None, float("nan"), 1e9], "double", popularity_tier)
    assert got == ["high", "medium", "medium", "low", "low", "low", "high"]


def test_rating_bucket(spark):
    got = apply(spark, [7.0, 5.0, 4.99, None, float("nan"), 10.0], "double", rating_bucket)
    assert got == ["well_rated", "average", "low_rated", "low_rated", "low_rated", "well_rated"]


def test_years_months(spark):
    got = apply(spark, [0, 11, 12, 27, -1, -13, None], "int", years_months)
    assert got == ["0/0", "0/11", "1/0", "2/3", "-1/-1", "-2/-1", None]


def test_safe_parse_date(spark):
    got = apply(spark, ["2023-7-4", "2023-07-04", "", "2023-02-30", "2024", "2023-07-04 junk", None, "2024-02-29"], "string", safe_parse_date)
    assert got == [date(2023, 7, 4), date(2023, 7, 4), None, None, None, None, None, date(2024, 2, 29)]


def test_year_month_label(spark):
    got = apply(spark, [date(2024, 3, 5), date(999, 1, 1), None], "date", year_month_label)
    assert got == ["2024-03", "0999-01", None]


def test_epoch_nanos_to_date(spark):
    values = [1709251200000000000, -86400000000000, -1, 1709251200500000000, 1709251199499999999, -500000000, None]
    got = apply(spark, values, "bigint", epoch_nanos_to_date)
    assert got == [date(2024, 3, 1), date(1969, 12, 31), date(1970, 1, 1), date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31), None]


def test_wall_clock_minute(spark):
    values = [
        "1999-12-31T00:00+01:00", "2024-02-29 07:08:09.5", "2023-11-05T01:59:60Z", "2024-03-01T10:00:00Z\n", "2024-01-01T23:59:59.123456+05:30",
        "2024-01-01T10:05", "yesterday", "2024-13-01T10:00:00", "2024-01-01", None, "2024-01-01T25:00:00Z",
    ]
    got = apply(spark, values, "string", wall_clock_minute)
    assert got == [
        "1999-12-31T00:00", "2024-02-29T07:08", None, None, "2024-01-01T23:59",
        "2024-01-01T10:05", None, None, None, None, None,
    ]


def test_strip_unicode(spark):
    got = apply(spark, [" Orange ", "Seminole\t", " Orange　", "  ", ""], "string", strip_unicode)
    assert got == ["Orange", "Seminole", "Orange", "", ""]


@pytest.mark.parametrize(
    "value, text",
    [(276500.0, "276500.0"), (12345678.5, "12345678.5"), (1e7, "10000000.0"), (0.1, "0.1"), (5e-4, "0.0005"),
     (-1.5e8, "-150000000.0"), (123456789012.25, "123456789012.25"), (1.0, "1.0")],
)
def test_shortest_decimal_text(spark, value, text):
    got = apply(spark, [value], "double", shortest_decimal_text)[0]
    assert got == text
    assert float(got) == value
