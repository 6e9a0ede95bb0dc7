"""Declarative data tests: not_null, unique and accepted_values, evaluated per batch.

The tests of a model share their aggregates.  ``error`` severity fails the run, ``warn`` only
reports.  Failures follow the usual convention: not_null counts rows, unique and accepted_values
count offending distinct values; NULL is never an offending value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import BATCH

# Languages the staging model accepts, as declared (warn severity).
LANGUAGES = ["en", "fr", "es", "de", "ja", "ko", "zh", "it", "pt", "ru", "hi", "tr", "ar", "th", "sv", "nl", "pl", "da", "fi", "no"]
TIERS = ["high", "medium", "low"]
BUCKETS = ["well_rated", "average", "low_rated"]


@dataclass(frozen=True)
class Test:
    model: str
    column: str
    test: str
    severity: str = "error"
    values: tuple = field(default=())


# The 17 declared tests of the movie models.
MOVIE_TESTS = [
    Test("stg_movies_latest", "id", "not_null"), Test("stg_movies_latest", "id", "unique"),
    Test("stg_movies_latest", "title", "not_null"), Test("stg_movies_latest", "popularity", "not_null"),
    Test("stg_movies", "id", "not_null"), Test("stg_movies", "id", "unique"),
    Test("stg_movies", "title", "not_null"), Test("stg_movies", "popularity", "not_null"),
    Test("stg_movies", "original_language", "accepted_values", "warn", tuple(LANGUAGES)),
    Test("int_movies_enriched", "id", "not_null"), Test("int_movies_enriched", "id", "unique"),
    Test("int_movies_enriched", "popularity_tier", "accepted_values", "error", tuple(TIERS)),
    Test("int_movies_enriched", "rating_bucket", "accepted_values", "error", tuple(BUCKETS)),
    Test("fct_movies", "id", "not_null"), Test("fct_movies", "id", "unique"),
    Test("agg_movies_lang", "id", "not_null"), Test("agg_movies_lang", "id", "unique"),
]


class DataTestFailure(RuntimeError):
    """An error-severity data test failed."""


def _header(t: Test):
    return [F.lit(t.model).alias("model"), F.lit(t.column).alias("column"), F.lit(t.test).alias("test"), F.lit(t.severity).alias("severity")]


def unique_offenders(df: DataFrame, t: Test, by: list[str] = BATCH) -> DataFrame:
    """Non-NULL values occurring twice or more, with their row counts."""
    return (
        df.filter(F.col(t.column).isNotNull()).groupBy(*by, t.column).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def accepted_offenders(df: DataFrame, t: Test, by: list[str] = BATCH) -> DataFrame:
    """Distinct non-NULL values outside the list (exact comparison), with their row counts."""
    outside = F.col(t.column).isNotNull() & ~F.col(t.column).isin(list(t.values))
    return df.filter(outside).groupBy(*by, t.column).agg(F.count(F.lit(1)).alias("occurrences"))


def model_counts(df: DataFrame, tests: list[Test], by: list[str]) -> list[DataFrame]:
    """Failures of one model's tests, one row per batch and test.

    Rows are grouped once for each column whose values are tested; all NULLs are counted along
    with the first such column.
    """
    nulls = [t for t in tests if t.test == "not_null"]
    columns = list(dict.fromkeys(t.column for t in tests if t.test != "not_null")) or [nulls[0].column]
    value, parts = F.col("_value"), []
    for column in columns:
        here = (nulls if column == columns[0] else []) + [t for t in tests if t.test != "not_null" and t.column == column]
        missing = {f"_{i}": F.count_if(F.col(t.column).isNull()) for i, t in enumerate(here) if t.test == "not_null"}
        values = df.groupBy(*by, F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), *[c.alias(name) for name, c in missing.items()])
        failures = [
            F.sum(f"_{i}") if t.test == "not_null"
            else F.count_if(value.isNotNull() & (F.col("_n") > 1)) if t.test == "unique"
            else F.count_if(value.isNotNull() & ~value.isin(list(t.values)))
            for i, t in enumerate(here)
        ]
        totals = values.groupBy(*by).agg(F.array(*failures).alias("_failures"))
        rows = F.array(*[F.struct(*_header(t), F.col("_failures")[i].alias("failures")) for i, t in enumerate(here)])
        parts.append(totals.select(*by, F.inline(rows)))
    return parts


def run_tests(models: dict[str, DataFrame], tests: list[Test] = MOVIE_TESTS, by: list[str] = BATCH) -> DataFrame:
    """One row per batch and test: model, column, test, severity, failures, status."""
    parts = [part for m in dict.fromkeys(t.model for t in tests) for part in model_counts(models[m], [t for t in tests if t.model == m], by)]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail"))
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn("status", status)


def raise_on_errors(report: DataFrame) -> None:
    """Fail the run when any error-severity test failed; warnings only report."""
    bad = report.filter(F.col("status") == "fail").limit(20).collect()
    if bad:
        raise DataTestFailure(f"data tests failed, among them (at most 20 shown): {[r.asDict() for r in bad]}")
