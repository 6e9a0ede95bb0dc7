"""The movie models: staging, enriched, the fact mart and the distinct mart, per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import epoch_nanos_to_date, months_between_calendar, popularity_tier, rating_bucket, safe_parse_date, year_month_label, years_months
from tidewater.schemas import BATCH

STG_COLUMNS = [
    *BATCH, "id", "title", "original_title", "original_language", "overview", "release_date", "yr_mo",
    "popularity", "vote_average", "vote_count", "adult", "video", "poster_path", "backdrop_path", "genre_ids",
]
INT_COLUMNS = STG_COLUMNS + ["popularity_tier", "rating_bucket", "yr_mos_release"]
FCT_COLUMNS = [c for c in INT_COLUMNS if c not in ("overview", "yr_mo", "yr_mos_release")]
AGG_COLUMNS = [
    *BATCH, "id", "title", "original_title", "original_language", "yr_mos_release", "popularity", "popularity_tier",
    "vote_average", "rating_bucket", "vote_count", "adult", "video", "poster_path", "backdrop_path",
]


def as_date(df: DataFrame, name: str) -> Column:
    """A release date as DATE whatever the silver file stores: text is parsed, epoch nanoseconds converted."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.StringType):
        return safe_parse_date(F.col(name))
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return epoch_nanos_to_date(F.col(name))
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return F.col(name).cast("date")


def stg_movies(silver: DataFrame) -> DataFrame:
    """Cast the metrics, read the release date and add its year-month label."""
    day = as_date(silver, "release_date")
    staged = silver.select(
        *BATCH, "id", "title", "original_title", "original_language", "overview",
        day.alias("release_date"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("vote_average").cast("double").alias("vote_average"),
        F.round(F.col("vote_count").cast("decimal(38,6)")).cast("long").alias("vote_count"),
        "adult", "video", "poster_path", "backdrop_path", "genre_ids",
    )
    return staged.withColumn("yr_mo", year_month_label(F.col("release_date"))).select(*STG_COLUMNS)


def int_movies_enriched(stg: DataFrame) -> DataFrame:
    """Rows with an id, plus popularity tier, rating bucket and years/months from release to the run date."""
    months = months_between_calendar(F.col("release_date"), F.col("run_date"))
    return (
        stg.filter(F.col("id").isNotNull())
        .withColumns({
            "popularity_tier": popularity_tier(F.col("popularity")),
            "rating_bucket": rating_bucket(F.col("vote_average")),
            "yr_mos_release": years_months(months),
        })
        .select(*INT_COLUMNS)
    )


def fct_movies(enriched: DataFrame) -> DataFrame:
    return enriched.select(*FCT_COLUMNS)


def agg_movies_lang(enriched: DataFrame) -> DataFrame:
    """Distinct combinations of 14 enriched columns per batch (a DISTINCT, despite the name)."""
    return enriched.filter(F.col("id").isNotNull()).select(*AGG_COLUMNS).distinct()


def all_models(silver: DataFrame) -> dict[str, DataFrame]:
    """Every model over ``silver`` by name, computed when read; nothing is registered or stored."""
    staged = stg_movies(silver)
    enriched = int_movies_enriched(staged)
    return {"stg_movies_latest": silver, "stg_movies": staged, "int_movies_enriched": enriched, "fct_movies": fct_movies(enriched), "agg_movies_lang": agg_movies_lang(enriched)}


def summary_mart(fct: DataFrame) -> DataFrame:
    """Number, mean popularity, votes and vote-weighted rating of the movies of each batch, language, genre, and language with genre.

    ``level`` says what a row sums up; the columns that don't belong to it are NULL.  A movie counts once in
    each of its distinct genres, and without genres only for its batch and language.  NULL is a language.
    """
    language = F.col("original_language")

    def group(level: str, lang: Column, genre: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), lang.cast("string").alias("original_language"), genre.cast("long").alias("genre_id"))

    none = F.lit(None)
    genres = F.coalesce(F.array_compact(F.array_distinct("genre_ids")), F.array().cast("array<long>"))
    groups = F.concat(
        F.array(group("all", none, none), group("language", language, none)),
        F.transform(genres, lambda g: group("genre", none, g)),
        F.transform(genres, lambda g: group("language_genre", language, g)),
    )
    weight = F.when(F.col("vote_average").isNotNull(), F.col("vote_count"))
    rated = F.sum(weight)
    return (
        fct.select(*BATCH, "popularity", "vote_average", "vote_count", F.explode(groups).alias("_group"))
        .select(*BATCH, "_group.*", "popularity", "vote_average", "vote_count")
        .groupBy(*BATCH, "level", "original_language", "genre_id")
        .agg(
            F.count(F.lit(1)).alias("movies"), F.avg("popularity").alias("popularity"), F.coalesce(F.sum("vote_count"), F.lit(0)).alias("votes"),
            F.when(rated > 0, F.sum(F.col("vote_average") * weight) / rated).alias("rating"),
        )
    )
