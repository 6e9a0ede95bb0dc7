"""Streams over landed feed pages: movie page records and validated listings, restartable without duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.contracts import split_valid
from tidewater.operators.listings import validate_listings
from tidewater.schemas import LISTING_FIELDS
from tidewater.sources.pages import unnest
from tidewater.streaming.runner import read_landing, run_to_end, write_batch

MOVIE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("feed", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()), T.StructField("attempt", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("retry_after_s", T.IntegerType()), T.StructField("body", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
])


def movie_records_handler(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: one row per result element of every successful attempt in the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("http_status") == 200)
        recs = unnest(ok, "body", "results", ["fetch_id", "feed", "run_date", "page"]).drop("value")
        write_batch(recs, out, "records", batch_id)

    return handle


def run_movie_landing(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_batch: int | None = None) -> None:
    run_to_end(read_landing(spark, source, MOVIE_PAGES, max_files_per_batch), movie_records_handler(out), checkpoint)


def listing_ingest_handler(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: validate every element of the batch's successful pages; valid rows and rejects per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("http_status") == 200)
        recs = unnest(ok, "body", "value", ["page_url", "fetched_at"])
        checked = validate_listings(recs, with_defaults=True).drop("value")
        write_batch(checked, out, "checked", batch_id)
        written = batch.sparkSession.read.parquet(f"{out}/checked/batch_id={batch_id}")
        valid, rejects = split_valid(written)
        write_batch(
            valid.select("fetched_at", "pos", *LISTING_FIELDS, F.col("fetched_at").alias("ingestion_ts")), out, "listings", batch_id
        )
        write_batch(rejects.select("page_url", "fetched_at", "pos", "record", "error_fields", "errors"), out, "quarantine", batch_id)

    return handle


def run_listing_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_batch: int | None = None) -> None:
    run_to_end(read_landing(spark, source, LISTING_PAGES, max_files_per_batch), listing_ingest_handler(out), checkpoint)
