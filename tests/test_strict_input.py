"""Input that is nearly right, and runs that have nothing to write."""

import json
from datetime import date, datetime
from tidewater.plans import listings, movies
from tidewater.schemas import LISTINGS_TABLE, NOTES_LOG
from tidewater.sources.pages import listing_chain_gaps, listing_page_records
from tidewater.sources.tables import write_partitions

PAGE = "page_url string, fetched_at timestamp, http_status int, body string"


def test_only_a_string_is_a_next_link(spark):
    rows = [(str(i), datetime(2024, 1, 1), 200, json.dumps({"value": [], "@odata.nextLink": link})) for i, link in enumerate(["next", 5, None])]
    assert [r.missing_url for r in listing_chain_gaps(spark.createDataFrame(rows, PAGE)).collect()] == ["next"]


def test_landing_after_one_without_rows(spark, tmp_path):
    path, schema = str(tmp_path / "landing"), "value string, feed string"
    write_partitions(spark.createDataFrame([], schema), path, ["feed"])
    write_partitions(spark.createDataFrame([("x", "0042")], schema), path, ["feed"])
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()] == [("x", "0042")]


def test_silver_without_a_passing_batch(spark, tmp_path):
    schema = "fetch_id long, feed string, run_date date, page int, attempt int, fetched_at timestamp, http_status int, retry_after_s int, body string"
    failed = [(1, "0042", date(2024, 1, 1), 1, 1, datetime(2024, 1, 1), 401, None, None)]
    spark.createDataFrame(failed, schema).write.parquet(str(tmp_path / "movie_pages.parquet"))
    found = movies.movie_silver_clean(spark, str(tmp_path))
    assert found.count() == 0 and dict(found.dtypes)["feed"] == "string"


def test_history_keeps_stored_listings_that_no_page_has(spark, tmp_path):
    listing = {"ListAgentDirectPhone": "1", "UnparsedAddress": "1 Far Road", "City": "Apopka", "ingestion_ts": datetime(2024, 1, 5)}
    spark.createDataFrame([listing], LISTINGS_TABLE).write.parquet(str(tmp_path / "home_listings.parquet"))
    note = {"ListAgentDirectPhone": "1", "UnparsedAddress": "1 Far Road", "NOTES": "call back", "ts_job": datetime(2024, 1, 5, 1)}
    spark.createDataFrame([note], NOTES_LOG).write.parquet(str(tmp_path / "listing_notes.parquet"))
    page = [("u", datetime(2024, 1, 3), 200, '{"value":[]}')]
    spark.createDataFrame(page, PAGE).write.parquet(str(tmp_path / "listing_pages.parquet"))
    assert [(r.UnparsedAddress, r.NOTES) for r in listings.listing_history_replay(spark, str(tmp_path)).collect()] == [("1 Far Road", "call back")]
