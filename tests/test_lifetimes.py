"""Many daily syncs worked out together, against the same syncs one after another.  Listings and notes are made up for the tests."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import spark_rows
from tidewater.operators.merges import notes_sync
from tidewater.plans.listing_history import listing_daily_backfill
from tidewater.plans.listings import listing_history_replay
from tidewater.schemas import ANNOTATIONS, LISTINGS_TABLE, NOTES_LOG

PAGE = "page_url string, fetched_at timestamp, http_status int, body string"
START = datetime(2024, 1, 1, 6, tzinfo=timezone.utc)


def write_pages(spark, folder, days):
    pages = []
    for i in range(days):
        day = START + timedelta(days=i)
        listing = {"OriginatingSystemName": "gulfcoast", "StandardStatus": "Pending", "ModificationTimestamp": day.isoformat(), "ListAgentDirectPhone": "1", "UnparsedAddress": f"{i} Far Road"}
        pages.append((f"page {i}", day, 200, json.dumps({"value": [listing]})))
    spark.createDataFrame(pages, PAGE).coalesce(1).write.parquet(f"{folder}/listing_pages.parquet")


def write_tables(spark, folder, listings, notes):
    spark.createDataFrame(listings, LISTINGS_TABLE).coalesce(1).write.parquet(f"{folder}/home_listings.parquet")
    spark.createDataFrame(notes, NOTES_LOG).coalesce(1).write.parquet(f"{folder}/listing_notes.parquet")


def jobs_of(spark, name, run):
    """The number of Spark jobs that ``run`` takes."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_backfill_of_many_days_takes_no_more_jobs(spark, tmp_path):
    jobs = {}
    for days in (2, 9):
        folder = f"{tmp_path}/{days}"
        write_pages(spark, folder, days)
        write_tables(spark, folder, [], [("1", f"{i} Far Road", "", "x", "", "", START + timedelta(days=i)) for i in range(days)])
        jobs[days] = jobs_of(spark, folder, lambda: listing_daily_backfill(spark, folder, f"{folder}/kept").collect())
    assert 0 < jobs[9] <= jobs[2] + 5
    assert [r["call_list"] for r in spark.read.parquet(f"{tmp_path}/9/kept/runs").orderBy("run_date").collect()] == list(range(1, 10))


def test_replay_of_many_days_takes_no_more_jobs(spark, tmp_path):
    jobs = {}
    for days in (2, 9):
        folder = f"{tmp_path}/{days}"
        write_pages(spark, folder, days)
        write_tables(spark, folder, [], [("1", f"{i} Far Road", "", "x", "", "", START + timedelta(days=i)) for i in range(days)])
        jobs[days] = jobs_of(spark, folder, lambda: listing_history_replay(spark, folder).collect())
    assert 0 < jobs[9] <= jobs[2] + 5


def test_replay_against_syncs_one_after_another(spark, tmp_path):
    pick = random.Random(3).choice
    cells = ["x", "", None, None]
    listings = [
        {"ListAgentDirectPhone": pick(["1", "2", "", None]), "UnparsedAddress": pick(["A", "B", "C", None]), "City": str(i), "ingestion_ts": pick([None, *[START + timedelta(days=d) for d in range(5)]])}
        | {a: pick([None, *cells]) for a in ANNOTATIONS} for i in range(300)
    ]
    notes = [(pick(["1", "2", "3", ""]), pick(["A", "B"]), pick(["x", "", "", ""]), *[pick(["x", "", ""]) for _ in range(3)], START + timedelta(days=pick(range(7)), hours=pick([0, 3]))) for _ in range(14)]
    write_pages(spark, tmp_path, 0)
    write_tables(spark, tmp_path, listings, notes)
    state = [r for r in listings if r["ingestion_ts"] is None]
    for d in range(5):
        now = START + timedelta(days=d, hours=1)
        state += [r for r in listings if r["ingestion_ts"] == START + timedelta(days=d)]
        synced = notes_sync(spark.createDataFrame(state, LISTINGS_TABLE), spark.createDataFrame([n for n in notes if n[-1] <= now], NOTES_LOG), now.date())
        state = [r.asDict() | {"ingestion_ts": r["ingestion_ts"] and r["ingestion_ts"].astimezone(timezone.utc)} for r in synced.collect()]
    assert 20 < len(state) < 280
    assert spark_rows(listing_history_replay(spark, str(tmp_path))) == spark_rows(spark.createDataFrame(state, LISTINGS_TABLE), LISTINGS_TABLE.names)
