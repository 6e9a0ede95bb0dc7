"""The backfill of the listing cycle against the same runs in plain Python."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.operators.listings import pending_window_filter, validate_listings
from tidewater.plans.listing_history import listing_daily_backfill
from tidewater.schemas import ANNOTATIONS
from tidewater.sources.pages import listing_page_records

ORDER = ["ts_job", *ANNOTATIONS]


def plain_runs(spark, folder):
    """Every run's report, from the checked records and the notes of ``folder``."""
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet")
    start = F.to_timestamp(F.date_sub("fetch_date", 1))
    checked = validate_listings(pending_window_filter(listing_page_records(pages, every_day=True), start, "gulfcoast")).drop("value")
    records = defaultdict(list)
    for r in checked.select("fetch_date", "ListAgentDirectPhone", "UnparsedAddress", F.size("errors").alias("bad")).collect():
        records[r["fetch_date"]].append(r)
    notes = spark.read.parquet(f"{folder}/listing_notes.parquet").withColumn("at", F.unix_micros("ts_job")).collect()
    state, taken, report = [], 0, []
    for (day,) in sorted(pages.select(F.to_date("fetched_at")).distinct().collect()):
        now = int(datetime(day.year, day.month, day.day, 7, tzinfo=timezone.utc).timestamp()) * 1_000_000
        known = [n for n in notes if n["at"] <= now]
        captured, taken = len(known) - taken, len(known)
        valid = [r for r in records[day] if not r["bad"]]
        rejects = len(records[day]) - len(valid)
        if not valid:
            report.append((day, "ingest_failed", captured, rejects, 0, 0, 0, len(state), 0))
            continue
        state += [{"phone": r[1], "address": r[2], "day": day, **dict.fromkeys(ANNOTATIONS)} for r in valid]
        of_phone, own = {}, {}
        for n in sorted(known, key=lambda n: [n[c] for c in [*ORDER, "UnparsedAddress"]]):
            of_phone[n["ListAgentDirectPhone"]] = own[n["ListAgentDirectPhone"], n["UnparsedAddress"]] = n
        for row in state:
            if row["phone"] in of_phone:
                row["EXCLUDE_FROM_CALLS"] = of_phone[row["phone"]]["EXCLUDE_FROM_CALLS"]
            if (row["phone"], row["address"]) in own:
                row |= {a: own[row["phone"], row["address"]][a] for a in ANNOTATIONS}
        left = [r for r in state if not r["EXCLUDE_FROM_CALLS"]]
        fresh = [r for r in left if r["day"] == day or any(r[a] for a in ANNOTATIONS[1:])]
        report.append((day, "done", captured, rejects, len(valid), len(state) - len(left), len(left) - len(fresh), len(fresh), len({r["address"] for r in fresh})))
        state = fresh
    return report


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_backfill_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert sorted(tuple(r) for r in listing_daily_backfill(spark, folder).collect()) == plain_runs(spark, folder)


def test_a_later_backfill_goes_on_where_the_last_one_ended(spark, small, tmp_path):
    pages = spark.read.parquet(f"{small}/listing_pages.parquet")
    days = sorted(r[0] for r in pages.select(F.to_date("fetched_at")).distinct().collect())
    for name, until in (("early", days[0]), ("all", days[-1])):
        pages.where(F.to_date("fetched_at") <= F.lit(until)).write.parquet(f"{tmp_path}/{name}/listing_pages.parquet")
        spark.read.parquet(f"{small}/listing_notes.parquet").write.parquet(f"{tmp_path}/{name}/listing_notes.parquet")
    target = f"{tmp_path}/kept"
    first = listing_daily_backfill(spark, f"{tmp_path}/early", target).collect()
    both = listing_daily_backfill(spark, f"{tmp_path}/all", target).collect()
    again = listing_daily_backfill(spark, f"{tmp_path}/all", target).collect()
    assert len(first) < len(both) and sorted(map(tuple, both)) == sorted(map(tuple, again)) == plain_runs(spark, small)
