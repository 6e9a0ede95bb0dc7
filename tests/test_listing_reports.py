"""Listing reports against plain Python on the scale tables and the odd ones."""

import re
from collections import defaultdict

import pytest

from tidewater.operators.latest import latest_note_per_listing
from tidewater.plans import listing_reports as jobs
from tidewater.plans import listings
from tidewater.schemas import NOTES_LOG

CASE = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def alike(phone, address):
    digits = re.sub("[^0-9]", "", phone or "")
    return (digits, address.strip(" ").translate(CASE)) if digits and address is not None else None


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_unattached_notes_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    pairs = {tuple(r) for r in spark.read.parquet(f"{folder}/home_listings.parquet").select("ListAgentDirectPhone", "UnparsedAddress").collect()}
    near = defaultdict(int)
    for pair in pairs:
        near[alike(*pair)] += 1
    near[None] = 0
    notes = latest_note_per_listing(spark.read.parquet(f"{folder}/listing_notes.parquet")).collect()
    wanted = [(*r, near.get(alike(r[0], r[1]), 0)) for r in notes if None in r[:2] or tuple(r[:2]) not in pairs]
    got = [tuple(r) for r in jobs.unattached_notes_report(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_misspelt_notes_are_told_from_orphans(spark):
    note = lambda phone, address: (phone, address, "x", "", "", "made up", None)
    notes = spark.createDataFrame([note("(600) 1", "1 Main St "), note("600-1", "1 Main St"), note("", "1 main st"), note("6001", "2 Main St"), note(None, "1 Main St")], NOTES_LOG)
    rows = [("600-1", "1 Main St"), ("600-1", "1 Main St"), ("6001", "1 MAIN ST"), ("", "1 Main St"), (None, None)]
    listed = spark.createDataFrame(rows, "ListAgentDirectPhone string, UnparsedAddress string")
    got = {(r[0], r[1]): r["near_matches"] for r in jobs.unattached_notes(notes, listed).collect()}
    assert got == {("(600) 1", "1 Main St "): 2, ("", "1 main st"): 0, ("6001", "2 Main St"): 0, (None, "1 Main St"): 0}


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_price_history_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    loads = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/listing_loads.parquet").collect():
        if r["ListPrice"] is not None:
            loads[r["ListingKey"], r["ListPrice"]].add(r["load_ts"])
    got = [tuple(r) for r in jobs.listing_price_history(spark, folder).collect()]
    assert sorted(got) == sorted((*key, min(ts), max(ts), len(ts)) for key, ts in loads.items())


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_call_plan_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    agents = defaultdict(list)
    for r in jobs.current_call_list(listings.notes_sync(spark, folder)).collect():
        agents[r["ListAgentDirectPhone"]].append(r)
    got = {r["ListAgentDirectPhone"]: r for r in jobs.agent_call_plan(spark, folder).collect()}
    assert got.keys() == agents.keys()
    for phone, rows in agents.items():
        assert got[phone]["addresses"] == sorted((r["UnparsedAddress"] for r in rows), key=lambda a: (a is not None, a or ""))
        assert got[phone]["listings"] == len(rows) and got[phone]["already_called"] == sum(bool(r["ALREADY_CALLED"]) for r in rows)
        prices = [r["ListPrice"] for r in rows if r["ListPrice"] is not None]
        assert got[phone]["total_price"] == (pytest.approx(sum(prices)) if prices else None)


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_load_turnover_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    loads = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/listing_loads.parquet").select("load_ts", "ListingKey").collect():
        loads[r["load_ts"]].add(r["ListingKey"])
    wanted, ever, before = [], set(), set()
    for ts in sorted(loads):
        now = loads[ts]
        wanted.append((ts, len(now), len(now - ever), len((now & ever) - before), len(before - now)))
        ever, before = ever | now, now
    assert sorted(tuple(r) for r in jobs.listing_load_turnover(spark, folder).collect()) == wanted


def test_listings_that_return_and_go(spark):
    rows = [(1, "a"), (1, "b"), (1, "a"), (2, "b"), (3, "a"), (3, "c"), (4, "c")]
    loads = spark.createDataFrame(rows, "n int, ListingKey string").selectExpr("timestamp_seconds(n * 86400) as load_ts", "ListingKey")
    got = sorted(jobs.load_turnover(loads).collect())
    assert [tuple(r)[1:] for r in got] == [(2, 2, 0, 0), (1, 0, 0, 1), (2, 1, 1, 1), (1, 0, 0, 1)]


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_call_progress_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    columns = ["ALREADY_CALLED", "SEND_EMAIL", "EXCLUDE_FROM_CALLS"]
    noted, first = defaultdict(set), [{} for _ in columns]
    for r in spark.read.parquet(f"{folder}/listing_notes.parquet").selectExpr("*", "to_date(ts_job) as day").collect():
        pair = r["ListAgentDirectPhone"], r["UnparsedAddress"]
        noted[r["day"]].add(pair)
        for days, column in zip(first, columns):
            if r[column]:
                days[pair] = min(days.get(pair, r["day"]), r["day"])
    wanted, called = [], 0
    for day in sorted(noted):
        firsts = [sum(d == day for d in days.values()) for days in first]
        called += firsts[0]
        wanted.append((day, len(noted[day]), *firsts, called))
    assert sorted(tuple(r) for r in jobs.call_progress_report(spark, folder).collect()) == wanted


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_lifted_exclusions_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    notes = spark.read.parquet(f"{folder}/listing_notes.parquet").collect()
    wanted = []
    for r in jobs.current_call_list(listings.notes_sync(spark, folder)).collect():
        phone, address = r["ListAgentDirectPhone"], r["UnparsedAddress"]
        of_phone = [n for n in notes if phone is not None and n["ListAgentDirectPhone"] == phone]
        own = [n["ts_job"] for n in of_phone if address is not None and n["UnparsedAddress"] == address]
        excluded = [n["ts_job"] for n in of_phone if n["EXCLUDE_FROM_CALLS"]]
        if excluded:
            lifted = ("own_note", max(own)) if own else ("phone_note", max(n["ts_job"] for n in of_phone))
            wanted.append((address, phone, max(excluded), *lifted))
    got = [tuple(r) for r in jobs.lifted_exclusions(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert all(r[4] > r[2] for r in got if r[3] == "phone_note")
