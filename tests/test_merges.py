"""Keyed merges, deletes and the gold upsert on small built tables."""

from datetime import date, datetime, timezone


from tidewater.operators.merges import merge_upsert, notes_sync
from tidewater.schemas import GOLD, LISTINGS_TABLE, NOTES_LOG


def ts(day):
    return None if day is None else datetime(2024, 1, day, 6, 0, tzinfo=timezone.utc)


def listing(phone, address, day):
    row = [None] * 18
    row[3], row[11], row[13] = phone, address, ts(day)
    return tuple(row)


def note(phone, address, excl, notes, day):
    return (phone, address, excl, "", "", notes, ts(day))


def test_notes_sync_scenario(spark):
    listings = spark.createDataFrame([
        listing("A", "a1", 1), listing("A", "a2", 2), listing("A", "a3", 3), listing("B", "b1", 2),
        listing("B", "b2", 3), listing("", "c1", 3), listing(None, "d1", 3), listing("C", "e1", None),
    ], LISTINGS_TABLE)
    notes = spark.createDataFrame([
        note("A", "a1", "", "call back", 1), note("A", "a2", "x", "", 2), note("", "z", "x", "", 2),
    ], NOTES_LOG)
    out = notes_sync(listings, notes, date(2024, 1, 3)).collect()
    kept = {(r["ListAgentDirectPhone"], r["UnparsedAddress"]): r for r in out}
    assert set(kept) == {("A", "a1"), ("B", "b2"), (None, "d1"), ("C", "e1")}
    assert kept[("A", "a1")]["NOTES"] == "call back" and kept[("A", "a1")]["EXCLUDE_FROM_CALLS"] == ""


def test_notes_sync_keeps_repeats_and_updates_every_copy(spark):
    listings = spark.createDataFrame([listing("A", "a1", 1), listing("A", "a1", 1), listing("A", "a1", 2)], LISTINGS_TABLE)
    notes = spark.createDataFrame([note("A", "a1", "", "old", 1), note("A", "a1", "", "new", 2)], NOTES_LOG)
    out = notes_sync(listings, notes, date(2024, 1, 3)).collect()
    assert len(out) == 3 and {r["NOTES"] for r in out} == {"new"}


def gold(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def test_merge_upsert_updates_metrics_and_inserts(spark):
    target = gold(spark, [(1, "Old", date(2020, 1, 1), 5.0, 6.0, 7), (2, "Keep", None, 1.0, 1.0, 1), (1, "Dup", None, 0.0, 0.0, 0)])
    source = gold(spark, [(1, "New", date(2021, 1, 1), None, 9.0, 9), (3, "Ins", date(2022, 2, 2), 3.0, None, 3)])
    want = {
        (1, "Old", date(2020, 1, 1), None, 9.0, 9), (2, "Keep", None, 1.0, 1.0, 1), (1, "Dup", None, None, 9.0, 9),
        (3, "Ins", date(2022, 2, 2), 3.0, None, 3),
    }
    got = merge_upsert(target, source).collect()
    assert len(got) == 4 and {tuple(r) for r in got} == want


def test_merge_upsert_null_keys_never_match(spark):
    target = gold(spark, [(None, "T", None, 1.0, 1.0, 1)])
    source = gold(spark, [(None, "S", None, 2.0, 2.0, 2)])
    got = {tuple(r) for r in merge_upsert(target, source).collect()}
    assert got == {(None, "T", None, 1.0, 1.0, 1), (None, "S", None, 2.0, 2.0, 2)}


def test_newer_blank_flag_lifts_phone_exclusion(spark):
    listings = spark.createDataFrame([listing("A", "a3", 3), listing("A", "a1", 3)], LISTINGS_TABLE)
    excluded_only = spark.createDataFrame([note("A", "a1", "x", "", 1)], NOTES_LOG)
    assert notes_sync(listings, excluded_only, date(2024, 1, 3)).count() == 0
    lifted = spark.createDataFrame([note("A", "a1", "x", "", 1), note("A", "a2", "", "call", 2)], NOTES_LOG)
    kept = {r["UnparsedAddress"] for r in notes_sync(listings, lifted, date(2024, 1, 3)).collect()}
    assert kept == {"a3"}


def test_tie_on_time_goes_to_the_exclusion(spark):
    listings = spark.createDataFrame([listing("A", "a9", 3)], LISTINGS_TABLE)
    notes = spark.createDataFrame([note("A", "a1", "", "n", 2), note("A", "a2", "x", "", 2)], NOTES_LOG)
    assert notes_sync(listings, notes, date(2024, 1, 3)).count() == 0
