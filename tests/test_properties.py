"""Properties of the jobs: idempotence, independence from partitioning, plans without Python."""

import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidewater.operators import latest, merges
from tidewater.plans import listings, movies



def test_notes_sync_is_idempotent(spark, small):
    notes = listings._notes(spark, f"{small}/listing_notes.parquet")
    once = listings.notes_sync(spark, small)
    twice = merges.notes_sync(once, notes, listings.AS_OF)
    assert spark_rows(twice) == spark_rows(once)


def test_gold_upsert_is_idempotent(spark, small):
    gold = spark.read.parquet(f"{small}/movie_gold.parquet")
    source = movies.collapse_batches(movies.silver_rows(spark, small))
    once = merges.merge_upsert(gold, source)
    twice = merges.merge_upsert(spark.createDataFrame(once.collect(), once.schema), source)
    assert spark_rows(twice) == spark_rows(once)


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        listings_df = listings._listings(spark, f"{folder}/home_listings.parquet").repartition(int(n) * 3)
        results.append((
            spark_rows(latest.current_call_list(listings_df)),
            spark_rows(movies.movie_batch_union(spark, folder)),
            spark_rows(listings.latest_note_per_listing(spark, folder)),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _bracket_groups(text):
    """Top-level [...] groups of a plan node's argument string (expressions, partition keys, order)."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def test_listing_cycle_rerun_gives_the_same_call_list(spark, small):
    """A second cycle at the same run time, on the listings and notes log the first one left and the
    same sheet, publishes the same list although both tables grew."""
    run_ts = datetime(2024, 3, 31, 7, 0, tzinfo=timezone.utc)
    first = listings.listing_cycle(spark, small, run_ts)
    work = tempfile.mkdtemp(prefix="cycle-")
    state = sorted(p for p in _written(spark, "listing_cycle") if p.endswith("home_listings_synced"))[-1]
    notes_append = state.rsplit("/", 1)[0] + "/listing_notes"
    spark.read.parquet(state).write.parquet(f"{work}/home_listings.parquet")
    listings._notes(spark, f"{small}/listing_notes.parquet", notes_append).write.parquet(f"{work}/listing_notes.parquet")
    spark.read.parquet(f"{small}/call_sheet.parquet").write.parquet(f"{work}/call_sheet.parquet")
    spark.read.parquet(f"{small}/listing_pages.parquet").write.parquet(f"{work}/listing_pages.parquet")
    second = listings.listing_cycle(spark, work, run_ts)
    assert spark_rows(second) == spark_rows(first)


def _written(spark, label):
    from tidewater.session import checkpoint_root

    root = f"{checkpoint_root(spark)}/tidewater/{label}"
    return [os.path.join(root, d, sub) for d in os.listdir(root) for sub in os.listdir(os.path.join(root, d))]


def test_day_cut_before_the_page_choice_is_exact(spark, folder):
    """Cutting landings older than the run day before choosing each page's landing changes nothing for that day."""
    day = date(2024, 3, 31)
    full = listings._records(spark, folder).filter(F.col("fetch_date") == day)
    cut = listings._records(spark, folder, since=day).filter(F.col("fetch_date") == day)
    cols = ["page_url", "fetch_date", "pos", "record"]
    assert spark_rows(cut, cols) == spark_rows(full, cols)
