"""Listing jobs: capture sheet notes, ingest the pending-listings feed, sync notes, purge, publish.

Each function takes the session and the folder holding the tables (``home_listings``,
``listing_notes``, ``listing_pages``, ``call_sheet``) and returns the job's result.  Jobs that
change a table write its new state (or the appended part) under a fresh run folder in the shared
work area and return it read back; seed tables are never modified.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import latest, lifetimes, merges
from tidewater.operators import movies as movie_ops
from tidewater.operators.contracts import movie_contract, project_listing_defaults
from tidewater.operators.contracts import county_allowlist as county_rule_columns
from tidewater.operators.contracts import split_valid
from tidewater.operators.listings import (
    as_listings_rows, count_reconcile, pending_window_filter, quarantine, require_reconciled, validate_listings,
)
from tidewater.schemas import CALL_LIST_COLUMNS, CALL_SHEET, LISTING_FIELDS, LISTINGS_COLUMNS, LISTINGS_TABLE, NOTES_COLUMNS, NOTES_LOG
from tidewater.session import run_folder
from tidewater.sources import pages as page_src
from tidewater.sources import sheets
from tidewater.sources.files import new_version, switch_version
from tidewater.sources.tables import append, read_parquet, read_table, table_path, write_state
from tidewater.streaming.pages import run_listing_ingest
from tidewater.streaming.runner import landing_glob, read_output

AS_OF = date(2024, 3, 31)
NOTES_RUN_TS = datetime(2024, 3, 31, 6, 0, tzinfo=timezone.utc)
LISTING_RUN_TS = datetime(2024, 3, 31, 7, 0, tzinfo=timezone.utc)
SYSTEM = "gulfcoast"


def _listings(spark: SparkSession, *paths: str) -> DataFrame:
    return read_parquet(spark, *paths, schema=LISTINGS_TABLE).select(*LISTINGS_COLUMNS)


def _notes(spark: SparkSession, *paths: str) -> DataFrame:
    return read_parquet(spark, *paths, schema=NOTES_LOG).select(*NOTES_COLUMNS)


def _records(spark: SparkSession, folder: str, since: date | None = None) -> DataFrame:
    """Records of the counted landing of every page; with ``since``, only landings from that UTC day on.

    Landings older than ``since`` cannot be the latest landing of a page landed on or after it,
    so the cut is exact for every page whose counted landing is on or after ``since``, and it is a
    plain ``fetched_at`` range that reaches the Parquet scan.
    """
    pages = read_table(spark, folder, "listing_pages")
    if since is not None:
        pages = pages.filter(F.col("fetched_at") >= F.lit(datetime(since.year, since.month, since.day, tzinfo=timezone.utc)))
    return page_src.listing_page_records(pages)


# --- notes sync and the call list ------------------------------------------------------------

def latest_note_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """The newest note per agent phone ('' is a phone; ties to the greatest annotations, then address)."""
    return latest.latest_note_per_phone(_notes(spark, table_path(folder, "listing_notes")))


def latest_note_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The newest note per (phone, street address) pair; ties to the greatest annotations."""
    return latest.latest_note_per_listing(_notes(spark, table_path(folder, "listing_notes")))


def phone_exclusion_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row takes the exclusion flag of its phone's newest note; unmatched rows stay as they are."""
    listings = _listings(spark, table_path(folder, "home_listings"))
    return merges.phone_exclusion_merge(listings, latest_note_per_phone(spark, folder))


def listing_notes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row takes all four annotations of its (phone, address) pair's newest note."""
    listings = _listings(spark, table_path(folder, "home_listings"))
    return merges.listing_notes_merge(listings, latest_note_per_listing(spark, folder))


def excluded_listing_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The listings without any text in the exclusion flag."""
    return merges.excluded_listing_delete(_listings(spark, table_path(folder, "home_listings")))


def stale_listing_purge(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The listings left after removing rows loaded before ``as_of`` that carry no call, email or note."""
    return merges.stale_listing_purge(_listings(spark, table_path(folder, "home_listings")), as_of)


def sync_listings(spark: SparkSession, listing_paths: list[str], note_paths: list[str], as_of: date, out: str) -> DataFrame:
    """Merge notes, delete and purge in one plan, and write the whole new listings state once."""
    state = merges.notes_sync(_listings(spark, *listing_paths), _notes(spark, *note_paths), as_of)
    return write_state(state.select(*LISTINGS_COLUMNS), out, inputs=tuple(listing_paths) + tuple(note_paths))


def notes_sync(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Copy the newest notes onto the listings, delete excluded and stale rows; returns the new state."""
    run = run_folder(spark, "notes_sync")
    return sync_listings(spark, [table_path(folder, "home_listings")], [table_path(folder, "listing_notes")], as_of, f"{run}/home_listings")


def current_call_list(spark: SparkSession, folder: str) -> DataFrame:
    """The newest listing row per street address, without the load stamp: today's call list."""
    return latest.current_call_list(_listings(spark, table_path(folder, "home_listings")))


def publish_call_list(listings: DataFrame, exports: str, include_header: bool = True) -> DataFrame:
    """Newest row per address, exported as a text grid that replaces the last one in ``exports``, then read back."""
    spark, path = listings.sparkSession, new_version(exports)
    sheets.export_sheet(latest.current_call_list(listings).select(*CALL_LIST_COLUMNS), path, include_header)
    switch_version(spark, exports, path)
    if include_header:
        return sheets.read_sheet(spark, path)
    return sheets.sheet_scan(spark.read.options(**sheets.CSV_OPTIONS).option("header", "false").schema(CALL_SHEET).csv(path))


def call_list_publish(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Sync notes, purge, pick the newest row per address and export the call list."""
    run = run_folder(spark, "call_list_publish")
    synced = sync_listings(spark, [table_path(folder, "home_listings")], [table_path(folder, "listing_notes")], as_of, f"{run}/home_listings")
    return publish_call_list(synced, f"{run}/call_list")


def call_list_export(spark: SparkSession, folder: str, include_header: bool = True) -> DataFrame:
    """Export the current call list of the listings table as a sheet grid and read it back."""
    run = run_folder(spark, "call_list_export")
    return publish_call_list(_listings(spark, table_path(folder, "home_listings")), f"{run}/call_list", include_header)


# --- the sheet and the notes log -------------------------------------------------------------

def sheet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The call sheet as an all-text grid; NULL cells become ''."""
    return sheets.sheet_scan(read_table(spark, folder, "call_sheet"))


def nonblank_notes_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Call-sheet rows with any annotation cell filled, as the six note columns."""
    return sheets.nonblank_notes_filter(read_table(spark, folder, "call_sheet"))


def capture_notes(spark: SparkSession, sheet: DataFrame, run_ts: datetime, log_append_path: str) -> int:
    """Append the sheet's annotated rows, stamped with ``run_ts``, to the notes log; returns the count.

    The write finishes before this returns, so a later step may replace the sheet safely.
    """
    rows = sheets.batch_stamp(sheets.nonblank_notes_filter(sheets.sheet_scan(sheet)), "ts_job", run_ts)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in NOTES_LOG.fields])
    append(rows, log_append_path)
    return spark.read.parquet(log_append_path).count()


def sheet_notes_capture(spark: SparkSession, folder: str, run_ts: datetime = NOTES_RUN_TS) -> DataFrame:
    """Read the call sheet, keep annotated rows, stamp and append them; returns the whole notes log."""
    run = run_folder(spark, "sheet_notes_capture")
    capture_notes(spark, read_table(spark, folder, "call_sheet"), run_ts, f"{run}/listing_notes")
    return _notes(spark, table_path(folder, "listing_notes"), f"{run}/listing_notes")


def notes_log_append(spark: SparkSession, folder: str, run_ts: datetime = NOTES_RUN_TS) -> DataFrame:
    """The notes log after appending the sheet's annotated rows stamped with ``run_ts``."""
    return sheet_notes_capture(spark, folder, run_ts)


def batch_stamp(spark: SparkSession, folder: str, run_ts: datetime = LISTING_RUN_TS) -> DataFrame:
    """Every landed listing record stamped with the run timestamp (a literal, identical for the batch)."""
    records = _records(spark, folder).select("page_url", "pos")
    return sheets.batch_stamp(records, "ingestion_ts", run_ts)


# --- feed pages and validation ----------------------------------------------------------------

def listing_page_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing record of each page's counted landing, with the page's UTC fetch date and position."""
    return _records(spark, folder).select("page_url", "fetch_date", "pos", "record")


def listing_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Next-page links that were never landed successfully, with the last status seen at that URL."""
    return page_src.listing_chain_gaps(read_table(spark, folder, "listing_pages"))


def listing_project_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Each record projected to the 13 contract fields: absent text '' and absent prices null."""
    recs = _records(spark, folder)
    return recs.select("page_url", "pos", F.to_json(project_listing_defaults(F.col("value"))).alias("projected"))


def pending_window(spark: SparkSession, folder: str, run_ts: datetime = LISTING_RUN_TS, system: str = SYSTEM) -> DataFrame:
    """Records of one system with status Pending, modified since 00:00 UTC of the day before the run."""
    return pending_window_filter(_records(spark, folder), run_ts, system).select("page_url", "pos", "record")


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return validate_listings(_records(spark, folder), with_defaults=False)


def listing_contract_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """The valid records of the listing contract as 13 typed columns."""
    valid, _ = split_valid(_checked(spark, folder))
    return valid.select("page_url", "pos", *LISTING_FIELDS)


def listing_quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of the listing contract; the valid rows and rejects are written as two outputs of one pass."""
    run = run_folder(spark, "listing_quarantine_split")
    checked = _checked(spark, folder).drop("value")
    checked = write_state(checked, f"{run}/checked")
    valid, rejects = split_valid(checked)
    valid.select("page_url", "pos", *LISTING_FIELDS).write.parquet(f"{run}/valid")
    rejects.select("page_url", "pos", "record", "error_fields", "errors").write.parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


def county_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """The county rule per record: raw JSON value, stripped county, and whether it passes."""
    return county_rule_columns(_records(spark, folder)).select("page_url", "pos", "county_raw", "county", "valid")


def listing_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: total, valid and invalid records, and whether the counts allow an append."""
    return count_reconcile(_checked(spark, folder), ["fetch_date"]).select("fetch_date", "total", "valid", "invalid", "passed")


def listing_typed_append(spark: SparkSession, folder: str, run_ts: datetime = LISTING_RUN_TS) -> DataFrame:
    """Append every valid listing record, stamped with ``run_ts``, under the declared 18-column schema."""
    run = run_folder(spark, "listing_typed_append")
    valid, _ = split_valid(_checked(spark, folder))
    append(as_listings_rows(valid, run_ts), f"{run}/home_listings")
    return _listings(spark, table_path(folder, "home_listings"), f"{run}/home_listings")


def ingest_listings(spark: SparkSession, records: DataFrame, run_ts: datetime, system: str, run: str) -> str:
    """Window, project, validate, quarantine, reconcile and append one day's records; returns the appended path.

    The checked records are written once, so the count check, the quarantine and the append all
    read the same materialised result instead of re-parsing the pages.
    """
    day = run_ts.astimezone(timezone.utc).date()
    todays = records.filter(F.col("fetch_date") == F.lit(day))
    checked = validate_listings(pending_window_filter(todays, run_ts, system), with_defaults=True).drop("value")
    checked = write_state(checked, f"{run}/checked")
    quarantine(checked, ["page_url", "fetch_date", "pos"]).write.mode("overwrite").parquet(f"{run}/quarantine")
    require_reconciled(checked, ["fetch_date"])
    valid, _ = split_valid(checked)
    append(as_listings_rows(valid, run_ts), f"{run}/home_listings")
    return f"{run}/home_listings"


def listing_ingest_append(spark: SparkSession, folder: str, run_ts: datetime = LISTING_RUN_TS, system: str = SYSTEM) -> DataFrame:
    """Ingest the day's pending listings and return the listings table with the appended rows."""
    run = run_folder(spark, "listing_ingest_append")
    day = run_ts.astimezone(timezone.utc).date()
    appended = ingest_listings(spark, _records(spark, folder, since=day), run_ts, system, run)
    return _listings(spark, table_path(folder, "home_listings"), appended)


def listing_cycle(spark: SparkSession, folder: str, run_ts: datetime = LISTING_RUN_TS, system: str = SYSTEM) -> DataFrame:
    """One whole cycle: capture notes, ingest listings, sync and purge, publish the call list.

    Notes are appended first and the append completes before the sheet is replaced.  If the
    ingestion fails, the captured notes stay and nothing after is written.
    """
    run = run_folder(spark, "listing_cycle")
    seed_listings, seed_notes = table_path(folder, "home_listings"), table_path(folder, "listing_notes")
    capture_notes(spark, read_table(spark, folder, "call_sheet"), run_ts, f"{run}/listing_notes")
    as_of = run_ts.astimezone(timezone.utc).date()
    appended = ingest_listings(spark, _records(spark, folder, since=as_of), run_ts, system, run)
    synced = sync_listings(spark, [seed_listings, appended], [seed_notes, f"{run}/listing_notes"], as_of, f"{run}/home_listings_synced")
    return publish_call_list(synced, f"{run}/call_list")


def listing_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed listing pages as a stream; returns the valid rows appended over all batches."""
    run = run_folder(spark, "listing_ingest_stream")
    run_listing_ingest(spark, landing_glob(folder, "listing_pages"), f"{run}/out", f"{run}/checkpoint", 1)
    return read_output(spark, f"{run}/out", "listings").select("fetched_at", "pos", *LISTING_FIELDS, "ingestion_ts")


def listing_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rejects of listing and movie records counted by source, field and reason code."""
    run = run_folder(spark, "listing_reject_report")
    listing = _checked(spark, folder).select(F.lit("listing").alias("source"), "errors")
    movie = movie_contract(movie_ops.batch_records(read_table(spark, folder, "movie_pages"))).select(F.lit("movie").alias("source"), "errors")
    listing = write_state(listing.filter(F.size("errors") > 0), f"{run}/listing_errors")
    movie = write_state(movie.filter(F.size("errors") > 0), f"{run}/movie_errors")
    both = listing.unionByName(movie)
    pairs = both.select("source", F.explode("errors").alias("e"))
    return (
        pairs.groupBy("source", F.col("e.field").alias("field"), F.col("e.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def listing_history_replay(spark: SparkSession, folder: str, system: str = SYSTEM, hour: int = 7) -> DataFrame:
    """Replay the daily listing cycle for every fetch day in date order and return the final listings.

    Every stored listing enters the state on the day it was loaded, and those without a load time
    are there from the start.  Each day adds its stored rows and its fetched rows (if their counts
    reconcile), syncs the notes recorded up to that day's run and purges as of the day.  What the days
    delete is found for all of them at once, so no day's state is rewritten for the next; the last
    day's sync then gives the rows that are left their annotations.
    """
    run = run_folder(spark, "listing_history_replay")
    records = _records(spark, folder)
    start = F.to_timestamp(F.date_sub(F.col("fetch_date"), 1))
    checked = validate_listings(pending_window_filter(records, start, system), with_defaults=True).drop("value")
    checked = write_state(checked, f"{run}/checked")
    quarantine(checked, ["page_url", "fetch_date", "pos"]).write.mode("overwrite").parquet(f"{run}/quarantine")
    passed = [r["fetch_date"] for r in count_reconcile(checked, ["fetch_date"]).filter("passed").select("fetch_date").collect()]
    valid, _ = split_valid(checked)
    stamp = F.timestamp_seconds(F.unix_date("fetch_date").cast("long") * 86400 + hour * 3600)
    stored = _listings(spark, table_path(folder, "home_listings"))
    dates = records.select("fetch_date").union(stored.select(F.to_date("ingestion_ts"))).where("fetch_date is not null").distinct()
    days = sorted(r["fetch_date"] for r in dates.collect())
    if not days:
        return write_state(stored, f"{run}/home_listings")
    times = [datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc) for day in days]
    notes = _notes(spark, table_path(folder, "listing_notes")).where(F.col("ts_job") <= F.lit(times[-1]))
    newest = lifetimes.newest_notes(notes.withColumn("since", lifetimes.first_run_at(times, F.col("ts_job"))))
    every = stored.unionByName(as_listings_rows(valid.where(F.col("fetch_date").isin(passed)), stamp))
    left = lifetimes.lifetimes(lifetimes.loaded(every, days), *newest, len(days)).where("fate = 'kept'")
    return write_state(merges.notes_sync(left.select(*LISTINGS_COLUMNS), notes, days[-1]), f"{run}/home_listings")
