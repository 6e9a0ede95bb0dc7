"""The daily listing cycle over many days, on tables that last from run to run."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.contracts import split_valid
from tidewater.operators.listings import as_listings_rows, count_reconcile, pending_window_filter, quarantine, validate_listings
from tidewater.operators.latest import current_call_list
from tidewater.operators.lifetimes import annotated_at, first_run_at, lifetimes, loaded, newest_notes
from tidewater.plans.listings import SYSTEM, publish_call_list
from tidewater.schemas import CALL_LIST_COLUMNS, LISTINGS_COLUMNS, LISTINGS_TABLE, NOTES_COLUMNS, NOTES_LOG
from tidewater.session import run_folder
from tidewater.sources.files import new_version
from tidewater.sources.pages import listing_page_records
from tidewater.sources.sheets import export_sheet, read_sheet
from tidewater.sources.tables import append, path_exists, read_table, write_state

#: One row per run: what it did, and the folders that hold its notes and the listings after the last run written with it.
LEDGER = """run_date date, outcome string, notes long, rejects long, appended long, excluded long, purged long, listings long, call_list long,
    notes_path string, listings_path string"""
SYNCED = T.StructType([*LISTINGS_TABLE.fields, T.StructField("fate", T.StringType())])


def run_time(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)


def kept_listings(spark: SparkSession, path: str | None) -> DataFrame:
    """The listings table as a run left it; deleted rows stay in folders of their own beside it."""
    if path is None:
        return spark.createDataFrame([], LISTINGS_TABLE)
    return spark.read.schema(SYNCED).parquet(path).where("fate = 'kept'").select(*LISTINGS_COLUMNS)


def validated_days(pages: DataFrame, system: str, kept: str) -> DataFrame:
    """Land ``pages``, then check the records of all their days at once; rejects go to the quarantine in ``kept``."""
    landed = write_state(pages, new_version(f"{kept}/landing"))
    records = listing_page_records(landed, every_day=True)
    day_before = F.to_timestamp(F.date_sub(F.col("fetch_date"), 1))
    checked = validate_listings(pending_window_filter(records, day_before, system), with_defaults=True).drop("value")
    checked = write_state(checked, new_version(f"{kept}/checked"))
    quarantine(checked, ["page_url", "fetch_date", "pos"]).write.parquet(new_version(f"{kept}/quarantine"))
    return checked


def listing_daily_backfill(spark: SparkSession, folder: str, target: str | None = None, system: str = SYSTEM, hour: int = 7) -> DataFrame:
    """Run the daily cycle for every day with landed pages, in order, on the tables kept in ``target``; returns what each run did.

    A run captures the notes written since the run before, appends the day's valid listings, syncs the
    notes, purges and publishes the call list.  If the day's records don't reconcile, only the notes are
    kept.  All runs are worked out together, so their number hardly matters for the time they take.

    Runs count once they stand in the ledger, which names the folders with their notes and with the listings
    after the last of them.  They are listed together or not at all, and the next backfill on the same
    ``target`` goes on after them.
    """
    kept = target.rstrip("/") if target else run_folder(spark, "listing_daily_backfill")
    ledger = f"{kept}/runs"
    past = spark.read.schema(LEDGER).parquet(ledger).orderBy("run_date").collect() if path_exists(spark, ledger) else []
    pages = read_table(spark, folder, "listing_pages")
    if past:
        pages = pages.where(F.to_date("fetched_at") > F.lit(past[-1]["run_date"]))
    # One value per day.
    days = sorted(r["day"] for r in pages.select(F.to_date("fetched_at").alias("day")).distinct().collect())
    if days:
        part = new_version(f"{kept}/parts")
        checked = validated_days(pages, system, kept)
        counts = {r["fetch_date"]: r for r in count_reconcile(checked, ["fetch_date"]).collect()}
        times = [run_time(day, hour) for day in days]
        new = read_table(spark, folder, "listing_notes").select(*NOTES_COLUMNS).where(F.col("ts_job") <= F.lit(times[-1]))
        if past:
            new = new.where(F.col("ts_job") > F.lit(run_time(past[-1]["run_date"], hour)))
        new = write_state(new, f"{part}/notes")
        notes = dict(new.groupBy(first_run_at(times, F.col("ts_job"))).count().collect())
        state, size = (past[-1]["listings_path"], past[-1]["listings"]) if past else (None, 0)
        done = [day for day in days if day in counts and counts[day]["passed"]]
        synced = {}
        if done:
            valid, _ = split_valid(checked)
            log = spark.read.schema(NOTES_LOG).parquet(*dict.fromkeys(r["notes_path"] for r in past), f"{part}/notes")
            synced = synced_days(kept_listings(spark, state), valid, log, done, hour, part)
            publish_call_list(kept_listings(spark, f"{part}/listings"), f"{kept}/call_list")
            state = f"{part}/listings"
        rows = []
        for i, day in enumerate(days):
            row = {"run_date": day, "outcome": "ingest_failed", "notes": notes.get(i, 0), "rejects": counts[day]["invalid"] if day in counts else 0}
            row |= {"appended": 0, "excluded": 0, "purged": 0, "call_list": 0}
            if day in done:
                row |= {"outcome": "done", "appended": counts[day]["valid"], **synced[day]}
            size += row["appended"] - row["excluded"] - row["purged"]
            rows.append(row | {"listings": size, "notes_path": f"{part}/notes", "listings_path": state})
        append(spark.createDataFrame(rows, LEDGER).coalesce(1), ledger)
    runs = spark.read.schema(LEDGER).parquet(ledger) if past or days else spark.createDataFrame([], LEDGER)
    return runs.drop("notes_path", "listings_path")


def synced_days(before: DataFrame, valid: DataFrame, log: DataFrame, days: list[date], hour: int, part: str) -> dict[date, dict[str, int]]:
    """Append, sync, purge and list the ``valid`` records of all ``days``; returns how many rows each day excluded, purged and listed.

    ``before`` is the table that the first day finds.  Written to ``part``: ``listings``, every row as the last
    run that had it left it, and ``call_lists``, the list of each day.
    """
    spark = before.sparkSession
    todays = valid.where(F.col("fetch_date").isin(days))
    stamp = F.timestamp_seconds(F.unix_date("fetch_date").cast("long") * 86400 + hour * 3600)
    rows = loaded(as_listings_rows(todays, stamp), days).unionByName(before.withColumns({"entered": F.lit(0), "ages": F.lit(0)}))
    phone_notes, own_notes = newest_notes(log.withColumn("since", first_run_at([run_time(day, hour) for day in days], F.col("ts_job"))))
    lived = write_state(lifetimes(rows, phone_notes, own_notes, len(days)), f"{part}/lifetimes")
    left = lived.withColumn("run", F.coalesce("gone", F.lit(len(days) - 1)))
    annotated_at(left, phone_notes, own_notes, "run").select(*SYNCED.names, "run").write.partitionBy("fate").parquet(f"{part}/listings")
    deleted = spark.read.parquet(f"{part}/lifetimes").where("gone is not null").groupBy("gone", "fate").count().collect()

    # The rows that each day's sync left.
    daily = lived.where("gone is null or gone > entered").withColumn("run", F.explode(F.sequence("entered", F.coalesce("gone", F.lit(len(days))) - 1)))
    daily = annotated_at(daily.select(*LISTINGS_COLUMNS, "run"), phone_notes, own_notes, "run")
    lists = current_call_list(daily, by=("run",)).select(*CALL_LIST_COLUMNS, "run")
    export_sheet(lists, f"{part}/call_lists", by=("run",))
    listed = read_sheet(spark, f"{part}/call_lists", [*CALL_LIST_COLUMNS, "run"]).groupBy(F.col("run").cast("int")).count().collect()
    report = {day: {"excluded": 0, "purged": 0, "call_list": 0} for day in days}
    for run, fate, n in [*deleted, *((run, "call_list", n) for run, n in listed)]:
        report[days[run]][fate] = n
    return report
